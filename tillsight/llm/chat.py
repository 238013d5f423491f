"""Chat formatting from event logs.

A conversation arrives as events: whole messages, streamed deltas, edits and
regenerations. The final messages are rebuilt from the log and rendered with a
template that marks turns. The control strings of the template are escaped
inside texts, so the rendered text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Escapes, in the order in which they are applied; undone in the reverse order.
TEXT_ESCAPES = (("\\", "\\b"), ("<|", "<\\c|"))
ROLE_ESCAPES = TEXT_ESCAPES + (("\n", "\\n"),)


def _escape(text: Column, escapes: tuple) -> Column:
    for plain, coded in escapes:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def _unescape(text: Column, escapes: tuple) -> Column:
    for plain, coded in reversed(escapes):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def events_from_turns(turns: DataFrame) -> DataFrame:
    """A table of final turns (conv_id, turn, role, text) as an event log.

    Every row is one whole message. Rows are taken in order of turn, then role
    and text, nulls first, so rows that repeat a turn all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order).cast("long")
    return turns.select("conv_id", at.alias("seq"), F.lit("message").alias("kind"), at.alias("turn"), "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into the messages that stand at its end.

    Events have conv_id, seq, kind, turn, role and text. ``message``, ``edit``
    and ``regenerate`` start a new version of their turn with their text;
    ``delta`` appends to the version that is open. A turn whose last event
    precedes a new version of an earlier turn answered something that no
    longer stands, and is dropped. Null texts add nothing; a turn of deltas
    alone keeps them all. Returns conv_id, turn, role, text.
    """
    starts = F.when(F.col("kind") != "delta", F.col("seq"))
    folded = events.groupBy("conv_id", "turn").agg(
        F.max(starts).alias("opened"),
        F.max("seq").alias("closed"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("log"),
    )
    version = F.filter("log", lambda e: F.col("opened").isNull() | (e["seq"] >= F.col("opened")))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    return (
        folded.withColumn("reopened", F.max("opened").over(earlier))
        .where("reopened IS NULL OR reopened <= closed")
        .select("conv_id", "turn", "role", F.array_join(F.transform(version, lambda e: e["text"]), "").alias("text"))
    )


def format_conversations(events: DataFrame, learn: str = "assistant") -> DataFrame:
    """Render every conversation of an event log for training.

    Returns conv_id and segments, an array of (text, in_loss) in order: joined,
    the texts are the rendered conversation; in_loss marks those that the loss
    covers, the texts of role ``learn``. A conversation is one row, so its
    length is bounded by what one row can hold. A null role is rendered as an
    empty one. An empty log gives an empty result.
    """
    messages = final_messages(events.repartition("conv_id"))
    role = F.coalesce("role", F.lit(""))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    parts = F.array(
        segment(F.concat(F.lit(OPEN), _escape(role, ROLE_ESCAPES), F.lit("\n")), F.lit(False)),
        segment(_escape(F.col("text"), TEXT_ESCAPES), role == learn),
        segment(F.lit(CLOSE), F.lit(False)),
    )
    ordered = F.array_sort(F.collect_list(F.struct("turn", parts.alias("parts"))))
    return messages.groupBy("conv_id").agg(F.flatten(F.transform(ordered, lambda m: m["parts"])).alias("segments"))


def rendered(segments: Column) -> Column:
    """The rendered conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: _unescape(s["text"], TEXT_ESCAPES)), "")


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) read back from a rendered conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda t: t != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(CLOSE))
        return F.struct(_unescape(role, ROLE_ESCAPES).alias("role"), _unescape(body, TEXT_ESCAPES).alias("text"))

    return F.transform(turns, turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of rendered conversations, all read back from the rendered
    form: conv_id, n_turns, turns_sha256 (role, newline, text, newline of every
    turn), loss_chars, loss_sha256 and formatted_chars."""
    read = formatted.select(
        "conv_id", rendered(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss")
    ).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
