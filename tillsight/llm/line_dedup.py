"""Removing repeated and nearly repeated lines across documents.

Two lines one edit apart agree on one of two halves. Lines are indexed by their
halves, with the positions that the halves have for the length of the shorter
line, and only lines that share a half are compared. Where very many lines
share one, the part that may still differ is halved again, until the groups are
small or a single character is left; so no large group is ever paired up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import carried
from tillsight.plans.output import write_table
from tillsight.workspace import cut_lineage, new_run_dir

MAX_EDITS = 1
CROWD = 16
MIN_CHARS = 40


def _blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v")) == ""


def _distinct_lines(text: Column) -> Column:
    """Lines of a text without later copies of its own lines. Blank lines all stay: a
    number put before them keeps them apart meanwhile."""
    marked = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n", -1),
        lambda line, i: F.concat(F.when(_blank(line), i.cast("string")).otherwise(""), F.lit(":"), line),
    )
    return F.transform(F.array_distinct(marked), lambda line: F.substring(line, F.instr(line, ":") + 1, F.length(line)))


def _half_keys(line: Column, n: Column, a: Column, b: Column) -> list[Column]:
    """The two ways in which lines can agree on half of what is open. Of a line whose
    shorter partner has ``n`` characters, the first ``a`` and the last ``b`` agree
    already; each way is a struct of key and the new n, a and b."""
    half = F.floor((n - a - b) / 2).cast("int")

    def way(left: Column, right: Column) -> Column:
        key = F.xxhash64(n, left, right, F.substring(line, F.lit(1), left), F.right(line, right))
        return F.struct(key.alias("key"), n.alias("n"), left.alias("a"), right.alias("b"))

    return [way(a + half, b), way(a, n - a - half)]


def _first_keys(line: Column) -> list[Column]:
    """Halves of a line as the shorter or equal partner, then as the longer one."""
    none = F.lit(0)
    return _half_keys(line, F.length(line), none, none) + _half_keys(line, F.length(line) - MAX_EDITS, none, none)


def _crowds(keyed: DataFrame) -> DataFrame:
    """Rows that share their key with others, and how many do."""
    return cut_lineage(keyed.withColumn("crowd", F.count("*").over(Window.partitionBy("key"))).where("crowd > 1"))


def _pairs(shared: DataFrame) -> DataFrame:
    """Pairs of lines in small groups: a shorter or equal line ``x`` and its partner ``y``."""
    x = shared.where("NOT longer").select("key", F.col("line_id").alias("x"))
    y = shared.select("key", "longer", F.col("line_id").alias("y"))
    return x.join(y, "key").where("x <> y AND (longer OR x < y)").select("x", "y")


def near_lines(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """Ids of lines that are one edit from a line that comes before them.

    ``lines`` has line_id, line, first_doc and first_at, its place of first
    occurrence; ``shared`` the groups of its first halves.
    """
    texts = lines.select("line_id", "line")
    found = [_pairs(shared.where(F.col("crowd") <= CROWD))]
    state = shared.where(F.col("crowd") > CROWD).join(texts, "line_id")
    state = state.select("line_id", "line", "longer", F.element_at(F.array(*_first_keys(F.col("line"))), F.col("side") + 1).alias("at"))
    state = state.select("line_id", "line", "longer", "at.n", "at.a", "at.b")
    while not state.isEmpty():
        ways = F.explode(F.array(*_half_keys(F.col("line"), F.col("n"), F.col("a"), F.col("b"))))
        shared = _crowds(state.select("line_id", "longer", ways.alias("way")).select("line_id", "longer", "way.*"))
        settled = (F.col("crowd") <= CROWD) | (F.col("n") - F.col("a") - F.col("b") <= 1)
        found.append(_pairs(shared.where(settled)))
        state = shared.where(~settled).join(texts, "line_id").select("line_id", "line", "longer", "n", "a", "b")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    x = lines.select(F.col("line_id").alias("x"), F.col("line").alias("x_line"), F.struct("first_doc", "first_at").alias("x_first"))
    y = lines.select(F.col("line_id").alias("y"), F.col("line").alias("y_line"), F.struct("first_doc", "first_at").alias("y_first"))
    close = pairs.distinct().join(x, "x").join(y, "y").where(F.levenshtein("x_line", "y_line", MAX_EDITS) >= 0)
    return close.select(F.when(F.col("x_first") < F.col("y_first"), F.col("y")).otherwise(F.col("x")).alias("line_id")).distinct()


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Positions, among the distinct lines of each document, of lines that equal a line
    of a document with a smaller id, or are one edit from a line that comes before
    them by document and position: doc_id and gone, an array. Lines under
    ``min_chars`` characters have no keys, so only equal lines meet."""
    each = docs.select("doc_id", F.posexplode(_distinct_lines(F.col("text"))).alias("at", "line"))
    each = each.where(~_blank(F.col("line"))).withColumn("line_id", F.xxhash64("line", F.length("line")))
    long = F.length(F.btrim("line")) >= min_chars
    keys = [F.when(long, way["key"]).alias(f"key_{i}") for i, way in enumerate(_first_keys(F.col("line")))]
    known = write_table(
        each.select("line_id", "doc_id", "at", *keys)
        .groupBy("line_id", *[f"key_{i}" for i in range(len(keys))])
        .agg(F.min("doc_id").alias("first_doc"), F.min_by("at", "doc_id").alias("first_at"), F.count("*").alias("docs")),
        new_run_dir(docs.sparkSession, "lines"),
    )
    halves = known.select("line_id", F.posexplode(F.array(*[f"key_{i}" for i in range(len(keys))])).alias("side", "key")).where("key IS NOT NULL")
    shared = _crowds(halves.withColumn("longer", F.col("side") >= 2))
    wanted = known.join(shared.select("line_id").distinct(), "line_id", "left_semi").groupBy("first_doc").agg(
        F.collect_list(F.struct("first_at", "line_id")).alias("wanted")
    )
    by_doc = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("first_doc"))
    by_doc = by_doc.select("first_doc", "wanted", _distinct_lines(F.col("text")).alias("lines"))
    texts = by_doc.select("first_doc", F.explode(F.transform("wanted", lambda w: F.struct(w["line_id"].alias("line_id"), w["first_at"].alias("first_at"), F.get("lines", w["first_at"]).alias("line")))).alias("l"))
    lines = write_table(texts.select("first_doc", "l.*").dropDuplicates(["line_id"]), new_run_dir(docs.sparkSession, "lines"))
    near = near_lines(lines, shared).withColumn("near", F.lit(True))
    repeated = known.join(near, "line_id", "left").where("docs > 1 OR near").select("line_id", "first_doc", "near")
    return (
        each.select("doc_id", "at", "line_id")
        .join(repeated, "line_id")
        .where("near OR first_doc < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("gone"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with all their rows and columns, their texts without repeated lines.

    The first occurrence of a line, by doc_id and position, stays; later equal
    lines go, whatever their length, and so do lines of ``min_chars`` characters
    or more that are one edit from an earlier one: in shorter lines an edit often
    changes what they say. Blank lines stay. Null texts stay null, and a
    text that loses all its lines becomes empty. Documents that repeat an id
    count as one. Documents with a null id lose only what repeats within them.
    An empty table gives an empty result.
    """
    gone = repeated_lines(docs, min_chars).select(F.col("doc_id").alias("_id"), "gone")
    lines = _distinct_lines(F.col("_row.text"))
    joined = carried(docs).join(gone, F.col("_doc") == F.col("_id"), "left").withColumn("_lines", lines)
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(every, F.coalesce("gone", F.expr("cast(array() as array<int>)"))), lambda i: F.get("_lines", i))
    text = F.when(F.col("_row.text").isNotNull(), F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
