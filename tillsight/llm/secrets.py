"""Secret scans by known forms and by entropy.

Known forms are found with patterns. Other secrets look random: in a long token
of letters and digits or of mixed case, a window slides along the characters and
its Shannon entropy is kept up to date from the counts of the character that
enters and the one that leaves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms: pattern, the group whose length counts, and the length it needs.
# Matches of assign that are too short still use up their text.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character classes of candidates, the first that fits counts, and the entropy in bits per
# character that a window of 20 must reach. Letters alone are words or identifiers, which in
# mixed case reach the entropy of keys; but next to none of them has both a single small letter
# between capitals and six consonants in a row, as most random letters have.
CLASSES = {
    r"^[0-9]+$": None,
    r"^(?=.*[A-Z][a-z][A-Z])(?=.*[B-DF-HJ-NP-TV-Zb-df-hj-np-tv-z]{6})[A-Za-z_=/+-]+$": 3.6,
    r"^[A-Za-z_=/+-]+$": None,
    r"^[0-9a-fA-F-]+$": 3.0,
    r"^[A-Za-z0-9]+$": 3.6,
    r"^": 3.7,
}
# Random-looking tokens that are not secrets: UUIDs, dates and times, dotted or dashed
# numbers, paths of plain words, and documented example keys. The repeated part of a path is
# possessive (++): Java matches it in a loop, not by recursion, which long tokens overflow.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9TZ_+=/-]+$",
    r"^/?(?:[A-Za-z]+[0-9]{0,4}[/_=-]+)++[A-Za-z]*[0-9]{0,4}$",
    r"(?i)example",
)


def _spans(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as (start, end, found) in characters. The pieces
    between the matches give the positions."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int, found: string>>)").alias("spans"))

    def step(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(piece["found"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(span))).alias("spans"))

    return F.aggregate(pieces, start, step, lambda acc: acc["spans"])


def window_entropy(token: Column, width: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of ``width``
    characters. ``weight`` is the sum of n * log2(n) over the counts n of the
    window's characters; a step changes the counts of two characters only.

    The token is cut into characters once and the window travels along as text, so
    a step costs the same wherever it is.
    """

    def part(n: Column) -> Column:
        return n * F.log2(F.greatest(n, F.lit(1)))

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def step(acc: Column, entering: Column) -> Column:
        before = acc["window"]
        full = F.length(before) == width
        leaving = F.when(full, F.left(before, F.lit(1))).otherwise("")
        n_in, n_out = count(before, entering), count(before, leaving)
        changed = part(n_in + 1) - part(n_in) + F.when(full, part(n_out - 1) - part(n_out)).otherwise(0.0)
        weight = acc["weight"] + F.when(entering == leaving, 0.0).otherwise(changed)
        window = F.right(F.concat(before, entering), F.lit(width))
        least = F.when(F.length(before) >= width - 1, F.least(acc["least"], weight)).otherwise(acc["least"])
        return F.struct(weight.alias("weight"), least.alias("least"), window.alias("window"))

    start = F.struct(F.lit(0.0).alias("weight"), F.lit(float("inf")).alias("least"), F.lit("").alias("window"))
    return F.aggregate(F.split(token, ""), start, step, lambda acc: F.lit(math.log2(width)) - acc["least"] / width)


def _looks_random(token: Column) -> Column:
    needed = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        needed = F.when(token.rlike(pattern), F.lit(bits).cast("double")).otherwise(needed)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | token.rlike(pattern)
    return F.when(needed.isNull() | allowed, F.lit(False)).otherwise(window_entropy(token) >= needed)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document: doc_id and spans, an array of (start, place, kind, end).

    Positions count characters, the end is exclusive, and spans come by start,
    then by kind as listed: assign, access, hex, entropy. Spans of the known
    forms always stay; an entropy span is added where none of them lies. Null
    and empty texts have no spans. An empty table gives an empty result.
    """
    text = F.col("text")
    scanned = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kinds = {kind: pattern for kind, (pattern, _, _) in FORMS.items()} | {"entropy": CANDIDATE}
    found = scanned.select("doc_id", *[F.when(text.rlike(p), _spans(text, p)).alias(k) for k, p in kinds.items()])

    def listed(kind: str, place: int, keep) -> Column:
        spans = F.filter(F.coalesce(kind, F.expr("cast(array() as array<struct<start: int, end: int, found: string>>)")), keep)
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    def long_enough(kind: str):
        pattern, group, least = FORMS[kind]
        return lambda s: F.length(F.regexp_extract(s["found"], pattern, group)) >= least

    base = [listed(kind, i, long_enough(kind)) for i, kind in enumerate(FORMS)]
    known = found.withColumn("known", F.concat(*base))
    random = listed(
        "entropy",
        len(FORMS),
        lambda s: _looks_random(s["found"]) & ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    return known.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def secret_digests(scanned: DataFrame) -> DataFrame:
    """Counts by known form and the spans as text ``kind:start:end``, comma-joined:
    doc_id, n_assign, n_access, n_hex, base_sha256 (of the known forms' spans), spans."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in FORMS]
    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    return scanned.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
