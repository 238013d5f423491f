"""Spelling variants: words one inserted, deleted or replaced letter apart.

Words are filed in a trie by how often they hold the letters of one group after
another. One edit adds at most one letter to one group and takes at most one from
another, so a search that goes down two branches at once may differ by one surplus and
one deficit on the whole way. The top of the trie deals the words out to tasks: a word is
also sent to the branches that it may reach with its budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import ascii_lower
from tillsight.plans.output import write_table
from tillsight.workspace import cut_lineage, new_run_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
# A form is this many times as frequent as its variant.
DOMINANCE = 5
# Letter groups, the most telling ones first; all other letters are the last group.
GROUPS = ("e", "n", "a", "r", "i", "s", "t", "o", "l", "h", "d", "u", "c", "m", "g", "bp", "fvw")
# Two branches with up to this many pairs of words are compared at once.
LEAF_PAIRS = 4096
# A branch dealt out to one task holds about this many words.
BRANCH_WORDS = 10_000


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _branches(counts: np.ndarray, start: int, end: int, level: int) -> Iterator[tuple[int, int, int]]:
    """Children of a node, a range of the sorted ``counts``: count, start and end."""
    column = counts[start:end, level]
    edges = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), end - start]
    for a, b in zip(edges, edges[1:]):
        yield int(column[a]), start + a, start + b


def near_leaves(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Pairs of leaves, as ranges of the rows of ``x`` and ``y``, that hold all pairs of rows
    with one surplus and one deficit at most. Both are sorted by their rows. Where ``x``
    is ``y``, two leaves meet once."""
    same = x is y
    stack = [(0, len(x), 0, len(y), 0, 1, 1)] if len(x) and len(y) else []
    while stack:
        x0, x1, y0, y1, level, surplus, deficit = stack.pop()
        if (x1 - x0) * (y1 - y0) <= LEAF_PAIRS or level == x.shape[1]:
            rows = max(1, LEAF_PAIRS // (y1 - y0))  # a crowded leaf is compared in blocks
            yield from ((slice(at, min(at + rows, x1)), slice(y0, y1)) for at in range(x0, x1, rows))
            continue
        below = list(_branches(y, y0, y1, level))
        for n, a, b in _branches(x, x0, x1, level):
            for m, c, d in below:
                if -deficit <= n - m <= surplus and not (same and a > c):
                    stack.append((a, b, c, d, level + 1, surplus - max(n - m, 0), deficit - max(m - n, 0)))


def _verified_pairs(key: tuple, table: pa.Table) -> pa.Table:
    """Task function: pairs of near words among those filed in and sent to one branch."""
    counts = table["counts"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    order = np.lexsort(counts.T[::-1])
    counts, own = counts[order], table["own"].to_numpy()[order]
    words, n = table["word"].take(pa.array(order)), table["n"].to_numpy()[order]
    texts = words.to_pylist()
    # One edit leaves the first or the last letters of the shorter half as they are.
    half = min(map(len, texts)) // 2
    heads = np.array([hash(w[:half]) for w in texts], np.int64)
    tails = np.array([hash(w[len(w) - half :]) for w in texts], np.int64)
    found: list[tuple[int, int]] = []
    filed, sent = np.flatnonzero(own), np.flatnonzero(~own)
    stored = counts[filed]
    for others, theirs in [(filed, stored), (sent, counts[sent])]:
        for left, right in near_leaves(stored, theirs):
            a, b = filed[left], others[right]
            i, j = np.nonzero((heads[a][:, None] == heads[b]) | (tails[a][:, None] == tails[b]))
            a, b = a[i], b[j]
            over = counts[a] - counts[b]
            near = (np.abs(over).sum(axis=1) <= 2) & (np.abs(over.sum(axis=1)) <= 1)
            if others is filed:
                near &= a < b
            found.extend((p, q) for p, q in zip(a[near].tolist(), b[near].tolist()) if one_edit_apart(texts[p], texts[q]))
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": words.take(pa.array(a)), "n_a": n[a], "b": words.take(pa.array(b)), "n_b": n[b]})


def _ways(levels: int) -> list[list[int]]:
    """Changes of the first ``levels`` counts that one edit can make, none included; of two
    opposite ones only the one that adds first, so that each pair of branches meets once."""
    units = np.eye(levels, dtype=int)
    swaps = [units[i] - units[j] for i, j in combinations(range(levels), 2)]
    return [way.tolist() for way in [0 * units[0], *units, *swaps]]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, each once: a, n_a, b and n_b.

    ``words`` has distinct words and n, a count. How deep the top of the trie reaches
    follows the number of words, so that its branches stay small.
    """
    total, levels = words.count(), 1
    while levels < len(GROUPS) and total > BRANCH_WORDS * 2.5**levels:
        levels += 1
    counts = [F.regexp_count("word", F.lit(f"[{g}]")) for g in GROUPS]
    rest = F.length("word") - sum(counts, F.lit(0))
    filed = words.select("word", "n", F.array(*counts, rest).alias("counts"))
    ways = F.array(*[F.array(*map(F.lit, way)) for way in _ways(levels)])
    sent = filed.select("*", F.posexplode(ways).alias("way", "change")).select(
        "word", "n", "counts", (F.col("way") == 0).alias("own"), F.zip_with(F.slice("counts", 1, levels), "change", lambda c, d: c + d).alias("at")
    )
    sent = sent.where(F.array_min("at") >= 0).withColumn("branch", F.array_join("at", ","))
    return sent.drop("at").groupBy("branch").applyInArrow(_verified_pairs, "a string, n_a long, b string, n_b long")


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add root, where following forms from word to word ends. Each round doubles the way
    that is known; a form is more frequent than its variant, so every way ends."""
    ways = cut_lineage(forms.withColumn("root", F.col("form")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(ways.join(further, "root", "left"))
        if longer.where("next IS NOT NULL").isEmpty():
            return ways
        ways = longer.withColumn("root", F.coalesce("next", "root")).select(*ways.columns)


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all documents with the more frequent words they are variants of.

    A word is a run of letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z in lower case;
    those of ``min_length`` letters and ``min_count`` occurrences count. Returns word,
    n, n_near (words one edit away), form (the most frequent of these, the first in
    code-point order among equals, if it is at least five times as frequent as the word),
    form_n and root (the last form on the way from form to form, or the word itself). Null
    and empty texts have no words; an empty table gives an empty result.
    """
    spoken = docs.select(F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))
    counted = spoken.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = write_table(counted.where(F.col("n") >= min_count), new_run_dir(docs.sparkSession, "words"))
    pairs = write_table(near_words(words), new_run_dir(docs.sparkSession, "near_words"))
    near = pairs.select(F.col("a").alias("word"), "n_a", F.struct((-F.col("n_b")).alias("rank"), F.col("b").alias("form")).alias("other"))
    near = near.union(pairs.select("b", "n_b", F.struct(-F.col("n_a"), F.col("a"))))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"), F.first("n_a").alias("own"))
    dominant = -F.col("best.rank") >= DOMINANCE * F.col("own")
    best = cut_lineage(best.select("word", "n_near", F.when(dominant, F.col("best.form")).alias("form"), F.when(dominant, -F.col("best.rank")).alias("form_n")))
    roots = _with_roots(best.where("form IS NOT NULL").select("word", "form")).select("word", "root")
    return words.join(best.join(roots, "word", "left"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
