"""Quality rules whose cutoffs carry a statistical guarantee.

Each rule rejects documents whose value of one measure lies above a cutoff. The
cutoffs are chosen on labelled documents: per stratum and rule, the strictest
cutoff for which an exact binomial test shows that at most a set share of good
documents is rejected. A rule's cutoffs are tested from the loosest on, up to
the first that fails, so a rule spends its part of the error budget only once. With
the stated confidence every chosen cutoff keeps its promise at once.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.workspace import cut_lineage

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
# What each rule measures, and the cutoffs it may take, fixed before any label is seen.
RULES = {
    "symbols": ("n_symbols", "word_chars", [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3]),
    "repeated_lines": ("n_dup_lines", "n_lines", [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5]),
    "repeated_words": ("n_repeat_words", "n_words", [0.01, 0.02, 0.04, 0.07, 0.1, 0.13, 0.16]),
    "long_words": ("word_chars", "n_words", [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0]),
}
MAX_BROADCAST_STRATA = 100_000
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def measure(text: str | None) -> tuple[int, ...]:
    """Words, characters in words, symbols, lines with a word, those equal to an
    earlier line, and words inside a five-word window that occurs again."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + WINDOW - max(at, end)
                end = at + WINDOW
    chars = sum(map(len, map(bytes.decode, words)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def measures(text: Column) -> Column:
    """:func:`measure` of every text as a struct of columns."""

    names = [c.split()[0] for c in MEASURES.split(", ")]

    @F.arrow_udf(MEASURES)  # texts leave Arrow's buffer one at a time, which keeps the workers small
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(names))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names)

    # Spark repeats a deterministic function in every filter on its result.
    return measured.asNondeterministic()(text)


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean; 1.0 from there on."""
    if k >= n * p:
        return 1.0
    i = np.arange(1, k + 1)
    steps = np.log(n - i + 1) - np.log(i) + np.log(p) - np.log1p(-p)
    return float(np.exp(n * np.log1p(-p) + np.concatenate([[0.0], np.cumsum(steps)])).sum())


def choose_cutoffs(good: DataFrame, max_rejected: float = 0.05, risk: float = 0.05) -> DataFrame:
    """Cutoff of every stratum and rule for which one can be had.

    ``good`` has a stratum and the measures of good labelled documents. The
    share ``max_rejected`` of good documents that may be lost is divided among
    the rules, and ``risk``, the chance that any promise fails, among the rules
    of all strata. Only counts per stratum, rule and cutoff leave the executors'
    first aggregation. A stratum with too few labels gets no cutoff: with four
    strata and the defaults a rule needs 459 good documents, none rejected.
    """
    n_strata = good.select(F.countDistinct("stratum") + F.max(F.col("stratum").isNull().cast("int"))).first()[0] or 1
    level = risk / (n_strata * len(RULES))
    share = max_rejected / len(RULES)
    above = [
        F.struct(
            F.lit(name).alias("rule"),
            sum((F.coalesce(F.try_divide(part, whole) > cutoff, F.lit(False)).cast("int") for cutoff in cutoffs), F.lit(0)).alias("passed"),
        )
        for name, (part, whole, cutoffs) in RULES.items()
    ]
    counts = good.select("stratum", F.inline(F.array(*above))).groupBy("stratum", "rule", "passed").count()

    def strictest(counted: pd.DataFrame) -> pd.DataFrame:
        stratum, rule, n = counted["stratum"].tolist()[0], counted["rule"].tolist()[0], int(counted["count"].sum())
        proven = float("inf")
        for i, cutoff in reversed(list(enumerate(RULES[rule][2]))):
            rejected = int(counted.loc[counted["passed"] > i, "count"].sum())
            if binomial_cdf(rejected, n, share) > level:
                break
            proven = cutoff
        return pd.DataFrame({"stratum": [stratum], "rule": [rule], "cutoff": [proven]})

    cutoffs = counts.groupBy("stratum", "rule").applyInPandas(strictest, "stratum string, rule string, cutoff double")
    return cut_lineage(cutoffs.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")))


def _verdict(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add base_failed and kept by the cutoffs of each row's stratum."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), *[F.col(r).alias(f"_{r}") for r in RULES])
    if limits.count() <= MAX_BROADCAST_STRATA:  # else rows are shuffled by stratum
        limits = F.broadcast(limits)
    broken = [
        F.coalesce(F.try_divide(part, whole) > F.col(f"_{name}"), F.lit(False))
        for name, (part, whole, _) in RULES.items()
    ]
    failed = F.expr(BASE_FAILED)
    rejected = failed
    for b in broken:
        rejected = rejected | b
    joined = measured.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    return joined.select(*measured.columns, failed.alias("base_failed"), (~rejected).alias("kept"))


def _judged(docs: DataFrame, labels: DataFrame, max_rejected: float, risk: float) -> tuple[DataFrame, DataFrame]:
    measured = cut_lineage(
        docs.select("doc_id", F.col("lang").alias("stratum"), measures(F.col("text")).alias("m")).select("doc_id", "stratum", "m.*")
    )
    good = measured.where(f"NOT ({BASE_FAILED})").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    return measured, choose_cutoffs(good, max_rejected, risk)


def judge_quality(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.05, risk: float = 0.05) -> DataFrame:
    """Measures and verdict of every document; ``lang`` is the stratum.

    ``labels`` (doc_id, quality) marks good documents with quality 1. Returns
    doc_id, the measures, base_failed (under ten words, or over a fifth of the
    words in repeated windows) and kept. A null text has no words and fails; a
    null language is a stratum of its own; without labels only the base rules
    reject. An empty table gives an empty result.
    """
    return _verdict(*_judged(docs, labels, max_rejected, risk)).drop("stratum")


def keep_good_documents(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.05, risk: float = 0.05) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_quality` keeps.

    The texts are measured a second time where they lie instead of being
    shuffled to join them with their verdicts.
    """
    _, cutoffs = _judged(docs, labels, max_rejected, risk)
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col("lang").alias("stratum"), measures(F.col("text")).alias("m"))
    return _verdict(whole.select("row", "stratum", "m.*"), cutoffs).where("kept").select("row.*")
