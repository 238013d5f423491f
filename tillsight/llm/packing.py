"""Packing documents into token-budget batches with little padding.

All sequences of a batch are padded to one length, so documents are grouped in
length buckets first. A dynamic program over the histogram of all lengths
chooses the bucket boundaries that need the least padding in total.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import word_count
from tillsight.llm.numbering import gapless_slots
from tillsight.workspace import cut_lineage

# Lengths are told apart exactly up to 2 ** EXACT_BITS and to this many leading
# bits beyond, which bounds the histogram whatever the longest document is.
EXACT_BITS = 10


def length_class(length: Column) -> Column:
    """Histogram class of a length: itself, or its leading bits for long ones."""
    step = F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - (EXACT_BITS - 1)))
    return (F.floor(length / step) * step).cast("long")


def least_padding_boundaries(top: np.ndarray, count: np.ndarray, total: np.ndarray, n_buckets: int) -> list[int]:
    """Upper lengths of at most ``n_buckets`` buckets with the least total padding.

    The classes come in ascending order with their largest length, number of
    documents and summed length. Padding of classes i..j in one bucket is
    ``top[j] * documents - summed length``; the program extends the best cover
    of the classes before i by that bucket.
    """
    n = len(top)
    docs, mass = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(total)])
    best = np.full(n + 1, np.inf)
    best[0] = 0.0
    starts = []
    for _ in range(min(n_buckets, n)):
        longer, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        longer[0] = 0.0
        for j in range(1, n + 1):
            cost = best[:j] + top[j - 1] * (docs[j] - docs[:j]) - (mass[j] - mass[:j])
            start[j] = int(np.argmin(cost))
            longer[j] = cost[start[j]]
        best = longer
        starts.append(start)
    ends, j = [], n
    for start in reversed(starts):
        if j == 0:
            break
        ends.append(int(top[j - 1]))
        j = int(start[j])
    return ends[::-1]


def pack_documents(docs: DataFrame, n_buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Put every document in a batch of at most ``batch_tokens`` padded tokens.

    Tokens are words. Returns doc_id, n_tokens, bucket, padded_length, batch
    (numbered inside the bucket) and position in the batch. The buckets need the
    least padding there is for documents under 1,024 words; longer ones are
    within 0.2% of their length of it, as boundaries lie between classes of
    lengths there. Documents keep their whole text: one longer than the budget is
    a batch of its own. Null and empty texts have 0 tokens and stand in the first
    bucket. Rows that repeat are packed once each. An empty table gives an empty
    result.
    """
    sized = cut_lineage(docs.select("doc_id", word_count(F.col("text")).alias("n_tokens")))
    histogram = (
        sized.groupBy(length_class(F.col("n_tokens")).alias("class"))
        .agg(F.max("n_tokens").alias("top"), F.count("*").alias("docs"), F.sum("n_tokens").alias("total"))
        .orderBy("class")
        .toPandas()
    )
    ends = least_padding_boundaries(
        histogram["top"].to_numpy(np.int64), histogram["docs"].to_numpy(np.int64), histogram["total"].to_numpy(np.int64), n_buckets
    )
    bounds = F.array(*[F.lit(x).cast("long") for x in ends or [0]])
    bucketed = sized.withColumn("bucket", F.size(F.filter(bounds, lambda end: end < F.col("n_tokens"))))
    numbered = gapless_slots(bucketed, "bucket", "doc_id")
    padded = F.element_at(bounds, F.col("bucket") + 1)
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(padded, F.lit(1))))
    return numbered.select(
        "doc_id",
        "n_tokens",
        "bucket",
        padded.alias("padded_length"),
        F.floor(F.col("slot") / rows).cast("long").alias("batch"),
        (F.col("slot") % rows).cast("long").alias("position"),
    )
