"""Approximate aggregates: distinct buyers, heavy hitters, quantiles.

All are mergeable sketches or partial aggregates, so a very common value
costs one partial state per task rather than a hot shuffle key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size 2^16 registers: about 0.4% relative standard error, and
# small sets are held as exact coupon lists.
HLL_LG_K = 16
QUANTILES = (0.25, 0.5, 0.75, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_dimension(lines: DataFrame, dims: Sequence[str], key: str = "user_id") -> DataFrame:
    """Estimated distinct ``key`` per (dimension, value), values as text and
    null a value. Repeated lines change nothing: the sketch is idempotent."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    ).alias("dv")
    long = lines.select(key, stacked).select(key, "dv.dimension", "dv.value")
    return long.groupBy("dimension", "value").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), HLL_LG_K)).cast("bigint").alias("n_users_approx")
    )


def heavy_hitters(lines: DataFrame, share: float = 0.005) -> DataFrame:
    """Products holding at least ``share`` of the lines.

    Counting per product with map-side combining is exact and cheap (one
    partial count per task and product), so the reported counts carry no
    sketch error; the threshold is applied to the exact total.
    """
    total = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_approx"))
    return counts.where(F.col("n_approx") >= F.lit(share * total)).select("product_id", "n_approx")


def approx_quantiles(lines: DataFrame, group: str, value: str, qs: Sequence[float] = QUANTILES) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group`` (null a group)."""
    agg = lines.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(F.col(value), list(qs), QUANTILE_ACCURACY).alias("_qs")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_qs").alias("amount"))
    return agg.select(group, F.inline(pairs)).select(group, F.col("q").cast("double"), F.col("amount").cast("bigint"))
