"""Train and hold-out comparisons, and seeded splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.summaries import side_by_side

_SPLIT_RESOLUTION = 1_000_000


def split_train_test(lines: DataFrame, key: str = "line_id", weights=(0.8, 0.2), seed: int = 1234) -> DataFrame:
    """Seeded split into 'train' and 'test' by a hash of the key and seed.

    A line's side depends only on its key and the seed, never on partitioning
    or cluster size, and no shuffle is needed.
    """
    test_share = weights[1] / float(sum(weights))
    bucket = F.pmod(F.xxhash64(F.lit(seed).cast("int"), F.col(key)), F.lit(_SPLIT_RESOLUTION))
    return lines.select(
        key,
        F.when(bucket < F.lit(int(round(test_share * _SPLIT_RESOLUTION))), F.lit("test"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )


def unseen(test: DataFrame, train: DataFrame, key: str) -> DataFrame:
    """Distinct hold-out keys absent from training, with their distinct
    hold-out line counts. An anti join removes seen keys before counting."""
    return (
        test.select("line_id", key)
        .join(train.select(key).distinct(), key, "left_anti")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def split_summary(test: DataFrame, train: DataFrame) -> DataFrame:
    """One-row cold-start summary: distinct hold-out users and products, and
    how many of each never occur in training."""
    users = test.select("user_id").distinct().join(
        train.select("user_id").distinct().withColumn("_seen", F.lit(1)), "user_id", "left"
    )
    products = test.select("product_id").distinct().join(
        train.select("product_id").distinct().withColumn("_seen", F.lit(1)), "product_id", "left"
    )
    u = users.agg(F.count(F.lit(1)).alias("test_users"), F.count_if(F.col("_seen").isNull()).alias("unseen_users"))
    p = products.agg(
        F.count(F.lit(1)).alias("test_products"), F.count_if(F.col("_seen").isNull()).alias("unseen_products")
    )
    return side_by_side(u, p).select("test_users", "test_products", "unseen_users", "unseen_products")
