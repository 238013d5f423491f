"""Train versus hold-out queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import splits
from tillsight.operators.summaries import side_by_side
from tillsight.plans import inputs
from tillsight.sources import logs


def split_train_test(spark: SparkSession, data_dir: str, seed: int = 1234) -> DataFrame:
    """Seeded 80/20 split of the distinct training lines."""
    return splits.split_train_test(inputs.train_lines(spark, data_dir), seed=seed)


def unseen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out products never seen in training."""
    return splits.unseen(
        inputs.test_lines(spark, data_dir, "product_id"), logs.purchase_log(spark, data_dir), "product_id"
    )


def unseen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out users never seen in training."""
    return splits.unseen(inputs.test_lines(spark, data_dir, "user_id"), logs.purchase_log(spark, data_dir), "user_id")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row cold-start summary."""
    return splits.split_summary(logs.holdout_log(spark, data_dir), logs.purchase_log(spark, data_dir))


def cold_start_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train versus hold-out job: write the unseen product and user ids and
    report the counts on both sides in one row."""
    from pyspark.sql import functions as F

    from tillsight.plans.output import run_dir, write_table

    out = run_dir(spark, "cold_start", out_dir)
    train = logs.purchase_log(spark, data_dir)
    test = logs.holdout_log(spark, data_dir)
    prods = write_table(unseen_products(spark, data_dir), f"{out}/unseen_products")
    users = write_table(unseen_users(spark, data_dir), f"{out}/unseen_users")
    t = train.agg(F.count_distinct("user_id").alias("train_users"), F.count_distinct("product_id").alias("train_products"))
    h = test.agg(F.count_distinct("user_id").alias("test_users"), F.count_distinct("product_id").alias("test_products"))
    u = users.agg(F.count(F.lit(1)).alias("unseen_users"))
    p = prods.agg(
        F.count(F.lit(1)).alias("unseen_products"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("unseen_product_lines"),
    )
    row = side_by_side(t, h, u, p)
    return write_table(row, f"{out}/report")
