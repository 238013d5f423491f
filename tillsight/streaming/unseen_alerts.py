"""Alerts for hold-out products never seen in training, while the hold-out
log streams in.

The training products are a fixed table written once at the start. Each
micro-batch keeps its lines of unseen products (an anti join), stores them
under its batch id, and raises one alert for each product that no earlier
batch named. The final table folds all stored lines: first line, its time,
and distinct lines per product, so late or repeated lines never alert twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.logs import HOLDOUT_SCHEMA
from tillsight.streaming.common import batch_path, read_arrivals, read_batches_before, run_until_caught_up


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    known = spark.read.parquet(f"{out}/train_products")
    lines_root, alerts_root = f"{out}/unseen_lines", f"{out}/alerts"
    unseen = (
        batch.select("line_id", "product_id", "logged_at")
        .join(known, "product_id", "left_anti")
        .dropDuplicates(["line_id"])
    )
    unseen.write.mode("overwrite").parquet(batch_path(lines_root, batch_id))
    mine = spark.read.parquet(batch_path(lines_root, batch_id))
    # Products alerted by earlier batches: one alert row per product, far
    # fewer rows than the unseen lines themselves.
    earlier = read_batches_before(spark, alerts_root, batch_id)
    first = mine.groupBy("product_id").agg(
        F.min("line_id").alias("first_line_id"), F.min_by("logged_at", "line_id").alias("first_seen_at")
    )
    if earlier is not None:
        first = first.join(earlier.select("product_id").distinct(), "product_id", "left_anti")
    first.withColumn("alert_batch", F.lit(int(batch_id))).write.mode("overwrite").parquet(
        batch_path(alerts_root, batch_id)
    )


def unseen_product_table(spark: SparkSession, out: str) -> DataFrame:
    lines = spark.read.parquet(f"{out}/unseen_lines")
    return lines.groupBy("product_id").agg(
        F.min("line_id").alias("first_line_id"),
        F.min_by("logged_at", "line_id").alias("first_seen_at"),
        F.count_distinct("line_id").alias("n_lines"),
    )


def stream_unseen_products(spark: SparkSession, train: DataFrame, source: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived in ``source`` against the
    training log ``train`` and return one row per unseen product."""
    train.select("product_id").distinct().write.mode("overwrite").parquet(f"{out}/train_products")
    q = (
        read_arrivals(spark, source, HOLDOUT_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return unseen_product_table(spark, out)


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert raised, one per product."""
    return spark.read.parquet(f"{out}/alerts")
