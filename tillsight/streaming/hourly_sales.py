"""Hourly revenue, lines and buyers while the training log streams in.

Copies are removed by a streaming de-duplication on ``line_id`` within the
event-time watermark; a copy arriving after its state expired is older than
the watermark and dropped as late, so no line counts twice. Lines up to the
allowed lateness count in their own hour. Each micro-batch writes its
per-(hour, user) partial sums under its batch id and day, and then rewrites
the days it touched from those days' partials, so replays and late lines
amend rather than add, and a batch reads only the days it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.logs import PURCHASE_SCHEMA
from tillsight.streaming.common import batch_path, read_arrivals, run_until_caught_up

# Accept lines at least 72 hours late, with a margin.
DEFAULT_LATENESS = "96 hours"


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    per_user = partials.groupBy("window_start", "user_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("n_lines").alias("n_lines")
    )
    return per_user.groupBy("window_start").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
    ).withColumn("day", F.to_date("window_start"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    partial_root, hourly_root = f"{out}/partials", f"{out}/hourly"
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp("logged_at") / 3600) * 3600)  # UTC, whatever the session's zone
    partial = batch.groupBy(hour.alias("window_start"), "user_id").agg(
        F.coalesce(F.sum("purchase"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
    )
    # Partials are stored by batch, then by day: a replay overwrites its own
    # batch, and rebuilding a day reads only that day's files.
    stored = batch_path(partial_root, batch_id)
    partial.withColumn("day", F.to_date("window_start")).write.mode("overwrite").partitionBy("day").parquet(stored)
    # Read back: asking the batch again would remove its copies a second time.
    written = spark.read.schema("window_start timestamp, day date").parquet(stored)
    days = [r[0] for r in written.select(F.to_date("window_start")).distinct().collect()]
    if not days:
        return
    touched = spark.read.parquet(partial_root).where(F.col("day").isin(days)).drop("day")
    (
        hourly_from_partials(touched)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(hourly_root)
    )


def stream_hourly_sales(spark: SparkSession, source: str, out: str, checkpoint: str,
                        lateness: str = DEFAULT_LATENESS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived and return the hourly table."""
    stream = (
        read_arrivals(spark, source, PURCHASE_SCHEMA, max_files_per_trigger)
        .select("line_id", "logged_at", "user_id", "purchase")
        .withWatermark("logged_at", lateness)
        .dropDuplicatesWithinWatermark(["line_id"])
    )
    q = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return spark.read.parquet(f"{out}/hourly").select("window_start", "revenue", "n_lines", "n_users")
