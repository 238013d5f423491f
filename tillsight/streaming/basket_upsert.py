"""Keeping the baskets table current as log lines arrive.

Only the newest order can still grow, because lines arrive in line order. A
batch writes the orders that it closes under its batch id, and then the open
order, with the last line merged, as the batch's last write. A batch without
an open order therefore does not count yet, and rerunning it after a stop at
any point replaces whatever it had written. Lines at or before the last one
merged are re-delivered copies and change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.orders import assign_order_ids
from tillsight.sources.logs import PURCHASE_SCHEMA
from tillsight.streaming.common import batch_path, read_arrivals, read_batches_before, run_until_caught_up

BASKET = ("order_id", "user_id", "items", "n_lines", "last_line_id")


def _open_order(spark: SparkSession, store: str, before: int) -> DataFrame | None:
    """The open order left by the last batch before ``before``, if there is one."""
    states = read_batches_before(spark, f"{store}/open", before)
    last = states.agg(F.max("batch_id")).first()[0] if states is not None else None
    return None if last is None else states.where(F.col("batch_id") == last)


def upsert_batch(spark: SparkSession, batch: DataFrame, store: str, batch_id: int) -> None:
    """Merge one batch of log lines into the baskets table at ``store``."""
    before = _open_order(spark, store, batch_id)
    head = before.select("order_id", "user_id", "last_line_id").first() if before is not None else None
    lines = batch.select("line_id", "user_id", "product_id")
    if head is not None:
        lines = lines.where(F.col("line_id") > F.lit(head["last_line_id"]))
    local = assign_order_ids(lines).persist()
    first = local.agg(F.min_by("user_id", "line_id").alias("user_id"), F.max("order_id").alias("orders")).first()
    offset = 0 if head is None else head["order_id"] - int(first["user_id"] == head["user_id"])
    items = local.select(
        (F.col("order_id") + F.lit(offset)).cast("bigint").alias("order_id"), "user_id", "product_id",
        F.lit(1).cast("bigint").alias("n_lines"), F.col("line_id").alias("last_line_id"),
    )
    if before is not None:
        # The open order joins in as its items; the first of them stands for all of its lines.
        held = before.select("order_id", "user_id", F.posexplode("items").alias("_at", "product_id"), "n_lines", "last_line_id")
        items = items.unionByName(held.withColumn("n_lines", F.when(F.col("_at") == 0, F.col("n_lines")).otherwise(0)).drop("_at"))
    merged = items.groupBy("order_id").agg(
        F.first("user_id").alias("user_id"),
        F.sort_array(F.collect_set("product_id")).alias("items"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.max("last_line_id").alias("last_line_id"),
    )
    newest = offset + first["orders"] if first["orders"] else head["order_id"] if head else 0
    merged.where(F.col("order_id") < newest).write.mode("overwrite").parquet(batch_path(f"{store}/closed", batch_id))
    merged.where(F.col("order_id") == newest).write.mode("overwrite").parquet(batch_path(f"{store}/open", batch_id))
    local.unpersist()


def stream_basket_upsert(spark: SparkSession, source: str, store: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge everything that has arrived in ``source`` and return the
    current baskets table."""
    q = (
        read_arrivals(spark, source, PURCHASE_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: upsert_batch(spark, df, store, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return baskets_table(spark, store)


def baskets_table(spark: SparkSession, store: str) -> DataFrame:
    """All baskets up to the last batch that was merged whole."""
    latest = _open_order(spark, store, 2**31 - 1)
    last = latest.agg(F.max("batch_id")).first()[0]
    closed = spark.read.parquet(f"{store}/closed").where(F.col("batch_id") <= last)
    return closed.select(*BASKET).unionByName(latest.select(*BASKET)).select("user_id", "order_id", "items", "n_lines")


__all__ = ["upsert_batch", "stream_basket_upsert", "baskets_table", "PURCHASE_SCHEMA"]
