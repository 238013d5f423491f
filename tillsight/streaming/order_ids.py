"""Order numbering while the training log streams in.

Each micro-batch takes the lines after the last line already numbered, drops
re-delivered copies, sets new lines that arrive out of order aside in
``late_lines``, numbers its runs with the
batch operator, and continues the previous batch's open order when the first
new line has the same user. The carried state (last line, its user, last
order id) is written per batch id, so a replayed batch reads the state of the
batch before it and produces the same ids: no gaps, no repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.orders import assign_order_ids
from tillsight.sources.logs import PURCHASE_SCHEMA
from tillsight.streaming.common import (
    batch_path,
    path_exists,
    read_arrivals,
    read_batches_before,
    run_until_caught_up,
)


def _previous_state(spark: SparkSession, state_root: str, batch_id: int):
    """The state written by the batch before ``batch_id``. Batch ids are
    consecutive and every batch writes its state, so that is one small file;
    the scan over all earlier states only runs when it is missing."""
    direct = batch_path(state_root, batch_id - 1)
    if batch_id > 0 and path_exists(spark, direct):
        row = spark.read.parquet(direct).collect()
        if row:
            r = row[0]
            return r["last_line_id"], r["last_user_id"], r["last_order_id"]
    prev = read_batches_before(spark, state_root, batch_id)
    if prev is None:
        return None, None, 0
    row = prev.orderBy(F.col("batch_id").desc()).limit(1).collect()
    if not row:
        return None, None, 0
    r = row[0]
    return r["last_line_id"], r["last_user_id"], r["last_order_id"]


def number_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Number one micro-batch and record the carried state."""
    state_root, orders_root = f"{out}/_state", f"{out}/orders"
    last_line, last_user, last_order = _previous_state(spark, state_root, batch_id)
    lines = batch.select("line_id", "user_id", "product_id")
    if last_line is not None:
        # Lines at or before the last one numbered are copies, or new lines that came too late for an order.
        late = lines.where(F.col("line_id") <= F.lit(last_line))
        # Numbered lines before the first of these need not be looked at.
        first = late.agg(F.min("line_id")).first()[0]
        known = read_batches_before(spark, orders_root, batch_id).where(F.col("line_id") >= F.lit(first)).select("line_id")
        late = late.join(known, "line_id", "left_anti")
        late.write.mode("overwrite").parquet(batch_path(f"{out}/late_lines", batch_id))
        lines = lines.where(F.col("line_id") > F.lit(last_line))
    local = assign_order_ids(lines).persist()
    head = local.agg(
        F.min_by("user_id", "line_id").alias("first_user"),
        F.max("line_id").alias("last_line"),
        F.max_by("user_id", "line_id").alias("last_user"),
        F.max("order_id").alias("last_local"),
    ).first()
    if head["last_line"] is None:
        new_state = (last_line, last_user, last_order)
        numbered = local.select("line_id", "user_id", F.col("order_id").cast("bigint"))
    else:
        continues = 1 if (last_user is not None and head["first_user"] == last_user) else 0
        offset = last_order - continues
        numbered = local.select("line_id", "user_id", (F.col("order_id") + F.lit(offset)).cast("bigint").alias("order_id"))
        new_state = (head["last_line"], head["last_user"], head["last_local"] + offset)
    numbered.write.mode("overwrite").parquet(batch_path(orders_root, batch_id))
    spark.createDataFrame(
        [new_state], "last_line_id BIGINT, last_user_id BIGINT, last_order_id BIGINT"
    ).write.mode("overwrite").parquet(batch_path(state_root, batch_id))
    local.unpersist()


def stream_order_ids(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived in ``source`` and return the
    numbered lines written so far: ``(line_id, user_id, order_id)``."""
    q = (
        read_arrivals(spark, source, PURCHASE_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: number_batch(spark, df, bid, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return spark.read.parquet(f"{out}/orders").select("line_id", "user_id", "order_id")
