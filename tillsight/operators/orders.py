"""Orders and baskets.

An order is a maximal run of consecutive log lines (by ``line_id``) with the
same user: a user who returns after someone else starts a new order. Numbering
runs over the whole log is a prefix sum, which a plain window would do in a
single task. Instead the log is cut into position buckets:

1. bucket boundaries come from approximate quantiles of ``line_id`` (a pass
   over one column), so buckets are balanced whatever the id gaps;
2. one shuffle by bucket; inside each bucket a window numbers the runs and
   marks re-delivered copies, which sort next to their original;
3. a summary per bucket (runs, first user, last user) is a small table, and
   a window over it gives each bucket's global offset, with a run that
   crosses a bucket edge counted once;
4. the summary is broadcast (one row per bucket, bounded by construction)
   and added back.

Hot users or products do not matter here: partitioning is by position only.
A line delivered very many times shows up as a repeated quantile; then copies
are collapsed before bucketing, so no bucket holds more than its share.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.workspace import cut_lineage

# Lines per position bucket. Each bucket is sorted inside one task, so this
# keeps each per-task sort to tens of MB of narrow rows.
DEFAULT_ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 200_000
# Below this many lines a bucket is not worth its own task.
MIN_ROWS_PER_BUCKET = 10_000


def _with_position_bucket(df: DataFrame, seq: str, rows_per_bucket: int) -> tuple[DataFrame, int, bool]:
    """``df`` with ``_bucket``, the bucket count, and whether one ``seq``
    value spans more than a bucket's share of the rows (a repeated quantile:
    a line delivered very many times)."""
    n = df.select(seq).count()
    # At least one bucket per core of the session while buckets keep a
    # worthwhile size, so every core sorts a share of the log.
    cores = math.ceil(n / MIN_ROWS_PER_BUCKET) if n > 0 else 1
    cores = min(cores, df.sparkSession.sparkContext.defaultParallelism)
    buckets = max(1, cores, min(MAX_BUCKETS, math.ceil(n / max(1, rows_per_bucket))))
    buckets = min(buckets, MAX_BUCKETS)
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0).cast("int")), 1, False
    probs = [i / buckets for i in range(1, buckets)]
    bounds = [b for b in df.approxQuantile(seq, probs, 1.0 / (4 * buckets)) if b is not None]
    heavy = len(set(bounds)) < len(bounds)
    splits = sorted({float(b) for b in bounds})
    splits = [-math.inf] + splits + [math.inf]
    tmp = "_seq_double"
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol="_bucket_d")
    # double is monotone in BIGINT, so equal or ordered ids keep their order
    # across buckets even where precision is lost.
    out = bucketizer.transform(df.withColumn(tmp, F.col(seq).cast("double")))
    return out.withColumn("_bucket", F.col("_bucket_d").cast("int")).drop(tmp, "_bucket_d"), len(splits) - 1, heavy


def assign_order_ids(
    lines: DataFrame,
    seq: str = "line_id",
    key: str = "user_id",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``order_id`` to every distinct line: 1 for the first line, +1 at
    each line whose ``key`` differs from the previous line's.

    ``lines`` may hold re-delivered copies (equal ``seq``, identical rows);
    one copy of each is kept. The result does not depend on how the input is
    split into files or partitions.
    """
    b, n_buckets, heavy = _with_position_bucket(lines, seq, rows_per_bucket)
    if heavy:
        # Copies sort next to their original, so all copies of a line share a
        # bucket; one line delivered very many times would fill one task.
        # Collapse copies first (each map task keeps one per line before the
        # shuffle) and bucket the distinct lines.
        b, n_buckets, _ = _with_position_bucket(cut_lineage(lines.distinct()), seq, rows_per_bucket)
    w = Window.partitionBy("_bucket").orderBy(seq)
    prev_key = F.lag(key).over(w)
    prev_seq = F.lag(seq).over(w)
    local = (
        b.withColumn("_is_copy", prev_seq.isNotNull() & (prev_seq == F.col(seq)))
        .withColumn(
            "_change",
            F.when(prev_key.isNull() | (prev_key != F.col(key)), F.lit(1)).otherwise(F.lit(0)),
        )
    )
    # A copy has the same key as the line before it, so it never starts a
    # run; the running count of changes is the run number inside the bucket.
    local = local.withColumn(
        "_local_run",
        F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).where(~F.col("_is_copy"))
    if n_buckets == 1:
        # One bucket holds the whole log: its run numbers are the order ids.
        return local.withColumn("order_id", F.col("_local_run").cast("bigint")).drop(
            "_bucket", "_is_copy", "_change", "_local_run"
        )

    summary = local.groupBy("_bucket").agg(
        F.max("_local_run").alias("_runs"),
        F.min_by(F.col(key), F.col(seq)).alias("_first_key"),
        F.max_by(F.col(key), F.col(seq)).alias("_last_key"),
    )
    ws = Window.orderBy("_bucket")
    summary = (
        summary.withColumn(
            "_continues",
            F.when(F.lag("_last_key").over(ws) == F.col("_first_key"), F.lit(1)).otherwise(F.lit(0)),
        )
        .withColumn("_new_runs", F.col("_runs") - F.col("_continues"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_new_runs").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select("_bucket", "_before", "_continues")
    )
    # One row per bucket: bounded by MAX_BUCKETS, safe to broadcast.
    out = local.join(F.broadcast(summary), "_bucket").withColumn(
        "order_id",
        (F.col("_before") + F.col("_local_run") - F.col("_continues")).cast("bigint"),
    )
    return out.drop("_bucket", "_is_copy", "_change", "_local_run", "_before", "_continues")


def product_baskets(ordered: DataFrame) -> DataFrame:
    """Distinct products of each order: ``(user_id, order_id, items)`` with
    items ascending. Partial aggregation de-duplicates before the shuffle."""
    return ordered.groupBy("order_id").agg(
        F.first("user_id").alias("user_id"),
        F.sort_array(F.collect_set("product_id")).alias("items"),
    ).select("user_id", "order_id", "items")


def basket_lines(ordered: DataFrame) -> DataFrame:
    """Distinct ``(user_id, order_id, product_id)`` rows: the long form of
    baskets, which joins and counts use without building arrays."""
    return ordered.select("user_id", "order_id", "product_id").distinct()


def basket_sizes(baskets: DataFrame) -> DataFrame:
    """Number of distinct products per basket (largest first on display)."""
    return baskets.select("user_id", "order_id", F.size("items").cast("int").alias("n_items"))


def user_basket_history(baskets: DataFrame) -> DataFrame:
    """All of a user's baskets in order, with basket boundaries kept.

    The list per user is the result itself; its size is the user's own
    purchase history.
    """
    return (
        baskets.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("order_id", "items"))).alias("baskets"))
        .withColumn("n_baskets", F.size("baskets").cast("int"))
    )


def holdout_baskets(test_ordered: DataFrame, train_products: DataFrame) -> DataFrame:
    """Hold-out baskets without products unseen in training.

    ``test_ordered`` already carries order ids numbered on all hold-out lines,
    so a dropped order leaves its neighbours separate. Orders emptied by the
    filter vanish.
    """
    kept = test_ordered.join(train_products.select("product_id").distinct(), "product_id", "left_semi")
    return product_baskets(kept)
