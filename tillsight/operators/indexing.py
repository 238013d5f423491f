"""Distributed ordered numbering.

A window with ``orderBy`` and no ``partitionBy`` numbers rows in a single
task. Here the rows are range-partitioned on the ordering column, numbered
inside each partition, and shifted by the number of rows in earlier
partitions, which comes from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.workspace import cut_lineage


def ordered_index(df: DataFrame, order_col: str, index_col: str = "index", partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ascending
    ``order_col`` order (``order_col`` unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored: Spark samples new range bounds each time it repeats this shuffle.
    ranged = cut_lineage(df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id()))
    # Partitions number is bounded by n: the offsets table is tiny.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    local = ranged.withColumn("_i", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, (F.col("_offset") + F.col("_i") - 1).cast("int"))
        .drop("_part", "_offset", "_i")
    )
