"""Gapless row numbers inside groups that may each hold a large share of the
table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gapless_slots(rows: DataFrame, group: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a ``slot`` column.

    Rows are dealt into parts by a hash of ``key``; each part is numbered on
    its own and shifted by the sizes of the parts before it, so no task sorts
    a whole group. Rows with equal keys take neighbouring slots in any order.
    ``rows`` is read twice: once for ``group`` and ``key`` alone.
    """
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "_part")
        .count()
        .select(
            F.col(group).alias("_group"),
            F.col("_part").alias("_at"),
            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"),
        )
    )
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key))
    return (
        dealt.withColumn("_inside", inside)
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at")))
        .withColumn(slot, (F.col("_offset") + F.col("_inside") - 1).cast("long"))
        .drop("_part", "_at", "_group", "_offset", "_inside")
    )
