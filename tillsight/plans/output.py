"""Writing job outputs.

A table is only written to a path that does not exist yet: what lies in a folder
that the caller names is never replaced. Rerun a stopped job into a new folder.
Reading the written table back cuts lineage: later steps start from the
stored rows rather than recomputing the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.workspace import new_run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row. A frame sorted with ``orderBy`` is
    range-partitioned, so its part files, read in name order, hold the rows
    in sorted order; every task writes its own range and no task sees the
    whole table."""
    df.select(column).write.text(path)


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)
