"""Shared pieces of the streaming jobs.

Every job reads a folder of arriving Parquet files with a declared schema
and writes through ``foreachBatch``. Each micro-batch writes only into paths
keyed by its batch id with ``overwrite``, so when Spark replays a batch after
a stop (same id, same input, as recorded in the checkpoint) the replay
replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_arrivals(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has
    arrived, then surface any failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={int(batch_id)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_batches_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches with a smaller id, or None before the first."""
    if not path_exists(spark, root):
        return None
    df = spark.read.parquet(root)
    return df.where(df["batch_id"] < int(batch_id))
