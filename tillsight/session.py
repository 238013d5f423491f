"""Spark session settings the jobs are designed for.

Adaptive execution re-plans joins at run time: a side that turns out small
is broadcast, skewed partitions (the hot product, the reseller's long
baskets) are split, and small shuffle partitions are coalesced. Shuffle
parallelism should grow with the data: roughly one partition per 128 MB of
shuffled data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def shuffle_partitions_for(input_bytes: int, per_partition: int = 128 * 1024 * 1024, minimum: int = 8) -> int:
    """A starting shuffle partition count for ``input_bytes`` of input; AQE
    coalesces from there."""
    return max(minimum, -(-int(input_bytes) // per_partition))


def build_session(app: str = "tillsight", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides. On a
    cluster, ``spark.checkpoint.dir`` must name a shared folder."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()
