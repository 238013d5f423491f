"""Sharding with jump consistent hashing.

A document's shard depends only on its key and the number of shards. There is
no ring table to store or to ship, and when a shard is appended, a document
either stays where it was or moves into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.numbering import gapless_slots

# Multiplier of the linear congruential generator that jump hashing steps with.
STEP = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of every 64-bit key. A key jumps to ever larger shard numbers, about
    ln(n_shards) times, and lands on the last one below ``n_shards``."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(STEP) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < n_shards]
    return shard.astype(np.int32)


def shard_of(key: Column, n_shards: int) -> Column:
    """Shard column for a key of any type; null keys all go to one shard."""

    @F.pandas_udf("int")
    def land(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), n_shards))

    return land(F.xxhash64(key))


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Place every document in one of ``n_shards`` shards by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard,
    slot (gapless from 0 inside the shard) and grown_shard, the shard it would
    have with one more shard. A null text has no bytes. Documents that repeat
    an id share its shard and take different slots. An empty table gives an
    empty result.
    """
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        shard_of(F.col("doc_id"), n_shards).alias("shard"),
        shard_of(F.col("doc_id"), n_shards + 1).alias("grown_shard"),
    )
    return gapless_slots(placed, "shard", "doc_id")


def write_shards(docs: DataFrame, n_shards: int, path: str, files_per_shard: int = 1) -> None:
    """Write ``docs`` with all its columns as one Parquet folder per shard. A shard is
    spread over ``files_per_shard`` tasks, so a large one is not one task's work.
    ``path`` must not exist yet."""
    file_no = F.pmod(F.xxhash64("doc_id", F.lit("file")), F.lit(files_per_shard))
    (
        docs.withColumn("_shard", shard_of(F.col("doc_id"), n_shards))
        .repartition(n_shards * files_per_shard, "_shard", file_no)
        .write.partitionBy("_shard")
        .parquet(path)
    )
