"""The operators with their production parameters over a folder of tables.

Each job is a function of ``(spark, data_dir)`` that reads the whole table it
names and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import decontamination, line_dedup, mixing, nearest, packing, quality, repeats, secrets, sharding, simhash


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over 8 shards by id."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), n_shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents in token-budget batches."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and group those within 3 bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), width=3, max_bits=3)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove byte strings that repeat across all documents; a digest stands for what is left."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, with cutoffs from the labelled documents, to all documents."""
    judged = quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    first = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select(*first, "n_lines")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest binary codes of every hundredth embedding among all embeddings."""
    items = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), nearest.binary_code(F.col("embedding")).alias("code"))
    return nearest.nearest_codes(items, items.where("id % 100 = 0"), k=10)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents."""
    return secrets.secret_digests(secrets.scan_secrets(_table(spark, data_dir, "documents")))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat, exactly or within one edit."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of all documents that bring every source near its target."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all documents that share ten words in a row with a benchmark item; a digest stands for the items' ids."""
    found = decontamination.contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
