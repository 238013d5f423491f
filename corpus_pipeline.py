"""From raw documents to packed training batches.

The stages run in order, each on what the one before it kept. Their results are
written to the shared folder and read again, so a lost executor costs the
current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import line_dedup, mixing, packing, quality, simhash
from tillsight.plans.output import write_table
from tillsight.workspace import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line, exactly or within one edit."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, width=3, max_bits=3)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.take_mix(docs)


def packed_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a token-budget batch."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near-duplicate documents", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
