"""Ingest jobs for the raw training and hold-out logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.plans.output import run_dir, write_table
from tillsight.sources import ingest, logs, purchase_csv


def _ingest(spark: SparkSession, raw: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    out = run_dir(spark, job, out_dir)
    # Checked once and stored, so both outputs read the same lines.
    checked = write_table(ingest.check(raw), f"{out}/_inputs/checked")
    clean, quarantine = ingest.split_checked(checked, raw.columns)
    write_table(quarantine, f"{out}/quarantine")
    return write_table(clean, f"{out}/clean")


def ingest_purchase_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the training log with its declared schema, validate every line,
    drop copies and write clean and quarantined lines."""
    return _ingest(spark, logs.purchase_log(spark, data_dir), "ingest_purchase_log", out_dir)


def ingest_holdout_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same for the hold-out log."""
    return _ingest(spark, logs.holdout_log(spark, data_dir), "ingest_holdout_log", out_dir)


def import_purchase_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load the headered purchase CSV files under ``path``: write the typed rows, numbered in
    file order, and the malformed ones with their numbers and reasons."""
    out = run_dir(spark, "import_purchase_csv", out_dir)
    # Parsed once and stored, so both outputs read the same rows. Only malformed ones keep their text.
    checked = purchase_csv.check_purchases(purchase_csv.numbered_rows(spark, path))
    checked = write_table(checked.withColumn("line", F.when(F.size("reasons") > 0, F.col("line"))), f"{out}/_inputs/checked")
    rows, quarantine = purchase_csv.split_purchases(checked)
    write_table(quarantine, f"{out}/quarantine")
    return write_table(rows, f"{out}/rows")
