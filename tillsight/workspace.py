"""Shared folders for checkpoints and job outputs.

Jobs that cut lineage or write tables need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; tillsight reads that setting
from the session and never falls back to a machine-local folder on a cluster.
``tillsight.output.dir`` may point job outputs somewhere else.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tillsight.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the directory already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting. Only a local-mode session without either
    gets a fresh temporary folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tillsight-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``tillsight.output.dir`` or a sub-folder
    of the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tillsight-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a
    DataFrame reading it, so that lost executors recompute from there and
    iterative plans do not grow."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
