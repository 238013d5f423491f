"""File-order positions of the rows of text and CSV files.

A row's place in file order is (file, split start, row inside the split).
At the scan, ``_metadata`` gives the file and the split start, and the low
bits of ``monotonically_increasing_id`` count rows inside the task, so rows
of one split are consecutive. A table with one row per split ranks the
splits and counts the rows of each file's earlier splits; joined back, it
turns the three parts into one ``BIGINT`` position and a line number.

The split table grows with the input (about 8,000 rows per TB at 128 MB
splits). It is checkpointed, counted, and broadcast only up to
:data:`MAX_BROADCAST_SPLITS` rows; beyond that it is joined by a shuffle on
``(file, split)``, which is balanced because splits are of equal size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.workspace import cut_lineage

MAX_BROADCAST_SPLITS = 1_000_000

ROW_BITS = 33


def position_columns() -> list[Column]:
    """The scan-time columns ``_file``, ``_block`` and ``_row``; select them
    directly over a file read, before any shuffle."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("_row"),
    ]


def with_file_positions(raw: DataFrame, max_broadcast_splits: int = MAX_BROADCAST_SPLITS) -> DataFrame:
    """Replace ``_file``, ``_block`` and ``_row`` with ``_position`` (rising in
    file order, unique) and ``_line_no`` (1-based line number inside the
    file)."""
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    in_file = Window.partitionBy("_file").orderBy("_block")
    splits = cut_lineage(
        splits.select(
            "_file", "_block", "_first",
            F.row_number().over(Window.orderBy("_file", "_block")).alias("_rank"),
            F.coalesce(F.sum("_n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
                "_before"
            ),
        )
    )
    side = F.broadcast(splits) if splits.count() <= max_broadcast_splits else splits
    return raw.join(side, ["_file", "_block"]).select(
        *[c for c in raw.columns if c not in ("_file", "_block", "_row")],
        (F.col("_rank").cast("bigint") * F.lit(1 << ROW_BITS) + F.col("_row")).alias("_position"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int").alias("_line_no"),
    )
