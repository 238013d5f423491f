"""Purchase logs delivered as headered CSV files.

Orders are runs of neighbouring lines, so the position of a row over all files
matters. Rows are numbered from a table with one row per file split, as in
:mod:`tillsight.sources.positions`; malformed rows keep their number and are set
aside. Fields are found by the names in their own file's header, so files may
order their columns differently. A row is one line of text: fields may be
quoted, but hold no line breaks. Empty lines are not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.sources.logs import CSV_COLUMNS
from tillsight.sources.positions import MAX_BROADCAST_SPLITS, position_columns
from tillsight.workspace import cut_lineage

REQUIRED = ("user_id", "product_id")
INTEGER = r"^[+-]?[0-9]+$"


def _with_fields(df: DataFrame, line: str, n: int, name: str) -> DataFrame:
    """Add ``name``, the ``n`` fields of the CSV text in ``line``, null where empty. The
    generator parses every line once, however often its fields are used."""
    parsed = F.from_csv(line, F.lit(", ".join(f"_{i} string" for i in range(n))))
    fields = F.array(*[F.nullif(F.col(f"_{i}"), F.lit("")) for i in range(n)])
    return df.select("*", F.inline(F.array(parsed))).select(*df.columns, fields.alias(name))


def numbered_rows(spark: SparkSession, path: str, max_broadcast_splits: int = MAX_BROADCAST_SPLITS) -> DataFrame:
    """``(row_no, line, names, fields)`` of every row but the headers. ``row_no``
    counts from 1 over all files in name order."""
    lines = spark.read.text(path).where(F.col("value") != "").select(*position_columns(), "value")
    splits = lines.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"), F.min_by("value", "_row").alias("_line")
    )
    everywhere, in_file = Window.orderBy("_file", "_block"), Window.partitionBy("_file").orderBy("_block")
    splits = cut_lineage(
        splits.select(
            "_file",
            "_block",
            "_first",
            F.coalesce(F.sum("_n").over(everywhere.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.dense_rank().over(Window.orderBy("_file")).alias("_headers"),
            F.first("_line").over(in_file).alias("_header"),
            (F.row_number().over(in_file) == 1).alias("_starts"),
        )
    )
    size = splits.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(F.split("_header", ","))).alias("fields")).first()
    n_fields = size["fields"] or 1
    splits = _with_fields(splits, "_header", n_fields, "names").drop("_header")
    side = F.broadcast(splits) if size["n"] <= max_broadcast_splits else splits
    rows = lines.join(side, ["_file", "_block"]).where(~(F.col("_starts") & (F.col("_row") == F.col("_first"))))
    row_no = F.col("_before") + F.col("_row") - F.col("_first") + 1 - F.col("_headers")
    return _with_fields(rows.select(row_no.cast("bigint").alias("row_no"), F.col("value").alias("line"), "names"), "line", n_fields, "fields")


def check_purchases(rows: DataFrame) -> DataFrame:
    """Typed columns of :func:`numbered_rows`, the raw line and the ``reasons`` that
    make it malformed (none for a good row): no user or product, or a number
    field that is not an integer."""
    raw = rows.select(
        "row_no",
        "line",
        *[F.get("fields", F.array_position("names", F.lit(title)).cast("int") - 1).alias(name) for title, (name, _) in CSV_COLUMNS.items()],
    )
    typed, reasons = [], [F.when(F.col(name).isNull(), F.lit(f"missing_{name}")) for name in REQUIRED]
    for name, dtype in CSV_COLUMNS.values():
        value = F.col(name)
        if dtype.typeName() != "string":
            value = F.when(value.rlike(INTEGER), value.try_cast(dtype))
            reasons.append(F.when(F.col(name).isNotNull() & value.isNull(), F.lit(f"bad_{name}")))
        typed.append(value.alias(name))
    return raw.select("row_no", *typed, "line", F.array_compact(F.array(*reasons)).alias("reasons"))


def split_purchases(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): typed rows, and ``(row_no, line, reasons)`` of malformed ones."""
    good = F.size("reasons") == 0
    return checked.where(good).drop("line", "reasons"), checked.where(~good).select("row_no", "line", "reasons")


def read_purchases(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The purchase table of the headered CSV files under ``path``, and what was set aside."""
    return split_purchases(check_purchases(numbered_rows(spark, path)))
