"""Typed readers for the purchase and hold-out logs.

Both logs are read with a declared schema, never inferred. A line delivered
twice is an identical copy with the same ``line_id``; :func:`distinct_lines`
keeps one copy of each, after pruning to the columns a job needs so that the
de-duplicating shuffle moves as little as possible.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEMOGRAPHICS = (
    "gender",
    "age",
    "occupation",
    "marital_status",
    "stay_years",
    "city_category",
)
CATEGORY_SLOTS = ("category_1", "category_2", "category_3")

_COMMON_FIELDS = [
    T.StructField("line_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("city_category", T.StringType()),
    T.StructField("stay_years", T.StringType()),
    T.StructField("marital_status", T.IntegerType()),
    T.StructField("category_1", T.IntegerType()),
    T.StructField("category_2", T.IntegerType()),
    T.StructField("category_3", T.IntegerType()),
]

PURCHASE_SCHEMA = T.StructType(_COMMON_FIELDS + [T.StructField("purchase", T.LongType())])
HOLDOUT_SCHEMA = T.StructType(list(_COMMON_FIELDS))

PURCHASE_LOG = "purchase_log"
HOLDOUT_LOG = "holdout_log"
TEXT_EXPORTS = "text_exports"

TEXT_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Headered CSV layout of the original till export, mapped to our column names.
CSV_COLUMNS = {
    "User_ID": ("user_id", T.LongType()),
    "Product_ID": ("product_id", T.StringType()),
    "Gender": ("gender", T.StringType()),
    "Age": ("age", T.StringType()),
    "Occupation": ("occupation", T.IntegerType()),
    "City_Category": ("city_category", T.StringType()),
    "Stay_In_Current_City_Years": ("stay_years", T.StringType()),
    "Marital_Status": ("marital_status", T.IntegerType()),
    "Product_Category_1": ("category_1", T.IntegerType()),
    "Product_Category_2": ("category_2", T.IntegerType()),
    "Product_Category_3": ("category_3", T.IntegerType()),
    "Purchase": ("purchase", T.LongType()),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_purchase_log(spark: SparkSession, path: str) -> DataFrame:
    """The training log at ``path`` (Parquet), with the declared schema."""
    return spark.read.schema(PURCHASE_SCHEMA).parquet(path)


def read_holdout_log(spark: SparkSession, path: str) -> DataFrame:
    """The hold-out log at ``path`` (Parquet), with the declared schema."""
    return spark.read.schema(HOLDOUT_SCHEMA).parquet(path)


def read_text_exports(spark: SparkSession, path: str) -> DataFrame:
    """Physical text lines of the earlier system's exports."""
    return spark.read.schema(TEXT_EXPORTS_SCHEMA).parquet(path)


def purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchase_log(spark, table_path(data_dir, PURCHASE_LOG))


def holdout_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_holdout_log(spark, table_path(data_dir, HOLDOUT_LOG))


def text_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_exports(spark, table_path(data_dir, TEXT_EXPORTS))


# Lines that one task looks through for copies; a session's cores share a smaller log.
LINES_PER_TASK = 500_000
FEWEST_LINES_PER_TASK = 10_000


def distinct_lines(df: DataFrame, *cols: str) -> DataFrame:
    """One row per ``line_id`` with the given columns.

    Copies of a line are identical rows, so a plain ``distinct`` over the pruned
    columns keeps one of each. Lines are dealt out by ``line_id`` first: nearly all of
    them are unique, and looking for copies where they are read would hold every line
    of a file in memory without removing any.
    """
    keep = ["line_id"] + [c for c in cols if c != "line_id"]
    n = df.count()
    cores = min(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n / FEWEST_LINES_PER_TASK))
    return df.select(*keep).repartition(max(1, cores, math.ceil(n / LINES_PER_TASK)), "line_id").distinct()
