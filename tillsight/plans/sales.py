"""Sales breakdown queries over the training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import catalog, sales
from tillsight.plans.inputs import train_lines
from tillsight.sources.logs import DEMOGRAPHICS

_SLOTS = ("category_1", "category_2", "category_3")


def sales_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and line count per value of each demographic dimension."""
    return sales.sales_by_dimension(train_lines(spark, data_dir, "purchase", *DEMOGRAPHICS))


def share_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each demographic value's share of revenue and of lines."""
    return sales.share_by_dimension(sales_by_dimension(spark, data_dir)).select(
        "dimension", "value", "revenue_pct", "items_pct"
    )


def sales_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and both shares per (dimension, value)."""
    return sales.share_by_dimension(sales_by_dimension(spark, data_dir)).select(
        "dimension", "value", "revenue", "n_items", "revenue_pct", "items_pct"
    )


def category_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines per category over exploded lines, with shares."""
    return sales.category_sales_share(train_lines(spark, data_dir, "purchase", *_SLOTS))


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line and filled category slot."""
    return catalog.explode_categories(
        train_lines(spark, data_dir, "user_id", "product_id", "purchase", *_SLOTS)
    )


def sales_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales report job: write revenue, lines and shares per demographic
    value as a table and return it."""
    from tillsight.plans.output import run_dir, write_table

    out = run_dir(spark, "sales_report", out_dir)
    return write_table(sales_report_table(spark, data_dir), f"{out}/report")
