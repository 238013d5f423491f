"""Approximate summaries of the training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import sketches
from tillsight.operators.sales import SALES_DIMENSIONS
from tillsight.plans import inputs
from tillsight.sources import logs


def approx_distinct_users_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per value of each demographic dimension.
    Copies need no removal: a sketch ignores repeats."""
    raw = logs.purchase_log(spark, data_dir).select("user_id", *SALES_DIMENSIONS)
    return sketches.approx_distinct_by_dimension(raw, SALES_DIMENSIONS)


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Products with at least half a percent of distinct lines."""
    return sketches.heavy_hitters(inputs.train_lines(spark, data_dir, "product_id"), share)


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of amount per age band."""
    return sketches.approx_quantiles(inputs.train_lines(spark, data_dir, "age", "purchase"), "age", "purchase")
