"""Derived inputs shared by the jobs: distinct lines, numbered orders,
baskets, signatures and popularity, all read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import catalog, orders
from tillsight.sources import logs


def train_lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Distinct training lines with the given columns."""
    return logs.distinct_lines(logs.purchase_log(spark, data_dir), *cols)


def test_lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Distinct hold-out lines with the given columns."""
    return logs.distinct_lines(logs.holdout_log(spark, data_dir), *cols)


def train_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training lines with their order ids."""
    raw = logs.purchase_log(spark, data_dir).select("line_id", "user_id", "product_id")
    return orders.assign_order_ids(raw)


def test_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hold-out lines with order ids numbered before any filtering."""
    raw = logs.holdout_log(spark, data_dir).select("line_id", "user_id", "product_id")
    return orders.assign_order_ids(raw)


def train_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.product_baskets(train_orders(spark, data_dir))


def train_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user_id, order_id, product_id) of the training log."""
    return orders.basket_lines(train_orders(spark, data_dir))


def signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category signature of every product (a set of categories ignores copies of lines)."""
    return catalog.product_signatures(logs.purchase_log(spark, data_dir))


def popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.product_popularity(train_lines(spark, data_dir, "product_id"))


def train_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product ids of the training log (copies need no removal)."""
    return logs.purchase_log(spark, data_dir).select("product_id").distinct()


def holdout_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.holdout_baskets(test_orders(spark, data_dir), train_products(spark, data_dir))
