"""Order and basket queries over the training and hold-out logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import orders
from tillsight.plans import inputs


def assign_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct training line with its global order id."""
    return inputs.train_orders(spark, data_dir).select("line_id", "user_id", "product_id", "order_id")


def product_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products of each training order."""
    return inputs.train_baskets(spark, data_dir)


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per training basket."""
    return orders.basket_sizes(inputs.train_baskets(spark, data_dir))


def signature_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets as sets of the category signatures of their products."""
    items = inputs.train_basket_items(spark, data_dir)
    sigs = inputs.signatures(spark, data_dir).select("product_id", "signature")
    return (
        items.join(sigs, "product_id")
        .groupBy("order_id")
        .agg(F.first("user_id").alias("user_id"), F.sort_array(F.collect_set("signature")).alias("items"))
        .select("user_id", "order_id", "items")
    )


def user_basket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of each user's baskets in order, boundaries kept."""
    return orders.user_basket_history(inputs.train_baskets(spark, data_dir))


def holdout_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out baskets without products never seen in training."""
    return inputs.holdout_baskets(spark, data_dir)
