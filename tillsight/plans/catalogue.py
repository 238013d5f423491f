"""Product catalogue queries: popularity, signatures, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import catalog
from tillsight.plans import inputs

_SLOTS = ("category_1", "category_2", "category_3")


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines per product."""
    return inputs.popularity(spark, data_dir)


def product_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's buyers who buy it again in another basket.
    The recommenders do not exclude products a user already has; this shows
    per product how often buying again actually happens."""
    return catalog.product_repeat_rate(inputs.train_basket_items(spark, data_dir)).select(
        "product_id", "n_buyers", "n_repeat_buyers", "repeat_rate"
    )


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories present in any slot, with lines carrying each."""
    return catalog.distinct_categories(inputs.train_lines(spark, data_dir, *_SLOTS))


def product_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's category set and signature key."""
    return inputs.signatures(spark, data_dir)


def signature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per signature."""
    return catalog.signature_catalog(inputs.signatures(spark, data_dir))


def rank_signature_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by popularity within each signature."""
    return catalog.rank_signature_products(inputs.signatures(spark, data_dir), inputs.popularity(spark, data_dir))


def ranked_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked catalogue with each signature's size."""
    return catalog.catalogue(inputs.signatures(spark, data_dir), inputs.popularity(spark, data_dir))


def category_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (category, product)."""
    return catalog.category_product_counts(inputs.train_lines(spark, data_dir, "product_id", *_SLOTS))


def category_bestsellers(spark: SparkSession, data_dir: str, m: int = 3) -> DataFrame:
    """The m most-bought products of every category."""
    return catalog.category_bestsellers(
        catalog.category_line_counts(inputs.train_lines(spark, data_dir, "product_id", *_SLOTS)), m
    )


def catalogue_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogue job: write product popularity, product signatures and the
    ranked catalogue (with signature sizes) for the recommenders; the ranked
    catalogue is computed from the two written tables."""
    from tillsight.plans.output import run_dir, write_table

    out = run_dir(spark, "catalogue", out_dir)
    pop = write_table(inputs.popularity(spark, data_dir), f"{out}/product_popularity")
    sigs = write_table(inputs.signatures(spark, data_dir), f"{out}/product_signatures")
    return write_table(catalog.catalogue(sigs, pop), f"{out}/ranked_catalogue")
