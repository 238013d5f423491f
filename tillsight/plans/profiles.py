"""User and cohort profile queries over the training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import profiles
from tillsight.plans import inputs
from tillsight.sources import logs
from tillsight.sources.logs import DEMOGRAPHICS

_SLOTS = ("category_1", "category_2", "category_3")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with their demographic tuples."""
    return profiles.user_profiles(inputs.train_lines(spark, data_dir, "user_id", *DEMOGRAPHICS)).select(
        "user_id", "gender", "age", "occupation", "marital_status", "stay_years", "city_category"
    )


def demographic_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users showing more than one demographic profile."""
    return profiles.demographic_conflicts(inputs.train_lines(spark, data_dir, "user_id", *DEMOGRAPHICS))


def user_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat purchases collapsed per (user, product, profile)."""
    return profiles.user_product_categories(logs.purchase_log(spark, data_dir)).select("user_id", "product_id", "gender", "age", "occupation", "marital_status", "stay_years",
             "city_category", "categories")


def encode_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric age, gender and stay codes per line."""
    return profiles.encode_demographics(inputs.train_lines(spark, data_dir, "user_id", "age", "gender", "stay_years"))


def age_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised age code per (user, age code)."""
    return profiles.age_zscore(inputs.train_lines(spark, data_dir, "user_id", "age"))


def demographic_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per six-attribute cohort."""
    return profiles.demographic_cohorts(inputs.train_lines(spark, data_dir, "user_id", *DEMOGRAPHICS))


def cohorts_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sizes at the four nested grains."""
    return profiles.cohorts_all_grains(inputs.train_lines(spark, data_dir, "user_id", *DEMOGRAPHICS))


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (user, category)."""
    return profiles.user_category_counts(inputs.train_lines(spark, data_dir, "user_id", *_SLOTS))


def user_category_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 20-entry category count vector per user."""
    return profiles.user_category_vectors(inputs.train_lines(spark, data_dir, "user_id", *_SLOTS))


def user_signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(basket, product) pairs per user and signature."""
    return profiles.user_signature_counts(
        inputs.train_basket_items(spark, data_dir), inputs.signatures(spark, data_dir)
    )


def cohort_signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' summed signature counts per cohort."""
    counts = user_signature_counts(spark, data_dir)
    members = profiles.cohort_membership(inputs.train_lines(spark, data_dir, "user_id", *DEMOGRAPHICS))
    return profiles.cohort_signature_counts(counts, members).select(
        "gender", "age", "occupation", "marital_status", "stay_years", "city_category", "signature", "n"
    )


def user_product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse binary user-by-product incidence."""
    return profiles.user_product_vectors(inputs.train_lines(spark, data_dir, "user_id", "product_id"))
