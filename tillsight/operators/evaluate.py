"""Scoring recommendations on hold-out baskets.

The unit is the hold-out basket: a hit when it shares at least one item (a
product, an exact signature or a category, depending on the recommender)
with its user's recommendations. Users without recommendations miss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.summaries import side_by_side


def _hit_flags(baskets: DataFrame, matched_orders: DataFrame) -> DataFrame:
    return baskets.select("user_id", "order_id").join(
        matched_orders.select("order_id").distinct().withColumn("hit", F.lit(True)), "order_id", "left"
    ).select("user_id", "order_id", F.coalesce(F.col("hit"), F.lit(False)).alias("hit"))


def _recommended(recs: DataFrame, key: str) -> DataFrame:
    """Distinct ``(user_id, key)`` pairs to join hold-out items with.

    Users of one cohort have the same list, so written lists take a small part of their
    size in memory. Spark would broadcast them by the size of their files; the hint has
    them shuffled and merged instead.
    """
    return recs.select("user_id", key).distinct().hint("merge")


def product_hits(baskets: DataFrame, recs: DataFrame) -> DataFrame:
    """A basket is a hit when one of its products was recommended to its
    user. A semi join on (user, product) finds the matching baskets."""
    items = baskets.select("user_id", "order_id", F.explode("items").alias("product_id"))
    matched = items.join(_recommended(recs, "product_id"), ["user_id", "product_id"], "left_semi")
    return _hit_flags(baskets, matched)


def signature_hits(baskets: DataFrame, recs: DataFrame, signatures: DataFrame) -> DataFrame:
    """A basket is a hit when some product's exact signature is among its
    user's recommended signatures."""
    items = baskets.select("user_id", "order_id", F.explode("items").alias("product_id"))
    sig = items.join(signatures.select("product_id", "signature"), "product_id").select(
        "user_id", "order_id", "signature"
    )
    matched = sig.join(_recommended(recs, "signature"), ["user_id", "signature"], "left_semi")
    return _hit_flags(baskets, matched)


def category_hits(baskets: DataFrame, recs: DataFrame, signatures: DataFrame) -> DataFrame:
    """A basket is a hit when any category of any of its products (from the
    training signature) is among its user's recommended categories."""
    items = baskets.select("user_id", "order_id", F.explode("items").alias("product_id"))
    cats = items.join(
        signatures.select("product_id", F.explode("categories").alias("category")), "product_id"
    ).select("user_id", "order_id", "category")
    matched = cats.join(_recommended(recs, "category"), ["user_id", "category"], "left_semi")
    return _hit_flags(baskets, matched)


def hide_last_product(ordered: DataFrame) -> DataFrame:
    """Hide each order's last product: ``(user_id, order_id, hidden, product_id)``, a row
    for each other product of the order. Orders of one product are left out."""
    last = ordered.groupBy("order_id").agg(F.max_by("product_id", "line_id").alias("hidden"))
    items = ordered.select("user_id", "order_id", "product_id").distinct()
    return items.join(last, "order_id").where(F.col("product_id") != F.col("hidden")).select("user_id", "order_id", "hidden", "product_id")


def hit_summary(hits: DataFrame) -> DataFrame:
    """Hit count, basket count and rate (null without baskets)."""
    return hits.agg(
        F.count_if(F.col("hit")).alias("n_hits"), F.count(F.lit(1)).alias("n_baskets")
    ).withColumn("hit_rate", F.try_divide(F.col("n_hits").cast("double"), F.col("n_baskets").cast("double")))


def hits_by_group(hits: DataFrame, served: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Users, baskets, hits and hit rate per group of users.

    ``served`` has one row for each user given a list: user_id and the group's
    ``keys``. Baskets of all other users form one more row, with ``served``
    false and null keys, so the baskets add up to those of ``hits``.
    """
    per_user = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("_baskets"), F.count_if("hit").alias("_hits"))
    both = served.select("user_id", *keys, F.lit(True).alias("_listed")).join(per_user, "user_id", "full_outer")
    return (
        both.withColumn("served", F.col("_listed").isNotNull())
        .groupBy("served", *keys)
        .agg(
            F.count("_listed").alias("n_users"),
            F.coalesce(F.sum("_baskets"), F.lit(0)).alias("n_baskets"),
            F.coalesce(F.sum("_hits"), F.lit(0)).alias("n_hits"),
        )
        .withColumn("hit_rate", F.try_divide(F.col("n_hits").cast("double"), F.col("n_baskets").cast("double")))
    )


def evaluation_row(hits: DataFrame, recs: DataFrame) -> DataFrame:
    """``(n_users, n_hits, n_baskets, hit_rate)``: users given a list, and
    the hit summary."""
    users = recs.agg(F.count_distinct("user_id").alias("n_users"))
    return side_by_side(users, hit_summary(hits)).select("n_users", "n_hits", "n_baskets", "hit_rate")


def against_popular(baskets: DataFrame, recs: DataFrame, users: DataFrame, popular: DataFrame) -> DataFrame:
    """One row that compares lists with the same popular products for everyone:
    ``n_baskets``, ``n_hits``, ``popular_hits`` (had all ``users`` been given ``popular``) and
    ``tail_hits``, the baskets hit by a recommended product that is not popular."""
    items = baskets.select("user_id", "order_id", F.explode("items").alias("product_id"))
    marked = (
        items.join(_recommended(recs, "product_id").withColumn("_listed", F.lit(True)), ["user_id", "product_id"], "left")
        .join(popular.select("product_id").withColumn("_popular", F.lit(True)), "product_id", "left")
        .join(users.select("user_id").distinct().withColumn("_known", F.lit(True)), "user_id", "left")
    )
    listed, is_popular = F.col("_listed").isNotNull(), F.col("_popular").isNotNull()
    per_basket = marked.groupBy("order_id").agg(
        F.max(listed).alias("hit"),
        F.max(is_popular & F.col("_known").isNotNull()).alias("popular_hit"),
        F.max(listed & ~is_popular).alias("tail_hit"),
    )
    return per_basket.agg(
        F.count(F.lit(1)).alias("n_baskets"),
        F.count_if("hit").alias("n_hits"),
        F.count_if("popular_hit").alias("popular_hits"),
        F.count_if("tail_hit").alias("tail_hits"),
    )
