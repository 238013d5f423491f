"""Product catalogue: popularity, category signatures and rankings.

A product's categories are the distinct non-null category slots over all of
its lines (lines that lost slots still contribute what they carry); its
signature is that ascending set as one atomic key, so '5', '8' and '5,8' are
unrelated. All inputs here are distinct lines (see
:func:`tillsight.sources.logs.distinct_lines`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import signature_key


def explode_categories(lines: DataFrame) -> DataFrame:
    """One row per line and filled category slot, each with the full amount.

    A generator over three slots: no shuffle, and it keeps the scan's
    partitioning.
    """
    slots = F.array(
        *[
            F.struct(F.lit(i).alias("slot"), F.col(f"category_{i}").alias("category"))
            for i in (1, 2, 3)
        ]
    )
    return (
        lines.select("*", F.inline(F.filter(slots, lambda s: s["category"].isNotNull())))
        .select(
            "line_id",
            F.col("slot").cast("int").alias("slot"),
            F.col("category").cast("int").alias("category"),
            *[c for c in ("user_id", "product_id", "purchase") if c in lines.columns],
        )
    )


def product_lines(lines: DataFrame) -> DataFrame:
    """Lines per product and category slots: ``(product_id, category_1..3, n_lines)``.
    The product operators below take these few rows instead of all lines."""
    return lines.groupBy("product_id", "category_1", "category_2", "category_3").agg(F.count(F.lit(1)).alias("n_lines"))


def _line_count(lines: DataFrame) -> Column:
    """Number of lines: rows of :func:`product_lines` stand for several."""
    return F.sum("n_lines") if "n_lines" in lines.columns else F.count(F.lit(1))


def product_popularity(lines: DataFrame) -> DataFrame:
    """Distinct lines per product. Partial counts are combined map-side, so
    even a product holding a large share of the log costs one row per task."""
    return lines.groupBy("product_id").agg(_line_count(lines).alias("popularity"))


def product_repeat_rate(basket_items: DataFrame) -> DataFrame:
    """Per product: buyers (users with a basket holding it), repeat buyers
    (users with it in two or more baskets) and their ratio.

    ``basket_items`` is the long form of baskets, distinct ``(user_id,
    order_id, product_id)``. Both aggregations combine map-side, so a hot
    product or a heavy user costs one partial row per task and key.
    """
    per_user = basket_items.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("_baskets"))
    return per_user.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.count_if(F.col("_baskets") >= 2).alias("n_repeat_buyers"),
    ).withColumn("repeat_rate", F.col("n_repeat_buyers") / F.col("n_buyers"))


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """The domain of ``col`` (categories, users or products): one row per
    distinct value, de-duplicated map-side before the shuffle."""
    return df.select(col).distinct()


def distinct_categories(lines: DataFrame) -> DataFrame:
    """Categories found in any slot, with the number of lines carrying each
    (a line counts once per category)."""
    slots = F.array_distinct(F.array("category_1", "category_2", "category_3"))
    per_line = lines.select(F.explode(slots).alias("category")).where(F.col("category").isNotNull())
    return per_line.groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"))


def product_signatures(lines: DataFrame) -> DataFrame:
    """``(product_id, categories, signature)`` for every product with at
    least one category on some line."""
    slots = F.array("category_1", "category_2", "category_3")
    per_line = lines.select("product_id", F.explode(slots).alias("category")).where(
        F.col("category").isNotNull()
    )
    return (
        per_line.groupBy("product_id")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"))
        .withColumn("signature", signature_key(F.col("categories")))
    )


def signature_catalog(signatures: DataFrame) -> DataFrame:
    """The products of each signature (ascending) and how many."""
    return signatures.groupBy("signature").agg(
        F.sort_array(F.collect_list("product_id")).alias("products"),
        F.count(F.lit(1)).alias("n_products"),
    )


def rank_signature_products(signatures: DataFrame, popularity: DataFrame) -> DataFrame:
    """Rank each signature's products by popularity descending, ties by
    product id descending; ranks are 1..n without gaps."""
    w = Window.partitionBy("signature").orderBy(F.desc("popularity"), F.desc("product_id"))
    return (
        signatures.select("product_id", "signature")
        .join(popularity, "product_id")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("signature", "rank", "product_id", "popularity")
    )


def category_product_counts(lines: DataFrame) -> DataFrame:
    """Lines per (single category, product): a line counts once under each
    non-null slot."""
    return (
        explode_categories(lines)
        .groupBy("category", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per (single category, product), where a line counts once for a category
    even if several of its slots name it."""
    slots = F.array_distinct(F.array("category_1", "category_2", "category_3"))
    return (
        lines.select("product_id", F.explode(slots).alias("category"), *[c for c in ("n_lines",) if c in lines.columns])
        .where(F.col("category").isNotNull())
        .groupBy("category", "product_id")
        .agg(_line_count(lines).alias("n"))
    )


def category_bestsellers(counts: DataFrame, m: int = 3) -> DataFrame:
    """The ``m`` most-bought products of every category (ties by product id
    descending). The row_number filter on a literal lets Spark keep only the
    top ``m`` per category before the shuffle."""
    w = Window.partitionBy("category").orderBy(F.desc("n"), F.desc("product_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(m))
        .select("category", "rank", "product_id", "n")
    )


def catalogue(signatures: DataFrame, popularity: DataFrame) -> DataFrame:
    """Ranked catalogue with each signature's size:
    ``(signature, rank, product_id, popularity, n_products)``."""
    ranked = rank_signature_products(signatures, popularity)
    size = Window.partitionBy("signature")
    return ranked.withColumn("n_products", F.count(F.lit(1)).over(size))
