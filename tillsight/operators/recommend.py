"""Recommenders: top categories and signatures, category bestsellers,
cohort and mixed signature walks.

None of them excludes products the user already bought. Zero-filling never
builds a user-by-domain product: only the first ``n`` (or ``n * m``) keys of
the domain in tie order can ever be needed, since every real count ranks
above every zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.draws import draw_products
from tillsight.operators.profiles import null_safe_join
from tillsight.workspace import cut_lineage


def top_categories(vectors: DataFrame, n: int = 6) -> DataFrame:
    """Each user's ``n`` most-bought categories from the dense count vector
    (zeros included), ties by category ascending. Runs per row with array
    functions: no shuffle and no window."""
    ranked = F.slice(
        F.sort_array(
            F.transform("features", lambda x, i: F.struct((-x).alias("neg"), (i + 1).alias("category")))
        ),
        1,
        n,
    )
    return vectors.select("user_id", F.posexplode(ranked).alias("pos", "e")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.category").cast("int").alias("category"),
        (-F.col("e.neg")).cast("bigint").alias("n_lines"),
    )


def first_keys(domain: DataFrame, key: str, n: int) -> list:
    """The first ``n`` keys of ``domain`` in ascending order (at most n values
    reach the driver)."""
    return [r[0] for r in domain.select(key).distinct().orderBy(key).limit(n).collect()]


def _zero_filled_ranking(
    counts: DataFrame, owners: DataFrame, owner_keys: Sequence[str], key: str, count_col: str,
    fill: list, limit: int,
) -> DataFrame:
    """Rank each owner's keys by count descending, then key ascending, with
    the ``fill`` keys added at zero where the owner has no count. Returns
    ``(owner..., pref, key, count)`` for the first ``limit`` positions."""
    fill_rows = owners.select(
        *owner_keys, F.explode(F.array(*[F.lit(k) for k in fill])).alias(key)
    ).withColumn(count_col, F.lit(0).cast("bigint")) if fill else None
    real = counts.select(*owner_keys, key, F.col(count_col).cast("bigint").alias(count_col))
    both = real.unionByName(fill_rows) if fill_rows is not None else real
    # One shuffle by owner serves both windows below.
    both = both.repartition(*owner_keys)
    # Keep the real row where both exist: per (owner, key) the largest count.
    per_key = Window.partitionBy(*owner_keys, key).orderBy(F.desc(count_col))
    dedup = both.withColumn("_k", F.row_number().over(per_key)).where(F.col("_k") == 1).drop("_k")
    w = Window.partitionBy(*owner_keys).orderBy(F.desc(count_col), F.asc(key))
    return (
        dedup.withColumn("pref", F.row_number().over(w).cast("int"))
        .where(F.col("pref") <= F.lit(limit))
    )


def top_signatures(
    user_counts: DataFrame, users: DataFrame, domain: DataFrame, n: int = 6
) -> DataFrame:
    """Each user's ``n`` most-bought signatures, padded with never-bought ones
    in ascending text order. ``domain`` lists every signature a product has."""
    fill = first_keys(domain, "signature", n)
    ranked = _zero_filled_ranking(
        user_counts.select("user_id", "signature", F.col("n").alias("n_items")),
        users.select("user_id").distinct(), ["user_id"], "signature", "n_items", fill, n,
    )
    return ranked.select("user_id", F.col("pref").alias("position"), "signature", "n_items")


def recommend_by_category(top: DataFrame, bestsellers: DataFrame) -> DataFrame:
    """Concatenate each top category's bestsellers in rank order; repeats are
    kept. The bestseller table is at most categories x m rows, a bounded
    broadcast."""
    joined = top.join(F.broadcast(bestsellers.select("category", "rank", "product_id")), "category")
    w = Window.partitionBy("user_id").orderBy("position", "rank")
    return joined.select(
        "user_id", F.row_number().over(w).cast("int").alias("position"), "category", "product_id"
    )


def budget_walk(ranked: DataFrame, owner_keys: Sequence[str], sizes: DataFrame, n: int, m: int) -> DataFrame:
    """Closed form of the signature walk: in preference order each signature
    may give ``cap = least(products, m)``; ``take`` is what is left of the
    ``n * m`` budget after earlier caps. Rows with ``take > 0`` are kept."""
    w = Window.partitionBy(*owner_keys).orderBy("pref").rowsBetween(Window.unboundedPreceding, -1)
    withcap = ranked.join(sizes.select("signature", "n_products"), "signature").withColumn(
        "cap", F.least(F.col("n_products"), F.lit(m)).cast("bigint")
    )
    before = F.coalesce(F.sum("cap").over(w), F.lit(0))
    return (
        withcap.withColumn("take", F.greatest(F.lit(0), F.least(F.col("cap"), F.lit(n * m) - before)).cast("int"))
        .where(F.col("take") > 0)
    )


def recommend_by_cohort(
    cohort_counts: DataFrame,
    user_cohorts: DataFrame,
    catalogue: DataFrame,
    keys: Sequence[str],
    n: int = 6,
    m: int = 6,
) -> DataFrame:
    """Walk each cohort's signatures from most to least bought, taking up to
    ``m`` top-ranked products from each until ``n * m`` are chosen.

    The walk runs once per cohort; users join their cohort (the tuple on
    their last line) null-safely at the end. ``catalogue`` is the ranked
    catalogue with ``n_products``.
    """
    sizes = catalogue.select("signature", "n_products").distinct()
    # Only cohorts that are some user's current cohort need a walk.
    cohorts = user_cohorts.select(*keys).distinct()
    fill = first_keys(sizes, "signature", n * m)
    ranked = _zero_filled_ranking(cohort_counts, cohorts, list(keys), "signature", "n", fill, n * m)
    walk = budget_walk(ranked, keys, sizes, n, m)
    # No signature gives more than m products: cut to them first, the join does not
    # look at the rest of a large signature for every cohort.
    best = catalogue.where(F.col("rank") <= F.lit(m)).select("signature", "rank", "product_id")
    picks = walk.join(best, "signature").where(F.col("rank") <= F.col("take"))
    w = Window.partitionBy(*keys).orderBy("pref", "rank")
    per_cohort = picks.select(*keys, F.row_number().over(w).cast("int").alias("position"), "product_id")
    return null_safe_join(user_cohorts.select("user_id", *keys), per_cohort, keys).select(
        "user_id", "position", "product_id"
    )


def recommend_mixed(
    user_counts: DataFrame,
    users: DataFrame,
    catalogue: DataFrame,
    n: int = 6,
    m: int = 6,
    seed: int = 191,
) -> DataFrame:
    """Walk each user's own signatures; each yields ``take div 2`` seeded
    random products (smallest MD5 of 'seed:user:signature:product') and then
    its ``take div 2`` most popular ones. The halves may overlap; the budget
    is charged the full ``take``."""
    sizes = catalogue.select("signature", "n_products").distinct()
    fill = first_keys(sizes, "signature", n * m)
    ranked = _zero_filled_ranking(
        user_counts.select("user_id", "signature", "n"), users.select("user_id").distinct(),
        ["user_id"], "signature", "n", fill, n * m,
    )
    walk = budget_walk(ranked, ["user_id"], sizes, n, m)
    # Both halves and the draw read the walk: stored, it runs once.
    walk = cut_lineage(
        walk.withColumn("half", F.floor(F.col("take") / 2).cast("int")).where(F.col("half") > 0)
        .select("user_id", "pref", "signature", "half")
    )
    cat = catalogue.select("signature", "rank", "product_id")
    # No signature gives more than m div 2 of either half: filtering the
    # catalogue on that literal first keeps the popular join small.
    most = max(m // 2, 1)
    popular = walk.join(cat.where(F.col("rank") <= F.lit(most)), "signature").where(
        F.col("rank") <= F.col("half")
    ).select("user_id", "pref", "signature", F.lit(1).alias("part"), F.col("rank").alias("r"), "product_id")
    # The random half must look at every product of the signature: the draw
    # depends on the user.
    random_half = (
        draw_products(walk.select("user_id", "signature"), cat, seed, most)
        .join(walk.select("user_id", "signature", "pref", "half"), ["user_id", "signature"])
        .where(F.col("r") <= F.col("half"))
        .select("user_id", "pref", "signature", F.lit(0).alias("part"), "r", "product_id")
    )
    both = random_half.unionByName(popular)
    w = Window.partitionBy("user_id").orderBy("pref", "part", "r")
    return both.select(
        "user_id",
        F.row_number().over(w).cast("int").alias("position"),
        "product_id",
        F.when(F.col("part") == 0, F.lit("random")).otherwise(F.lit("popular")).alias("source"),
    )


def complete_baskets(visible: DataFrame, rules: DataFrame, n: int = 6) -> DataFrame:
    """Up to ``n`` further products for each basket: ``(order_id, suggestions)``.

    ``visible`` has the distinct products of each order, ``rules`` come from
    :func:`tillsight.operators.mining.single_item_rules`. A product is offered with the
    highest confidence of any rule that leads to it, ties by product id
    descending. Baskets without an offer are left out.
    """
    offers = visible.join(rules.withColumnRenamed("item", "product_id"), "product_id").groupBy(
        "order_id", F.col("consequent").alias("product_id")
    ).agg(F.max("confidence").alias("confidence"))
    new = offers.join(visible.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti")
    best = Window.partitionBy("order_id").orderBy(F.desc("confidence"), F.desc("product_id"))
    top = new.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
    listed = F.sort_array(F.collect_list(F.struct("position", "product_id")))
    return top.groupBy("order_id").agg(F.transform(listed, lambda s: s["product_id"]).alias("suggestions"))
