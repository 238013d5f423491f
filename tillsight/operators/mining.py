"""Frequent patterns and association rules over baskets.

Counting passes (frequent items, frequent pairs) are aggregations with
map-side combining. Itemsets of any size are mined from the baskets of their
rarest item. ``freq(S)`` is always the number of baskets containing every item
of S; itemsets and antecedents are reported in ascending text order.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.indexing import ordered_index
from tillsight.operators.itemsets import count_itemsets, mine_itemsets
from tillsight.workspace import cut_lineage

# Product sets must be in this many baskets at least, however small the log.
MIN_PRODUCT_BASKETS = 8


def min_count_for(min_support: float, n_baskets: int, min_baskets: int = 1) -> int:
    """Smallest integer count meeting ``freq >= min_support * n`` and
    ``freq >= min_baskets``, with the support taken exactly as written (0.07
    of 100 baskets is 7, not the 8 a binary double product would round up to)."""
    return max(min_baskets, math.ceil(Decimal(repr(min_support)) * n_baskets))


def frequent_items(basket_items: DataFrame, lines: DataFrame, threshold: int = 1000) -> DataFrame:
    """Items counted by purchase lines and by baskets, each kept when
    strictly above ``threshold``: ``(unit, item, n)``."""
    by_rows = lines.groupBy(F.col("product_id").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    by_baskets = (
        basket_items.select("order_id", "product_id").distinct()
        .groupBy(F.col("product_id").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        by_rows.where(F.col("n") > threshold).select(F.lit("rows").alias("unit"), "item", "n")
        .unionByName(by_baskets.where(F.col("n") > threshold).select(F.lit("baskets").alias("unit"), "item", "n"))
    )


def candidate_pairs(items: DataFrame) -> DataFrame:
    """Every unordered pair of the given items, ``item_a < item_b``.

    The items are numbered in order; each then generates the indices of its
    later partners, which an equi-join turns back into ids. The output is
    f(f-1)/2 rows for f items by definition.
    """
    indexed = ordered_index(items.select("item").distinct(), "item", "i")
    f = indexed.count()
    # sequence() counts down when start > stop, so keep only later partners.
    partners = indexed.select(
        F.col("item").alias("item_a"),
        "i",
        F.explode(F.sequence(F.col("i") + 1, F.lit(max(f - 1, 0)))).alias("j"),
    ).where((F.col("j") > F.col("i")) & (F.col("j") < F.lit(f)))
    right = indexed.select(F.col("i").alias("j"), F.col("item").alias("item_b"))
    return partners.join(right, "j").select("item_a", "item_b")


# First items of a pair handled per row: a basket longer than this has its
# pairs emitted by several rows, spread over tasks.
PAIR_CHUNK = 256


def _pairs_of(items: F.Column, chunk: F.Column, chunk_size: int) -> F.Column:
    """Unordered pairs ``(items[i], items[j])``, ``i < j``, of a sorted,
    distinct array for the first positions ``i`` in chunk ``chunk``
    (``chunk_size`` positions each), as structs."""
    n = F.size(items)
    start = chunk * F.lit(chunk_size)
    stop = F.least(start + F.lit(chunk_size), n - F.lit(1)) - F.lit(1)
    return F.flatten(
        F.transform(
            F.sequence(start, stop),
            lambda i: F.transform(
                F.slice(items, i + 2, n - i - 1),
                lambda y: F.struct(F.element_at(items, i + 1).alias("item_a"), y.alias("item_b")),
            ),
        )
    )


def basket_pair_counts(weighted: DataFrame, chunk_size: int = PAIR_CHUNK) -> DataFrame:
    """``(item_a, item_b, n_baskets)`` from weighted baskets ``(items, w)``
    (sorted, distinct items of two or more).

    A basket gives ``s(s-1)/2`` pairs. Baskets of up to ``chunk_size + 1``
    items emit theirs in place; a longer basket is cut into chunks of first
    positions, and the chunks are shuffled apart so that one long basket is
    paired by many tasks. Counts are summed with map-side combining.
    """
    size = F.size("items")
    short = weighted.where(size <= F.lit(chunk_size + 1)).select("items", "w", F.lit(0).alias("chunk"))
    chunks = F.sequence(F.lit(0), F.ceil((size - F.lit(1)) / F.lit(chunk_size)).cast("int") - F.lit(1))
    long = (
        weighted.where(size > F.lit(chunk_size + 1))
        .select("items", "w", F.explode(chunks).alias("chunk"))
        .repartition("items", "chunk")
    )
    pairs = short.unionByName(long).select(F.inline(_pairs_of(F.col("items"), F.col("chunk"), chunk_size)), "w")
    return pairs.groupBy("item_a", "item_b").agg(F.sum("w").alias("n_baskets"))


def frequent_pairs(basket_items: DataFrame, frequent: DataFrame, pair_threshold: int = 40) -> DataFrame:
    """Pairs of frequent items found together in more than ``pair_threshold``
    baskets: ``(item_a, item_b, n_baskets)``.

    Baskets are first cut to their frequent items (a semi join) and stored. Pairs are
    the item sets of size two.
    """
    kept = cut_lineage(basket_items.select("order_id", "product_id").distinct().join(
        frequent.select(F.col("item").alias("product_id")).distinct(), "product_id", "left_semi"
    ).select(F.col("order_id").alias("basket"), F.col("product_id").alias("item")))
    pairs = mine_itemsets(kept, pair_threshold + 1, largest=2).where(F.size("items") == 2)
    return pairs.select(F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), F.col("freq").alias("n_baskets"))


def item_basket_counts(basket_items: DataFrame) -> DataFrame:
    """Number of baskets containing each item: ``(item, n)``."""
    return (
        basket_items.select("order_id", "product_id").distinct()
        .groupBy(F.col("product_id").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    )


def frequency_ordered_baskets(baskets: DataFrame, min_count: int = 100) -> DataFrame:
    """Baskets cut to items in at least ``min_count`` baskets, ordered by
    count descending and then id descending; baskets left empty are dropped."""
    items = baskets.select("user_id", "order_id", F.explode("items").alias("product_id"))
    counts = item_basket_counts(items).where(F.col("n") >= min_count)
    kept = items.join(counts.select(F.col("item").alias("product_id"), "n"), "product_id")
    return kept.groupBy("order_id").agg(
        F.first("user_id").alias("user_id"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("n", "product_id")), asc=False), lambda s: s["product_id"]
        ).alias("items"),
    ).select("user_id", "order_id", "items")


def fit_fpgrowth(baskets: DataFrame, min_count: int, min_confidence: float = 0.1, n_baskets: int | None = None):
    """Fit MLlib FP-growth with an exact count threshold.

    The support fraction is set half a count below ``min_count`` so that the
    conversion back to a count cannot drop a set sitting on the boundary.
    """
    n = n_baskets if n_baskets is not None else baskets.count()
    support = (min_count - 0.5) / max(n, 1)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(
        baskets.select("items")
    )
    return model, n


def _numbered_lines(baskets: DataFrame) -> DataFrame:
    """``(basket, item)`` rows of a stored table of baskets."""
    # Numbered before the items are split: Spark would number the lines otherwise.
    numbered = baskets.select("items").withColumn("basket", F.monotonically_increasing_id())
    return numbered.select("basket", F.explode("items").alias("item"))


def itemsets_in(baskets: DataFrame, min_count: int) -> DataFrame:
    """Item sets of any size in at least ``min_count`` baskets: ``(items, freq)``.
    ``baskets`` is a stored table with the distinct ``items`` of each basket."""
    return mine_itemsets(_numbered_lines(baskets), min_count)


def frequent_itemsets(
    baskets: DataFrame, min_support: float = 0.0001, n_baskets: int | None = None, min_baskets: int = 1
) -> DataFrame:
    """Item sets of any size in at least ``min_support`` of the baskets and in
    at least ``min_baskets`` of them."""
    n = n_baskets if n_baskets is not None else baskets.count()
    return itemsets_in(baskets, min_count_for(min_support, n, min_baskets))


def association_rules(
    baskets: DataFrame, min_support: float = 0.0001, min_confidence: float = 0.1, n_baskets: int | None = None,
    min_baskets: int = 1,
):
    """Rules X -> y with one-item consequents: ``(antecedent, consequent,
    confidence, support)`` plus the model's itemsets for later joins."""
    n = n_baskets if n_baskets is not None else baskets.count()
    # Stored: the model mines again each time its itemsets or rules are read.
    itemsets = cut_lineage(frequent_itemsets(baskets, min_support, n, min_baskets))
    consequents = itemsets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    rules = (
        consequents.withColumn("antecedent", F.array_except("items", F.array("consequent")))
        .join(itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_freq")), "antecedent")
        .withColumn("confidence", F.col("freq").cast("double") / F.col("_freq").cast("double"))
        .where(F.col("confidence") >= F.lit(min_confidence))
        .select("antecedent", "consequent", "confidence", (F.col("freq").cast("double") / F.lit(float(n))).alias("support"))
    )
    return rules, itemsets, n


def single_item_rules(
    basket_items: DataFrame, min_support: float = 0.0001, min_confidence: float = 0.1, min_baskets: int = 1
) -> DataFrame:
    """The rules of :func:`association_rules` with one item on either side: ``(item,
    consequent, confidence)``. They follow from counts of items and pairs alone, so
    larger sets are not mined. ``basket_items`` has a row per order and product."""
    n = basket_items.agg(F.count_distinct("order_id")).first()[0]
    least = min_count_for(min_support, n, min_baskets)
    items = cut_lineage(item_basket_counts(basket_items).where(F.col("n") >= least))
    pairs = frequent_pairs(basket_items, items, least - 1)
    one, other = F.col("item_a"), F.col("item_b")
    both_ways = F.inline(F.array(*[F.struct(x.alias("item"), y.alias("consequent")) for x, y in ((one, other), (other, one))]))
    rules = pairs.select(both_ways, "n_baskets").join(items, "item")
    return rules.select("item", "consequent", (F.col("n_baskets") / F.col("n")).alias("confidence")).where(F.col("confidence") >= min_confidence)


def rule_interest(rules: DataFrame, itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """``interest = abs(confidence - freq(y) / n)``; ``consequent_freq`` is
    the consequent's own basket count, from the size-one itemsets."""
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("consequent_freq")
    )
    return rules.join(singles, "consequent").withColumn(
        "interest", F.abs(F.col("confidence") - F.col("consequent_freq") / F.lit(float(n_baskets)))
    )


def with_antecedent_freq(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Adds ``antecedent_freq = freq(X)`` by an equi-join on the sorted set."""
    return rules.join(
        itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq")), "antecedent"
    )


def recheck_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """How rules do on other baskets than those they were mined from.

    ``baskets`` has the distinct ``items`` of each basket. Each antecedent, alone and
    with its consequent, is counted once in the baskets of its rarest item. Rules that
    no basket fits stay, with zero counts and null confidence and interest.
    """
    stored = cut_lineage(baskets.select("items"))
    n = stored.count()
    lines = _numbered_lines(stored)
    singles = lines.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    whole = F.array_sort(F.concat("antecedent", F.array("consequent")))
    sets = rules.select(F.explode(F.array(F.array_sort("antecedent"), whole)).alias("items")).distinct()
    freq = cut_lineage(count_itemsets(lines, sets))
    counts = (
        rules.select("antecedent", "consequent", F.array_sort("antecedent").alias("items"), whole.alias("whole"))
        .join(freq.withColumnRenamed("freq", "_antecedent"), "items")
        .join(freq.select(F.col("items").alias("whole"), F.col("freq").alias("_found")), "whole", "left")
        .select("antecedent", "consequent", "_antecedent", F.coalesce("_found", F.lit(0)).alias("_both"))
    )
    share = F.coalesce("n", F.lit(0)) / F.lit(float(n or 1))
    return (
        rules.join(counts, ["antecedent", "consequent"], "left")
        .join(singles.withColumnRenamed("item", "consequent"), "consequent", "left")
        .withColumn("holdout_antecedent_freq", F.coalesce("_antecedent", F.lit(0)))
        .withColumn("holdout_freq", F.coalesce("_both", F.lit(0)))
        .withColumn("holdout_confidence", F.col("_both") / F.col("_antecedent"))
        .withColumn("holdout_interest", F.abs(F.col("holdout_confidence") - share))
        .select(*rules.columns, "holdout_antecedent_freq", "holdout_freq", "holdout_confidence", "holdout_interest")
    )


def itemsets_by_suffix(itemsets: DataFrame, item_counts: DataFrame) -> DataFrame:
    """File each itemset under its item with the lowest basket count, ties
    by the lowest id."""
    exploded = itemsets.select("items", "freq", F.explode("items").alias("item")).join(item_counts, "item")
    return exploded.groupBy("items", "freq").agg(
        F.min_by(F.col("item"), F.struct("n", "item")).alias("suffix")
    ).select("suffix", "items", "freq")


def signature_set_line(items: F.Column, freq: F.Column) -> F.Column:
    """'[5, 8];[1]:120': each signature's categories in brackets joined by
    ', ', signatures joined by ';', then ':' and the count."""
    parts = F.transform(
        F.sort_array(items), lambda s: F.concat(F.lit("["), F.array_join(F.split(s, ","), ", "), F.lit("]"))
    )
    return F.concat(F.array_join(parts, ";"), F.lit(":"), freq.cast("string"))
