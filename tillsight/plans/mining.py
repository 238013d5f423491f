"""Pattern-mining queries and jobs over training baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import mining
from tillsight.plans import baskets as basket_plans
from tillsight.plans import inputs
from tillsight.plans.output import run_dir, write_table, write_text
from tillsight.workspace import cut_lineage


def _cached_baskets(df: DataFrame) -> DataFrame:
    """Mining and the basket count both read the baskets: materialise them
    once in the shared checkpoint folder so order numbering runs once and a
    lost executor recomputes from the stored table."""
    return cut_lineage(df)


def frequent_items(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """Items above the threshold, by purchase lines and by baskets."""
    return mining.frequent_items(
        inputs.train_basket_items(spark, data_dir), inputs.train_lines(spark, data_dir, "product_id"), threshold
    )


def _frequent_by_rows(spark, data_dir, threshold):
    pop = inputs.popularity(spark, data_dir)
    return pop.where(F.col("popularity") > threshold).select(F.col("product_id").alias("item"))


def candidate_pairs(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """Every unordered pair of items with more than ``threshold`` lines."""
    return mining.candidate_pairs(_frequent_by_rows(spark, data_dir, threshold))


def frequent_pairs(spark: SparkSession, data_dir: str, item_threshold: int = 1000, pair_threshold: int = 40) -> DataFrame:
    """Pairs of frequent items together in more than ``pair_threshold`` baskets."""
    return mining.frequent_pairs(
        inputs.train_basket_items(spark, data_dir), _frequent_by_rows(spark, data_dir, item_threshold), pair_threshold
    )


def frequency_ordered_baskets(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Baskets cut to frequent items, ordered by item frequency."""
    return mining.frequency_ordered_baskets(inputs.train_baskets(spark, data_dir), min_count)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.0001) -> DataFrame:
    """Product sets in at least ``min_support`` of the baskets, and in at least 8."""
    baskets = _cached_baskets(inputs.train_baskets(spark, data_dir))
    return mining.frequent_itemsets(baskets, min_support, min_baskets=mining.MIN_PRODUCT_BASKETS)


def signature_basket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cached_baskets(basket_plans.signature_baskets(spark, data_dir))


def frequent_signature_sets(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Sets of whole signatures in at least ``min_support`` of signature baskets."""
    return mining.frequent_itemsets(signature_basket_table(spark, data_dir), min_support)


def itemsets_by_suffix(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Product sets in at least ``min_count`` baskets, filed under their least
    frequent item."""
    b = _cached_baskets(inputs.train_baskets(spark, data_dir))
    sets = cut_lineage(mining.itemsets_in(b, min_count))
    counts = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("n"))
    return mining.itemsets_by_suffix(sets, counts)


def association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.0001,
                      min_confidence: float = 0.1) -> DataFrame:
    """Product rules with one-item consequents."""
    rules, _, _ = mining.association_rules(
        _cached_baskets(inputs.train_baskets(spark, data_dir)), min_support, min_confidence,
        min_baskets=mining.MIN_PRODUCT_BASKETS,
    )
    return rules


def rule_interest(spark: SparkSession, data_dir: str, min_support: float = 0.0001,
                  min_confidence: float = 0.1) -> DataFrame:
    """Product rules scored by interest, most specific and interesting first."""
    rules, sets, n = mining.association_rules(
        _cached_baskets(inputs.train_baskets(spark, data_dir)), min_support, min_confidence,
        min_baskets=mining.MIN_PRODUCT_BASKETS,
    )
    return (
        mining.rule_interest(rules, sets, n)
        .select("antecedent", "consequent", "confidence", "consequent_freq", "interest")
        .orderBy(F.size("antecedent").desc(), F.col("interest").desc())
    )


def high_interest_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                        min_confidence: float = 0.1, min_interest: float = 0.5) -> DataFrame:
    """Signature rules whose interest is strictly above ``min_interest``."""
    rules, sets, n = mining.association_rules(signature_basket_table(spark, data_dir), min_support, min_confidence)
    return (
        mining.rule_interest(rules, sets, n)
        .where(F.col("interest") > min_interest)
        .select("antecedent", "consequent", "confidence", "interest")
    )


def market_basket_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        min_support: float = 0.0001, min_confidence: float = 0.1) -> DataFrame:
    """Market-basket job: write baskets, frequent product sets and rules
    (by antecedent size, then interest, both descending)."""
    out = run_dir(spark, "market_basket_rules", out_dir)
    b = write_table(inputs.train_baskets(spark, data_dir), f"{out}/baskets")
    rules, sets, n = mining.association_rules(b, min_support, min_confidence, min_baskets=mining.MIN_PRODUCT_BASKETS)
    write_table(sets, f"{out}/frequent_itemsets")
    scored = mining.rule_interest(rules, sets, n).select(
        "antecedent",
        F.size("antecedent").cast("int").alias("antecedent_size"),
        "consequent",
        "confidence",
        "interest",
        F.lit(n).cast("bigint").alias("n_baskets"),
    )
    ordered = scored.orderBy(F.col("antecedent_size").desc(), F.col("interest").desc())
    return write_table(ordered, f"{out}/rules")


def signature_rules_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           min_support: float = 0.01, min_confidence: float = 0.1,
                           min_interest: float = 0.5) -> DataFrame:
    """Signature mining job: write frequent signature sets (most frequent
    first, as a table and as text lines) and the high-interest rules
    (interest descending), each consequent written as its whole signature."""
    out = run_dir(spark, "signature_rules_report", out_dir)
    b = write_table(basket_plans.signature_baskets(spark, data_dir), f"{out}/signature_baskets")
    rules, sets, n = mining.association_rules(b, min_support, min_confidence)
    sets = write_table(sets, f"{out}/frequent_signature_sets")
    write_text(
        sets.orderBy(F.col("freq").desc(), F.col("items")).select(
            mining.signature_set_line(F.col("items"), F.col("freq")).alias("line")
        ),
        f"{out}/frequent_signature_sets_text",
    )
    scored = mining.with_antecedent_freq(
        mining.rule_interest(rules, sets, n).where(F.col("interest") > min_interest), sets
    ).select("antecedent", "consequent", "confidence", "interest", "antecedent_freq")
    result = write_table(scored, f"{out}/high_interest_rules")
    write_text(
        result.orderBy(F.col("interest").desc()).select(
            F.concat_ws(
                ":",
                F.array_join("antecedent", ";"),
                "consequent",
                F.col("confidence").cast("string"),
                F.col("interest").cast("string"),
            ).alias("line")
        ),
        f"{out}/high_interest_rules_text",
    )
    return result


def validate_rules_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-interest signature rules of the training log, counted again in
    the signature sets of hold-out baskets."""
    rules = cut_lineage(high_interest_rules(spark, data_dir).select("antecedent", "consequent", "confidence"))
    items = inputs.holdout_baskets(spark, data_dir).select("order_id", F.explode("items").alias("product_id"))
    signatures = inputs.signatures(spark, data_dir).select("product_id", "signature")
    sets = items.join(signatures, "product_id").groupBy("order_id").agg(F.collect_set("signature").alias("items"))
    return mining.recheck_rules(rules, sets)


def export_signature_itemsets_text(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   min_support: float = 0.01) -> DataFrame:
    """Write frequent signature sets as text lines, most frequent first:
    '[5, 8];[1]:120'. Returns the sets with their lines."""
    out = run_dir(spark, "signature_itemsets_text", out_dir)
    sets = write_table(frequent_signature_sets(spark, data_dir, min_support), f"{out}/sets")
    lines = sets.select("items", "freq", mining.signature_set_line(F.col("items"), F.col("freq")).alias("line"))
    write_text(lines.orderBy(F.col("freq").desc(), F.col("items")), f"{out}/text")
    return lines.select("items", "line")
