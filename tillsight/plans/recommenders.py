"""Recommender and evaluation queries and jobs.

Recommendations are built from the training log and scored on hold-out
baskets: distinct hold-out lines numbered into orders before filtering, with
products never seen in training removed and emptied orders dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import catalog, evaluate, mining, orders, profiles, recommend
from tillsight.operators.collaborative import collaborative_recommendations
from tillsight.operators.summaries import side_by_side
from tillsight.plans import catalogue as catalogue_plans
from tillsight.plans import inputs
from tillsight.plans import profiles as profile_plans
from tillsight.plans.output import run_dir, write_table, write_text
from tillsight.sources import text_layouts
from tillsight.sources.logs import DEMOGRAPHICS
from tillsight.workspace import cut_lineage

_SLOTS = ("category_1", "category_2", "category_3")


def _users(spark, data_dir):
    return inputs.train_lines(spark, data_dir, "user_id").select("user_id").distinct()


def top_categories(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Each user's n most-bought categories, zero-padded."""
    return recommend.top_categories(profile_plans.user_category_vectors(spark, data_dir), n)


def top_signatures(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Each user's n most-bought signatures, zero-padded."""
    sigs = inputs.signatures(spark, data_dir)
    return recommend.top_signatures(
        profile_plans.user_signature_counts(spark, data_dir), _users(spark, data_dir), sigs, n
    )


def recommend_by_category(spark: SparkSession, data_dir: str, n: int = 10, m: int = 3) -> DataFrame:
    """Bestsellers of each user's top categories, n categories by m products."""
    return recommend.recommend_by_category(
        top_categories(spark, data_dir, n), catalogue_plans.category_bestsellers(spark, data_dir, m)
    )


def recommend_by_cohort(spark: SparkSession, data_dir: str, n: int = 6, m: int = 6) -> DataFrame:
    """Products from the signatures most bought by each user's cohort."""
    keys = list(DEMOGRAPHICS)
    counts = profile_plans.cohort_signature_counts(spark, data_dir)
    current = profiles.last_profile(inputs.train_lines(spark, data_dir, "user_id", *keys), keys)
    cat = catalogue_plans.ranked_catalogue(spark, data_dir)
    return recommend.recommend_by_cohort(counts, current, cat, keys, n, m)


def recommend_mixed(spark: SparkSession, data_dir: str, n: int = 6, m: int = 6, seed: int = 191) -> DataFrame:
    """Seeded-random and most popular products of each user's own top signatures."""
    # The walk, the draw and the popular half each read the catalogue: stored, the log is
    # ranked once.
    cat = cut_lineage(catalogue_plans.ranked_catalogue(spark, data_dir))
    return recommend.recommend_mixed(
        profile_plans.user_signature_counts(spark, data_dir), _users(spark, data_dir), cat, n, m, seed
    )


def product_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out baskets hit by the category-bestseller recommendations."""
    return evaluate.product_hits(inputs.holdout_baskets(spark, data_dir), recommend_by_category(spark, data_dir))


def signature_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out baskets with a product whose signature is a top-6 signature."""
    return evaluate.signature_hits(
        inputs.holdout_baskets(spark, data_dir), top_signatures(spark, data_dir, 6), inputs.signatures(spark, data_dir)
    )


def category_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out baskets with a product category among the top 5."""
    return evaluate.category_hits(
        inputs.holdout_baskets(spark, data_dir), top_categories(spark, data_dir, 5), inputs.signatures(spark, data_dir)
    )


def hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, baskets and hit rate of the category-bestseller recommender."""
    return evaluate.hit_summary(product_hits(spark, data_dir))


@dataclass
class TrainingTables:
    """The training-side inputs every recommender draws on."""

    users: DataFrame
    vectors: DataFrame
    bestsellers: DataFrame
    signatures: DataFrame
    catalogue: DataFrame
    user_signature_counts: DataFrame
    memberships: DataFrame
    cohort_counts: DataFrame
    current_cohorts: DataFrame


def training_tables(spark: SparkSession, data_dir: str, out: str | None = None, all_recommenders: bool = False) -> TrainingTables:
    """Derive all recommender inputs from one copy of the distinct training
    lines. With ``out`` the lines, baskets and catalogue are written there
    first, so several recommenders share one de-duplication and one order
    numbering instead of each recomputing them. ``all_recommenders`` also stores
    the counts and profiles that only some of them share."""
    keys = list(DEMOGRAPHICS)
    lines = inputs.train_lines(spark, data_dir, "user_id", "product_id", *keys, *_SLOTS)
    if out:
        lines = write_table(lines, f"{out}/_inputs/lines")
    items = orders.basket_lines(orders.assign_order_ids(lines.select("line_id", "user_id", "product_id")))
    product_lines = catalog.product_lines(lines)
    if out:
        items = write_table(items, f"{out}/_inputs/basket_items")
        product_lines = write_table(product_lines, f"{out}/_inputs/product_lines")
    sigs = catalog.product_signatures(product_lines)
    pop = catalog.product_popularity(product_lines)
    if out:
        sigs = write_table(sigs, f"{out}/_inputs/signatures")
        pop = write_table(pop, f"{out}/_inputs/popularity")
    cat = catalog.catalogue(sigs, pop)
    if out:
        cat = write_table(cat, f"{out}/_inputs/catalogue")
    user_counts = profiles.user_signature_counts(items, sigs)
    vectors = profiles.user_category_vectors(lines)
    if out and all_recommenders:
        user_counts = write_table(user_counts, f"{out}/_inputs/user_signature_counts")
        vectors = write_table(vectors, f"{out}/_inputs/user_category_vectors")
    user_lines = lines
    if out and all_recommenders:
        # Not a table: joins would take the small size of its files for that of its rows.
        user_lines = cut_lineage(profiles.profile_lines(lines, keys))
    # From all lines: dealt out by the size of so few rows, the members' many signature
    # counts would be summed up in too few tasks.
    members = profiles.cohort_membership(lines, keys)
    return TrainingTables(
        users=user_lines.select("user_id").distinct(),
        vectors=vectors,
        bestsellers=catalog.category_bestsellers(catalog.category_line_counts(product_lines), 3),
        signatures=sigs,
        catalogue=cat,
        user_signature_counts=user_counts,
        memberships=members,
        cohort_counts=profiles.cohort_signature_counts(user_counts, members, keys),
        current_cohorts=profiles.last_profile(user_lines, keys),
    )


def _category_bestsellers(t: TrainingTables) -> DataFrame:
    return recommend.recommend_by_category(recommend.top_categories(t.vectors, 10), t.bestsellers)


def _cohort(t: TrainingTables) -> DataFrame:
    return recommend.recommend_by_cohort(t.cohort_counts, t.current_cohorts, t.catalogue, list(DEMOGRAPHICS), 6, 6)


def _mixed(t: TrainingTables) -> DataFrame:
    return recommend.recommend_mixed(t.user_signature_counts, t.users, t.catalogue, 6, 6, 191)


def _top_signatures(t: TrainingTables) -> DataFrame:
    return recommend.top_signatures(t.user_signature_counts, t.users, t.signatures, 6)


def _top_categories(t: TrainingTables) -> DataFrame:
    return recommend.top_categories(t.vectors, 5)


# Each recommender with its hit rule: a builder of the recommendation table
# from the training tables, and the kind of item matched against hold-out
# baskets.
RECOMMENDERS = {
    "category_bestsellers": (_category_bestsellers, "product"),
    "cohort": (_cohort, "product"),
    "mixed": (_mixed, "product"),
    "top_signatures": (_top_signatures, "signature"),
    "top_categories": (_top_categories, "category"),
}


def _hits(kind: str, baskets: DataFrame, recs: DataFrame, signatures: DataFrame) -> DataFrame:
    if kind == "product":
        return evaluate.product_hits(baskets, recs)
    if kind == "signature":
        return evaluate.signature_hits(baskets, recs, signatures)
    return evaluate.category_hits(baskets, recs, signatures)


def _holdout_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out baskets: orders numbered on all hold-out lines, then cut to
    products found in training (a one-column distinct of the training log)."""
    return orders.holdout_baskets(inputs.test_orders(spark, data_dir), inputs.train_products(spark, data_dir))


def evaluate_recommender(
    spark: SparkSession, data_dir: str, recommender: str, out_dir: str | None = None
) -> DataFrame:
    """Recommender job: write the recommendation table and the hold-out
    baskets, then report users served, hits, baskets and hit rate."""
    build, kind = RECOMMENDERS[recommender]
    out = run_dir(spark, f"evaluate_{recommender}", out_dir)
    t = training_tables(spark, data_dir, out)
    recs = write_table(build(t), f"{out}/recommendations")
    baskets = write_table(_holdout_baskets(spark, data_dir), f"{out}/holdout_baskets")
    report = evaluate.evaluation_row(_hits(kind, baskets, recs, t.signatures), recs)
    return write_table(report, f"{out}/report")


def cohort_recommend_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return evaluate_recommender(spark, data_dir, "cohort", out_dir)


def category_recommend_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return evaluate_recommender(spark, data_dir, "category_bestsellers", out_dir)


def signature_recommend_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return evaluate_recommender(spark, data_dir, "top_signatures", out_dir)


def single_category_recommend_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return evaluate_recommender(spark, data_dir, "top_categories", out_dir)


def mixed_recommend_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return evaluate_recommender(spark, data_dir, "mixed", out_dir)


def cohort_hit_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hit rate of the cohort recommender in each demographic cohort. Hold-out
    baskets of users without a list are one further row."""
    out = run_dir(spark, "cohort_hit_rates", out_dir)
    t = training_tables(spark, data_dir, out)
    recs = write_table(_cohort(t), f"{out}/recommendations")
    served = t.current_cohorts.join(recs.select("user_id").distinct().hint("merge"), "user_id", "left_semi")
    hits = evaluate.product_hits(_holdout_baskets(spark, data_dir), recs)
    return write_table(evaluate.hits_by_group(hits, served, DEMOGRAPHICS), f"{out}/report").select(
        "served", *DEMOGRAPHICS, "n_users", "n_baskets", "n_hits", "hit_rate"
    )


# Kind of recommended item -> column that holds it, its type, and what joins items in a text line.
LIST_LAYOUTS = {
    "product": ("product_id", "string", ","),
    "category": ("category", "int", ","),
    "signature": ("signature", "string", ";"),
}


def export_recommendation_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lists of all recommenders as text, one line per user, and read
    them back into typed lists. Returns the lines as they were read."""
    out = run_dir(spark, "recommendation_text", out_dir)
    t = training_tables(spark, data_dir, out, all_recommenders=True)
    rows = None
    for name, (build, kind) in RECOMMENDERS.items():
        item, item_type, sep = LIST_LAYOUTS[kind]
        write_text(text_layouts.user_list_lines(build(t), item, sep), f"{out}/text/{name}")
        back = text_layouts.read_user_list_lines(spark.read.text(f"{out}/text/{name}"), sep, item_type)
        back = write_table(back, f"{out}/lists/{name}")
        line = F.concat_ws(";", F.col("user_id").cast("string"), F.array_join(F.col("items").cast("array<string>"), sep))
        lines = back.select(F.lit(name).alias("recommender"), "user_id", line.alias("line"))
        rows = lines if rows is None else rows.unionByName(lines)
    return rows


def recommender_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All five recommenders scored on the same hold-out baskets, built and
    written once."""
    out = run_dir(spark, "recommender_comparison", out_dir)
    t = training_tables(spark, data_dir, out, all_recommenders=True)
    baskets = write_table(_holdout_baskets(spark, data_dir), f"{out}/holdout_baskets")
    rows = None
    for name, (build, kind) in RECOMMENDERS.items():
        recs = write_table(build(t), f"{out}/recommendations/{name}")
        summary = evaluate.hit_summary(_hits(kind, baskets, recs, t.signatures)).select(
            F.lit(name).alias("recommender"), "n_hits", "n_baskets", "hit_rate"
        )
        rows = summary if rows is None else rows.unionByName(summary)
    return write_table(rows, f"{out}/comparison")


def basket_completion_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Suggest 6 further products for each hold-out basket whose last product is
    hidden, by the product rules of the training log. Writes the rules, the
    suggestions and a report of hits, baskets and hit rate; returns the suggestions."""
    out = run_dir(spark, "basket_completion", out_dir)
    items = write_table(inputs.train_basket_items(spark, data_dir), f"{out}/_inputs/basket_items")
    rules = write_table(mining.single_item_rules(items, min_baskets=mining.MIN_PRODUCT_BASKETS), f"{out}/rules")
    known = inputs.test_orders(spark, data_dir).join(inputs.train_products(spark, data_dir), "product_id", "left_semi")
    visible = write_table(evaluate.hide_last_product(known), f"{out}/visible")
    baskets = visible.select("user_id", "order_id", "hidden").distinct()
    listed = baskets.join(recommend.complete_baskets(visible, rules), "order_id", "left")
    suggestions = F.coalesce("suggestions", F.expr("cast(array() as array<string>)"))
    scored = listed.select("user_id", "order_id", "hidden", suggestions.alias("suggestions"), F.array_contains(suggestions, F.col("hidden")).alias("hit"))
    scored = write_table(scored, f"{out}/suggestions")
    write_table(evaluate.hit_summary(scored), f"{out}/report")
    return scored


def cold_start_recommend_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommend to users never seen in training what their closest demographic
    cohort buys, and score the lists on their baskets, by the number of attributes
    (grain) that user and cohort share."""
    out = run_dir(spark, "cold_start_recommend", out_dir)
    t = training_tables(spark, data_dir, out)
    keys = list(DEMOGRAPHICS)
    lines = inputs.test_lines(spark, data_dir, "user_id", *keys).join(t.users, "user_id", "left_anti")
    members = profiles.nested_cohorts(t.memberships)
    closest = write_table(profiles.closest_cohorts(profiles.nested_cohorts(profiles.first_profile(lines, keys)), members), f"{out}/cohorts")
    wanted = members.join(closest.select("cohort").distinct(), "cohort", "left_semi")
    counts = profiles.cohort_signature_counts(t.user_signature_counts, wanted, ["cohort"])
    recs = write_table(recommend.recommend_by_cohort(counts, closest, t.catalogue, ["cohort"], 6, 6), f"{out}/recommendations")
    baskets = _holdout_baskets(spark, data_dir).join(closest, "user_id", "left_semi")
    served = closest.select("user_id", F.col("cohort.grain").alias("grain"))
    report = evaluate.hits_by_group(evaluate.product_hits(baskets, recs), served, ["grain"])
    return write_table(report.select("grain", "n_users", "n_baskets", "n_hits", "hit_rate"), f"{out}/report")


def collaborative_recommend_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 36) -> DataFrame:
    """Recommend ``n`` products to every training user by collaborative filtering, and
    compare the hits on hold-out baskets with those of the ``n`` most popular products."""
    out = run_dir(spark, "collaborative_recommend", out_dir)
    lines = write_table(inputs.train_lines(spark, data_dir, "user_id", "product_id"), f"{out}/_inputs/lines")
    recs = write_table(collaborative_recommendations(lines, n), f"{out}/recommendations")
    popular = catalog.product_popularity(lines).orderBy(F.desc("popularity"), F.desc("product_id")).limit(n)
    scores = evaluate.against_popular(_holdout_baskets(spark, data_dir), recs, lines, popular)
    row = side_by_side(recs.agg(F.count_distinct("user_id").alias("n_users")), scores)
    rate = F.try_divide(F.col("n_hits").cast("double"), F.col("n_baskets").cast("double"))
    return write_table(row.select("n_users", "n_baskets", "n_hits", rate.alias("hit_rate"), "popular_hits", "tail_hits"), f"{out}/report")
