"""Collaborative filtering on two made-up groups of shoppers, and its report."""

from tillsight.operators import catalog, evaluate
from tillsight.plans import recommenders


def test_hits_against_popular_products(spark):
    baskets = spark.createDataFrame([(1, 1, ["a"]), (1, 2, ["b", "z"]), (2, 3, ["a", "c"]), (9, 4, ["a"])], "user_id long, order_id long, items array<string>")
    recs = spark.createDataFrame([(1, "b"), (2, "a")], "user_id long, product_id string")
    users, popular = recs.select("user_id"), spark.createDataFrame([("a",)], "product_id string")
    assert tuple(evaluate.against_popular(baskets, recs, users, popular).first()) == (4, 2, 2, 1)


def test_lists_do_nearly_as_well_as_popular_products_and_reach_further(spark, sf01):
    r = recommenders.collaborative_recommend_evaluate(spark, sf01).first()
    assert r["n_hits"] >= 0.8 * r["popular_hits"] and r["tail_hits"] >= 0.1 * r["n_hits"] and r["hit_rate"] == r["n_hits"] / r["n_baskets"]


def test_a_line_counts_once_for_a_bestseller(spark):
    lines = spark.createDataFrame(
        [(1, "P1", 5, 5, None), (2, "P2", 5, None, None), (3, "P2", None, 5, 8), (4, "P1", None, None, None)],
        "line_id long, product_id string, category_1 int, category_2 int, category_3 int",
    )
    best = catalog.category_bestsellers(catalog.category_line_counts(lines), 3).collect()
    assert {tuple(r) for r in best} == {(5, 1, "P2", 2), (5, 2, "P1", 1), (8, 1, "P2", 1)}
