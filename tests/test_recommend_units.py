"""Budget walk, zero-filled rankings and hit rules on invented inputs."""

from tillsight.operators import evaluate, recommend
from tillsight.plans import recommenders


def test_budget_walk_takes_past_small_signatures(spark):
    # Signature sizes in preference order 1, 5, 2, 9, 4 with n=2, m=4.
    ranked = spark.createDataFrame(
        [(1, p, s) for p, s in enumerate(["a", "b", "c", "d", "e"], start=1)], "owner int, pref int, signature string"
    )
    sizes = spark.createDataFrame([("a", 1), ("b", 5), ("c", 2), ("d", 9), ("e", 4)], "signature string, n_products long")
    walk = recommend.budget_walk(ranked, ["owner"], sizes, n=2, m=4)
    takes = {r["signature"]: r["take"] for r in walk.collect()}
    assert takes == {"a": 1, "b": 4, "c": 2, "d": 1}
    assert sum(takes.values()) == 8
    assert sum(t // 2 * 2 for t in takes.values()) == 6


def test_top_categories_zero_fill_and_ties(spark):
    vec = [0.0] * 20
    vec[4], vec[7], vec[0] = 4.0, 2.0, 1.0
    vectors = spark.createDataFrame([(1, vec), (3, [0.0] * 20)], "user_id long, features array<double>")
    got = {}
    for r in recommend.top_categories(vectors, 3).collect():
        got.setdefault(r["user_id"], []).append((r["position"], r["category"], r["n_lines"]))
    assert sorted(got[1]) == [(1, 5, 4), (2, 8, 2), (3, 1, 1)]
    assert sorted(got[3]) == [(1, 1, 0), (2, 2, 0), (3, 3, 0)]


def test_top_signatures_pads_in_text_order(spark):
    counts = spark.createDataFrame([(1, "5,8", 3)], "user_id long, signature string, n long")
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    domain = spark.createDataFrame([("5",), ("1,2,14",), ("5,8",), ("10",)], "signature string")
    got = {}
    for r in recommend.top_signatures(counts, users, domain, 3).collect():
        got.setdefault(r["user_id"], []).append((r["position"], r["signature"], r["n_items"]))
    assert sorted(got[1]) == [(1, "5,8", 3), (2, "1,2,14", 0), (3, "10", 0)]
    assert sorted(got[2]) == [(1, "1,2,14", 0), (2, "10", 0), (3, "5", 0)]


def test_signature_hits_are_exact(spark):
    baskets = spark.createDataFrame([(1, 1, ["P1"]), (1, 2, ["P2"]), (9, 3, ["P1"])],
                                    "user_id long, order_id long, items array<string>")
    sigs = spark.createDataFrame([("P1", [5], "5"), ("P2", [5, 8], "5,8")],
                                 "product_id string, categories array<int>, signature string")
    recs = spark.createDataFrame([(1, "5")], "user_id long, signature string")
    hits = {r["order_id"]: r["hit"] for r in evaluate.signature_hits(baskets, recs, sigs).collect()}
    # '5,8' does not match '5'; a user without recommendations misses.
    assert hits == {1: True, 2: False, 3: False}
    cats = spark.createDataFrame([(1, 8)], "user_id long, category int")
    chits = {r["order_id"]: r["hit"] for r in evaluate.category_hits(baskets, cats, sigs).collect()}
    assert chits == {1: False, 2: True, 3: False}
    summary = evaluate.hit_summary(evaluate.signature_hits(baskets, recs, sigs)).first()
    assert (summary["n_hits"], summary["n_baskets"]) == (1, 3)
    assert abs(summary["hit_rate"] - 1 / 3) < 1e-12


def test_written_lists_are_not_broadcast_by_their_file_size(spark, tmp_path):
    # Equal lists for all users: a file far smaller than its rows.
    spark.range(2000).selectExpr("id as user_id", "explode(sequence(1, 36)) as p").selectExpr(
        "user_id", "concat('P', p) as product_id"
    ).write.parquet(str(tmp_path / "recs"))
    recs = spark.read.parquet(str(tmp_path / "recs"))
    baskets = spark.createDataFrame([(1, 1, ["P1"]), (2, 2, ["P99"]), (9999, 3, ["P1"])],
                                    "user_id long, order_id long, items array<string>")
    hits = evaluate.product_hits(baskets, recs)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [user_id" in plan and "BroadcastHashJoin [user_id" not in plan
    assert {r["order_id"]: r["hit"] for r in hits.collect()} == {1: True, 2: False, 3: False}


def test_mixed_lists_rank_the_log_once(spark, sf001):
    # The lists come from the stored walk and catalogue, not from further scans of the log.
    lists = recommenders.recommend_mixed(spark, sf001)
    assert lists.inputFiles() == []
    assert {r["source"] for r in lists.select("source").distinct().collect()} == {"random", "popular"}
