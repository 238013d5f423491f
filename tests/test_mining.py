"""Frequent patterns on toy baskets against brute-force enumeration."""

from itertools import combinations

import pytest

from pyspark.sql import functions as F

from tillsight.operators import mining

# Made-up baskets, one letter per product.
TOY_A = ["pqs", "qr", "prs", "pqrs", "ps", "qrt", "pst", "rs"]
TOY_B = ["kmnw", "mnx", "kmw", "nwy", "kmn", "mwz", "nw"]


def brute_force(baskets, min_count):
    sets = [set(b) for b in baskets]
    items = sorted(set().union(*sets))
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in combinations(items, size):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= min_count:
                out[combo] = n
                found = True
        if not found:
            break
    return out


def frame(spark, baskets):
    rows = [(i, i, sorted(set(b))) for i, b in enumerate(baskets, start=1)]
    return spark.createDataFrame(rows, "user_id long, order_id long, items array<string>")


@pytest.mark.parametrize("baskets,min_count", [(TOY_A, 2), (TOY_B, 3), (TOY_A, 1)])
def test_itemsets_match_brute_force(spark, baskets, min_count):
    df = frame(spark, baskets)
    model, _ = mining.fit_fpgrowth(df, min_count)
    got = {tuple(sorted(r["items"])): r["freq"] for r in model.freqItemsets.collect()}
    assert got == brute_force(baskets, min_count)


def test_support_boundary_is_inclusive(spark):
    # 7 of 100 baskets at support 0.07 must be kept (count 7 >= 0.07 * 100).
    baskets = ["x"] * 7 + ["y"] * 93
    sets = mining.frequent_itemsets(frame(spark, baskets), 0.07).collect()
    assert {tuple(r["items"]): r["freq"] for r in sets} == {("x",): 7, ("y",): 93}


def test_rules_confidence_and_interest(spark):
    df = frame(spark, TOY_A)
    rules, sets, n = mining.association_rules(df, min_support=0.25, min_confidence=0.8)
    got = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in rules.collect()}
    assert got == {(("p",), "s"): 1.0, (("s",), "p"): 5 / 6, (("p", "q"), "s"): 1.0, (("q", "s"), "p"): 1.0,
                   (("p", "r"), "s"): 1.0}
    scored = {(tuple(r["antecedent"]), r["consequent"]): r["interest"]
              for r in mining.rule_interest(rules, sets, n).collect()}
    assert abs(scored[(("p",), "s")] - abs(1 - 6 / 8)) < 1e-12
    assert abs(scored[(("s",), "p")] - abs(5 / 6 - 5 / 8)) < 1e-12


@pytest.mark.parametrize("baskets,support,confidence", [(TOY_A, 0.25, 0.3), (TOY_B, 0.1, 0.6)])
def test_single_item_rules_are_those_of_all_rules(spark, baskets, support, confidence):
    df = frame(spark, baskets)
    rules, _, _ = mining.association_rules(df, support, confidence)
    expected = {(r["antecedent"][0], r["consequent"]): r["confidence"] for r in rules.where("size(antecedent) = 1").collect()}
    items = df.selectExpr("order_id", "explode(items) AS product_id")
    got = {(r["item"], r["consequent"]): r["confidence"] for r in mining.single_item_rules(items, support, confidence).collect()}
    assert expected and got == expected


def test_sets_need_a_least_number_of_baskets(spark):
    # 1% of 100 baskets is one basket; with a floor of 8 only sets in 8 or more stay.
    df = frame(spark, ["xy"] * 8 + ["xz"] * 7 + ["w"] * 85)
    sets = mining.frequent_itemsets(df, 0.01, min_baskets=8).collect()
    assert {tuple(r["items"]): r["freq"] for r in sets} == {("x",): 15, ("y",): 8, ("x", "y"): 8, ("w",): 85}


def test_frequency_ordered_baskets_toy_b(spark):
    got = mining.frequency_ordered_baskets(frame(spark, TOY_B), min_count=3).orderBy("order_id").collect()
    # Counts: m, n and w 5, k 3; ties by id descending.
    assert ["".join(r["items"]) for r in got] == ["wnmk", "nm", "wmk", "wn", "nmk", "wm", "wn"]


def test_pairs_equal_size_two_itemsets(spark):
    df = frame(spark, TOY_A)
    items = df.selectExpr("user_id", "order_id", "explode(items) AS product_id")
    frequent = spark.createDataFrame([(x,) for x in "pqrst"], "item string")
    pairs = {(r["item_a"], r["item_b"]): r["n_baskets"] for r in mining.frequent_pairs(items, frequent, 1).collect()}
    expected = {k: v for k, v in brute_force(TOY_A, 2).items() if len(k) == 2}
    assert pairs == expected


def test_candidate_pairs_count(spark):
    items = spark.createDataFrame([(f"P{i:02d}",) for i in range(9)], "item string")
    got = mining.candidate_pairs(items).collect()
    assert len(got) == 9 * 8 // 2
    assert all(r["item_a"] < r["item_b"] for r in got)
    assert len({(r["item_a"], r["item_b"]) for r in got}) == 36


def test_suffix_is_least_frequent_item(spark):
    df = frame(spark, TOY_B)
    model, _ = mining.fit_fpgrowth(df, 3)
    sets = model.freqItemsets.selectExpr("sort_array(items) AS items", "CAST(freq AS BIGINT) AS freq")
    counts = sets.where("size(items) = 1").selectExpr("items[0] AS item", "freq AS n")
    got = {tuple(r["items"]): r["suffix"] for r in mining.itemsets_by_suffix(sets, counts).collect()}
    # m, n and w are equally frequent: the lowest id decides.
    assert got == {("k",): "k", ("m",): "m", ("n",): "n", ("w",): "w", ("k", "m"): "k", ("m", "n"): "m", ("m", "w"): "m", ("n", "w"): "n"}


def test_signature_set_line_format(spark):
    row = spark.createDataFrame([(["5,8", "1"], 120)], "items array<string>, freq long").select(
        mining.signature_set_line(__import__("pyspark.sql.functions", fromlist=["col"]).col("items"),
                                  __import__("pyspark.sql.functions", fromlist=["col"]).col("freq")).alias("l")
    ).first()
    assert row["l"] == "[1];[5, 8]:120"


def test_long_baskets_paired_in_chunks_match_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(7)
    items = [f"P{i:02d}" for i in range(12)]
    baskets = [sorted(rnd.sample(items, rnd.randint(2, 12))) for _ in range(40)] + [items, items]
    weighted = spark.createDataFrame(
        [(b, 1) for b in baskets], "items array<string>, w bigint"
    ).groupBy("items").agg(F.sum("w").alias("w"))
    want = {}
    for b in baskets:
        for a, c in itertools.combinations(b, 2):
            want[(a, c)] = want.get((a, c), 0) + 1
    for chunk in (1, 2, 5, 11, 256):
        got = {(r["item_a"], r["item_b"]): r["n_baskets"] for r in mining.basket_pair_counts(weighted, chunk).collect()}
        assert got == want, chunk


def test_rules_do_not_mine_the_baskets_again(spark):
    baskets = spark.createDataFrame([(["a", "b"],), (["a", "b", "c"],), (["a"],)], "items array<string>")
    rules, itemsets, _ = mining.association_rules(baskets, 0.5)
    for table in (rules, itemsets):
        assert "FPGrowth" not in table._jdf.queryExecution().toRdd().toDebugString()
    got = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in rules.collect()}
    assert got == {(("a",), "b"): 2 / 3, (("b",), "a"): 1.0}
