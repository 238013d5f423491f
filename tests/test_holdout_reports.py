"""Reports on the hold-out log: hit rates per cohort, rules counted again, and
recommendation lists written as text."""

from pyspark.sql import functions as F

from tillsight.operators import catalog, evaluate, mining, profiles
from tillsight.plans import catalogue as catalogue_plans
from tillsight.plans import mining as mining_plans
from tillsight.plans import recommenders


def test_hits_by_group_keeps_baskets_of_users_without_a_list(spark):
    hits = spark.createDataFrame(
        [(1, 1, True), (1, 2, False), (2, 3, False), (9, 4, False)], "user_id long, order_id long, hit boolean"
    )
    served = spark.createDataFrame([(1, "F"), (2, None), (3, "M")], "user_id long, gender string")
    got = {(r["served"], r["gender"]): tuple(r)[2:] for r in evaluate.hits_by_group(hits, served, ["gender"]).collect()}
    assert got == {
        (True, "F"): (1, 2, 1, 0.5),
        (True, None): (1, 1, 0, 0.0),
        (True, "M"): (1, 0, 0, None),
        (False, None): (0, 1, 0, 0.0),
    }


def test_cohort_hit_rates_add_up_to_the_evaluation(spark, sf001):
    names = ("n_users", "n_baskets", "n_hits")
    sums = recommenders.cohort_hit_rates(spark, sf001).agg(*[F.sum(c).alias(c) for c in names]).first()
    whole = recommenders.cohort_recommend_evaluate(spark, sf001).first()
    assert [sums[c] for c in names] == [whole[c] for c in names]


def _recount(rules, baskets):
    out = {}
    for antecedent, consequent, _ in rules:
        fits = [b for b in baskets if set(antecedent) <= set(b)]
        both = sum(consequent in b for b in fits)
        confidence = both / len(fits) if fits else None
        share = sum(consequent in b for b in baskets) / max(len(baskets), 1)
        interest = abs(confidence - share) if fits else None
        out[tuple(antecedent), consequent] = (len(fits), both, confidence, interest)
    return out


def test_rules_counted_again_match_a_plain_count(spark):
    rules = [(["5", "8"], "1", 0.9), (["5"], "5,8", 0.8), (["7"], "1", 0.7), (["1"], "7", 0.6)]
    baskets = [["5", "8", "1"], ["8", "5"], ["5", "5,8"], ["1"], ["8", "1", "5"]]
    table = spark.createDataFrame(rules, "antecedent array<string>, consequent string, confidence double")
    for rows in (baskets, []):
        sets = spark.createDataFrame([(b,) for b in rows], "items array<string>")
        got = {(tuple(r[0]), r[1]): tuple(r)[3:] for r in mining.recheck_rules(table, sets).collect()}
        assert got == _recount(rules, rows)


def test_holdout_rules_on_odd_rows_match_a_plain_count(spark, odd):
    rules = [tuple(r) for r in mining_plans.high_interest_rules(spark, odd).select("antecedent", "consequent", "confidence").collect()]
    signature = {r["product_id"]: r["signature"] for r in mining_plans.inputs.signatures(spark, odd).collect()}
    baskets = [{signature[p] for p in r["items"] if p in signature} for r in mining_plans.inputs.holdout_baskets(spark, odd).collect()]
    got = {(tuple(r[0]), r[1]): tuple(r)[3:] for r in mining_plans.validate_rules_on_holdout(spark, odd).collect()}
    assert got == _recount(rules, [b for b in baskets if b])


def test_recommendation_text_reads_back_as_the_lists(spark, sf001, tmp_path):
    lines = recommenders.export_recommendation_text(spark, sf001, str(tmp_path / "out"))
    tables = recommenders.training_tables(spark, sf001)
    for name, (build, kind) in recommenders.RECOMMENDERS.items():
        item = recommenders.LIST_LAYOUTS[kind][0]
        expected = {}
        for r in build(tables).select("user_id", "position", item).orderBy("user_id", "position").collect():
            expected.setdefault(r["user_id"], []).append(r[item])
        back = {r["user_id"]: r["items"] for r in spark.read.parquet(str(tmp_path / "out" / "lists" / name)).collect()}
        assert back == expected
        assert lines.where(F.col("recommender") == name).count() == len(expected)
    user = min(expected)
    line = lines.where((F.col("recommender") == name) & (F.col("user_id") == user)).first()["line"]
    assert line == f"{user};{','.join(map(str, expected[user]))}"


def test_all_recommenders_read_the_lines_of_users_once(spark, sf001, tmp_path):
    tables = recommenders.training_tables(spark, sf001, str(tmp_path / "out"), all_recommenders=True)
    plain = recommenders.training_tables(spark, sf001)
    for name in ("users", "current_cohorts"):
        few = getattr(tables, name)
        assert few.inputFiles() == []
        assert sorted(map(repr, few.collect())) == sorted(map(repr, getattr(plain, name).collect()))


def test_profiles_from_last_lines_keep_nulls_and_changes(spark):
    rows = [(1, 7, "F", None), (2, 7, "F", None), (3, 7, None, "A"), (4, 7, "F", None), (5, 8, None, None), (5, 8, None, None), (6, 9, "M", "B")]
    lines = spark.createDataFrame(rows, "line_id long, user_id long, gender string, city_category string")
    keys = ["gender", "city_category"]
    few = profiles.profile_lines(lines, keys)
    assert few.count() == 4
    assert {tuple(r) for r in profiles.last_profile(few, keys).collect()} == {(7, "F", None), (8, None, None), (9, "M", "B")}
    for operator in (profiles.last_profile, profiles.cohort_membership):
        assert sorted(map(repr, operator(few, keys).collect())) == sorted(map(repr, operator(lines, keys).collect()))


def test_recommenders_read_the_lines_of_products_once(spark, sf001, tmp_path):
    tables = recommenders.training_tables(spark, sf001, str(tmp_path / "out"))
    files = tables.bestsellers.inputFiles()
    assert files and all("/_inputs/product_lines/" in f for f in files)
    plain = catalogue_plans.category_bestsellers(spark, sf001)
    assert sorted(map(repr, tables.bestsellers.collect())) == sorted(map(repr, plain.collect()))


def test_products_from_counted_lines_keep_nulls_and_repeats(spark):
    rows = [("P1", 5, 8, None), ("P1", 5, 8, None), ("P1", 5, None, None), ("P2", 3, 3, 3), ("P3", None, None, None), ("P3", None, None, None), (None, 4, None, 4)]
    lines = spark.createDataFrame(rows, "product_id string, category_1 int, category_2 int, category_3 int")
    few = catalog.product_lines(lines)
    assert few.count() == 5
    for operator in (catalog.product_signatures, catalog.product_popularity, catalog.category_line_counts):
        assert sorted(map(repr, operator(few).collect())) == sorted(map(repr, operator(lines).collect()))
    assert {tuple(r) for r in catalog.product_popularity(few).collect()} == {("P1", 3), ("P2", 1), ("P3", 2), (None, 1)}
