"""Seeded split laws and sketch error bounds against exact counts."""

import math
import os

from helpers import duckdb_rows

from tillsight.plans import sketches, splits


def test_split_is_repeatable_and_near_share(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    a = splits.split_train_test(spark, data)
    b = splits.split_train_test(spark, data).repartition(13)
    other = splits.split_train_test(spark, data, seed=99)
    n = a.count()
    assert n >= 100_000
    test_share = a.where("split = 'test'").count() / n
    assert abs(test_share - 0.2) <= 0.005
    assert a.exceptAll(b).count() == 0 and a.select("line_id").distinct().count() == n
    assert a.join(other, "line_id").where(a.split != other.split).count() > 0


def test_distinct_users_within_bound(spark, sf01):
    got = {(r["dimension"], r["value"]): r["n_users_approx"]
           for r in sketches.approx_distinct_users_by_dimension(spark, sf01).collect()}
    dims = ["gender", "age", "occupation", "marital_status", "city_category", "stay_years"]
    sql = " UNION ALL ".join(
        f"SELECT '{d}', CAST({d} AS VARCHAR), COUNT(DISTINCT user_id) FROM purchase_log GROUP BY 2" for d in dims
    )
    _, exact = duckdb_rows(sql, sf01)
    assert len(got) == len(exact)
    for dim, value, n in exact:
        est = got[(dim, value)]
        assert est == n if n < 100 else abs(est - n) <= 0.03 * n


def test_heavy_hitters_bounds(spark, sf01):
    got = {r["product_id"]: r["n_approx"] for r in sketches.approx_top_products(spark, sf01).collect()}
    _, rows = duckdb_rows("SELECT product_id, COUNT(DISTINCT line_id) FROM purchase_log GROUP BY 1", sf01)
    n = sum(c for _, c in rows)
    for p, c in rows:
        if c >= 0.005 * n:
            assert p in got
        if c < 0.004 * n:
            assert p not in got
        if p in got:
            assert abs(got[p] - c) <= 0.001 * n


def test_quantile_ranks_within_bound(spark, sf01):
    got = sketches.approx_purchase_quantiles(spark, sf01).collect()
    _, rows = duckdb_rows(
        "SELECT age, list_sort(list(purchase)) FROM (SELECT DISTINCT line_id, age, purchase FROM purchase_log "
        "WHERE purchase IS NOT NULL) GROUP BY age", sf01)
    values = {age: vals for age, vals in rows}
    assert len(got) == 4 * len(values)
    for r in got:
        vals = values[r["age"]]
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["amount"]]
        lo, hi = (r["q"] - 0.01) * n, (r["q"] + 0.01) * n
        if math.floor(hi) >= math.ceil(lo):
            assert any(lo <= k <= hi for k in ranks)
        else:
            # No whole rank lies in the window of a small group: the value
            # must then be the nearest-rank quantile.
            assert math.ceil(r["q"] * n) in ranks
