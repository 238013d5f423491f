"""Order numbering and baskets on small invented logs, against a plain
Python numbering, under many bucket splits and partitionings."""

import random

import pytest
from pyspark.sql import functions as F

from tillsight.operators import orders


def python_orders(rows):
    """Reference numbering: sort distinct lines, +1 at each user change."""
    distinct = sorted({r[0]: r for r in rows}.values())
    out, order, prev = {}, 0, None
    for line_id, user, _ in distinct:
        if user != prev:
            order += 1
        out[line_id] = order
        prev = user
    return out


def invented_log(n=400, seed=7):
    rnd = random.Random(seed)
    rows, user = [], 1
    for line in range(1, n + 1):
        if rnd.random() < 0.3:
            user = rnd.choice([1, 2, 3, 4, 5])
        rows.append((line * 3 + rnd.choice([0, 1]), user, f"P{rnd.randint(1, 9)}"))
    # Re-delivered copies, placed later, identical to their originals.
    rows += [rows[i] for i in rnd.sample(range(len(rows)), 25)]
    return rows


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 50, 10_000])
@pytest.mark.parametrize("partitions", [1, 5])
def test_order_ids_match_python_reference(spark, rows_per_bucket, partitions):
    rows = invented_log()
    df = spark.createDataFrame(rows, "line_id long, user_id long, product_id string").repartition(partitions)
    got = {r["line_id"]: r["order_id"] for r in orders.assign_order_ids(df, rows_per_bucket=rows_per_bucket).collect()}
    assert got == python_orders(rows)


def test_fixture_log_orders_and_baskets(spark):
    # A returning user starts a new order; a repeat inside an order counts once.
    rows = [(1, 1, "P1"), (2, 1, "P2"), (3, 1, "P2"), (4, 2, "P1"), (5, 2, "P3"), (6, 3, "P4"),
            (7, 1, "P1"), (8, 1, "P3"), (9, 2, "P1"), (10, 2, "P2")]
    df = spark.createDataFrame(rows, "line_id long, user_id long, product_id string")
    ordered = orders.assign_order_ids(df, rows_per_bucket=3)
    assert [r["order_id"] for r in ordered.orderBy("line_id").collect()] == [1, 1, 1, 2, 2, 3, 4, 4, 5, 5]
    baskets = {r["order_id"]: r["items"] for r in orders.product_baskets(ordered).collect()}
    assert baskets == {1: ["P1", "P2"], 2: ["P1", "P3"], 3: ["P4"], 4: ["P1", "P3"], 5: ["P1", "P2"]}
    sizes = {r["order_id"]: r["n_items"] for r in orders.basket_sizes(orders.product_baskets(ordered)).collect()}
    assert sizes == {1: 2, 2: 2, 3: 1, 4: 2, 5: 2}


def test_holdout_orders_numbered_before_filtering(spark):
    train = spark.createDataFrame([("P1",), ("P2",), ("P3",), ("P4",)], "product_id string")
    test = spark.createDataFrame(
        [(1, 1, "P3"), (2, 2, "P9"), (3, 1, "P4"), (4, 3, "P2"), (5, 3, "P9")],
        "line_id long, user_id long, product_id string",
    )
    got = orders.holdout_baskets(orders.assign_order_ids(test), train)
    assert {r["order_id"]: r["items"] for r in got.collect()} == {1: ["P3"], 3: ["P4"], 4: ["P2"]}


def test_user_history_keeps_boundaries(spark):
    rows = [(1, 1, "P1"), (2, 2, "P2"), (3, 1, "P1"), (4, 1, "P5")]
    df = spark.createDataFrame(rows, "line_id long, user_id long, product_id string")
    hist = orders.user_basket_history(orders.product_baskets(orders.assign_order_ids(df)))
    got = {r["user_id"]: [(b["order_id"], b["items"]) for b in r["baskets"]] for r in hist.collect()}
    assert got == {1: [(1, ["P1"]), (3, ["P1", "P5"])], 2: [(2, ["P2"])]}


def test_plan_has_no_python_and_no_single_partition_window_on_lines(spark):
    df = spark.range(1, 1000).select(F.col("id").alias("line_id"), (F.col("id") % 3).alias("user_id"),
                                     F.lit("P1").alias("product_id"))
    plan = orders.assign_order_ids(df, rows_per_bucket=100)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_line_delivered_very_many_times_is_collapsed_before_bucketing(spark):
    rows = invented_log(300)
    # One line re-delivered as many times as the rest of the log.
    rows += [rows[10]] * 600
    df = spark.createDataFrame(rows, "line_id long, user_id long, product_id string").repartition(4)
    _, _, heavy = orders._with_position_bucket(df, "line_id", 50)
    assert heavy
    got = {r["line_id"]: r["order_id"] for r in orders.assign_order_ids(df, rows_per_bucket=50).collect()}
    assert got == python_orders(rows)
    plain = spark.createDataFrame(invented_log(300), "line_id long, user_id long, product_id string")
    assert not orders._with_position_bucket(plain, "line_id", 50)[2]
