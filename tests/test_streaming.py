"""Streaming jobs on invented arrival files: copies arriving later, a stop
and restart after every arrival, and replayed batches."""

import datetime as dt

from pyspark.sql import functions as F

from tillsight.operators import orders
from tillsight.sources.logs import HOLDOUT_SCHEMA, PURCHASE_SCHEMA
from tillsight.streaming import basket_upsert, hourly_sales, order_ids, unseen_alerts

T0 = dt.datetime(2026, 9, 1, 10, 0, 0)


def line(i, user, product, minutes, purchase=100):
    return (i, T0 + dt.timedelta(minutes=minutes), user, product, "F", "26-35", 1, "A", "1", 0, 5, None, None, purchase)


# Invented log: user 1 returns after user 2; an order spans arrivals 1 and
# 2; lines 2 and 5 are delivered again in later arrivals; line 7 is 30 hours
# late.
ARRIVALS = [
    [line(1, 1, "P1", 0), line(2, 1, "P2", 1), line(3, 2, "P1", 2)],
    [line(4, 2, "P3", 3), line(2, 1, "P2", 1), line(5, 1, "P1", 70)],
    [line(6, 1, "P4", 71), line(5, 1, "P1", 70), line(7, 3, "P9", -1800, 50)],
]


def all_lines():
    return {r[0]: r for a in ARRIVALS for r in a}


def replay(spark, tmp_path, run):
    src = str(tmp_path / "arrivals")
    result = None
    for rows in ARRIVALS:
        spark.createDataFrame(rows, PURCHASE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        result = run(src, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    return result


def test_order_ids_across_restarts(spark, tmp_path):
    got = replay(spark, tmp_path, lambda s, o, c: order_ids.stream_order_ids(spark, s, o, c))
    batch = orders.assign_order_ids(spark.createDataFrame(list(all_lines().values()), PURCHASE_SCHEMA))
    want = {r["line_id"]: r["order_id"] for r in batch.collect()}
    assert {r["line_id"]: r["order_id"] for r in got.collect()} == want == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 3, 7: 4}


def test_order_id_batch_replay_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "out")
    df = spark.createDataFrame(ARRIVALS[0], PURCHASE_SCHEMA)
    order_ids.number_batch(spark, df, 0, out)
    order_ids.number_batch(spark, spark.createDataFrame(ARRIVALS[1], PURCHASE_SCHEMA), 1, out)
    order_ids.number_batch(spark, spark.createDataFrame(ARRIVALS[1], PURCHASE_SCHEMA), 1, out)
    got = {r["line_id"]: r["order_id"] for r in spark.read.parquet(f"{out}/orders").collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3}


def test_basket_upsert_merges_continued_orders(spark, tmp_path):
    got = replay(spark, tmp_path, lambda s, o, c: basket_upsert.stream_basket_upsert(spark, s, o, c))
    rows = {r["order_id"]: (r["user_id"], r["items"], r["n_lines"]) for r in got.collect()}
    assert rows == {1: (1, ["P1", "P2"], 2), 2: (2, ["P1", "P3"], 2), 3: (1, ["P1", "P4"], 2), 4: (3, ["P9"], 1)}


def test_basket_upsert_survives_a_stop_between_its_writes(spark, tmp_path):
    store = str(tmp_path / "store")
    batches = [spark.createDataFrame(rows, PURCHASE_SCHEMA) for rows in ARRIVALS]
    for i, batch in enumerate(batches):
        basket_upsert.upsert_batch(spark, batch, store, i)
    table = sorted(basket_upsert.baskets_table(spark, store).collect())
    # A stop after the closed orders were written: the batch's open order is not there yet.
    stopped = str(tmp_path / "stopped")
    basket_upsert.upsert_batch(spark, batches[0], stopped, 0)
    basket_upsert.upsert_batch(spark, batches[1], stopped, 1)
    before = sorted(basket_upsert.baskets_table(spark, stopped).collect())
    spark.read.parquet(f"{store}/closed/batch_id=2").write.parquet(f"{stopped}/closed/batch_id=2")
    assert sorted(basket_upsert.baskets_table(spark, stopped).collect()) == before
    for _ in range(2):
        basket_upsert.upsert_batch(spark, batches[2], stopped, 2)
        assert sorted(basket_upsert.baskets_table(spark, stopped).collect()) == table


def test_new_lines_out_of_order_are_set_aside(spark, tmp_path):
    out = str(tmp_path / "out")
    order_ids.number_batch(spark, spark.createDataFrame([line(1, 1, "P1", 0), line(5, 1, "P2", 1)], PURCHASE_SCHEMA), 0, out)
    order_ids.number_batch(spark, spark.createDataFrame([line(3, 2, "P1", 2), line(5, 1, "P2", 1)], PURCHASE_SCHEMA), 1, out)
    assert [r.line_id for r in spark.read.parquet(f"{out}/late_lines").collect()] == [3]


def test_hourly_sales_counts_late_lines_once(spark, tmp_path):
    got = replay(spark, tmp_path, lambda s, o, c: hourly_sales.stream_hourly_sales(spark, s, o, c))
    rows = {r["window_start"]: (r["revenue"], r["n_lines"], r["n_users"]) for r in got.collect()}
    assert rows == {
        dt.datetime(2026, 8, 31, 4, 0): (50, 1, 1),
        dt.datetime(2026, 9, 1, 10, 0): (400, 4, 2),
        dt.datetime(2026, 9, 1, 11, 0): (200, 2, 1),
    }


def test_hourly_sales_read_each_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    batch = spark.createDataFrame(ARRIVALS[0], PURCHASE_SCHEMA).select("logged_at", "user_id", "purchase")
    hourly_sales.apply_batch(spark, batch.mapInPandas(counted, batch.schema), 0, str(tmp_path / "out"))
    assert read.value == len(ARRIVALS[0])


def test_unseen_product_alerts_once(spark, tmp_path):
    train = spark.createDataFrame([line(1, 1, "P1", 0)], PURCHASE_SCHEMA)
    src, out, ckpt = str(tmp_path / "h"), str(tmp_path / "o"), str(tmp_path / "c")
    hold = [
        [(10, T0, 1, "P7", None, None, None, None, None, None, None, None, None),
         (11, T0, 1, "P1", None, None, None, None, None, None, None, None, None)],
        [(12, T0 - dt.timedelta(hours=5), 2, "P7", None, None, None, None, None, None, None, None, None),
         (10, T0, 1, "P7", None, None, None, None, None, None, None, None, None),
         (13, T0, 2, "P8", None, None, None, None, None, None, None, None, None)],
    ]
    result = None
    for rows in hold:
        spark.createDataFrame(rows, HOLDOUT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        result = unseen_alerts.stream_unseen_products(spark, train, src, out, ckpt)
    got = {r["product_id"]: (r["first_line_id"], r["n_lines"]) for r in result.collect()}
    assert got == {"P7": (10, 2), "P8": (13, 1)}
    alerts = unseen_alerts.alerts(spark, out).groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r["product_id"]: r["n"] for r in alerts} == {"P7": 1, "P8": 1}
