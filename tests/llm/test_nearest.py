import numpy as np
import pytest
from pyspark.sql import functions as F
from tillsight.llm.nearest import binary_code, nearest_codes

ITEM = "id long, code long, distance string, query string"


def nearest_by_hand(items: list, code: int, k: int) -> list:
    ranked = sorted(((code ^ c).bit_count(), i) for i, c in items if c is not None)[:k]
    return [(rank + 1, i, d) for rank, (d, i) in enumerate(ranked)]


@pytest.mark.parametrize("n_segments", [2, 4])
def test_results_equal_a_full_scan(spark, n_segments):
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 2**16, 1500).tolist() + [77] * 400 + [None]
    items = list(enumerate(codes))
    df = spark.createDataFrame([(i, c, "x", "y") for i, c in items], ITEM).repartition(4)
    got: dict = {}
    for r in nearest_codes(df, df.where("id % 100 = 0"), 10, 16, n_segments).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.item_id, r.distance))
    assert got.keys() == {i for i, c in items if i % 100 == 0 and c is not None}
    assert all(sorted(rows) == nearest_by_hand(items, codes[i], 10) for i, rows in got.items())


def test_few_items_far_away_are_all_found(spark):
    df = spark.createDataFrame([(1, 0, "", ""), (2, 2**8 - 1, "", ""), (2, 2**8 - 1, "", "")], ITEM)
    rows = nearest_codes(df, df.where("id = 1"), 10, 8, 2).collect()
    assert sorted((r.item_id, r.distance) for r in rows) == [(1, 0), (2, 8), (2, 8)]
    assert nearest_codes(df.limit(0), df, 10, 8, 2).count() == nearest_codes(df, df.limit(0), 10, 8, 2).count() == 0


def test_codes_of_close_vectors_are_close(spark):
    rng = np.random.default_rng(6)
    v = rng.standard_normal(64)
    rows = [(0, v.tolist()), (1, (v + 0.05 * rng.standard_normal(64)).tolist()), (2, (-v).tolist()), (3, None), (4, []), (5, [1.0, None])]
    df = spark.createDataFrame(rows, "id long, v array<float>").select("id", binary_code(F.col("v")).alias("code"))
    code = {r.id: r.code for r in df.collect()}
    assert (code[0] ^ code[1]).bit_count() <= 4 and (code[0] ^ code[2]).bit_count() == 32
    assert code[3] is None and code[4] == 0
