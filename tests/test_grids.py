"""Segment profiles with their zero shares, and ordered numbering of whole rows."""

from pyspark.sql import functions as F

from tillsight.operators.indexing import ordered_index
from tillsight.operators.segments import profile_grid


def test_profile_grid_has_every_value_for_every_segment(spark):
    # User 3 has two ages; a missing city is a value of its own.
    cluster = {1: 0, 2: 0, 3: 2}
    values = [(1, "age", "0-17"), (2, "age", "26-35"), (3, "age", "26-35"), (3, "age", "55+"), (1, "city", None), (2, "city", "A"), (3, "city", None)]
    grid = profile_grid(
        spark.createDataFrame(list(cluster.items()), "user_id long, cluster int"),
        spark.createDataFrame(values, "user_id long, dimension string, value string"),
        [0, 2],
    )
    got = {(r["cluster"], r["dimension"], r["value"]): (r["n_users"], r["cluster_size"], r["pct"]) for r in grid.collect()}
    expected = {}
    for c in (0, 2):
        members = [u for u in cluster if cluster[u] == c]
        for dimension, value in {v[1:] for v in values}:
            n = sum((u, dimension, value) in values for u in members)
            expected[c, dimension, value] = (n, len(members), 100.0 * n / len(members))
    assert got == expected


def test_rows_are_numbered_without_gaps_after_a_shuffle(spark):
    rows = spark.range(60_000).select((F.col("id") * 7).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("other")).distinct()
    numbered = ordered_index(rows, "key", "index", partitions=16)
    assert numbered.count() == 60_000 and numbered.where(F.col("index") * 7 != F.col("key")).count() == 0
