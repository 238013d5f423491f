"""k-means against a NumPy Lloyd's run from the same seeded users."""

import hashlib

import numpy as np

from tillsight.operators import segments
from tillsight.plans import inputs
from tillsight.plans import segments as segment_plans


def seeds_of(user_ids, k, seed):
    return sorted(user_ids, key=lambda u: hashlib.md5(f"{seed}:{u}".encode()).hexdigest())[:k]


def lloyd(x, centroids, max_iter=100):
    c = centroids.copy()
    for _ in range(max_iter):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            if (a == j).any():
                new[j] = x[a == j].mean(axis=0)
        if np.array_equal(new, c):
            break
        c = new
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1), c


def test_ties_go_to_lower_cluster(spark):
    pts = spark.createDataFrame([(1, [5.0, 1.0]), (2, [0.0, 0.0])], "user_id long, features array<double>")
    got = {r["user_id"]: (r["cluster"], r["sq_distance"]) for r in
           segments.assign_dense(pts, [[0.0, 1.0], [10.0, 1.0]]).collect()}
    assert got == {1: (0, 25.0), 2: (0, 1.0)}


def test_category_kmeans_matches_numpy(spark, sf001):
    vectors = segment_plans.category_vectors(spark, sf001)
    rows = sorted((r["user_id"], r["features"]) for r in vectors.collect())
    ids = [u for u, _ in rows]
    x = np.array([f for _, f in rows], dtype=float)
    k = 5
    seed_ids = seeds_of(ids, k, 1992)
    start = np.array([x[ids.index(u)] for u in seed_ids])
    want_a, want_d, want_c = lloyd(x, start)
    res = segments.kmeans_dense(vectors, k, 1992)
    got = {r["user_id"]: (r["cluster"], r["sq_distance"]) for r in res.assignment.collect()}
    assert [got[u][0] for u in ids] == list(want_a)
    assert np.allclose([got[u][1] for u in ids], want_d)
    assert np.allclose(np.array(res.centroids), want_c)
    # Total squared distance never rises between rounds, and the last round's
    # cost is that of the reported assignment.
    assert len(res.costs) == res.rounds
    assert all(b <= a + 1e-9 for a, b in zip(res.costs, res.costs[1:]))
    assert np.isclose(res.costs[-1], want_d.sum())


def test_sparse_product_kmeans_matches_dense_numpy(spark, sf001):
    items = inputs.train_lines(spark, sf001, "user_id", "product_id").select("user_id", "product_id").distinct()
    pairs = items.collect()
    users = sorted({r["user_id"] for r in pairs})
    prods = sorted({r["product_id"] for r in pairs})
    x = np.zeros((len(users), len(prods)))
    for r in pairs:
        x[users.index(r["user_id"]), prods.index(r["product_id"])] = 1.0
    k = 4
    start = np.array([x[users.index(u)] for u in seeds_of(users, k, 191)])
    want_a, want_d, _ = lloyd(x, start)
    res = segments.kmeans_sparse(items, k, 191)
    got = {r["user_id"]: (r["cluster"], r["sq_distance"]) for r in res.assignment.collect()}
    assert [got[u][0] for u in users] == list(want_a)
    assert np.allclose([got[u][1] for u in users], want_d, atol=1e-9)


def test_dispersion_and_members(spark):
    a = spark.createDataFrame([(1, 0, 1.0), (2, 0, 4.0), (3, 1, 9.0)], "user_id long, cluster int, sq_distance double")
    disp = {r["cluster"]: (r["n_users"], r["total_distance"], r["overall_mean_distance"])
            for r in segments.cluster_dispersion(a).collect()}
    assert disp == {0: (2, 3.0, 2.0), 1: (1, 3.0, 2.0)}
    members = {r["cluster"]: r["users"] for r in segments.cluster_members(a).collect()}
    assert members == {0: [1, 2], 1: [3]}


def test_centroid_mix_ranks(spark):
    cents = segments.centroids_frame(spark, [[1.0, 3.0, 0.0], [0.0, 0.0, 0.0]])
    got = {(r["cluster"], r["category"]): (r["pct"], r["rank"]) for r in segments.centroid_category_mix(cents).collect()}
    assert got[(0, 2)] == (75.0, 1) and got[(0, 1)] == (25.0, 2) and got[(0, 3)] == (0.0, 3)
    assert got[(1, 1)] == (None, 1)


def test_cost_trace_never_rises(spark, sf001):
    rows = segment_plans.kmeans_cost_trace(spark, sf001, k=5).orderBy("round").collect()
    costs = [r["total_sq_distance"] for r in rows]
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    assert all(r["moved"] for r in rows[:-1])


def test_sparse_broadcast_and_join_rounds_agree(spark, sf001):
    items = inputs.train_lines(spark, sf001, "user_id", "product_id").select("user_id", "product_id").distinct()
    small = segments.kmeans_sparse(items, 4, 191)
    joined = segments.kmeans_sparse(items, 4, 191, max_matrix_bytes=0)
    a = {r["user_id"]: (r["cluster"], r["sq_distance"]) for r in small.assignment.collect()}
    b = {r["user_id"]: (r["cluster"], r["sq_distance"]) for r in joined.assignment.collect()}
    assert a.keys() == b.keys() and all(a[u][0] == b[u][0] for u in a)
    assert np.allclose([a[u][1] for u in a], [b[u][1] for u in a], atol=1e-9)
    assert (small.rounds, small.converged) == (joined.rounds, joined.converged)
    ea = {(r["cluster"], r["product_id"]): r["value"] for r in small.entries.collect()}
    eb = {(r["cluster"], r["product_id"]): r["value"] for r in joined.entries.collect()}
    assert ea.keys() == eb.keys() and all(np.isclose(ea[x], eb[x]) for x in ea)


def test_sparse_centroids_take_four_bytes_a_product(spark, monkeypatch):
    def join(*_):
        raise AssertionError("the centroids were joined, though they fit")

    monkeypatch.setattr(segments, "kmeans_sparse_join", join)
    items = spark.createDataFrame([(u, f"P{u * i % 7}") for u in range(1, 30) for i in range(1, 5)], "user_id long, product_id string")
    res = segments.kmeans_sparse(items, 3, 191, max_matrix_bytes=4 * 3 * 7)
    assert res.converged and res.assignment.count() == 29


def test_sparse_empty_clusters_keep_their_centroids(spark):
    # Three made-up users with the same two products: all seeds coincide, ties
    # send everyone to cluster 0, and clusters 1 and 2 stay empty.
    items = spark.createDataFrame(
        [(u, p) for u in (11, 12, 13) for p in ("A", "B")] + [(11, "A")], "user_id long, product_id string"
    )
    for limit in (segments.MAX_CENTROID_MATRIX_BYTES, 0):
        res = segments.kmeans_sparse(items, 5, 191, max_matrix_bytes=limit)
        got = {r["user_id"]: (r["cluster"], r["sq_distance"]) for r in res.assignment.collect()}
        assert got == {11: (0, 0.0), 12: (0, 0.0), 13: (0, 0.0)}
        assert res.converged and res.rounds == 1
        entries = sorted((r["cluster"], r["product_id"], r["value"]) for r in res.entries.collect())
        assert entries == [(j, p, 1.0) for j in range(3) for p in ("A", "B")]


def test_sweep_k_equals_separate_runs(spark, sf001):
    from pyspark.sql import functions as F

    got = {r["k"]: r["mean_distance"] for r in segment_plans.sweep_k(spark, sf001, ks=(2, 3)).collect()}
    vectors = segment_plans.category_vectors(spark, sf001)
    for k in (2, 3):
        res = segments.kmeans_dense(vectors, k, 1992)
        want = res.assignment.agg(F.avg(F.sqrt("sq_distance"))).first()[0]
        assert np.isclose(got[k], want)


def test_kmeans_tasks_need_no_package_on_executors(tmp_path):
    import os
    import subprocess
    import sys
    import textwrap

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        from tillsight.operators import segments
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", {str(tmp_path / "ckpt")!r}).getOrCreate())
        v = spark.createDataFrame([(1, [0.0, 0.0]), (2, [9.0, 9.0]), (3, [1.0, 0.0])], "user_id long, features array<double>")
        res = segments.kmeans_dense(v, 2, 1992)
        print(sorted((r["user_id"], r["cluster"]) for r in res.assignment.collect()))
        items = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "user_id long, product_id string")
        print(segments.kmeans_sparse(items, 2, 191).assignment.count())
        spark.stop()
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    lines = out.stdout.strip().splitlines()
    assert lines[-1] == "3" and len(eval(lines[-2])) == 3
