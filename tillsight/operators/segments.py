"""Customer segmentation with Lloyd's k-means from seeded users.

Seeds are the k users with the smallest MD5 of '<seed>:<user_id>'. Each
round assigns every user to the nearest centroid by squared Euclidean
distance (ties to the lower cluster number) and moves each centroid to its
members' mean; an empty cluster keeps its centroid. The loop stops when no
centroid moves or after ``max_iter`` rounds.

Dense category vectors: the k centroids (k x 20 numbers) travel with the
task; every Arrow batch of user vectors is scored with NumPy and folded into
per-cluster counts and sums before the shuffle, so a round is one pass over
the user vectors, at most k rows per batch cross the network, and only the
k new centroids reach the driver.

Sparse product vectors: users are never densified; the distance is
``|x| - 2 * sum(c[p] for p in x) + |c|^2``. When the k x products centroid
matrix is small enough it is broadcast and each round is one pass over
per-user product lists, in which only users who change their cluster send
their products on; otherwise centroids are a long table
``(cluster, product_id, value)`` joined on product.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.columns import md5_rank_key
from tillsight.operators.indexing import ordered_index
from tillsight.workspace import cut_lineage

# The task functions travel with the job: executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def seed_users(users: DataFrame, k: int, seed: int) -> DataFrame:
    """The ``k`` users with the smallest seeded MD5, numbered 0..k-1 in that
    order. A top-k: each task keeps its k best before the merge."""
    keyed = users.withColumn("_h", md5_rank_key(seed, "user_id"))
    top = keyed.orderBy("_h").limit(k)
    return top.withColumn("cluster", (F.row_number().over(Window.orderBy("_h")) - 1).cast("int")).drop("_h")


def sample_seed_users(vectors: DataFrame, k: int = 20, seed: int = 1992) -> DataFrame:
    """``(cluster, user_id, features)`` of the seed users."""
    return seed_users(vectors, k, seed).select("cluster", "user_id", "features")


def _nearest_centroid(centroids: list[list[float]]):
    """A task-side function mapping an ``n x d`` matrix to the nearest
    centroid of each row (ties to the lower number) and its squared
    Euclidean distance, summed over the dimensions in order. It only needs
    NumPy on the executors."""
    c = np.asarray(centroids, dtype=float)

    def nearest(x):
        d = np.zeros((x.shape[0], c.shape[0]))
        for i in range(c.shape[1]):
            diff = x[:, i, None] - c[None, :, i]
            d += diff * diff
        j = d.argmin(axis=1) if len(x) else np.zeros(0, dtype=np.int64)
        return j, d[np.arange(len(j)), j]

    return nearest


def assign_dense(vectors: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Nearest centroid and squared distance for every user. Each Arrow
    batch of ``(user_id, features)`` is scored against the k centroids with
    NumPy; the centroids travel in the task closure."""
    nearest = _nearest_centroid(centroids)
    dims = len(centroids[0])
    id_type = vectors.schema["user_id"].dataType.simpleString()

    def score(batches):
        for batch in batches:
            x = np.stack(batch["features"].to_numpy()).astype(float) if len(batch) else np.zeros((0, dims))
            j, d = nearest(x)
            yield pd.DataFrame({"user_id": batch["user_id"], "cluster": j.astype("int32"), "sq_distance": d})

    return vectors.select("user_id", "features").mapInPandas(
        score, f"user_id {id_type}, cluster INT, sq_distance DOUBLE"
    )


def dense_means(
    vectors: DataFrame, centroids: list[list[float]], dims: int
) -> dict[int, tuple[int, list[float], float]]:
    """Assign and average in one pass: every batch emits per-cluster member
    counts, vector sums and squared distances (at most k rows), Spark adds
    them up, and only the k totals reach the driver. Returns ``cluster ->
    (members, mean vector, total squared distance)`` for non-empty
    clusters."""
    nearest = _nearest_centroid(centroids)
    k = len(centroids)

    def partial_sums(batches):
        for batch in batches:
            if len(batch) == 0:
                continue
            x = np.stack(batch["features"].to_numpy()).astype(float)
            j, d = nearest(x)
            n = np.bincount(j, minlength=k)
            out = {"cluster": np.arange(k, dtype="int32"), "n": n.astype("int64"),
                   "cost": np.bincount(j, weights=d, minlength=k)}
            for i in range(dims):
                out[f"s{i}"] = np.bincount(j, weights=x[:, i], minlength=k)
            part = pd.DataFrame(out)
            yield part[part["n"] > 0]

    schema = "cluster INT, n BIGINT, cost DOUBLE, " + ", ".join(f"s{i} DOUBLE" for i in range(dims))
    totals = (
        vectors.select("features")
        .mapInPandas(partial_sums, schema)
        .groupBy("cluster")
        .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(dims)])
        .collect()
    )
    return {
        r["cluster"]: (r["n"], [float(r[f"s{i}"]) / r["n"] for i in range(dims)], float(r["cost"]))
        for r in totals
    }


@dataclass
class DenseResult:
    assignment: DataFrame
    centroids: list[list[float]]
    sizes: dict[int, int]
    rounds: int
    converged: bool
    costs: list[float]


def kmeans_dense(vectors: DataFrame, k: int = 20, seed: int = 1992, max_iter: int = 100,
                 prepared: bool = False) -> DenseResult:
    """Lloyd's k-means on ``(user_id, features)`` from seeded users.

    The vectors are checkpointed once; each round is one aggregation job.
    Returns the last round's assignment with distances to the centroids it
    used, and per round the total squared distance of the users to their
    nearest centroid at the start of the round (``costs``), from the same
    pass. With ``prepared`` the caller has already checkpointed and
    persisted ``(user_id, features)`` (several runs over the same vectors).
    """
    if not prepared:
        # Checkpointed for recovery, and kept in memory (spilling to disk)
        # while the rounds re-read it.
        vectors = prepare_vectors(vectors)
    seeds = sample_seed_users(vectors, k, seed).orderBy("cluster").collect()
    centroids = [list(map(float, r["features"])) for r in seeds]
    dims = len(centroids[0]) if centroids else 0
    costs: list[float] = []
    rounds, converged, sizes = 0, False, {}
    for rounds in range(1, max_iter + 1):
        means = dense_means(vectors, centroids, dims)
        costs.append(sum(m[2] for m in means.values()))
        sizes = {j: means[j][0] if j in means else 0 for j in range(len(centroids))}
        moved = [means[j][1] if j in means else centroids[j] for j in range(len(centroids))]
        if moved == centroids:
            converged = True
            break
        if rounds == max_iter:
            break
        centroids = moved
    if not prepared:
        vectors.unpersist()
    return DenseResult(assign_dense(vectors, centroids), centroids, sizes, rounds, converged, costs)


def prepare_vectors(vectors: DataFrame) -> DataFrame:
    """``(user_id, features)`` checkpointed to the shared folder and kept in
    memory (spilling to disk) for repeated passes."""
    return cut_lineage(vectors.select("user_id", "features")).persist(StorageLevel.MEMORY_AND_DISK)


def centroids_frame(spark: SparkSession, centroids: list[list[float]]) -> DataFrame:
    """The k final centroids as a small table ``(cluster, features)``."""
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType()), T.StructField("features", T.ArrayType(T.DoubleType()))]
    )
    return spark.createDataFrame([(j, c) for j, c in enumerate(centroids)], schema)


def cluster_members(assignment: DataFrame) -> DataFrame:
    """Size and ascending member list of each non-empty cluster."""
    return assignment.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_users"), F.sort_array(F.collect_list("user_id")).alias("users")
    )


def cluster_dispersion(assignment: DataFrame) -> DataFrame:
    """Per cluster the sum of plain distances to the centroid, and the mean
    distance over all users on every row."""
    per = assignment.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum(F.sqrt("sq_distance")).alias("total_distance")
    )
    w = Window.partitionBy()
    return per.withColumn(
        "overall_mean_distance", F.sum("total_distance").over(w) / F.sum("n_users").over(w)
    )


def profile_grid(assignment: DataFrame, user_values: DataFrame, clusters: list[int]) -> DataFrame:
    """Share of each cluster's members per (dimension, value), zero rows
    included. ``user_values`` holds distinct ``(user_id, dimension, value)``.
    The zero grid is generated from the k cluster numbers per value row, not
    by a join."""
    sizes = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    counts = (
        user_values.join(assignment.select("user_id", "cluster"), "user_id")
        .groupBy("cluster", "dimension", "value")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    values = user_values.select("dimension", "value").distinct()
    grid = values.select(
        F.explode(F.array(*[F.lit(c) for c in clusters])).alias("cluster"), "dimension", "value"
    )
    keys = [grid["cluster"] == counts["cluster"], grid["dimension"] == counts["dimension"],
            grid["value"].eqNullSafe(counts["value"])]
    filled = grid.join(counts, keys[0] & keys[1] & keys[2], "left").select(
        grid["cluster"], grid["dimension"], grid["value"], F.coalesce(counts["n_users"], F.lit(0)).alias("n_users")
    )
    return filled.join(F.broadcast(sizes), "cluster").withColumn(
        "pct", F.lit(100.0) * F.col("n_users") / F.col("cluster_size")
    )


def centroid_category_mix(centroids: DataFrame) -> DataFrame:
    """Each centroid entry as a percentage of the centroid's sum (null for a
    zero sum), ranked largest first, ties by category ascending."""
    long = centroids.select("cluster", F.posexplode("features").alias("pos", "v"))
    w = Window.partitionBy("cluster")
    pct = long.withColumn("category", (F.col("pos") + 1).cast("int")).withColumn(
        "pct", F.try_divide(F.lit(100.0) * F.col("v"), F.sum("v").over(w))
    )
    r = Window.partitionBy("cluster").orderBy(F.desc_nulls_last("pct"), F.asc("category"))
    return pct.withColumn("rank", F.row_number().over(r).cast("int")).select("cluster", "category", "pct", "rank")


# --- sparse binary vectors -------------------------------------------------


def _sparse_assign(user_items: DataFrame, norms: DataFrame, entries: DataFrame, csq: list[float]) -> DataFrame:
    """Nearest centroid for binary users: ``|x| - 2 dot + |c|^2`` per cluster,
    with dots from an equi-join of the user's products and centroid entries."""
    k = len(csq)
    dots = (
        user_items.join(entries, "product_id")
        .groupBy("user_id", "cluster")
        .agg(F.sum("value").alias("dot"))
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("cluster", "dot"))).alias("dots"))
    )
    with_dots = norms.join(dots, "user_id", "left")
    csq_lit = F.array(*[F.lit(float(x)).cast("double") for x in csq])
    dists = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda j: F.struct(
            (
                F.col("norm").cast("double")
                - F.lit(2.0) * F.coalesce(F.element_at(F.col("dots"), j), F.lit(0.0))
                + F.element_at(csq_lit, j + 1)
            ).alias("d"),
            j.alias("j"),
        ),
    )
    best = F.array_min(dists)
    return with_dots.select(
        "user_id", best["j"].cast("int").alias("cluster"), F.greatest(best["d"], F.lit(0.0)).alias("sq_distance")
    )


@dataclass
class SparseResult:
    assignment: DataFrame
    entries: DataFrame
    rounds: int
    converged: bool


# Largest k x products centroid matrix (4-byte entries) shipped to the
# executors as a broadcast; above it the join-based rounds run instead.
MAX_CENTROID_MATRIX_BYTES = 256 * 1024 * 1024


def kmeans_sparse(user_items: DataFrame, k: int = 20, seed: int = 191, max_iter: int = 100,
                  max_matrix_bytes: int = MAX_CENTROID_MATRIX_BYTES) -> SparseResult:
    """Lloyd's k-means on binary user-by-product incidence, kept sparse.

    ``user_items`` holds distinct ``(user_id, product_id)``. When the k x
    products centroid matrix fits ``max_matrix_bytes`` it is broadcast and
    each round is one pass over per-user product lists
    (:func:`kmeans_sparse_broadcast`); otherwise centroids stay a long table
    joined on product (:func:`kmeans_sparse_join`).
    """
    items = cut_lineage(user_items.select("user_id", "product_id").distinct())
    index = cut_lineage(ordered_index(items.select("product_id").distinct(), "product_id", "index"))
    n_products = index.count()
    if k * n_products * 4 <= max_matrix_bytes:
        return kmeans_sparse_broadcast(items, index, n_products, k, seed, max_iter)
    return kmeans_sparse_join(items, k, seed, max_iter)


def _squares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``|c|^2`` of each centroid, one row at a time."""
    return np.array([((row / size) ** 2).sum() for row, size in zip(counts, sizes)])


def _sparse_nearest(bc_centroids):
    """A task-side function scoring users given as product-index arrays
    against the broadcast centroids: ``|x| - 2 x.c + |c|^2`` per cluster,
    nearest first by distance then number. Centroids are ``k x P`` counts of
    members, the cluster sizes that divide them, and ``|c|^2``. Returns the
    cluster and squared distance per user. It only needs NumPy on the executors."""

    def nearest(lengths, idx, owner):
        counts, sizes, csq = bc_centroids.value
        n = len(lengths)
        d = np.empty((n, len(sizes)))
        for j in range(len(sizes)):
            dot = np.bincount(owner, weights=counts[j, idx] / sizes[j], minlength=n)
            d[:, j] = lengths - 2.0 * dot + csq[j]
        j = d.argmin(axis=1) if n else np.zeros(0, dtype=np.int64)
        return j, np.maximum(d[np.arange(n), j], 0.0)

    return nearest


def _flat(lists):
    """Lengths, flattened indices and their owners of product-index arrays."""
    lengths = np.fromiter((len(a) for a in lists), dtype=np.int64, count=len(lists))
    idx = np.concatenate(lists).astype(np.int64) if len(lists) else np.zeros(0, dtype=np.int64)
    return lengths, idx, np.repeat(np.arange(len(lists)), lengths)


def kmeans_sparse_broadcast(items: DataFrame, index: DataFrame, n_products: int, k: int = 20, seed: int = 191,
                            max_iter: int = 100) -> SparseResult:
    """Sparse k-means with the centroid matrix broadcast.

    Users are ``(user_id, indices)`` lists of product positions, built and
    checkpointed once. Each round every Arrow batch scores its users with
    NumPy against the last centroids and those before. Only users who change
    their cluster emit ``(cluster, product, n)``: their products leave one
    cluster's counts and join another's. Spark sums these changes, and the
    counts they lead to (the size the broadcast already allows) become the
    next centroids.
    """
    spark = items.sparkSession
    sc = spark.sparkContext
    vectors = cut_lineage(
        items.join(index, "product_id").groupBy("user_id").agg(F.sort_array(F.collect_list("index")).alias("indices"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    seeds = seed_users(vectors, k, seed).orderBy("cluster").collect()
    k = len(seeds)
    p = n_products
    # A centroid is the members' counts over the cluster's size; a seed is its own only member.
    cents, cent_sizes = np.zeros((k, p), dtype=np.int32), np.ones(k, dtype=np.int64)
    for r in seeds:
        cents[r["cluster"], list(r["indices"])] = 1
    members, sizes = np.zeros((k, p), dtype=np.int32), np.zeros(k, dtype=np.int64)
    id_type = vectors.schema["user_id"].dataType.simpleString()

    def changes(new, old):
        nearest, before = _sparse_nearest(new), _sparse_nearest(old) if old else None

        def partial_counts(batches):
            for batch in batches:
                if len(batch) == 0:
                    continue
                lengths, idx, owner = _flat(batch["indices"].to_numpy())
                j = nearest(lengths, idx, owner)[0]
                was = before(lengths, idx, owner)[0] if before else np.full(len(j), -1)
                moved = j != was
                for cluster, one in ((j, 1), (was, -1)) if before else ((j, 1),):
                    of = moved[owner]
                    keys, counts = np.unique(cluster[owner[of]] * p + idx[of], return_counts=True)
                    used, users = np.unique(cluster[moved], return_counts=True)
                    yield pd.DataFrame({
                        "cluster": np.concatenate([keys // p, used]).astype("int32"),
                        "product": np.concatenate([keys % p, np.full(len(used), -1)]).astype("int32"),
                        "n": one * np.concatenate([counts, users]).astype("int64"),
                    })

        totals = (
            vectors.select("indices")
            .mapInPandas(partial_counts, "cluster INT, product INT, n BIGINT")
            .groupBy("cluster", "product")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        return (totals.column("cluster").to_numpy(), totals.column("product").to_numpy(),
                totals.column("n").to_numpy())

    rounds, converged = 0, False
    bc, old = sc.broadcast((cents, cent_sizes, _squares(cents, cent_sizes))), None
    for rounds in range(1, max_iter + 1):
        cl, prod, n = changes(bc, old)
        is_size = prod < 0
        sizes[cl[is_size]] += n[is_size]
        m = ~is_size
        members[cl[m], prod[m]] += n[m].astype(np.int32)
        # An empty cluster keeps its centroid.
        moved = [j for j in range(k) if sizes[j] and not np.array_equal(members[j] / sizes[j], cents[j] / cent_sizes[j])]
        if not moved:
            converged = True
            break
        if rounds == max_iter:
            break
        # New arrays: the broadcast may still read the last ones.
        cents, cent_sizes = cents.copy(), cent_sizes.copy()
        cents[moved], cent_sizes[moved] = members[moved], sizes[moved]
        if old:
            old.unpersist()
        bc, old = sc.broadcast((cents, cent_sizes, _squares(cents, cent_sizes))), bc

    nearest = _sparse_nearest(bc)

    def score(batches):
        for batch in batches:
            j, d = nearest(*_flat(batch["indices"].to_numpy())) if len(batch) else (np.zeros(0), np.zeros(0))
            yield pd.DataFrame({"user_id": batch["user_id"], "cluster": j.astype("int32"), "sq_distance": d})

    assignment = cut_lineage(
        vectors.select("user_id", "indices").mapInPandas(score, f"user_id {id_type}, cluster INT, sq_distance DOUBLE")
    )
    vectors.unpersist()
    bc.unpersist()
    jj, pp = np.nonzero(cents)
    nonzero = spark.createDataFrame(
        pd.DataFrame({"cluster": jj.astype("int32"), "index": pp.astype("int32"), "value": cents[jj, pp] / cent_sizes[jj]}),
        "cluster INT, index INT, value DOUBLE",
    )
    entries = nonzero.join(index, "index").select("cluster", "product_id", "value")
    return SparseResult(assignment, entries, rounds, converged)


def kmeans_sparse_join(user_items: DataFrame, k: int = 20, seed: int = 191, max_iter: int = 100) -> SparseResult:
    """Sparse k-means with centroids as a long table ``(cluster, product_id,
    value)``: dots come from an equi-join on product, and entries are
    checkpointed each round so the plan does not grow. For catalogues whose
    centroid matrix is too large to broadcast."""
    user_items = cut_lineage(user_items.select("user_id", "product_id").distinct())
    norms = cut_lineage(user_items.groupBy("user_id").agg(F.count(F.lit(1)).alias("norm")))
    seeds = seed_users(norms.select("user_id"), k, seed)
    k = seeds.count()
    entries = cut_lineage(
        user_items.join(seeds.select("user_id", "cluster"), "user_id").select(
            "cluster", "product_id", F.lit(1.0).alias("value")
        )
    )
    rounds, converged = 0, False
    for rounds in range(1, max_iter + 1):
        csq_rows = entries.groupBy("cluster").agg(F.sum(F.col("value") * F.col("value")).alias("s")).collect()
        csq_map = {r["cluster"]: float(r["s"]) for r in csq_rows}
        csq = [csq_map.get(j, 0.0) for j in range(k)]
        assignment = cut_lineage(_sparse_assign(user_items, norms, entries, csq))
        sizes = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
        moved_nonempty = (
            user_items.join(assignment.select("user_id", "cluster"), "user_id")
            .groupBy("cluster", "product_id").agg(F.count(F.lit(1)).alias("c"))
            .join(sizes, "cluster")
            .select("cluster", "product_id", (F.col("c") / F.col("size")).alias("value"))
        )
        # Empty clusters keep their entries.
        kept = entries.join(sizes.select("cluster"), "cluster", "left_anti")
        new_entries = cut_lineage(moved_nonempty.unionByName(kept))
        diff = new_entries.alias("n").join(
            entries.alias("o"),
            (F.col("n.cluster") == F.col("o.cluster")) & (F.col("n.product_id") == F.col("o.product_id")),
            "full_outer",
        ).where(~F.coalesce(F.col("n.value") == F.col("o.value"), F.lit(False)))
        if diff.limit(1).count() == 0:
            converged = True
            break
        if rounds == max_iter:
            break
        entries = new_entries
    return SparseResult(assignment, entries, rounds, converged)


__all__ = [
    "seed_users",
    "sample_seed_users",
    "assign_dense",
    "dense_means",
    "kmeans_dense",
    "prepare_vectors",
    "centroids_frame",
    "cluster_members",
    "cluster_dispersion",
    "profile_grid",
    "centroid_category_mix",
    "kmeans_sparse",
    "kmeans_sparse_broadcast",
    "kmeans_sparse_join",
]
