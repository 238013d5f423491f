"""Customer segmentation queries and the segmentation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import profiles, segments
from tillsight.plans import inputs
from tillsight.plans.output import run_dir, write_table
from tillsight.sources import logs

_SLOTS = ("category_1", "category_2", "category_3")
PROFILE_DIMENSIONS = ("occupation", "city_category", "stay_years", "age")


def category_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_category_vectors(inputs.train_lines(spark, data_dir, "user_id", *_SLOTS))


def sample_seed_users(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1992) -> DataFrame:
    """The k seeded users whose category vectors start k-means."""
    return segments.sample_seed_users(category_vectors(spark, data_dir), k, seed)


def assign_clusters(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1992) -> DataFrame:
    """Every user assigned to the nearest seed vector."""
    vectors = category_vectors(spark, data_dir)
    seeds = segments.sample_seed_users(vectors, k, seed).orderBy("cluster").collect()
    return segments.assign_dense(vectors, [list(map(float, r["features"])) for r in seeds])


def cluster_centroids(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1992) -> DataFrame:
    """Centroids after one assignment to the seeds: member counts and means;
    empty clusters keep their seed."""
    vectors = category_vectors(spark, data_dir)
    seeds = segments.sample_seed_users(vectors, k, seed).orderBy("cluster").collect()
    cents = [list(map(float, r["features"])) for r in seeds]
    means = segments.dense_means(vectors, cents, len(cents[0]) if cents else 0)
    rows = [(j, means[j][0] if j in means else 0, means[j][1] if j in means else cents[j]) for j in range(len(cents))]
    return spark.createDataFrame(rows, "cluster INT, n_users BIGINT, features ARRAY<DOUBLE>")


def run_category_kmeans(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1992, max_iter: int = 100):
    return segments.kmeans_dense(category_vectors(spark, data_dir), k, seed, max_iter)


def kmeans_cost_trace(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1992) -> DataFrame:
    """Category k-means, one row per round: the total squared distance of
    the users to their nearest centroid at the start of the round, and
    whether the centroids moved in that round. Lloyd's rounds never raise the
    total, so a rise flags a broken assignment or update step."""
    res = run_category_kmeans(spark, data_dir, k, seed)
    rows = [
        (i + 1, float(c), not (res.converged and i + 1 == res.rounds))
        for i, c in enumerate(res.costs)
    ]
    return spark.createDataFrame(rows, "round INT, total_sq_distance DOUBLE, moved BOOLEAN")


def segment_by_category(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1992) -> DataFrame:
    """Final cluster and squared distance per user, category k-means."""
    return run_category_kmeans(spark, data_dir, k, seed).assignment


def segment_by_product(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 191) -> DataFrame:
    """Final cluster and squared distance per user, binary product k-means."""
    items = inputs.train_lines(spark, data_dir, "user_id", "product_id").select("user_id", "product_id")
    return segments.kmeans_sparse(items, k, seed).assignment


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each category segment."""
    return segments.cluster_members(segment_by_category(spark, data_dir))


def cluster_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-distance totals per segment and the overall mean."""
    return segments.cluster_dispersion(segment_by_category(spark, data_dir))


def sweep_k(spark: SparkSession, data_dir: str, ks=(5, 15, 20), seed: int = 1992) -> DataFrame:
    """Mean distance to centroid for each k (an elbow table)."""
    # One checkpoint of the vectors serves every k.
    vectors = segments.prepare_vectors(category_vectors(spark, data_dir))
    rows = []
    for k in ks:
        res = segments.kmeans_dense(vectors, k, seed, prepared=True)
        mean = res.assignment.agg(F.avg(F.sqrt("sq_distance"))).first()[0]
        rows.append((int(k), float(mean) if mean is not None else None))
    vectors.unpersist()
    return spark.createDataFrame(rows, "k INT, mean_distance DOUBLE")


def _user_values(spark, data_dir, dims):
    lines = inputs.train_lines(spark, data_dir, "user_id", *dims)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    ).alias("dv")
    return lines.select("user_id", stacked).select("user_id", "dv.dimension", "dv.value").distinct()


def cluster_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each segment's members per occupation, city, stay and age value."""
    res = run_category_kmeans(spark, data_dir)
    clusters = sorted(j for j, n in res.sizes.items() if n > 0)
    grid = segments.profile_grid(res.assignment, _user_values(spark, data_dir, PROFILE_DIMENSIONS), clusters)
    return grid.select("cluster", "dimension", "value", "n_users", "cluster_size", "pct")


def centroid_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mix of each final centroid, ranked."""
    res = run_category_kmeans(spark, data_dir)
    return segments.centroid_category_mix(segments.centroids_frame(spark, res.centroids))


def category_segmentation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 k: int = 5, seed: int = 1992) -> DataFrame:
    """Segmentation job: k-means with k 5, then write member lists,
    centroids and the overall mean distance, and report the occupation
    profile and total distance per segment."""
    out = run_dir(spark, "category_segmentation", out_dir)
    res = run_category_kmeans(spark, data_dir, k, seed)
    assignment = write_table(res.assignment, f"{out}/assignment")
    write_table(segments.cluster_members(assignment), f"{out}/members")
    write_table(segments.centroids_frame(spark, res.centroids), f"{out}/centroids")
    disp = segments.cluster_dispersion(assignment)
    write_table(disp.select(F.first("overall_mean_distance").alias("overall_mean_distance")), f"{out}/mean_distance")
    clusters = sorted(j for j, n in res.sizes.items() if n > 0)
    grid = segments.profile_grid(assignment, _user_values(spark, data_dir, ("occupation",)), clusters)
    report = grid.join(disp.select("cluster", "total_distance"), "cluster").select(
        "cluster", F.col("value").alias("occupation"), "n_users", "cluster_size", "pct", "total_distance"
    )
    return write_table(report, f"{out}/report")


def assign_new_users_to_segments(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1992) -> DataFrame:
    """Hold-out users unseen in training placed into the training segments,
    from their own hold-out category counts."""
    res = run_category_kmeans(spark, data_dir, k, seed)
    test = logs.distinct_lines(logs.holdout_log(spark, data_dir), "user_id", *_SLOTS)
    new = test.join(logs.purchase_log(spark, data_dir).select("user_id").distinct(), "user_id", "left_anti")
    return segments.assign_dense(profiles.user_category_vectors(new), res.centroids)
