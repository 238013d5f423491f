"""User and cohort profiles: demographics, codes, category and signature
counts, incidence vectors.

Demographic values are taken as stored (no trimming or case folding) and a
null is a value of its own, so cohort keys are compared null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import CATEGORY_DOMAIN, age_code, gender_code, stay_code
from tillsight.operators.catalog import explode_categories
from tillsight.operators.indexing import ordered_index
from tillsight.sources.logs import DEMOGRAPHICS

COHORT_KEYS = DEMOGRAPHICS
# The nested grains of cohort reports: three keys, then one more at a time.
COHORT_GRAINS = {
    3: ("gender", "age", "occupation"),
    4: ("gender", "age", "occupation", "marital_status"),
    5: ("gender", "age", "occupation", "marital_status", "stay_years"),
    6: ("gender", "age", "occupation", "marital_status", "stay_years", "city_category"),
}


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def user_profiles(lines: DataFrame) -> DataFrame:
    """Distinct (user, six demographics) tuples."""
    return lines.select("user_id", *DEMOGRAPHICS).distinct()


def demographic_conflicts(lines: DataFrame) -> DataFrame:
    """Users whose lines show more than one demographic profile."""
    # A struct is never null itself, so tuples with null fields still count.
    profile = F.struct(*DEMOGRAPHICS)
    per_user = lines.groupBy("user_id").agg(
        F.count_distinct(profile).alias("n_profiles"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return per_user.where(F.col("n_profiles") >= 2)


def user_product_categories(lines: DataFrame) -> DataFrame:
    """One row per (user, product, profile) with the union of categories on
    those lines (empty when none)."""
    keys = ["user_id", "product_id", *DEMOGRAPHICS]
    slots = F.array("category_1", "category_2", "category_3")
    return lines.groupBy(*keys).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.filter(slots, lambda x: x.isNotNull()))))).alias(
            "categories"
        )
    )


def encode_demographics(lines: DataFrame) -> DataFrame:
    """Numeric age, gender and stay codes on every line."""
    return lines.select(
        "line_id",
        "user_id",
        age_code("age").alias("age_code"),
        gender_code("gender").alias("gender_code"),
        stay_code("stay_years").alias("stay_code"),
    )


def age_zscore(lines: DataFrame) -> DataFrame:
    """Standardised age per distinct (user, age code): the distance from the
    mean over those pairs in sample standard deviations. The mean and
    deviation are one global aggregate; its two numbers come back as
    literals for the per-row arithmetic."""
    pairs = lines.select("user_id", age_code("age").alias("age_code")).distinct()
    stats = pairs.where(F.col("age_code").isNotNull()).agg(
        F.avg("age_code").alias("mean"), F.stddev_samp("age_code").alias("sd")
    ).first()
    mean, sd = stats["mean"], stats["sd"]
    if mean is None or sd is None or sd == 0:
        z = F.lit(None).cast("double")
    else:
        z = (F.col("age_code") - F.lit(float(mean))) / F.lit(float(sd))
    return pairs.select("user_id", "age_code", z.cast("double").alias("age_z"))


def demographic_cohorts(lines: DataFrame, keys: Sequence[str] = COHORT_KEYS) -> DataFrame:
    """Users per cohort tuple, null a value of its own. A user whose
    attributes change appears in each of its cohorts. The member list is the
    result itself; ``n_users`` is its length."""
    pairs = lines.select(*keys, "user_id").distinct()
    return pairs.groupBy(*keys).agg(
        F.sort_array(F.collect_list("user_id")).alias("users"),
        F.count(F.lit(1)).alias("n_users"),
    )


def cohorts_all_grains(lines: DataFrame, grains: dict = COHORT_GRAINS) -> DataFrame:
    """Distinct users per cohort at every nested grain, in one aggregation
    with grouping sets. Keys outside a grain are null; ``grouping_id`` tells a
    rolled-up null from a stored null."""
    all_keys = list(COHORT_GRAINS[6])
    pairs = lines.select(*all_keys, "user_id").distinct()
    gid_to_grain = {}
    for grain, g in grains.items():
        gid = 0
        for i, k in enumerate(all_keys):
            if k not in g:
                gid |= 1 << (len(all_keys) - 1 - i)
        gid_to_grain[gid] = grain
    grain_col = None
    for gid, grain in gid_to_grain.items():
        cond = F.grouping_id() == F.lit(gid)
        grain_col = F.when(cond, F.lit(grain)) if grain_col is None else grain_col.when(cond, F.lit(grain))
    agg = pairs.groupingSets([list(g) for g in grains.values()], *all_keys).agg(
        grain_col.cast("int").alias("grain"), F.count_distinct("user_id").alias("n_users")
    )
    return agg.select("grain", *all_keys, "n_users")


def user_category_counts(lines: DataFrame) -> DataFrame:
    """Lines per (user, category), a line counting once per filled slot."""
    return (
        explode_categories(lines.select("line_id", "user_id", "category_1", "category_2", "category_3"))
        .groupBy("user_id", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def user_category_vectors(lines: DataFrame, categories: Sequence[int] = CATEGORY_DOMAIN) -> DataFrame:
    """Dense count vector per user over ``categories`` (zeros filled), built
    in one aggregation: each line adds its slot indicators, so there is no
    pivot and no user-by-category cross product."""
    cats = list(categories)
    slots = [F.col("category_1"), F.col("category_2"), F.col("category_3")]
    per_line = lines.select(
        "user_id",
        *[
            sum((F.coalesce((s == F.lit(c)).cast("int"), F.lit(0)) for s in slots), F.lit(0)).alias(f"_c{c}")
            for c in cats
        ],
    )
    agg = per_line.groupBy("user_id").agg(*[F.sum(f"_c{c}").alias(f"_c{c}") for c in cats])
    return agg.select("user_id", F.array(*[F.col(f"_c{c}").cast("double") for c in cats]).alias("features"))


def user_signature_counts(basket_items: DataFrame, signatures: DataFrame) -> DataFrame:
    """Per user, the number of (basket, product) pairs under each signature.

    ``basket_items`` is the long form of baskets (distinct order and product
    pairs); products without a signature drop out in the join.
    """
    return (
        basket_items.join(signatures.select("product_id", "signature"), "product_id")
        .groupBy("user_id", "signature")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def cohort_membership(lines: DataFrame, keys: Sequence[str] = COHORT_KEYS) -> DataFrame:
    """Distinct (user, cohort tuple) pairs: a user belongs to every tuple on
    one of its lines."""
    return lines.select("user_id", *keys).distinct()


def profile_lines(lines: DataFrame, keys: Sequence[str] = COHORT_KEYS) -> DataFrame:
    """Each tuple of each user with its last line: ``(user_id, keys..., line_id)``.
    :func:`cohort_membership` and :func:`last_profile` give the same for these few rows
    as for all lines."""
    return lines.groupBy("user_id", *keys).agg(F.max("line_id").alias("line_id"))


def cohort_signature_counts(
    user_counts: DataFrame, membership: DataFrame, keys: Sequence[str] = COHORT_KEYS
) -> DataFrame:
    """Sum of members' signature counts per (cohort, signature). Partial sums
    per task keep even a very large cohort to one row per task and key."""
    return (
        user_counts.join(membership, "user_id")
        .groupBy(*keys, "signature")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def last_profile(lines: DataFrame, keys: Sequence[str] = COHORT_KEYS) -> DataFrame:
    """Each user's demographic tuple on its last line (highest line_id)."""
    last = lines.groupBy("user_id").agg(F.max_by(F.struct(*keys), F.col("line_id")).alias("_p"))
    return last.select("user_id", *[F.col(f"_p.{k}").alias(k) for k in keys])


def first_profile(lines: DataFrame, keys: Sequence[str] = COHORT_KEYS) -> DataFrame:
    """Each user's demographic tuple on its first line (lowest line_id)."""
    first = lines.groupBy("user_id").agg(F.min_by(F.struct(*keys), F.col("line_id")).alias("_p"))
    return first.select("user_id", *[F.col(f"_p.{k}").alias(k) for k in keys])


def nested_cohorts(profiles: DataFrame, grains: dict = COHORT_GRAINS) -> DataFrame:
    """Every cohort a user belongs to, from the finest grain to that of all users (grain
    0): distinct ``(user_id, cohort)``. ``cohort`` is one value, the grain and its
    attributes; nulls inside it equal each other."""
    def cohort(grain: int, keys: Sequence[str]):
        kept = [F.col(k) if k in keys else F.lit(None).cast(profiles.schema[k].dataType).alias(k) for k in COHORT_KEYS]
        return F.struct(F.lit(grain).alias("grain"), *kept)

    return profiles.select("user_id", F.explode(F.array(*[cohort(g, keys) for g, keys in {**grains, 0: ()}.items()])).alias("cohort")).distinct()


def closest_cohorts(profiles: DataFrame, membership: DataFrame) -> DataFrame:
    """``(user_id, cohort)``: for each new user the finest cohort that has members, else
    that of all users. Both tables come from :func:`nested_cohorts`."""
    grain = F.col("cohort.grain")
    found = profiles.where(grain == 0).unionByName(profiles.join(membership.select("cohort").distinct(), "cohort", "left_semi").select("user_id", "cohort"))
    return found.groupBy("user_id").agg(F.max_by("cohort", grain).alias("cohort"))


def product_index(lines: DataFrame) -> DataFrame:
    """The product domain in ascending text order, indexed from 0."""
    return ordered_index(lines.select("product_id").distinct(), "product_id", "index")


def user_product_vectors(lines: DataFrame) -> DataFrame:
    """Sparse binary incidence: per user, the ascending indices of the
    products bought at least once, and the domain size."""
    idx = product_index(lines)
    # The domain size is one number; it travels as a literal.
    size = idx.count()
    pairs = lines.select("user_id", "product_id").distinct().join(idx, "product_id")
    per_user = pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("index")).alias("indices"))
    return per_user.select("user_id", F.lit(size).cast("int").alias("size"), "indices")
