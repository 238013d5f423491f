"""Bulk import of the text exports and export of the ranked catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.plans import inputs
from tillsight.plans.output import run_dir, write_table, write_text
from tillsight.sources import logs, text_layouts
from tillsight.sources.logs import CATEGORY_SLOTS, DEMOGRAPHICS
from tillsight.operators import catalog, orders, profiles


def _import(spark, data_dir, out_dir, job, parser):
    out = run_dir(spark, job, out_dir)
    rows, bad = parser(logs.text_exports(spark, data_dir))
    write_table(bad, f"{out}/quarantine")
    return write_table(rows, f"{out}/rows")


def import_product_signature_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of ``p;c,c`` lines; malformed lines quarantined."""
    return _import(spark, data_dir, out_dir, "import_product_signatures", text_layouts.import_product_signature_lines)


def import_basket_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of ``u;order;p,p`` lines; malformed lines quarantined."""
    return _import(spark, data_dir, out_dir, "import_baskets", text_layouts.import_basket_lines)


def import_cohort_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of cohort lines; malformed lines quarantined."""
    return _import(spark, data_dir, out_dir, "import_cohorts", text_layouts.import_cohort_lines)


def import_signature_map_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long rows of per-user signature counts; malformed lines quarantined."""
    return _import(spark, data_dir, out_dir, "import_signature_maps", text_layouts.import_signature_map_lines)


def import_user_history_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per basket of user history lines; malformed lines quarantined."""
    return _import(spark, data_dir, out_dir, "import_user_history", text_layouts.import_user_history_lines)


def import_popularity_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of ``p:n`` lines; malformed lines quarantined."""
    return _import(spark, data_dir, out_dir, "import_popularity", text_layouts.import_popularity_lines)


def export_ranked_catalog_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ranked catalogue as text files of ``signature;p,p`` lines
    and return the lines read back from it."""
    out = run_dir(spark, "ranked_catalog_text", out_dir)
    ranked = catalog.rank_signature_products(inputs.signatures(spark, data_dir), inputs.popularity(spark, data_dir))
    lines = text_layouts.ranked_catalog_lines(ranked)
    write_text(lines.orderBy("signature"), f"{out}/text")
    back = text_layouts.read_ranked_catalog_lines(spark.read.text(f"{out}/text"))
    return back.select("signature", F.concat(F.col("signature"), F.lit(";"), F.array_join("products", ",")).alias("line"))


def profile_tables(spark: SparkSession, data_dir: str, out: str) -> dict[str, DataFrame]:
    """What :func:`export_profile_text` writes, by layout, from one stored copy of the distinct lines."""
    lines = write_table(inputs.train_lines(spark, data_dir, "user_id", "product_id", *DEMOGRAPHICS, *CATEGORY_SLOTS), f"{out}/_inputs/lines")
    items = write_table(orders.basket_lines(orders.assign_order_ids(lines.select("line_id", "user_id", "product_id"))), f"{out}/_inputs/items")
    signatures = write_table(catalog.product_signatures(lines), f"{out}/_inputs/signatures").select("product_id", "signature")
    in_order = F.sort_array(F.collect_list(F.struct("product_id", "signature")))
    baskets = items.join(signatures, "product_id").groupBy("user_id", "order_id").agg(F.transform(in_order, lambda s: s["signature"]).alias("signatures"))
    vectors = profiles.user_category_vectors(lines).select("user_id", F.posexplode("features").alias("_at", "n"))
    user_counts = profiles.user_signature_counts(items, signatures)
    return {
        "signature_baskets": baskets,
        "category_products": catalog.category_product_counts(lines),
        "user_categories": vectors.select("user_id", (F.col("_at") + 1).alias("category"), F.col("n").cast("bigint").alias("n")),
        "cohort_signatures": profiles.cohort_signature_counts(user_counts, profiles.cohort_membership(lines)),
    }


def export_profile_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write signature baskets, sales per category and product, and the category and
    signature counts of users and cohorts as text lines, one folder per layout, and
    read each back into a typed table. Returns the lines by layout."""
    out = run_dir(spark, "profile_text", out_dir)
    cohort = dict(zip(DEMOGRAPHICS, ("string", "string", "int", "int", "string", "string")))
    maps = {
        "category_products": ({"category": "int"}, "product_id", "string", ","),
        "user_categories": ({"user_id": "bigint"}, "category", "int", ","),
        "cohort_signatures": (cohort, "signature", "string", ";"),
    }
    rows = None
    for layout, table in profile_tables(spark, data_dir, out).items():
        path = f"{out}/text/{layout}"
        if layout in maps:
            keys, item, item_type, sep = maps[layout]
            write_text(text_layouts.count_map_lines(table, list(keys), item, sep), path)
            back = text_layouts.read_count_map_lines(spark.read.text(path), keys, item, item_type, sep)
        else:
            write_text(text_layouts.signature_basket_lines(table), path)
            back = text_layouts.read_signature_basket_lines(spark.read.text(path))
        write_table(back, f"{out}/tables/{layout}")
        lines = spark.read.text(path).select(F.lit(layout).alias("layout"), F.col("value").alias("line"))
        rows = lines if rows is None else rows.unionByName(lines)
    return rows
