"""Sales breakdowns by demographic value and by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import percent
from tillsight.operators.catalog import explode_categories
from tillsight.sources.logs import DEMOGRAPHICS

# Order in which the six dimensions are reported.
SALES_DIMENSIONS = ("gender", "age", "occupation", "marital_status", "city_category", "stay_years")


def _unpivot_dimensions(lines: DataFrame, dims: Sequence[str]) -> DataFrame:
    """(dimension, value, ...) with values cast to text, null kept."""
    stacked = F.explode(
        F.array(
            *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
        )
    ).alias("dv")
    other = [c for c in lines.columns if c not in dims]
    return lines.select(*other, stacked).select(*other, "dv.dimension", "dv.value")


def sales_by_dimension(lines: DataFrame, dims: Sequence[str] = SALES_DIMENSIONS) -> DataFrame:
    """Revenue (sum of non-null purchase) and line count per value of each
    dimension, in one pass: each line is expanded to one row per dimension
    and pre-aggregated map-side, so the shuffle carries one row per
    (task, dimension, value)."""
    long = _unpivot_dimensions(lines.select("purchase", *dims), dims)
    return long.groupBy("dimension", "value").agg(
        F.coalesce(F.sum("purchase"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("n_items"),
    )


def share_by_dimension(sales: DataFrame) -> DataFrame:
    """Adds each value's percentage of its dimension's revenue and lines,
    rounded half away from zero to two decimals (null for a zero total).
    The window runs over the small aggregated table."""
    w = Window.partitionBy("dimension")
    return sales.withColumn(
        "revenue_pct", percent(F.col("revenue"), F.sum("revenue").over(w))
    ).withColumn("items_pct", percent(F.col("n_items"), F.sum("n_items").over(w)))


def category_sales_share(lines: DataFrame) -> DataFrame:
    """Revenue and line counts per category, a line counting fully under each
    of its categories; shares are of the exploded totals."""
    per_cat = (
        explode_categories(lines.select("line_id", "purchase", "category_1", "category_2", "category_3"))
        .groupBy("category")
        .agg(
            F.coalesce(F.sum("purchase"), F.lit(0)).cast("bigint").alias("revenue"),
            F.count(F.lit(1)).alias("n_items"),
        )
    )
    w = Window.partitionBy()
    return per_cat.withColumn("revenue_pct", percent(F.col("revenue"), F.sum("revenue").over(w))).withColumn(
        "items_pct", percent(F.col("n_items"), F.sum("n_items").over(w))
    )


__all__ = [
    "DEMOGRAPHICS",
    "SALES_DIMENSIONS",
    "sales_by_dimension",
    "share_by_dimension",
    "category_sales_share",
]
