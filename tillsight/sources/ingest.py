"""Validation and quarantine of raw purchase logs.

A line is valid when its ids are present and every attribute lies in its
domain (gender after trimming and upper-casing). Valid lines are written
with gender normalised; invalid ones go to a quarantine table with the
reasons. Copies of a line (equal line_id) are one line. Nothing depends on
storage order or file splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import AGE_BANDS, CITY_CATEGORIES, GENDERS, MAX_OCCUPATION, STAY_VALUES
from tillsight.sources.logs import CATEGORY_SLOTS, distinct_lines


def normalised_gender(col: Column) -> Column:
    return F.upper(F.btrim(col, F.lit(" ")))


def _in(col: Column, values) -> Column:
    return col.isNull() | col.isin(*values)


def _between(col: Column, lo: int, hi: int) -> Column:
    return col.isNull() | col.between(lo, hi)


def validation_reasons(df: DataFrame) -> Column:
    """Array of the names of the failed checks (empty for a valid line)."""
    checks = [
        ("missing_user_id", F.col("user_id").isNotNull()),
        ("missing_product_id", F.col("product_id").isNotNull()),
        ("bad_gender", _in(normalised_gender(F.col("gender")), GENDERS)),
        ("bad_age", _in(F.col("age"), AGE_BANDS)),
        ("bad_occupation", _between(F.col("occupation"), 0, MAX_OCCUPATION)),
        ("bad_city_category", _in(F.col("city_category"), CITY_CATEGORIES)),
        ("bad_stay_years", _in(F.col("stay_years"), STAY_VALUES)),
        ("bad_marital_status", _in(F.col("marital_status"), (0, 1))),
    ] + [(f"bad_{c}", _between(F.col(c), 1, 20)) for c in CATEGORY_SLOTS]
    flags = [F.when(~ok, F.lit(name)) for name, ok in checks]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def check(raw: DataFrame) -> DataFrame:
    """Distinct lines with the ``reasons`` array of failed checks."""
    lines = distinct_lines(raw, *raw.columns)
    return lines.withColumn("reasons", validation_reasons(lines))


def split_checked(checked: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) from checked lines. Clean lines keep every column
    as stored except gender; quarantined lines keep the raw values and the
    reasons."""
    clean = checked.where(F.size("reasons") == 0).drop("reasons").withColumn(
        "gender", normalised_gender(F.col("gender"))
    )
    quarantine = checked.where(F.size("reasons") > 0)
    return clean.select(*columns), quarantine


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct lines into (clean, quarantine)."""
    return split_checked(check(raw), raw.columns)
