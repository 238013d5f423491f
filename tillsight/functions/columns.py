"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.sources.logs import CATEGORY_SLOTS

# Age bands of the till system and the numeric code used as a clustering
# feature (the upper end of the band; 60 for the open-ended band).
AGE_CODES = {
    "0-17": 17,
    "18-25": 25,
    "26-35": 35,
    "36-45": 45,
    "46-50": 50,
    "51-55": 55,
    "55+": 60,
}
AGE_BANDS = tuple(AGE_CODES)

# Years in the current city as delivered, and their numeric code.
STAY_CODES = {"0": 0, "1": 1, "2": 2, "3": 3, "4+": 4}
STAY_VALUES = tuple(STAY_CODES)

GENDERS = ("F", "M")
CITY_CATEGORIES = ("A", "B", "C")
CATEGORY_DOMAIN = tuple(range(1, 21))
MAX_OCCUPATION = 20


def _code_map(col: Column, codes: dict) -> Column:
    expr = None
    for text, code in codes.items():
        expr = (F.when(col == F.lit(text), F.lit(code)) if expr is None
                else expr.when(col == F.lit(text), F.lit(code)))
    return expr.otherwise(F.lit(None).cast("int"))


def age_code(col: Column | str = "age") -> Column:
    """Age band to its numeric code; any other text or null gives null."""
    return _code_map(F.col(col) if isinstance(col, str) else col, AGE_CODES).cast("int")


def stay_code(col: Column | str = "stay_years") -> Column:
    """Years of stay to 0..4 ('4+' is 4); anything else gives null."""
    return _code_map(F.col(col) if isinstance(col, str) else col, STAY_CODES).cast("int")


def gender_code(col: Column | str = "gender") -> Column:
    """1 when gender is exactly 'F', else 0 (null and lower case included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit("F"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def category_slots() -> Column:
    """The non-null category slots of a line as an array (repeats kept)."""
    return F.filter(F.array(*[F.col(c) for c in CATEGORY_SLOTS]), lambda x: x.isNotNull())


def signature_key(categories: Column) -> Column:
    """A sorted category array as its atomic text key, such as '5,8'."""
    return F.array_join(F.transform(categories, lambda x: x.cast("string")), ",")


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` decimals.

    Going through DECIMAL keeps 1.005 at 1.01; rounding the binary double
    directly would depend on its representation.
    """
    return F.round(x.cast("decimal(38,10)"), digits).cast("double")


def percent(part: Column, total: Column, digits: int = 2) -> Column:
    """100 * part / total rounded half away from zero; null for a zero total.

    Exact: with s = 10 ** (digits + 2), the rounded value is
    sign * ((2 * s * |part| + |total|) div (2 * |total|)) / 10 ** digits,
    computed on integers so no intermediate rounding can move a boundary.
    """
    scale = 10 ** (digits + 2)
    p = part.cast("decimal(38,0)")
    t = total.cast("decimal(38,0)")
    abs_t = F.abs(F.nullif(t, F.lit(0).cast("decimal(38,0)")))
    numerator = (F.abs(p) * F.lit(2 * scale) + abs_t).cast("decimal(38,0)")
    steps = F.call_function("div", numerator, (abs_t * F.lit(2)).cast("decimal(38,0)"))
    negative = (p < 0) != (t < 0)
    signed = F.when(negative, -steps).otherwise(steps)
    return signed.cast("double") / F.lit(float(10 ** digits))


def md5_rank_key(seed: int | str, *parts: Column | str) -> Column:
    """Seeded draw key: the MD5 hex digest of 'seed:part1:part2...'."""
    cols = [F.lit(str(seed))] + [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))


def trim_ws(col: Column) -> Column:
    """Trim spaces and tabs from both ends."""
    return F.btrim(col, F.lit(" \t"))
