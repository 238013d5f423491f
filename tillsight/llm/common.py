"""What the operators share: what counts as a word, and rows carried whole."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def carried(docs: DataFrame) -> DataFrame:
    """``docs`` as two columns, _doc (the doc_id) and _row (all columns), so that joins
    cannot clash with any column name; ``select("_row.*")`` gives the rows back."""
    return docs.select(F.col("doc_id").alias("_doc"), F.struct(*docs.columns).alias("_row"))
