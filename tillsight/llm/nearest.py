"""Exact nearest binary codes by multi-index hashing.

A code is cut into segments, each with an index of its own. If every code whose
segments lie within r bits of the query's in at least one place has been seen,
then all codes within ``segments * (r + 1) - 1`` bits have been seen. The search
widens r until the k-th best distance found lies inside that bound, so nothing
closer can be missing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.workspace import cut_lineage


def binary_code(vector: Column, n_bits: int = 32, seed: int = 11) -> Column:
    """Code of a vector: on which side of ``n_bits`` random planes it lies, as a long.
    Close vectors differ in few bits. A null vector has no code."""

    @F.pandas_udf("long")
    def code(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype="Int64")
        known = vectors.notna().to_numpy()
        for width in {len(v) for v in vectors[known]}:
            rows = np.flatnonzero([k and len(v) == width for k, v in zip(known, vectors)])
            planes = np.random.default_rng(seed).standard_normal((width, n_bits))
            values = np.nan_to_num(np.stack(vectors.iloc[rows].to_list()).astype(np.float64))
            out.iloc[rows] = ((values @ planes > 0) @ (1 << np.arange(n_bits, dtype=np.int64))).astype(np.int64)
        return out

    return code(vector)


def _segments(code: Column, n_bits: int, n_segments: int) -> Column:
    width = n_bits // n_segments
    parts = [F.shiftrightunsigned(code, i * width).bitwiseAND(F.lit((1 << width) - 1)) for i in range(n_segments)]
    return F.array(*parts)


def nearest_codes(items: DataFrame, queries: DataFrame, k: int = 10, n_bits: int = 32, n_segments: int = 2) -> DataFrame:
    """The ``k`` items with the smallest Hamming distance to every query, exactly.

    Both tables have id and code, a long of ``n_bits`` bits. Returns query_id,
    rank (from 1), item_id and distance; equal distances rank by item id. A
    query that is an item finds itself. Rows without a code take no part. With
    fewer than ``k`` items all are returned. Equal codes are searched once, and
    of many items with one code only the first ``k`` ids can matter. An empty
    side gives an empty result.
    """
    width = n_bits // n_segments
    order = F.row_number().over(Window.partitionBy("code").orderBy(F.col("id").asc_nulls_last()))
    first = cut_lineage(items.select("id", "code").where("code IS NOT NULL").withColumn("nth", order).where(F.col("nth") <= k))
    asked = cut_lineage(queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).where("query IS NOT NULL"))
    codes = first.groupBy("code").agg(F.count("*").alias("copies"))
    index = cut_lineage(codes.select("code", "copies", F.posexplode(_segments(F.col("code"), n_bits, n_segments)).alias("segment", "value")))
    enough = min(k, first.count())
    closer = Window.partitionBy("query").orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("query").orderBy("distance").rangeBetween(Window.unboundedPreceding, 0)

    open_queries = asked.select("query").distinct()
    found = open_queries.limit(0).select("query", F.col("query").alias("code"), F.lit(0).cast("long").alias("copies"), F.lit(0).alias("distance"))
    results = found
    for radius in range(width + 1):
        flips = F.filter(F.sequence(F.lit(0), F.lit((1 << width) - 1)), lambda m: F.bit_count(m) == radius)
        probes = open_queries.select("query", F.posexplode(_segments(F.col("query"), n_bits, n_segments)).alias("segment", "own"))
        probes = probes.select("query", "segment", "own", F.explode(flips).alias("flip"))
        probes = probes.select("query", "segment", F.col("own").bitwiseXOR(F.col("flip").cast("long")).alias("value"))
        met = probes.join(index, ["segment", "value"]).select("query", "code", "copies").distinct()
        met = met.withColumn("distance", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))))
        # Whatever has k closer items already can never be among the k nearest.
        found = cut_lineage(
            found.unionByName(met)
            .distinct()
            .withColumn("before", F.coalesce(F.sum("copies").over(closer), F.lit(0)))
            .where(F.col("before") < enough)
            .withColumn("held", F.sum("copies").over(so_far))
            .drop("before")
        )
        covered = n_segments * (radius + 1) - 1 if radius < width else n_bits
        done = found.where((F.col("held") >= enough) & (F.col("distance") <= covered)).select("query").distinct()
        found = found.drop("held")
        results = results.unionByName(found.join(done, "query", "left_semi"))
        found = found.join(done, "query", "left_anti")
        open_queries = cut_lineage(open_queries.join(done, "query", "left_anti"))
        if open_queries.isEmpty():
            break
    ranked = Window.partitionBy("query").orderBy("distance", F.col("id").asc_nulls_last())
    best = results.join(first, "code").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return asked.join(best, "query").select("query_id", "rank", F.col("id").alias("item_id"), "distance")
