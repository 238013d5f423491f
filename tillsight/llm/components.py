"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.workspace import cut_lineage


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Reconnect neighbours to the smallest node each node knows. With ``keep_larger``
    a node hands over its larger neighbours, otherwise itself and its smaller ones."""
    sides = links if not keep_larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = sides.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = sides.join(smallest, F.col("a") == F.col("node"))
    if keep_larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select("b", "low").unionByName(smallest.select(F.col("node").alias("b"), "low")).select(
            F.col("b").alias("a"), F.col("low").alias("b")
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``links`` has columns a and b; returns node
    and component, the smallest node reachable from it.

    Each pass hangs nodes on the smallest neighbour known, first larger ones,
    then smaller ones, until every component is a star. The number of passes
    grows with the logarithm of the component size, and a node with very many
    links is aggregated before its rows are shuffled. Nodes without links are
    not in the result.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before, now = None, state(edges)
    while now != before and now[0]:
        edges = cut_lineage(_to_smallest(_to_smallest(edges, keep_larger=True), keep_larger=False))
        before, now = now, state(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
