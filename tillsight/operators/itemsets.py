"""Frequent item sets, mined item by item.

Items are numbered from the rarest to the most frequent. Each basket tells every one
of its items which more frequent items lie beside it, so all sets with the same
rarest item are found from that item's baskets alone. A rare item has few baskets and
a frequent one few items above it, which keeps the groups small.

An item in very many baskets has them dealt out to several groups. A set in ``least``
baskets is in ``least / groups`` baskets of one group at least: the sets found that way
are candidates, which a second pass counts in all groups.

Sets that a good share of all baskets must hold are few. Then whole baskets are dealt out
to groups, each group finds its candidates of any rarest item, and the same second pass
counts them: no basket is copied for each of its items.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.indexing import ordered_index
from tillsight.workspace import cut_lineage

# The task functions travel with the job: executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASKETS_PER_GROUP = 250_000
# From this share of all baskets on, sets are looked for in groups of whole baskets.
LARGE_SHARE = 0.005
ROW = "first int, rest array<int>, freq long"
SETS = pa.schema([("first", pa.int32()), ("rest", pa.list_(pa.int32())), ("freq", pa.int64())])


def _basket_bits(rest: pa.ChunkedArray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The items in ``least`` or more of the lists, and for each a row of bits, one per list."""
    lists = rest.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    items = lists.flatten().to_numpy(zero_copy_only=False)
    baskets = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy(zero_copy_only=False))
    order = np.argsort(items, kind="stable")
    found, start, n = np.unique(items[order], return_index=True, return_counts=True)
    often = np.flatnonzero(n >= least)
    bits = np.zeros((len(often), -(-len(lists) // 64)), np.uint64)
    for row, i in zip(bits, often):
        held = np.zeros(64 * len(row), bool)
        held[baskets[order[start[i]:start[i] + n[i]]]] = True
        row[:] = np.packbits(held).view(np.uint64)
    return found[often], bits


def _grow(items: np.ndarray, bits: np.ndarray, least: int, largest: int, before: list, out: list) -> None:
    """Add to ``out`` each set of ``before`` and some of ``items`` with its number of baskets."""
    for i, n in enumerate(np.bitwise_count(bits).sum(axis=1, dtype=np.int64).tolist()):
        found = [*before, int(items[i])]
        out.append((found, n))
        if len(found) < largest and i + 1 < len(items):
            both = bits[i + 1:] & bits[i]
            often = np.bitwise_count(both).sum(axis=1, dtype=np.int64) >= least
            if often.any():
                _grow(items[i + 1:][often], both[often], least, largest, found, out)


def _find_sets(rest: pa.ChunkedArray, least: int, largest: int) -> list:
    """The sets of up to ``largest`` items in ``least`` or more of the lists, each with its number of lists."""
    if largest > 1:
        out: list = []
        _grow(*_basket_bits(rest, least), least, largest, [], out)
        return out
    # Single items only need counting.
    items, n = np.unique(np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in rest.chunks]), return_counts=True)
    return [([item], count) for item, count in zip(items[n >= least].tolist(), n[n >= least].tolist())]


def _table(first: int, found: list) -> pa.Table:
    rest, freq = zip(*found) if found else ((), ())
    return pa.table([pa.array([first] * len(rest), pa.int32()), pa.array(rest, SETS.field("rest").type), pa.array(freq, pa.int64())], schema=SETS)


def _recount(rows: pa.Table, sets: pa.Table) -> pa.Table:
    """How many of the baskets in ``rows`` hold each of the ``sets``."""
    if not len(rows) or not len(sets):
        return _table(0, [])
    items, bits = _basket_bits(rows["rest"], 1)
    place = {item: i for i, item in enumerate(items.tolist())}
    out = []
    for rest in sets["rest"].to_pylist():
        if all(item in place for item in rest):
            held = np.bitwise_and.reduce(bits[[place[item] for item in rest]], axis=0)
            out.append((rest, int(np.bitwise_count(held).sum())))
    return _table(sets["first"][0].as_py(), out)


def _number_items(lines: DataFrame, least: int) -> DataFrame:
    """``(item, n, code)``: items in ``least`` or more baskets, numbered from the rarest."""
    counts = lines.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return cut_lineage(ordered_index(counts.withColumn("_place", F.struct("n", "item")), "_place", "code").drop("_place"))


def _deal_baskets(lines: DataFrame, coded: DataFrame, per_group: int) -> tuple[DataFrame, int, int]:
    """``(first, group, rest)``: for each item of a basket the more frequent ones beside it.
    Items from the returned code on are dealt out to the returned number of groups."""
    large = coded.where(F.col("n") > per_group).agg(F.min("code"), F.max("n")).first()
    from_code, groups = (large[0], -(-large[1] // per_group)) if large[1] else (0, 1)
    beside = F.transform("codes", lambda c, i: F.struct(c.alias("first"), F.slice("codes", i + 2, F.size("codes")).alias("rest")))
    rows = (
        lines.join(coded.select("item", "code"), "item")
        .groupBy("basket").agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .select("basket", F.inline(beside)).where(F.size("rest") > 0)
    )
    group = F.when(F.col("first") >= from_code, F.pmod(F.xxhash64("basket"), F.lit(groups))).otherwise(0)
    return rows.select("first", group.cast("int").alias("group"), "rest"), from_code, groups


def _count_in_groups(rows: DataFrame, sets: DataFrame, groups: int) -> DataFrame:
    """``(first, rest, freq)``: the baskets of all groups that hold each of the distinct ``sets``."""
    dealt = sets.select("first", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "rest")
    counted = rows.groupBy("first", "group").cogroup(dealt.groupBy("first", "group")).applyInArrow(_recount, ROW)
    return counted.groupBy("first", "rest").agg(F.sum("freq").alias("freq"))


def _mine_whole_baskets(lines: DataFrame, coded: DataFrame, least: int, largest: int, groups: int) -> DataFrame:
    """``(codes, freq)``: the sets of two to ``largest`` items, found in ``groups`` groups of whole baskets."""
    # No item is set apart as the first one: a set is all in ``rest``.
    rows = (
        lines.join(coded.select("item", "code"), "item")
        .groupBy("basket").agg(F.sort_array(F.collect_list("code")).alias("rest")).where(F.size("rest") > 1)
        .select(F.lit(-1).alias("first"), F.pmod(F.xxhash64("basket"), F.lit(groups)).cast("int").alias("group"), "rest")
    )
    rows = cut_lineage(rows) if groups > 1 else rows
    enough = -(-least // groups)

    def mine(rows: pa.Table) -> pa.Table:
        return _table(-1, [(found, n) for found, n in _find_sets(rows["rest"], enough, largest) if len(found) > 1])

    found = rows.groupBy("first", "group").applyInArrow(mine, ROW)
    if groups > 1:
        candidates = cut_lineage(found.select("first", "rest").distinct())
        found = _count_in_groups(rows, candidates, groups).where(F.col("freq") >= least)
    return found.select(F.col("rest").alias("codes"), "freq")


def _mine_by_rarest_item(lines: DataFrame, coded: DataFrame, least: int, largest: int, per_group: int) -> DataFrame:
    """``(codes, freq)``: the sets of two to ``largest`` items, found in the baskets of their rarest item."""
    rows, from_code, groups = _deal_baskets(lines, coded, per_group)
    rows = cut_lineage(rows) if groups > 1 else rows

    def mine(rows: pa.Table) -> pa.Table:
        first = rows["first"][0].as_py()
        enough = -(-least // groups) if first >= from_code else least
        return _table(first, _find_sets(rows["rest"], enough, largest - 1))

    found = rows.groupBy("first", "group").applyInArrow(mine, ROW)
    if groups > 1:
        found, dealt_out = cut_lineage(found), F.col("first") >= from_code
        counted = _count_in_groups(rows.where(dealt_out), found.where(dealt_out).select("first", "rest").distinct(), groups)
        found = found.where(~dealt_out).unionByName(counted.where(F.col("freq") >= least))
    return found.select(F.concat(F.array("first"), "rest").alias("codes"), "freq")


def mine_itemsets(lines: DataFrame, least: int, largest: int = sys.maxsize, per_group: int = BASKETS_PER_GROUP) -> DataFrame:
    """Every set of up to ``largest`` items that ``least`` or more baskets hold: ``(items,
    freq)``, items ascending. ``lines`` is a stored table with a row ``(basket, item)`` for
    each distinct item of a basket."""
    coded = _number_items(lines, least)
    singles = coded.select(F.array("item").alias("items"), F.col("n").alias("freq"))
    # About right is enough: it decides how the sets are found, not which.
    n = lines.agg(F.approx_count_distinct("basket")).first()[0]
    if least >= LARGE_SHARE * n:
        sets = _mine_whole_baskets(lines, coded, least, largest, max(1, -(-n // per_group)))
    else:
        sets = _mine_by_rarest_item(lines, coded, least, largest, per_group)
    named = sets.select("codes", "freq", F.explode("codes").alias("code")).join(coded.select("code", "item"), "code")
    larger = named.groupBy("codes", "freq").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return singles.unionByName(larger.select("items", "freq"))


def count_itemsets(lines: DataFrame, sets: DataFrame, per_group: int = BASKETS_PER_GROUP) -> DataFrame:
    """In how many baskets each of the distinct ``items`` of ``sets`` is: ``(items, freq)``,
    without the sets that no basket holds. ``lines`` is as in :func:`mine_itemsets`."""
    coded = _number_items(lines, 1)
    rows, _, groups = _deal_baskets(lines, coded, per_group)
    wanted = (
        sets.select("items", F.explode("items").alias("item")).join(coded, "item")
        .groupBy("items").agg(F.sort_array(F.collect_list(F.struct("code", "n"))).alias("found"))
        .where(F.size("found") == F.size("items"))
        .select("items", F.col("found")[0]["code"].alias("first"), F.col("found")[0]["n"].alias("n"),
                F.expr("slice(found.code, 2, size(found))").alias("rest"))
    )
    wanted = cut_lineage(wanted)
    larger = wanted.where(F.size("rest") > 0)
    counted = larger.join(_count_in_groups(rows, larger, groups), ["first", "rest"]).where(F.col("freq") > 0)
    return wanted.where(F.size("rest") == 0).select("items", F.col("n").alias("freq")).unionByName(counted.select("items", "freq"))
