"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits agree on all but
``max_bits`` of any blocks the 64 bits are cut into. Fingerprints are grouped
by every such choice of agreeing blocks, and only those that share a group are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import carried
from tillsight.llm.components import connected_components
from tillsight.workspace import cut_lineage

HASH_SEED = 42
BLOCKS = 6
# Large groups are regrouped by this many blocks of 4 bits. With up to three differing
# bits that leaves 12 bits open, so such a group has at most 4096 distinct members.
FINE_BLOCKS = 16
# BYTE_BITS[v] are the bits of byte v, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, width: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, 0 for a text without words.

    A-Z count as a-z. A bit is set when more than half of the shingle hashes
    have it; repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, HASH_SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def block_masks(n_blocks: int, max_bits: int) -> np.ndarray:
    """Bit masks of every choice of ``n_blocks - max_bits`` blocks."""
    edges = np.linspace(0, 64, n_blocks + 1).astype(int)
    blocks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges, edges[1:])]
    return np.array([sum(c) for c in combinations(blocks, n_blocks - max_bits)], np.uint64)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal neighbours."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return starts, np.diff(np.append(starts, len(keys)))


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly what pairs within ``max_bits`` bits connect among
    distinct fingerprints: at most one link for each of them, not every pair."""
    if len(prints) > 1 << (64 // FINE_BLOCKS * max_bits):
        for mask in block_masks(FINE_BLOCKS, max_bits):
            order = np.argsort(prints & mask, kind="stable")
            starts, sizes = _runs((prints & mask)[order])
            for at, n in zip(starts[sizes > 1], sizes[sizes > 1]):
                yield from spanning_links(prints[order[at : at + n]], max_bits)
        return
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    label, last = np.arange(len(prints)), None
    while last is None or (label != last).any():
        last = label
        label = np.where(near, label, len(prints)).min(axis=1)
    yield prints, prints[label]


def _links_in_groups(max_bits: int, masks: np.ndarray):
    """Task function: rows (choice, fingerprint) in order of their group to links."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int32), np.empty(0, np.uint64))

        def compare(choice: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            shared = prints & masks[choice]
            new = np.concatenate([[True], (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])])
            starts = np.flatnonzero(new)
            sizes = np.diff(np.append(starts, len(prints)))
            a, b = prints[starts[sizes == 2]], prints[starts[sizes == 2] + 1]
            near = np.bitwise_count(a ^ b) <= max_bits
            found = [(a[near], b[near])]
            for at, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                found += spanning_links(prints[at : at + n], max_bits)
            a, b = (np.concatenate(side) for side in zip(*found))
            linked = a != b
            yield pa.RecordBatch.from_pydict({"a": a[linked].view(np.int64), "b": b[linked].view(np.int64)})

        for batch in batches:
            choice = np.concatenate([held[0], batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([held[1], batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if not len(prints):
                continue
            shared = prints & masks[choice]
            last = np.flatnonzero((choice != choice[-1]) | (shared != shared[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0  # the last group may go on in the next batch
            held = (choice[cut:], prints[cut:])
            if cut:
                yield from compare(choice[:cut], prints[:cut])
        if len(held[1]):
            yield from compare(*held)

    return link


def fingerprint_links(prints: DataFrame, max_bits: int = 3, n_blocks: int = BLOCKS) -> DataFrame:
    """Links a, b between distinct fingerprints (column ``fp``) that together connect
    the same fingerprints as all pairs within ``max_bits`` bits. More blocks make
    the groups smaller and the rows more numerous."""
    masks = block_masks(n_blocks, max_bits)
    signed = F.array(*[F.lit(int(m)) for m in masks.view(np.int64)])
    choices = prints.select("fp", F.posexplode(signed).alias("choice", "mask"))
    shared = F.col("fp").bitwiseAND(F.col("mask"))
    grouped = (
        choices.select("choice", "fp", shared.alias("shared"))
        .repartition("choice", "shared")
        .sortWithinPartitions("choice", "shared")
        .select("choice", "fp")
    )
    return grouped.mapInArrow(_links_in_groups(max_bits, masks), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, at
    ``max_bits`` or fewer differing bits.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id, the
    smallest doc_id of the group. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Copies share a fingerprint and are
    compared once. A repeated doc_id gives one row for each of its rows. An
    empty table gives an empty result.
    """

    @F.arrow_udf("long")  # texts leave Arrow's buffer one at a time, which keeps the workers small
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), width) for t in texts], np.uint64).view(np.int64))

    marked = cut_lineage(docs.select("doc_id", simhash("text").alias("fp")))
    nodes = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    links = fingerprint_links(nodes.select("fp"), max_bits).distinct()
    by_id = (
        links.join(nodes.select(F.col("fp").alias("a"), F.col("first_id").alias("a_id")), "a")
        .join(nodes.select(F.col("fp").alias("b"), F.col("first_id").alias("b_id")), "b")
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    )
    reached = connected_components(by_id).select(F.col("node").alias("first_id"), "component")
    labels = nodes.join(reached, "first_id", "left").select("fp", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near duplicates: of each
    group of :func:`near_duplicates` the document with the smallest id stays. Rows
    that repeat its id stay too; documents with null ids stay if one of them does."""
    grouped = near_duplicates(docs, width, max_bits)
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    return carried(docs).join(first, F.col("_doc").eqNullSafe(F.col("_id")), "left_semi").select("_row.*")
