"""Removing byte strings that repeat across documents.

Every byte covered by a string of 50 bytes that also starts in a document with a
smaller id goes. Equal strings are found in sorted suffixes, built column by
column for many texts at once: each round puts one more byte before every
suffix. That column of bytes, listed in the order of the suffixes, is their
Burrows-Wheeler transform; sorting it stably gives the order of the longer
suffixes, and the lengths of their common prefixes follow from those before.
Neighbours with 50 bytes in common are the repeats.

Only stretches that can repeat are sorted. Each string of 50 bytes is anchored at
the 24 bytes in it with the smallest hash, so equal strings have equal anchors,
at the same place. Anchors of a single document are left out. The others are
dealt out by hash, each with the bytes around it, and every task sorts the
stretches it gets, aligned at their anchors, reading them column by column
from a file.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.workspace import new_run_dir

LENGTH = 50
GRAM = 24
# Places that an anchor can take in a string, and the bytes around it in all of them.
PLACES = LENGTH - GRAM + 1
STRETCH = PLACES - 1 + LENGTH
UNIT_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
# An anchor that this many units hold is dealt out by whole strings instead. Below that,
# the stretches of one anchor take some ten MB, even if a third of all documents have it.
CROWD = 1024
BLOCK = 1 << 15  # positions hashed at a time, few enough to stay in the processor's cache
MIX = np.uint64(0x9E3779B97F4A7C15)
POWERS = {width: np.uint64(pow(0xD6E8FEB86659FD93, width, 1 << 64)) for width in (1, 2, 4, 8)}
PLACE_BITS = np.uint64(28)
UNIT = "unit long, size long, ids array<long>, sizes array<long>, text binary"


def _squeeze(*columns: np.ndarray) -> bytes:
    return pa.compress(b"".join(c.tobytes() for c in columns), codec="zstd", asbytes=True)


def _unsqueeze(blob: bytes, size: int) -> bytes:
    return pa.decompress(blob, decompressed_size=size, codec="zstd", asbytes=True)


def _units(unit_bytes: int):
    """Task function: documents to units of about ``unit_bytes`` of text."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, made = [], [], 0, 0

        def unit() -> pa.RecordBatch:
            row = {
                "unit": [(TaskContext.get().partitionId() << 32) + made],
                "size": [size],
                "ids": [ids],
                "sizes": [[len(t) for t in texts]],
                "text": [_squeeze(np.frombuffer(b"".join(texts), np.uint8))],
            }
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array(v, t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
                size += len(texts[-1])
                if size >= unit_bytes:
                    yield unit()
                    ids, texts, size, made = [], [], 0, made + 1
        if ids:
            yield unit()

    return gather


@dataclass
class Anchors:
    """Anchors of a unit: where each stands, the first and last string it serves, its
    hash, and its document's id."""

    text: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hash: np.ndarray
    doc: np.ndarray


def _grams(text: np.ndarray) -> np.ndarray:
    """Hash of every 24 bytes: a polynomial in the bytes, summed from ever longer parts."""
    eight = text.astype(np.uint64) + np.uint64(1)
    for width in (1, 2, 4):
        eight = eight[:-width] * POWERS[width] + eight[width:]
    grams = (eight[:-16] * POWERS[8] + eight[8:-8]) * POWERS[8] + eight[16:]
    return (grams ^ (grams >> np.uint64(32))) * MIX


def _anchored(text: np.ndarray, ends: np.ndarray, start: int, end: int) -> tuple[np.ndarray, ...]:
    """Anchors of the strings that start at ``start`` to ``end``: place, first and last
    string, hash. The anchor of a string is its smallest gram, the leftmost of equals."""
    grams = _grams(text[start : end + LENGTH - 1])
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: end - start], least[PLACES - width :])
    inside = np.ones(end - start, bool)
    for stop in ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, end + LENGTH)] - start:
        inside[max(0, stop - LENGTH + 1) : stop] = False  # these would reach into the next document
    strings = np.flatnonzero(inside)
    place = (least[strings] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    last = strings[np.append(new[1:], len(strings))[: len(new)] - 1]
    return start + place[new], start + strings[new], start + last, grams[place[new]]


def _anchors(row: dict) -> Anchors:
    text = np.frombuffer(_unsqueeze(row["text"], row["size"]), np.uint8)
    ends, n = np.cumsum(row["sizes"], dtype=np.int64), len(text) - LENGTH + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return Anchors(text, none, none, none, none.view(np.uint64), none)
    at, first, last, hashes = (np.concatenate(p) for p in zip(*(_anchored(text, ends, i, min(i + BLOCK, n)) for i in range(0, n, BLOCK))))
    new = np.flatnonzero(np.diff(at, prepend=-1))  # an anchor can serve strings of two blocks
    at, last = at[new], last[np.append(new[1:], len(at))[: len(new)] - 1]
    ids = np.array([np.iinfo(np.int64).max if i is None else i for i in row["ids"]], np.int64)
    return Anchors(text, at, first[new], last, hashes[new], ids[np.searchsorted(ends, at, side="right")])


def _marks(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket and a 32-bit mark of each hash in one number."""
    return (hashes % np.uint64(n_buckets) << np.uint64(32)) | (hashes >> np.uint64(32))


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield int(buckets[rows[0]]), rows


def _sent_marks(n_buckets: int):
    """Task function: the anchors of each unit by bucket; one that several documents
    of the unit hold is sent twice."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _anchors(row)
                order = np.lexsort((found.doc, marks := _marks(found.hash, n_buckets)))
                marks, doc = marks[order], found.doc[order]
                start = np.concatenate([[True], marks[1:] != marks[:-1]]) if len(marks) else np.empty(0, bool)
                other = np.concatenate([[False], ~start[1:] & (doc[1:] != doc[:-1])]) if len(marks) else start
                group = np.cumsum(start) - 1
                several = np.bincount(group, weights=other) > 0 if len(marks) else start
                sent = np.concatenate([marks[start], marks[start][several]])
                rows = [(b, row["unit"], len(r), _squeeze(sent[r].astype(np.uint32))) for b, r in _by_bucket(sent >> np.uint64(32))]
                yield _batch(rows, "bucket", "unit", "size", "marks")

    return send


def _batch(rows: list[tuple], *names: str) -> pa.RecordBatch:
    types = {"bucket": pa.int64(), "unit": pa.int64(), "size": pa.int64(), "crowded": pa.bool_(), "settled": pa.bool_()}
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.record_batch([pa.array(list(c), types.get(n, pa.binary())) for n, c in zip(names, columns)], names=list(names))


def _repeated_marks(crowd: int):
    """Group function: what units sent for one bucket to the marks, for each unit, that
    several documents hold, those held by ``crowd`` units apart."""

    def match(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(_unsqueeze(r["marks"], 4 * r["size"]), np.uint32) for r in table.to_pylist()]
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        bucket, rows = np.uint64(table["bucket"][0].as_py() << 32), []
        for unit, marks in zip(table["unit"].to_pylist(), sent):
            units = counts[np.searchsorted(values, marks)]
            for crowded, those in ((False, (units > 1) & (units < crowd)), (True, units >= max(2, crowd))):
                held = np.unique(marks[those])
                if len(held):
                    rows.append((unit, crowded, len(held), _squeeze(held.astype(np.uint64) | bucket)))
        return pa.Table.from_batches([_batch(rows, "unit", "crowded", "size", "marks")])

    return match


def _stretches(text: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The bytes around anchors, as rows in which the anchor always starts at one column.
    Bytes outside the strings that start at columns ``low`` to ``high`` are 0."""
    padded = np.concatenate([np.zeros(PLACES - 1, np.uint8), text, np.zeros(LENGTH, np.uint8)])
    column = np.arange(STRETCH, dtype=np.int16)
    inside = (column >= low[:, None]) & (column < high[:, None] + LENGTH)
    return np.lib.stride_tricks.sliding_window_view(padded, STRETCH)[at] * inside


def _sent_stretches(n_buckets: int):
    """Task function: units with their repeated anchors to stretches by bucket.

    Around a crowded anchor each string is sent by itself, by its own hash, and
    only from the unit's document with the smallest id; where other documents
    of the unit hold it, the repeat is settled here.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _anchors(row)
                marks, rows = _marks(found.hash, n_buckets), []
                held = {False: [], True: []}
                for sent in row["repeated"]:
                    held[sent["crowded"]].append(np.frombuffer(_unsqueeze(sent["marks"], 8 * sent["size"]), np.uint64))
                plain, crowded = (np.flatnonzero(np.isin(marks, np.concatenate(h))) if h else np.empty(0, np.int64) for h in held.values())
                low, high = found.first - found.at + PLACES - 1, found.last - found.at + PLACES - 1
                for bucket, r in _by_bucket((marks[plain] >> np.uint64(32)).astype(np.int64)):
                    rows.append((bucket, row["unit"], False, len(r), _packed(found, plain[r], low[plain[r]], high[plain[r]])))
                if len(crowded):
                    count = (high - low + 1)[crowded]
                    one = np.repeat(crowded, count)
                    start = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(found.first[crowded], count)
                    strings = np.lib.stride_tricks.sliding_window_view(found.text, LENGTH)[start].copy()
                    _, same = np.unique(strings.view(f"V{LENGTH}").ravel(), return_inverse=True)
                    smallest = np.full(same.max() + 1, np.iinfo(np.int64).max)
                    np.minimum.at(smallest, same, found.doc[one])
                    column = start - found.at[one] + PLACES - 1
                    later = found.doc[one] > smallest[same]
                    covers = _squeeze(found.at[one][later].astype(np.uint32), (1 << column[later]).astype(np.uint32))
                    rows.append((row["unit"] % n_buckets, row["unit"], True, int(later.sum()), covers))
                    one, start, column = one[~later], start[~later], column[~later]
                    grams = _grams(strings[~later].ravel())
                    route = (grams[::LENGTH] * MIX) ^ grams[LENGTH - GRAM :: LENGTH]
                    for bucket, r in _by_bucket((route % np.uint64(n_buckets)).astype(np.int64)):
                        rows.append((bucket, row["unit"], False, len(r), _packed(found, one[r], column[r], column[r])))
                yield _batch(rows, "bucket", "unit", "settled", "size", "stretches")

    return send


def _packed(found: Anchors, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> bytes:
    at = found.at[rows]
    low, high = low.astype(np.int16), high.astype(np.int16)
    stretches = _stretches(found.text, at, low, high)
    return _squeeze(found.doc[rows], at.astype(np.uint32), low.astype(np.uint8), high.astype(np.uint8), stretches)


def repeats_by_column(columns, doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For aligned stretches, a bit for each column ``low..high`` at which a string of 50
    bytes starts that a document with a smaller id has too.

    ``columns(c)`` reads one column. The rounds run from the last to the first:
    ``order`` lists the suffixes that start at the column before in sorted
    order, and ``common`` how many bytes each shares with the one above it.
    """
    order, common = np.arange(len(doc)), np.zeros(len(doc) + 1, np.uint8)
    covered = np.zeros(len(doc), np.uint32)
    for c in reversed(range(STRETCH)):
        transform = columns(c)[order]
        ranked = np.argsort(transform, kind="stable")
        order, transform = order[ranked], transform[ranked]
        # Suffixes with one first byte keep their order; between two of them, what all in between share.
        between = np.minimum.reduceat(common, ranked + 1)[:-1]
        common[0] = common[-1] = 0
        common[1:-1] = np.where(transform[1:] == transform[:-1], between + np.uint8(1), np.uint8(0))
        if c < PLACES:
            starts = np.flatnonzero(common[:-1] < LENGTH)
            sizes = np.diff(np.append(starts, len(order)))
            served = (low[order] <= c) & (c <= high[order])
            ids = np.where(served, doc[order], np.iinfo(np.int64).max)
            smallest = np.repeat(np.minimum.reduceat(ids, starts), sizes)
            covered[order[served & (smallest < ids)]] |= np.uint32(1 << c)
    return covered


def _matched(table: pa.Table) -> pa.Table:
    """Group function: the stretches of one bucket to the repeats of each unit."""
    rows, sent, heads = [], [], []
    with tempfile.TemporaryFile() as file:
        for unit, settled, size, blob in zip(*(table[c] for c in ("unit", "settled", "size", "stretches"))):
            unit, size = unit.as_py(), size.as_py()
            if settled.as_py():
                rows.append((unit, size, blob.as_py()))
                continue
            raw = _unsqueeze(blob.as_py(), size * (14 + STRETCH))
            heads.append((np.frombuffer(raw, np.int64, size), *(np.frombuffer(raw, t, size, o * size) for t, o in ((np.uint32, 8), (np.uint8, 12), (np.uint8, 13)))))
            sent.append((unit, size, file.tell()))
            file.write(np.ascontiguousarray(np.frombuffer(raw, np.uint8, offset=14 * size).reshape(size, STRETCH).T))

        def column(c: int) -> np.ndarray:
            parts = []
            for _, size, start in sent:
                file.seek(start + c * size)
                parts.append(np.frombuffer(file.read(size), np.uint8))
            return np.concatenate(parts)

        if sent:
            doc, at, low, high = (np.concatenate(h) for h in zip(*heads))
            covered, start = repeats_by_column(column, doc, low, high), 0
            for unit, size, _ in sent:
                mine = slice(start, start + size)
                some = covered[mine] > 0
                if some.any():
                    rows.append((unit, int(some.sum()), _squeeze(at[mine][some], covered[mine][some])))
                start += size
    return pa.Table.from_batches([_batch(rows, "unit", "size", "covers")])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: units with their repeats to documents with what is left of them."""
    for batch in batches:
        for row in batch.to_pylist():
            text = np.frombuffer(_unsqueeze(row["text"], row["size"]), np.uint8)
            edges = np.zeros(len(text) + 1, np.int64)
            for sent in row["repeats"] or []:
                at, bits = np.frombuffer(_unsqueeze(sent["covers"], 8 * sent["size"]), np.uint32).reshape(2, -1).astype(np.int64)
                for c in range(PLACES):
                    start = at[bits >> c & 1 == 1] - (PLACES - 1) + c
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + LENGTH, -1)
            gone, out, end = np.cumsum(edges[:-1]) > 0, [], 0
            for doc_id, size in zip(row["ids"], row["sizes"]):
                cut, mine = gone[end : end + size], text[end : end + size]
                spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
                out.append((doc_id, size, int(cut.sum()), spans, mine[~cut].tobytes()))
                end += size
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, unit_bytes: int = UNIT_BYTES, crowd: int = CROWD) -> DataFrame:
    """Remove from every text each byte covered by a string of 50 bytes that also starts
    in a document with a smaller id. Texts are taken as UTF-8 bytes, strings are
    judged on the input, and none reaches from one document into another.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept,
    the remaining bytes. Null and empty texts have none. Documents that repeat
    an id take nothing from each other; a null id counts as the largest. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    # Bucketed by unit, the texts stay where they are when their repeats are joined to them.
    folder, name = new_run_dir(spark, "repeats"), f"repeats_{uuid.uuid4().hex}"
    writer = docs.select("doc_id", "text").mapInArrow(_units(unit_bytes), UNIT).write.option("compression", "uncompressed")
    writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "unit").option("path", folder).saveAsTable(name)
    units = spark.table(name)
    n_buckets = (units.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES + 1

    marks = units.mapInArrow(_sent_marks(n_buckets), "bucket long, unit long, size long, marks binary")
    repeated = marks.groupBy("bucket").applyInArrow(_repeated_marks(crowd), "unit long, crowded boolean, size long, marks binary")
    asked = repeated.groupBy("unit").agg(F.collect_list(F.struct("crowded", "size", "marks")).alias("repeated"))
    sent = units.join(asked, "unit").mapInArrow(
        _sent_stretches(n_buckets), "bucket long, unit long, settled boolean, size long, stretches binary"
    )
    covers = sent.groupBy("bucket").applyInArrow(_matched, "unit long, size long, covers binary")
    repeats = covers.groupBy("unit").agg(F.collect_list(F.struct("size", "covers")).alias("repeats"))
    return units.join(repeats, "unit", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
