"""Periodic runs of words: lists, tables and generation loops that say the same thing over
and over.

A run repeats ``period`` words at least ``MIN_REPEATS`` times. Runs of short periods are
read off directly. For longer ones, every scale of 4, 8, 16, ... words has a
synchronising set: positions chosen by hashes of the words ahead, so that
equal surroundings choose equal positions. Two neighbouring choices with equal
surroundings propose their distance as a period, and comparing words tells how far it
holds. The short periods, which would flood these sets, are kept out of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
# Periods up to this one are found directly.
SHORT = 3
# Texts are searched together until they have this many words.
TOGETHER = 1 << 19
FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _next_break(codes: np.ndarray, period: int) -> np.ndarray:
    """For every position i the first k >= i with codes[k] != codes[k + period]."""
    n = len(codes)
    at = np.full(n, n - period, np.int64)
    differs = codes[:-period] != codes[period:]
    at[:-period][differs] = np.flatnonzero(differs)
    return np.minimum.accumulate(at[::-1])[::-1]


def _lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of each ``width`` values in a row: of every block of ``width`` the lows from
    its end backwards and from its start forwards, which two blocks share a window of."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    forth = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(back[: n - width + 1], forth[width - 1 : n])


def _synchronising_set(hashes: np.ndarray, scale: int, breaks: list[np.ndarray]) -> np.ndarray:
    """Positions whose window of ``scale`` words, or the window ``scale`` words on, has the
    lowest hash between the two. ``hashes`` are those of the windows; windows that have
    a short period do not take part."""
    never = np.iinfo(np.uint64).max
    at = np.arange(len(hashes))
    hashes = np.minimum(hashes, np.uint64(never - 1))
    for period, following in enumerate(breaks, 1):
        if 3 * period <= scale:
            hashes = np.where(following[: len(hashes)] - at >= scale - period, np.uint64(never), hashes)
    lowest = _lowest_ahead(hashes, scale + 1)
    n = len(lowest)
    return np.flatnonzero((lowest != never) & ((lowest == hashes[:n]) | (lowest == hashes[scale : scale + n])))


def _agreeing(codes: np.ndarray, at: int, period: int, step: int, forward: bool) -> int:
    """How many words from ``at`` on (or before it) equal those ``period`` further on."""
    n, done = len(codes) - period, 0
    while True:
        a, b = (at + done, min(at + done + step, n)) if forward else (max(at - done - step, 0), at - done)
        if a >= b:
            return done
        differs = np.flatnonzero(codes[a:b] != codes[a + period : b + period])
        if len(differs):
            return done + int(differs[0] if forward else b - a - 1 - differs[-1])
        done += b - a


def _proposed(hashes: np.ndarray, chosen: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Stretches (first, last, period) whose words equal those a period on, for periods from
    ``scale`` to under twice that. ``hashes`` are those of windows of twice the scale."""
    chosen = chosen[chosen < len(hashes)]
    order = np.argsort(hashes[chosen], kind="stable")
    at, alike = chosen[order], hashes[chosen][order]
    distance = at[1:] - at[:-1]
    found = np.flatnonzero((alike[1:] == alike[:-1]) & (distance >= scale) & (distance < 2 * scale))
    at, distance = at[found], distance[found]
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    if not len(at):
        return
    new = np.flatnonzero(np.concatenate([[True], (distance[1:] != distance[:-1]) | (at[1:] - at[:-1] > 2 * scale)]))
    for first, last in zip(new, np.append(new[1:], len(at)) - 1):
        yield int(at[first]), int(at[last]) + 2 * scale, int(distance[first])


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs as rows (start, length, period), by start, then period.

    ``codes`` numbers the words of several texts, the longest text first, each followed
    by a code of its own; ``sizes`` are the texts' lengths with that code.
    """
    runs: list[tuple[int, int, int]] = []
    breaks = [_next_break(codes, p) if len(codes) > p else np.zeros(len(codes), np.int64) for p in range(1, SHORT + 1)]
    for period, following in enumerate(breaks, 1):
        at = np.arange(len(codes))
        first = np.concatenate([[True], following[1:] != following[:-1]]) if len(codes) else np.zeros(0, bool)
        # After a break the next stretch starts one word on.
        first |= np.concatenate([[False], following[:-1] == at[:-1]]) if len(codes) else first
        lengths = following - at + period
        for i in np.flatnonzero(first & (lengths >= max(MIN_WORDS, MIN_REPEATS * period))):
            if period == 1 or (codes[i : i + period] != codes[i]).any():
                runs.append((int(i), int(lengths[i]), period))
    ends = np.cumsum(sizes)
    hashes, width, scale = _mixed(codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1, SHORT + 1
    while True:
        fitting = int(np.searchsorted(-sizes, -MIN_REPEATS * scale, side="left"))  # texts longer than four periods
        if not fitting:
            break
        codes = codes[: ends[fitting - 1]]
        hashes = hashes[: len(codes) - width + 1]
        while width < scale:
            hashes, width = _mixed(hashes[:-width] * np.uint64(3) + hashes[width:]), 2 * width
        chosen = _synchronising_set(hashes, scale, breaks)
        hashes, width = _mixed(hashes[:-width] * np.uint64(3) + hashes[width:]), 2 * width
        for first, last, period in _proposed(hashes, chosen, scale):
            before = _agreeing(codes, first, period, scale, forward=False)
            held = _agreeing(codes, first, period, max(scale, last - first), forward=True)
            if before + held + period >= MIN_REPEATS * period:
                runs.append((first - before, before + held + period, period))
        scale *= 2
    return np.array(sorted(set(runs)), np.int64).reshape(-1, 3)


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs and the collapsed text of every list of words."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    known: dict[bytes, int] = {}
    sizes = np.array([len(texts[i]) + 1 for i in order], np.int64)
    starts = np.cumsum(sizes) - sizes
    codes = np.empty(int(sizes.sum()), np.int64)
    for place, i in enumerate(order):
        codes[starts[place] : starts[place] + sizes[place] - 1] = [known.setdefault(w, len(known)) for w in texts[i]]
        codes[starts[place] + sizes[place] - 1] = -1 - place
    runs = find_runs(codes, sizes)
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(codes)))
    found: list = [None] * len(texts)
    for place, i in enumerate(order):
        own = runs[cuts[place] : cuts[place + 1]] - [starts[place], 0, 0]
        words = texts[i]
        if len(own):
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        found[i] = own, b" ".join(words)
    yield from found


def _periodic(text: Column) -> Column:
    """Number of words, runs and collapsed text of every text, as a struct."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        counts, runs, collapsed, held, n_held = [], [], [], [], 0
        for i, text in enumerate(texts):  # texts leave Arrow's buffer one at a time, which keeps the workers small
            held.append((text.as_py() or "").encode().split())
            n_held += len(held[-1])
            counts.append(len(held[-1]))
            if n_held >= TOGETHER or i == len(texts) - 1:
                for own, left in _searched(held):
                    runs.append(own)
                    collapsed.append(left.decode())
                held, n_held = [], 0
        fields = ["start", "length", "period"]
        rows = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
        listed = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0] + [len(r) for r in runs]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields),
        )
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), listed, pa.array(collapsed, pa.string())], ["n_words", "runs", "collapsed"])

    return search(text)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: doc_id, n_words, runs and collapsed.

    ``runs`` is an array of (start, length, period) by start, then period, in words
    numbered from 0: all stretches of at least six words that repeat their first
    ``period`` words four times or more, the last time perhaps in part, as far as they
    reach; period is the smallest that fits. ``collapsed`` is the text with
    every run cut down to its first period and one space between words. Null,
    empty and blank texts have no words. Rows that repeat an id are searched each on
    their own. An empty table gives an empty result.
    """
    return docs.select("doc_id", _periodic(F.col("text")).alias("found")).select("doc_id", "found.*")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most repeats (start, length, period
    and exponent_milli, its length in thousandths of its period), and digests of
    all runs and of the collapsed text. Ties go to the earliest, then the shortest."""
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("top", F.array_min(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
