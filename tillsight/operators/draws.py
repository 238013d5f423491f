"""Seeded draws of products for many users.

A draw takes the products with the smallest MD5 of 'seed:user:signature:product', so
every product of a signature is hashed for every user who draws from it. Blocks of
users meet blocks of products, and a task hashes one block pair at a time: only
the few smallest of each pair leave it.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The task functions travel with the job: executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USERS_PER_BLOCK = 512
PRODUCTS_PER_BLOCK = 65_536
# Digests computed at a time: their numbers stay in the processor's cache.
MESSAGES = 32_768
# Fewer products than this are hashed one by one.
FEW = 24

_SHIFTS = [s for four in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for s in four * 4]
_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)


def first_md5_words(words: list) -> np.ndarray:
    """The first 32 bits of the MD5 of many one-block messages, as numbers that sort
    like the hex digests. ``words`` has the block's 16 words, each an array with a
    value per message or one ``uint32`` for all."""
    n = max(np.size(w) for w in words)
    a, b, c, d = (np.full(n, x, np.uint32) for x in _START)
    f, t = np.empty(n, np.uint32), np.empty(n, np.uint32)
    for i in range(61):  # the last three steps do not change the first word
        if i < 16:
            g = i
            np.bitwise_xor(c, d, out=f)
            np.bitwise_and(f, b, out=f)
            np.bitwise_xor(f, d, out=f)
        elif i < 32:
            g = (5 * i + 1) % 16
            np.bitwise_xor(b, c, out=f)
            np.bitwise_and(f, d, out=f)
            np.bitwise_xor(f, c, out=f)
        elif i < 48:
            g = (3 * i + 5) % 16
            np.bitwise_xor(b, c, out=f)
            np.bitwise_xor(f, d, out=f)
        else:
            g = 7 * i % 16
            np.invert(d, out=f)
            np.bitwise_or(f, b, out=f)
            np.bitwise_xor(f, c, out=f)
        np.add(f, a, out=f)
        if np.ndim(words[g]):
            np.add(f, words[g], out=f)
            np.add(f, np.uint32(_SINES[i]), out=f)
        else:
            np.add(f, np.uint32((_SINES[i] + int(words[g])) % 2**32), out=f)
        np.left_shift(f, np.uint32(_SHIFTS[i]), out=t)
        np.right_shift(f, np.uint32(32 - _SHIFTS[i]), out=f)
        np.bitwise_or(f, t, out=f)
        np.add(f, b, out=f)
        a, b, c, d, f = d, f, b, c, a  # the old a is free for the next step
    # After 61 steps the newest value is the one that ends up in the first word.
    return (b + np.uint32(_START[0])).byteswap()


def _block_words(products: list[bytes], start: int) -> list:
    """The 16 words of a padded block with each product's bytes from ``start`` on."""
    width = 56 - start
    block = np.zeros((len(products), 64), np.uint8)
    padded = b"".join((p + b"\x80").ljust(width, b"\0") for p in products)
    block[:, start:56] = np.frombuffer(padded, np.uint8).reshape(-1, width)
    block[:, 56:] = np.array([8 * (start + len(p)) for p in products], "<u8").view(np.uint8).reshape(-1, 8)
    words = np.ascontiguousarray(block.view("<u4").T)
    return [w if (w != w[0]).any() else w[0] for w in words]


def _first_words(prefixes: list[bytes], words: list, n: int) -> np.ndarray:
    """The first 32 bits of the MD5 of each prefix with each of ``n`` products: a row per
    prefix. The prefixes are equally long, ``words`` come from :func:`_block_words`."""
    heads = np.frombuffer(b"".join(p + b"\0" * (-len(p) % 4) for p in prefixes), "<u4").reshape(len(prefixes), -1)
    words = [np.broadcast_to(w, n) if np.ndim(w) else w for w in words]
    both = []
    for j, w in enumerate(words):
        head = heads[:, j] if j < heads.shape[1] else np.zeros(1, np.uint32)
        if (head == head[0]).all():
            w = w | head[0]
            both.append(np.tile(w, len(prefixes)) if np.ndim(w) and len(prefixes) > 1 else w)
        else:
            both.append((head[:, None] | np.broadcast_to(w, n)).ravel())
    if not any(np.ndim(w) for w in both):
        both[0] = np.full(len(prefixes) * n, both[0], np.uint32)
    return first_md5_words(both).reshape(len(prefixes), n)


def _candidates(first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` smallest values of each row, and of those equal to the last."""
    n = first.shape[1]
    # Values are spread evenly: nearly always more than k of a row are below this limit.
    limit = min(2**32 - 1, 2**32 * (4 * k + 16) // n)
    rows, columns = np.nonzero(first <= np.uint32(limit))
    found = np.bincount(rows, minlength=len(first))
    if (found < k).any():
        rows, columns = np.divmod(np.arange(first.size), n)
        found = np.full(len(first), n)
    values = first[rows, columns]
    order = np.lexsort((values, rows))
    rows, columns, values = rows[order], columns[order], values[order]
    last = values[np.cumsum(found) - found + np.minimum(found, k) - 1]
    kept = values <= last[rows]
    return rows[kept], columns[kept]


def smallest_digests(prefixes: list[bytes], products: list[bytes], k: int) -> list[list[tuple[str, int]]]:
    """For each prefix, the ``k`` smallest ``(hex MD5 of prefix + product, index)``."""
    wanted: list[list[int]] = [[] for _ in prefixes]
    by_length: dict[int, list[int]] = {}
    for i, prefix in enumerate(prefixes):
        by_length.setdefault(len(prefix), []).append(i)
    for start, same in by_length.items():
        short = [i for i, p in enumerate(products) if start + len(p) <= 55]
        short = short if len(short) >= FEW else []
        for i in same if len(short) < len(products) else ():
            wanted[i] += sorted(set(range(len(products))) - set(short))
        if not short:
            continue
        places = np.array(short)
        parts = [short[i:i + MESSAGES] for i in range(0, len(short), MESSAGES)]
        words = [(_block_words([products[i] for i in part], start), len(part)) for part in parts]
        step = max(1, MESSAGES // len(short))
        for at in range(0, len(same), step):
            some = same[at:at + step]
            first = np.hstack([_first_words([prefixes[i] for i in some], w, n) for w, n in words])
            for row, column in zip(*(x.tolist() for x in _candidates(first, k))):
                wanted[some[row]].append(int(places[column]))
    return [
        heapq.nsmallest(k, [(hashlib.md5(prefix + products[i]).hexdigest(), i) for i in found])
        for prefix, found in zip(prefixes, wanted)
    ]


def draw_products(wanted: DataFrame, catalogue: DataFrame, seed: int, most: int) -> DataFrame:
    """``(user_id, signature, r, product_id)``: the ``most`` products of each wanted
    ``(user_id, signature)`` with the smallest digests, ``r`` from 1 in their order.
    ``catalogue`` has ``(signature, rank, product_id)`` with gapless ranks."""
    prefix = F.concat(F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), "signature"), F.lit(":"))
    sizes = wanted.groupBy("signature").agg(F.ceil(F.count(F.lit(1)) / USERS_PER_BLOCK).alias("_blocks"))
    users = (
        wanted.join(sizes, "signature")
        .groupBy("signature", F.pmod(F.xxhash64("user_id"), F.col("_blocks")).alias("_users"))
        .agg(F.collect_list(F.struct("user_id", prefix.alias("prefix"))).alias("users"))
    )
    products = catalogue.groupBy("signature", F.floor((F.col("rank") - 1) / PRODUCTS_PER_BLOCK).alias("_products")).agg(
        F.collect_list("product_id").alias("products")
    )
    # Dealt out evenly: most block pairs belong to a few large signatures.
    n = max(int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions")), wanted.sparkSession.sparkContext.defaultParallelism)
    pairs = users.join(products, "signature").repartition(n, "signature", "_users", "_products").select("signature", "users", "products")
    # Digests are compared as bytes: the order is that of their hex text, in half the space.
    schema = "user_id long, signature string, product_id string, _h binary"

    def best(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                signature, users, names = (batch.column(c)[i].as_py() for c in range(3))
                drawn = smallest_digests([u["prefix"].encode() for u in users], [p.encode() for p in names], most)
                rows = [(u["user_id"], signature, names[j], bytes.fromhex(h)) for u, found in zip(users, drawn) for h, j in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(col, kind) for col, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.binary()))],
                    names=["user_id", "signature", "product_id", "_h"],
                )

    order = Window.partitionBy("user_id", "signature").orderBy("_h")
    return (
        pairs.mapInArrow(best, schema).withColumn("r", F.row_number().over(order)).where(F.col("r") <= F.lit(most))
        .select("user_id", "signature", "r", "product_id")
    )
