"""Seeded draws against a plain sort of digests."""

import hashlib
from types import SimpleNamespace

from tillsight.operators import draws


def _plain(prefix, products, k):
    return sorted((hashlib.md5(prefix + p).hexdigest(), i) for i, p in enumerate(products))[:k]


def test_smallest_digests_match_hashlib():
    many = [b"P%d" % (i * 7919) for i in range(2000)] + [b"", b"L" * 70]
    prefixes = [b"191:1000001:5,8:", b"191:7:5,8:", b"191:99:1,2,14:", b"x" * 60]
    for products in (many, many[:5]):
        assert draws.smallest_digests(prefixes, products, 3) == [_plain(p, products, 3) for p in prefixes]


def test_small_signatures_are_not_hashed_one_by_one(monkeypatch):
    hashed = []
    monkeypatch.setattr(draws, "hashlib", SimpleNamespace(md5=lambda text: hashed.append(text) or hashlib.md5(text)))
    products = [b"P%d" % (i * 7919) for i in range(200)]
    prefixes = [b"191:%d:5,8:" % user for user in range(95, 1105)]
    monkeypatch.setattr(draws, "MESSAGES", 1000)
    assert draws.smallest_digests(prefixes, products, 3) == [_plain(p, products, 3) for p in prefixes]
    assert len(hashed) < 4 * len(prefixes)


def test_draws_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(draws, "PRODUCTS_PER_BLOCK", 7)
    monkeypatch.setattr(draws, "USERS_PER_BLOCK", 2)
    products = [f"P{i}" for i in range(40)]
    catalogue = spark.createDataFrame([("5,8", i + 1, p) for i, p in enumerate(products)] + [("1", 1, "Q")],
                                      "signature string, rank int, product_id string")
    wanted = spark.createDataFrame([(u, s) for u in range(5) for s in ("5,8", "1")], "user_id long, signature string")
    drawn = draws.draw_products(wanted, catalogue, 191, 3)
    # Products are hashed block by block, never sorted as one row per user and product.
    assert "MapInArrow" in drawn._jdf.queryExecution().executedPlan().toString()
    got = {(r["user_id"], r["signature"], r["r"]): r["product_id"] for r in drawn.collect()}
    want = {(u, "1", 1): "Q" for u in range(5)}
    for u in range(5):
        found = _plain(f"191:{u}:5,8:".encode(), [p.encode() for p in products], 3)
        want |= {(u, "5,8", r): products[i] for r, (_, i) in enumerate(found, start=1)}
    assert got == want
