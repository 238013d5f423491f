"""Mining item by item on toy baskets against brute-force enumeration."""

import pytest

from test_mining import TOY_A, TOY_B, brute_force
from tillsight.operators import itemsets
from tillsight.operators.itemsets import count_itemsets, mine_itemsets


@pytest.mark.parametrize("share", [0, 9], ids=["whole baskets", "rarest item"])
@pytest.mark.parametrize("baskets,least,largest,per_group", [
    (TOY_A, 2, 9, 100), (TOY_A, 2, 9, 2), (TOY_A, 3, 2, 1), (TOY_B * 3, 4, 9, 5), (TOY_B, 1, 9, 1), (["a", "b"], 1, 9, 100), (["ab"], 2, 9, 1),
])
def test_items_in_many_baskets_are_mined_in_several_groups(spark, monkeypatch, baskets, least, largest, per_group, share):
    monkeypatch.setattr(itemsets, "LARGE_SHARE", share)
    rows = [(i, item) for i, basket in enumerate(baskets) for item in basket]
    lines = spark.createDataFrame(rows, "basket long, item string")
    got = mine_itemsets(lines, least, largest, per_group).collect()
    expected = {items: n for items, n in brute_force(baskets, least).items() if len(items) <= largest}
    assert {tuple(r["items"]): r["freq"] for r in got} == expected
    assert len(got) == len(expected)


@pytest.mark.parametrize("per_group", [1, 3, 100])
def test_given_sets_are_counted_without_a_row_per_set_and_basket(spark, per_group):
    lines = spark.createDataFrame([(i, item) for i, basket in enumerate(TOY_A) for item in basket], "basket long, item string")
    wanted = ["p", "ps", "qrs", "pqrs", "qt", "pz", "z", "pqt"]
    sets = spark.createDataFrame([(list(s),) for s in wanted], "items array<string>")
    got = {"".join(r["items"]): r["freq"] for r in count_itemsets(lines, sets, per_group).collect()}
    expected = {s: sum(set(s) <= set(basket) for basket in TOY_A) for s in wanted}
    assert got == {s: n for s, n in expected.items() if n}


def test_sets_in_a_good_share_of_baskets_need_no_copy_of_a_basket_per_item(spark, monkeypatch):
    def deal(*_):
        raise AssertionError("every basket was copied for each of its items")

    monkeypatch.setattr(itemsets, "_deal_baskets", deal)
    lines = spark.createDataFrame([(i, item) for i, basket in enumerate(TOY_A * 20) for item in basket], "basket long, item string")
    got = {tuple(r["items"]): r["freq"] for r in mine_itemsets(lines, 40, per_group=25).collect()}
    assert got == brute_force(TOY_A * 20, 40)


def test_pairs_are_counted_without_bit_sets(spark, monkeypatch):
    def bits(*_):
        raise AssertionError("bit sets were made to count pairs")

    monkeypatch.setattr(itemsets, "LARGE_SHARE", 9)
    monkeypatch.setattr(itemsets, "_basket_bits", bits)
    lines = spark.createDataFrame([(i, item) for i, basket in enumerate(TOY_A) for item in basket], "basket long, item string")
    got = {tuple(r["items"]): r["freq"] for r in mine_itemsets(lines, 2, largest=2).collect()}
    assert got == {items: n for items, n in brute_force(TOY_A, 2).items() if len(items) < 3}
