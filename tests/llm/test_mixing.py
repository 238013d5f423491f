from collections import defaultdict

import pytest
from tillsight.llm.mixing import mix_sources, source_targets, take_mix


def targets_by_hand(sizes: dict) -> dict:
    """Share the total by weight; fix what exceeds three times its source and share the rest again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        rate = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        above = {s: 3 * sizes[s] for s in free if rate * weight[s] > 3 * sizes[s]}
        if not above:
            return fixed | {s: rate * weight[s] for s in free}
        fixed |= above


@pytest.mark.parametrize(
    "sizes", [{"a": 100, "b": 1, "c": 1, None: 50}, {"x": 5, "y": 5, "z": 5}, {"b": 0, "a": 9}, {"é": 4, "z": 40, "": 7, "Z": 300}]
)
def test_targets_stop_at_three_times_the_source(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    assert {r.source: r.target for r in source_targets(df).collect()} == pytest.approx(targets_by_hand(sizes))


def test_taken_words_come_near_the_target(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), "big" if i % 3 == 0 else f"s{i % 5}") for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(df).collect()
    source, taken, target = {r[0]: r[2] for r in rows}, defaultdict(int), {}
    assert len(mixed) == 6000
    for r in mixed:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert sorted(mixed) == sorted(mix_sources(df.repartition(7)).collect())


def test_expected_copies_are_unbiased(spark):
    rows = [(i, "w " * (5 + i), "ab"[i % 2]) for i in range(10)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = defaultdict(float)
    for seed in range(40):
        for r in mix_sources(df, seed).collect():
            copies[r.doc_id] += r.copies / 40
    share = {r.doc_id: r.target / r.source_size for r in mix_sources(df).collect()}
    assert all(abs(copies[i] - share[i]) < 0.35 for i in share)


def test_rows_are_taken_as_often_as_planned(docs, texts):
    plan = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert plan.keys() == texts.keys() and plan[900].size == plan[900].taken == 0
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in taken.select("doc_id").groupBy("doc_id").count().collect()}
    assert counts == {i: r.copies for i, r in plan.items() if r.copies}


def test_repeated_rows_and_empty_table(spark, no_docs):
    df = spark.createDataFrame([(1, "a b", None), (1, "a b", None), (None, "c", "s")], "doc_id long, text string, source string")
    assert mix_sources(df).count() == 3
    assert mix_sources(no_docs).count() == 0 and take_mix(no_docs).count() == 0
