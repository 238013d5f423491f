import random

import pytest
from tillsight.llm.repeats import LENGTH, remove_repeats


def removed_by_hand(texts: dict) -> dict:
    raw = {i: (t or "").encode() for i, t in texts.items()}
    first: dict = {}
    for i in sorted(raw):
        for at in range(len(raw[i]) - LENGTH + 1):
            first.setdefault(raw[i][at : at + LENGTH], i)
    out = {}
    for i, t in raw.items():
        gone = [False] * len(t)
        for at in range(len(t) - LENGTH + 1):
            if first[t[at : at + LENGTH]] < i:
                gone[at : at + LENGTH] = [True] * LENGTH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.fixture(scope="module")
def passages():
    """Texts that share passages of about 50 bytes, long runs of one letter, and copies."""
    rng = random.Random(9)

    def some(n: int) -> str:
        return "".join(rng.choices("abcdeé \n", k=n))

    shared = [some(n) for n in (45, 47, 49, 50, 51, 60, 200)] + ["xy" * 60, "z" * 130]
    out = {i: "".join(some(rng.randint(0, 80)) + rng.choice(shared) for _ in range(rng.randint(1, 5))) for i in range(150)}
    return out | {200: out[3], 201: out[3], 202: out[3] + "!", 203: shared[3], 204: shared[3][:-1], 205: None, 206: "", -5: out[9]}


@pytest.mark.parametrize(("unit_bytes", "crowd"), [(2000, 64), (2000, 3), (1 << 20, 2)])
def test_removed_bytes_equal_those_of_comparing_all_strings(spark, passages, unit_bytes, crowd):
    df = spark.createDataFrame(list(passages.items()), "doc_id long, text string").repartition(3)
    rows = remove_repeats(df, unit_bytes, crowd).collect()
    assert len(rows) == len(passages)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == removed_by_hand(passages)


def test_long_texts_and_further_columns(docs, texts):
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert rows.keys() == texts.keys() and rows[907].n_removed == 0
    expected = removed_by_hand({i: t for i, t in texts.items() if i != 907})
    assert all(bytes(rows[i].kept) == e[3] for i, e in expected.items())


def test_repeated_ids_null_ids_and_empty_table(spark, no_docs):
    text = "a passage that is long enough to count as one that repeats"
    df = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in remove_repeats(df).collect()) == [("1", 0), ("1", 0), ("None", len(text))]
    assert remove_repeats(no_docs).count() == 0
