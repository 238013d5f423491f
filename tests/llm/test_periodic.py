import hashlib
import random

from tillsight.llm.periodic import periodic_runs, run_digests


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period and cannot be made longer, smallest periods first."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            if length >= max(6, 4 * q):
                found.setdefault((i, length), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed_by_hand(words: list[str], runs: list) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> dict[int, str]:
    rng = random.Random(3)
    out = {}
    for i in range(400):
        letters = "ab" if i % 2 else "abcdefghijkl"
        words = []
        for _ in range(rng.randint(1, 6)):
            part = rng.choices(letters, k=rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 33]))
            words += (part * rng.randint(1, 7))[: rng.randint(1, 200)]
        out[i] = " ".join(words)
    fibonacci = ["a", "ab"]
    while len(fibonacci) < 16:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    out[400] = " ".join(fibonacci[-1])
    nested = ("a b " * 5 + "c ") * 6
    out[401] = (nested + "d ") * 5
    return out


def test_runs_equal_those_found_by_trying_every_period(spark, docs, texts):
    more = made_up_texts()
    frame = docs.select("doc_id", "text").where("doc_id <> 907").union(spark.createDataFrame([(5000 + i, t) for i, t in more.items()], "doc_id long, text string"))
    rows = {r.doc_id: r for r in periodic_runs(frame.coalesce(2)).collect()}
    everything = {i: t for i, t in texts.items() if i != 907} | {5000 + i: t for i, t in more.items()}
    assert rows.keys() == everything.keys()
    for i, text in everything.items():
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_hand(words)
        assert [tuple(r) for r in rows[i].runs] == runs, (i, text)
        assert rows[i].n_words == len(words) and rows[i].collapsed == collapsed_by_hand(words, runs)


def test_long_texts(spark):
    rng = random.Random(4)
    period = [f"w{rng.random()}" for _ in range(20_000)]
    texts = {1: "long " * 1_000_000, 2: " ".join(period * 5), 3: " ".join(["x", "y"] * 300_000 + ["x", "z"])}
    rows = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert rows == {1: [(0, 1_000_000, 1)], 2: [(0, 100_000, 20_000)], 3: [(0, 600_001, 2)]}


def test_digests_and_empty_table(spark, no_docs):
    docs = spark.createDataFrame([(1, "z " + "a b " * 4 + "c c c c c c c c"), (2, "a b"), (2, None)], "doc_id long, text string")
    one, *others = run_digests(periodic_runs(docs)).orderBy("doc_id").collect()
    assert tuple(one)[1:6] == (2, 9, 8, 1, 8000)
    assert one.runs_sha256 == hashlib.sha256(b"1,8,2\n9,8,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"z a b c").hexdigest()
    assert [tuple(r)[1:6] for r in others] == [(0, None, None, None, None)] * 2
    assert {r.collapsed_sha256 for r in others} == {hashlib.sha256(t).hexdigest() for t in (b"a b", b"")}
    assert run_digests(periodic_runs(no_docs)).count() == 0
