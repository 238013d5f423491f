import re

from tillsight.llm.decontamination import contaminated_documents, exact_matches, item_terms, proximity_matches, store_postings

ITEMS = {
    1: "The quick brown fox jumps over the lazy dog while the old cat sleeps on a warm red roof",
    2: "What is THE capital? Of été 42",
    3: "the the the the the the the the the the the the",
    4: None,
    5: "",
    6: "word",
    7: "one two three four five six seven eight nine ten eleven twelve",
}
DOCS = {
    1: "x y " + (ITEMS[1] or "").upper() + " and more",
    2: "fox jumps over the lazy dog while the old cat, sleeps!",
    3: "fox jumps over the lazy dog while the old",
    4: "what is the capital of été 42 what is the capital of été 42",
    5: "what is the capital of Été 42",
    6: "the " * 500 + "end",
    7: None,
    8: "",
    9: "a word word",
    10: "one two three four five six seven eight nine extra ten eleven twelve",
    11: "ten nine eight seven six five four three two one",
}


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_hand(text: str | None, items: dict) -> tuple:
    doc, hit, found = words_of(text), set(), set()
    for item, item_text in items.items():
        words = words_of(item_text)
        size = min(10, len(words))
        windows = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
        for i in range(len(doc)):
            if tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_words_inside_shared_phrases_are_found(spark, docs, texts):
    rng_items = {100 + i: " ".join((texts[i] or "").split()[2:40]) for i in range(0, 60, 7)}
    items = ITEMS | rng_items
    bench = spark.createDataFrame([(i, t, "x") for i, t in items.items()], "item_id long, text string, doc string")
    more = spark.createDataFrame([(2000 + i, t) for i, t in DOCS.items()], "doc_id long, text string")
    everything = docs.select("doc_id", "text").union(more)
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contaminated_documents(everything, bench).collect()}
    assert rows == {i: by_hand(t, items) for i, t in (texts | {2000 + i: t for i, t in DOCS.items()}).items()}
    assert rows[2001][1] == 19 and rows[2004][1] == 14 and rows[2006][1] == 500


def test_stretches_and_reworded_items(spark):
    docs = spark.createDataFrame(list(DOCS.items()), "doc_id long, text string")
    words = item_terms(spark.createDataFrame(list(ITEMS.items()), "item_id long, text string"))
    postings = store_postings(docs, words)
    exact = {(r.doc.id, r.item.id, r.start, r.end, r.place) for r in exact_matches(postings, words).collect()}
    assert {m for m in exact if m[1] != 3} == {(1, 1, 2, 21, 0), (2, 1, 0, 11, 3), (4, 2, 0, 7, 0), (4, 2, 7, 14, 0), (9, 6, 1, 2, 0), (9, 6, 2, 3, 0)}
    near = {(r.doc.id, r.item.id) for r in proximity_matches(postings, words).collect()}
    # Document 10 has a word put in between, 11 the words in reverse.
    assert {(10, 7), (11, 7), (1, 1), (4, 2)} <= near
    assert not near & {(3, 1), (5, 2), (3, 7)}


def test_repeated_ids_and_empty_tables(spark, no_docs):
    docs = spark.createDataFrame([(1, "a word"), (1, "nothing"), (None, "word"), (1, "a word")], "doc_id long, text string")
    items = spark.createDataFrame([(6, "word"), (6, "word"), (None, "nothing")], "item_id long, text string")
    rows = sorted((r.n_words, r.n_hit, r["items"]) for r in contaminated_documents(docs, items).collect())
    assert rows == [(1, 1, []), (1, 1, ["6"]), (2, 1, ["6"]), (2, 1, ["6"])]
    assert contaminated_documents(no_docs, items).count() == 0
    assert [r.n_hit for r in contaminated_documents(docs, items.limit(0)).collect()] == [0] * 4
