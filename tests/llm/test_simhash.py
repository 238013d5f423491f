import re

import numpy as np
import xxhash
from tillsight.llm.components import connected_components
from tillsight.llm.simhash import fingerprint, fingerprint_links, keep_one_of_each_group, near_duplicates, spanning_links


def fingerprint_by_hand(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked) -> dict:
    """Smallest reachable node of each node, by plain search."""
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            if smallest[a] != low or smallest[b] != low:
                smallest[a] = smallest[b] = low
                changed = True
    return smallest


def test_documents_are_grouped_as_all_pairs_would_group_them(docs, texts):
    prints = {i: fingerprint_by_hand(t) for i, t in texts.items() if i != 907}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups(prints, close)
    rows = near_duplicates(docs.where("doc_id <> 907")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", expected[i]) for i, p in prints.items()
    }
    assert len(rows) == len(prints) and len(set(expected.values())) < len(prints)


def test_dense_fingerprints_keep_their_connections(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 2**63, 6)
    near = {int(s) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for s in seeds for _ in range(60)}
    prints = np.array(sorted(near), np.uint64)
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    found = [(r.a % 2**64, r.b % 2**64) for r in fingerprint_links(df).collect()]
    pairs = [(int(a), int(b)) for a in prints for b in prints if a < b and int(a ^ b).bit_count() <= 3]
    assert groups(near, found) == groups(near, pairs)


def test_very_large_groups_are_regrouped_without_losing_links():
    low = np.arange(5000, dtype=np.uint64) << np.uint64(9)
    links = [(int(a), int(b)) for x, y in spanning_links(low, 3) for a, b in zip(x, y)]
    assert set(groups(low.tolist(), links).values()) == {0}


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(i, 0) for i in range(300)}
    assert connected_components(chain.where("a < 0")).count() == 0


def test_fingerprints_of_odd_texts():
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("One") == xxhash.xxh64_intdigest(b"one", 42)


def test_repeated_rows_and_empty_table(spark, no_docs):
    df = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (3, None)], "doc_id long, text string")
    assert sorted(r.component_id for r in near_duplicates(df).collect()) == [3, 7, 7]
    assert near_duplicates(no_docs).count() == 0


def test_one_document_of_each_group_stays(docs):
    first = {r.component_id for r in near_duplicates(docs).collect()}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(first)
