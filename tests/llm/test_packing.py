from collections import defaultdict
from itertools import combinations

import numpy as np
from tillsight.llm.packing import least_padding_boundaries, pack_documents


def test_boundaries_need_the_least_padding_of_all_choices():
    rng = np.random.default_rng(3)
    for n_buckets in (1, 2, 3, 5):
        lengths = np.sort(rng.choice(60, 9, replace=False))
        count = rng.integers(1, 20, 9)

        def padding(ends):
            return sum(c * (min(e for e in ends if e >= x) - x) for x, c in zip(lengths, count))

        ends = least_padding_boundaries(lengths, count, lengths * count, n_buckets)
        least = min(padding((*c, lengths[-1])) for k in range(n_buckets) for c in combinations(lengths[:-1], k))
        assert len(ends) <= n_buckets and padding(ends) == least


def test_every_document_is_in_one_batch_within_the_budget(docs, texts):
    rows = pack_documents(docs, n_buckets=4, batch_tokens=500).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    batches = defaultdict(list)
    for r in rows:
        assert r.n_tokens == len((texts[r.doc_id] or "").encode().split()) <= r.padded_length
        batches[r.bucket, r.batch].append(r)
    for held in batches.values():
        assert len(held) == 1 or len(held) * held[0].padded_length <= 500
        assert sorted(r.position for r in held) == list(range(len(held)))


def test_empty_table(no_docs):
    assert pack_documents(no_docs).count() == 0
