import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tillsight.llm import spelling
from tillsight.llm.spelling import near_leaves, near_words, one_edit_apart, spelling_variants


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def made_up_words(n: int) -> list[str]:
    rng = random.Random(6)
    words = {"".join(rng.choices("abenrxéÿ", k=rng.randint(6, 8))) for _ in range(n)}
    for w in sorted(words)[: n // 2]:
        i = rng.randrange(len(w))
        words.add(rng.choice([w[:i] + w[i + 1 :] + "zz", w[:i] + "q" + w[i:], w[:i] + "e" + w[i + 1 :]]))
    return sorted(w for w in words if len(w) >= 6)


def by_hand(texts: list) -> dict:
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near: dict = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) < 2 and edits(a, b) == 1:
            near[a].append(b)
            near[b].append(a)
    forms = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    forms = {w: f for w, f in forms.items() if counts[f] >= 5 * counts[w]}

    def root(w: str) -> str:
        return root(forms[w]) if w in forms else w

    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_one_edit():
    rng = random.Random(2)
    for _ in range(20_000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 5))) for _ in range(2))
        assert one_edit_apart(a, b) == (edits(a, b) == 1)


@pytest.mark.parametrize("leaf", [1, 50, 1024])
def test_the_search_meets_all_vectors_within_the_budget(monkeypatch, leaf):
    monkeypatch.setattr(spelling, "LEAF_PAIRS", leaf)
    rng = np.random.default_rng(1)
    x, y = (v[np.lexsort(v.T[::-1])] for v in rng.integers(0, 3, (2, 120, 4)))
    for a, b in [(x, y), (x, x)]:
        over = a[:, None] - b[None]
        near = (np.maximum(over, 0).sum(2) <= 1) & (np.maximum(-over, 0).sum(2) <= 1)
        wanted = {(i, j) for i, j in np.argwhere(near).tolist() if a is not b or i < j}
        met = [(i, j) for p, q in near_leaves(a, b) for i in range(p.start, p.stop) for j in range(q.start, q.stop)]
        assert len(met) == len(set(met)) and wanted <= set(met)
        if leaf == 1 and a is not b:
            assert wanted == set(met)


@pytest.mark.parametrize("branch", [2, 10_000])
def test_near_words_equal_all_pairs_compared(spark, monkeypatch, branch):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch)
    words = made_up_words(500)
    rows = near_words(spark.createDataFrame([(w, 7) for w in words], "word string, n long")).collect()
    found = [tuple(sorted((r.a, r.b))) for r in rows]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a, b in combinations(words, 2) if abs(len(a) - len(b)) < 2 and edits(a, b) == 1}


def test_variants_forms_and_roots(spark, docs, texts):
    rng = random.Random(8)
    chain = ["window"] * 700 + ["windew"] * 130 + ["wandew"] * 25 + ["wandews"] * 5 + ["WINDOWÉ"] * 9 + ["windowé"] * 9 + ["windows"] * 4
    more = [w for w in made_up_words(300) for _ in range(rng.choice([1, 4, 5, 6, 30]))] + chain
    rng.shuffle(more)
    frame = docs.select("doc_id", "text").union(spark.createDataFrame([(7000 + i, ", ".join(more[i::9])) for i in range(9)], "doc_id long, text string"))
    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(frame).collect()}
    assert rows == by_hand([*texts.values(), " ".join(more)])
    assert rows["wandews"][:2] == ("wandew", "window")


def test_empty_tables(spark, no_docs):
    assert spelling_variants(no_docs).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None), (2, "few words")], "doc_id long, text string")).count() == 0
