import random

import pytest
from tillsight.llm.line_dedup import drop_repeated_lines


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :]


def dedup_by_hand(texts: dict, min_chars: int) -> dict:
    seen, first, out = set(), [], {}
    for i in sorted(texts):
        kept = None if texts[i] is None else []
        for line in (texts[i] or "").split("\n") if texts[i] is not None else []:
            if not line.strip():
                kept.append(line)
            elif line not in seen:
                long = len(line.strip(" ")) >= min_chars
                if not (long and any(one_edit(line, x) for x in first)):
                    kept.append(line)
                seen.add(line)
                if long:
                    first.append(line)
        out[i] = None if kept is None else "\n".join(kept)
    return out


@pytest.fixture(scope="module")
def near_texts():
    """Lines with random edits: many variants of a few lines, and of lines of all lengths."""
    rng = random.Random(8)
    lines = ["".join(rng.choices("abé ", k=n)).strip() + "x" for n in (12, 13, 14, 20, 21, 40, 41)]
    out = {}
    for i in range(220):
        picked = []
        for line in rng.choices(lines, k=4):
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(["", "q", "z", line[at] + "q"]) + line[at + rng.randint(0, 1) :]
            picked.append(line)
        out[i] = "\n".join([*picked, "short", ""])
    return out


def test_texts_equal_those_of_comparing_all_lines(spark, near_texts):
    df = spark.createDataFrame(list(near_texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.text for r in drop_repeated_lines(df, 10).collect()} == dedup_by_hand(near_texts, 10)


def test_short_lines_go_when_equal_and_blank_lines_stay(spark):
    rows = [(1, "All rights reserved.\n\n \t\nv1"), (2, "v2\n\nAll rights reserved.\n \t\nv1\n"), (3, "All rights reserved!")]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: rows[0][1], 2: "v2\n\n \t\n", 3: rows[2][1]}


def test_odd_texts_and_further_columns(docs, texts):
    out = drop_repeated_lines(docs, 12)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == dedup_by_hand(texts, 12)


def test_repeated_ids_null_ids_and_empty_table(spark, no_docs):
    rows = [(1, "one line of text"), (1, "one line of text"), (None, "one line of text"), (None, None)]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 5)
    assert sorted(out.collect(), key=str) == sorted(rows, key=str)
    assert drop_repeated_lines(no_docs).count() == 0
