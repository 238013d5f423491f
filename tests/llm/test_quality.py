import math
import re

import pytest
from tillsight.llm.quality import binomial_cdf, choose_cutoffs, judge_quality, keep_good_documents, measure


def measure_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    repeats = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), repeats, len(covered)


def test_measures_equal_plain_counts(texts):
    extra = ["a b c d e f a b c d e g a b c d e", "x | y # <z>\n x | y # <z>\n\n x | y # <z>", "a b c d e " * 3]
    for t in [t for i, t in texts.items() if i != 907] + extra:
        assert measure(t) == measure_by_hand(t)
    assert measure(texts[907])[5] == 60_000


def test_binomial_tail_is_exact():
    exact = sum(math.comb(200, i) * 0.1**i * 0.9 ** (200 - i) for i in range(9))
    assert binomial_cdf(8, 200, 0.1) == pytest.approx(exact)
    assert binomial_cdf(25, 200, 0.1) == 1.0


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    def text(i: int, junk: bool) -> str:
        return " ".join(f"w{i}x{k}" + ("#$%" if junk else "") for k in range(30))

    rows = [(i, text(i, i % 4 == 0), "en") for i in range(12_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = df.selectExpr("doc_id", "CAST(doc_id % 4 <> 0 AS INT) AS quality")
    kept = {r.doc_id for r in judge_quality(df, labels).where("kept").collect()}
    assert kept == {i for i in range(12_000) if i % 4}
    assert {r.doc_id for r in keep_good_documents(df, labels).collect()} == kept


def test_a_few_hundred_good_labels_prove_a_cutoff(spark):
    measured = "10L AS n_words, 50L AS word_chars, 0L AS n_symbols, 5L AS n_lines, 0L AS n_dup_lines, 0L AS n_repeat_words"
    good = spark.range(4 * 459 - 1).selectExpr("CAST(id % 4 AS STRING) AS stratum", *measured.split(", "))
    cutoffs = {r.stratum: r.symbols for r in choose_cutoffs(good).collect()}
    assert cutoffs == {"0": 0.01, "1": 0.01, "2": 0.01, "3": math.inf}


def test_base_rules_hold_without_labels(docs, texts, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: r for r in judge_quality(docs, none).collect()}
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        failed = r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words
        assert (r.base_failed, r.kept) == (failed, not failed)
    whole = keep_good_documents(docs, none)
    assert whole.columns == docs.columns and whole.count() == sum(r.kept for r in rows.values())


def test_empty_table(no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (None, None)], "doc_id long, quality int")
    assert judge_quality(no_docs, labels).count() == 0
