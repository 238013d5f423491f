import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string, count string, fp string"


def odd_texts() -> dict[int, str | None]:
    """Texts made up for the tests: null, empty, blank, one word, accents, repeats
    and one very long text."""
    return {
        900: None,
        901: "",
        902: " \t\n ",
        903: "word",
        904: "été où über\n\nété",
        905: "same line here\nsame line here\nsame line here",
        906: "same line here\nsame line here\nsame line here",
        907: "long " * 60_000,
    }


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Random prose of 200 documents with copies and near copies, plus the odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)]
    out: dict[int, str | None] = {}
    for i in range(200):
        lines = [" ".join(rng.choices(words, k=rng.randint(3, 14))) for _ in range(rng.randint(1, 12))]
        out[i] = "\n".join(lines)
        if i % 5 == 4:
            out[i] = out[i - 2]
        if i % 5 == 3:
            out[i] = (out[i - 1] or "").replace(rng.choice(words), "changed", 1) + " end"
    return out | odd_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with further columns whose names clash with results."""
    rows = [
        (i, t, [None, "en", "de"][i % 3], f"s{i % 4}" if i % 7 else None, 1, "x", "x", "x", "x")
        for i, t in texts.items()
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
