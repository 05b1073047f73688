"""Small documents with the oddities that corpora have; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string"


def _documents() -> list[tuple]:
    rng = np.random.default_rng(4)
    words = {lang: ["".join(rng.choice(list(signs), rng.integers(2, 8))) for _ in range(120)] for lang, signs in (("aa", "abcdefg"), ("bb", "mnopéüß"))}
    texts = [(lang, " ".join(rng.choice(words[lang], rng.integers(1, 90)))) for lang in ("aa", "bb") for _ in range(25)]
    long = " ".join(rng.choice(words["aa"], 4000))
    copies = [(lang, text) for lang, text in texts[:5] for _ in range(2)]
    near = [("aa", long), ("aa", long + " more"), ("aa", long[:9000] + " " + texts[3][1])]
    odd = [(None, None), ("aa", ""), (None, "  \n "), ("bb", "12 34"), ("aa", "x" * 300), ("aa", "one two"), ("aa", "One two"), ("bb", " <|endoftext|> don't ▁a  b ")]
    return [(i, text, lang, None if i % 7 == 0 else f"s{i % 3}", None, 1, "x") for i, (lang, text) in enumerate(texts + copies + near + odd)]


@pytest.fixture(scope="session")
def rows():
    return _documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
