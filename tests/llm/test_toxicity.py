"""Toxicity by nearest examples: exact search, held-out accuracy, odd input. All insults are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from citytrace.llm import toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(1)
    plain, rude = [f"{a}{b}" for a in ("wa", "lo", "mi", "su") for b in ("ter", "ne", "rado", "ling")], ["zarkel", "zarkeling", "plonk"]
    texts = []
    for i in range(400):
        text = list(rng.choice(plain, rng.integers(5, 80)))
        if i % 4 == 0:
            text[:: len(text) // 3 + 1] = [str(rng.choice(rude)).title() for _ in text[:: len(text) // 3 + 1]]
        texts.append(" ".join(text))
    odd = [None, "", "12 !?", "wane " * 200_000, "Zarkelish wane"]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts + odd)], "doc_id long, text string, toxic int").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None), (301, 7), (9999, 1), (400, 0)], "doc_id long, toxic int")
    return docs, labels


def test_scores_of_held_out_texts(labelled):
    docs, labels = labelled
    found = {row.doc_id: row for row in toxicity.judge(docs, toxicity.labelled_examples(docs, labels)).collect()}
    assert len(found) == 405 and all(0 <= row.score <= 1 for row in found.values())
    assert all((found[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert found[304].evidence[0].toxic == 1 and found[304].evidence[0].similarity <= 1 + 1e-9
    for i in (400, 401, 402, 403):
        assert found[i].score < 0.5 and found[i].evidence == []
    assert found[404].score >= 0.5  # an ending not seen before


def test_nearest_examples_equal_those_of_all_cosines(labelled):
    docs, labels = labelled
    index = toxicity.labelled_examples(docs, labels, k=7)
    texts = {str(row.doc_id): row.text for row in docs.collect()}

    def dense(text):
        out = np.zeros(len(index.terms) + 1)
        at, weights = index.vector(text)
        out[at] = weights
        return out

    known = np.array([dense(texts[str(i)]) for i in index.ids])
    for i in range(300, 400):
        best, near = index.nearest(*index.vector(texts[str(i)]), 7)
        cosines = known @ dense(texts[str(i)])
        assert np.allclose(near, np.sort(cosines)[::-1][:7]) and np.allclose(cosines[best], near)


def test_labels_of_one_kind_or_none(labelled):
    docs, labels = labelled
    assert toxicity.labelled_examples(docs, labels.where("toxic = 0")) is None
    assert toxicity.labelled_examples(docs.limit(0), labels) is None
    assert {row.score for row in toxicity.judge(docs, None).collect()} == {0.0}
    assert toxicity.judge(docs.limit(0), toxicity.labelled_examples(docs, labels)).count() == 0
