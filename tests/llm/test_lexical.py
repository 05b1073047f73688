"""Lexical search against scores computed one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from citytrace.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]


def _expected(docs, items, k=20):
    found = {i: Counter(_terms(text)) for i, text in docs}
    found = {i: counts for i, counts in found.items() if counts}
    n, length = len(found), sum(map(Counter.total, found.values()))
    out = []
    for item, text in items:
        scores = []
        for i, counts in found.items():
            m = 100 - 25 + (25 * counts.total() * n) // length
            score = 0
            for term in _terms(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in found.values()) + 1)))
                score += weight * ((10**9 * counts[term]) // (1000 * counts[term] + 12 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample", [20_000, 40])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, sample):
    monkeypatch.setattr(lexical, "_LEAF", 8)
    rng = np.random.default_rng(2)
    words = ["the", "The", "Ärger", "ärger", "x-y", "don't", "日本", "é", "42"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(240)]
    texts += [texts[0]] * 30 + [None, "", " -- ", "w1 " * 5000, texts[1]]
    items = [texts[0], texts[7] + " w3 w3", None, "", "nowhere", "the THE tHe", "ÄRGER 42", texts[0]]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, terms int").repartition(3)
    asked = spark.createDataFrame([(i, text, 1) for i, text in enumerate(items)], "item_id long, text string, query int")
    found = lexical.best_documents(docs, asked, sample=sample, block=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(enumerate(texts), enumerate(items))


def test_balls_skip_documents_but_none_that_counts():
    rng = np.random.default_rng(5)
    found = 6 * rng.integers(0, 4, 4000)[:, None] + np.arange(6)  # four groups of similar documents
    values, bounds = rng.integers(9 * 10**5, 10**6, 24000), np.arange(0, 24001, 6)
    tree = lexical.BallTree(bounds, found.ravel(), values, 48)
    query = np.zeros(48, np.int64)
    query[:5] = 20_000
    exact = (values * query[found.ravel()]).reshape(-1, 6).sum(axis=1)
    limits, opened = tree.limits(query[None])[:, 0], []
    for node in range(len(limits) - (1 << tree.depth), len(limits)):
        rows, scores = tree.leaf(node, query)
        assert (scores == exact[rows]).all() and scores.max() <= limits[node]
    leaf, tree.leaf = tree.leaf, lambda *given: opened.append(given[0]) or leaf(*given)
    best = lexical._Best(10, 1)
    best.search(tree, np.arange(4000), query, limits)
    assert best.ids.tolist() == np.lexsort((np.arange(4000), -exact))[:10].tolist()
    assert len(opened) < (1 << tree.depth) / 2


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.best_documents(docs, items).count() == 0
    assert lexical.best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
