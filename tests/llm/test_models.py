"""Trained models: language, personal data and quality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from citytrace.llm import language, personal, quality
from citytrace.llm.tagger import Tagger


def test_language_of_held_out_texts(docs, rows):
    found = {r.doc_id: r for r in language.identify(docs, language.trained_model(docs)).collect()}
    long = [row for row in rows if row[2] and len(row[1]) > 40 and row[1][:1] != "x"]
    assert np.mean([found[row[0]].lang_pred == row[2] for row in long]) > 0.9
    for doc_id, text, *_ in rows:
        if not any(map(str.isalpha, text or "")):
            assert found[doc_id].lang_pred == "und" and found[doc_id].rejected and found[doc_id].score == 0
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    assert language.trained_model(docs.limit(0)) is None


def test_texts_stay_where_no_language_is_known(spark, docs, rows):
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.known_languages(spark, unnamed, "")
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == [row[0] for row in rows if any(map(str.isalpha, row[1] or ""))]


def test_patterns_find_spans_and_check_them():
    text = "a.b@c.de x@y 1.2.3.4 1.2.3.400 or 4111 1111 1111 1111, 4111 1111 1111 1112. +1 (437) 555-0689"  # made up for the test
    found = [(personal.KINDS[k], text[a:b]) for k, a, b in personal.pattern_spans(text)]
    assert found == [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (437) 555-0689")]
    assert personal.is_card("4111 1111 1111 1111") and not personal.is_card("4111 1111 1111 1112")


def test_tagger_gradients():
    tagger, rng = Tagger(3, 4), np.random.default_rng(0)
    signs, tags = rng.integers(0, 130, (3, 7)), rng.integers(0, 3, (3, 7))
    slopes = tagger.gradients(signs, tags)[1]
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        weight[at] += 1e-2
        above = tagger.gradients(signs, tags)[0]
        weight[at] -= 2e-2
        below = tagger.gradients(signs, tags)[0]
        weight[at] += 1e-2
        assert abs((above - below) / 2e-2 - slopes[name][at]) < 1e-3


def test_tagger_adds_what_patterns_miss(spark):
    # Addresses and numbers made up for the test.
    rng = np.random.default_rng(0)
    words = ["the", "call", "of", "write", "then", "house", "near", "it"]
    fill = lambda: " ".join(rng.choice(words, 12))
    texts = [f"{fill()} +1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)} {fill()} {rng.choice(words)}.{i}@mail{i % 9}.example.com {fill()}" for i in range(80)]
    tagger = personal.train_tagger([(text, personal.pattern_spans(text)) for text in texts])
    given = texts[:5] + ["please call (437) 555-0689 then write", None, "nothing here"]
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal.personal_data(docs, tagger).collect()}
    assert all(len(found[i].base) == 2 for i in range(5))
    assert found[5].masked == "please call <phone> then write" and [s.kind for s in found[5].added] == ["phone"]
    assert found[6].masked is None and found[7].masked == given[7] and not found[7].added


def test_tagged_spans_longer_than_a_window_are_joined():
    class Words:
        """Tags every word as an address."""

        def decode(self, signs):
            word = signs > 32
            begins = word & ~np.pad(word, ((0, 0), (1, 0)), constant_values=True)[:, :-1]
            return np.where(begins, 1, np.where(word, 2, 0))

    for size in (30, 50, 70, 95):  # addresses made up for the test
        address = "n" * (size - 20) + "@mail.example.com.xx"
        for before in range(0, 200, 7):
            text = "w " * (before // 2) + address + " w" * 60
            start = before // 2 * 2
            assert personal.tagged_spans([text], Words()) == [[(0, start, start + size)]], (size, before)


def test_short_phone_numbers_are_told_from_dates():
    phones = ["912 345 678", "912 34 56 78", "22 33 44 55", "5550 1234", "(91) 234 567"]  # made up for the test
    assert all(personal._valid(3, text) for text in phones)
    assert not any(personal._valid(3, text) for text in ["2024-01-15", "15.01.2024", "1990-2005", "12345678", "10 000 000", "555 0123"])


def test_quality_of_rows_without_label(spark):
    rng = np.random.default_rng(3)
    words = ["house", "street", "river", "bridge", "tree", "road"]
    rows = [(i, " ".join(w + "###" * (i % 2) for w in rng.choice(words, 40)), None, f"s{i % 3}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int")
    found = quality.rate(docs, quality.trained_model(docs, labels)).collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id % 2 == 0) for r in found if r.doc_id >= 80]) > 0.95
    assert quality.trained_model(docs, labels.limit(0)) is None
    assert {r.score for r in quality.rate(docs, None).collect()} == {None}


def test_quality_learns_from_all_rows_without_label(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = ["house", "street", "river", "bridge", "tree", "road"]
    rows = [(i, f"{i} " + " ".join(w + "###" * (i % 2) for w in rng.choice(words, 20)), None, f"s{i % 3}") for i in range(440)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    seen, fit = [], quality._fit_content
    monkeypatch.setattr(quality, "_fit_content", lambda texts, labels: seen.append(texts) or fit(texts, labels))
    quality.trained_model(docs, labels, limit=40)
    assert [len(set(texts)) for texts in seen] == [32, 72, 112, 152]  # 20 new ones of either verdict in each round
