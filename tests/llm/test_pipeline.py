"""Stages of the corpus pipeline, each on documents with nulls, empty texts and repeated rows. All data is made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = "A passage long enough to count as a repeat when another document has it too, � and again some words here. "
OWN = "this one begins with many words of its own so that it is no copy of the other "
TEXTS = ["plain words of a first text", "Write to jo.doe@mail.example.com now", PASSAGE + "one", OWN + PASSAGE, "same copy of a text with many words", "same copy of a text with many words", "", None, "12 34"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None, "s", None, "x", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, text_ int").repartition(2)


def _stage(spark, docs, stage):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns and found.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    return {row.doc_id: row.text for row in found.collect()}


def test_filters_keep_whole_rows(spark, odd_docs):
    assert _stage(spark, odd_docs, corpus_pipeline.known_languages) == {i: TEXTS[i] for i in range(6)}
    assert _stage(spark, odd_docs, corpus_pipeline.distinct_documents) == {i: text for i, text in enumerate(TEXTS) if i != 5}


def test_changed_texts(spark, odd_docs):
    found = _stage(spark, odd_docs, corpus_pipeline.distinct_passages)
    assert found == dict(enumerate(TEXTS)) | {3: OWN}
    masked = _stage(spark, odd_docs, corpus_pipeline.masked_personal_data)
    assert masked == dict(enumerate(TEXTS)) | {1: "Write to <email> now"}
    lengths = corpus_pipeline.distinct_passages(spark, odd_docs, "").where("text is not null and n_chars != length(text)")
    assert lengths.count() == 0


def test_run_packs_what_the_stages_keep(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(row.doc_id for row in packed.collect()) == [0, 1, 2, 3, 4]
    for stage in (stage for _, stage in corpus_pipeline.STAGES):
        assert stage(spark, odd_docs.limit(0), "").count() == 0
    repeated = odd_docs.unionAll(odd_docs)
    assert corpus_pipeline.training_sequences(spark, repeated, "").agg(F.count("*")).first()[0] == 18
