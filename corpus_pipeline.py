"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``. All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.llm import language, neardup, packing, personal, repeats
from citytrace.llm.common import read_table, stored


def _carried(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all else that a document has as the struct ``row``, to be carried through an operator."""
    others = [F.col(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(F.struct(*others).alias("others"), F.isnull("text").alias("no_text")).alias("row"))


def _with_text(rows: DataFrame, text: F.Column, docs: DataFrame) -> DataFrame:
    """Documents with the columns of ``docs``, another text and its length; a null text stays null."""
    text = F.when(~F.col("row.no_text"), text)
    new = {"text": text} | ({"n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return rows.select(*(new.get(name, F.col("row.others")[name]).alias(name) for name in docs.columns))


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters or of no known language go.

    Where no model can be trained for want of labelled documents, every text with a letter stays.
    """
    model = language.trained_model(docs)
    if model is None:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language.identify(_carried(docs), model, key="row", keep_text=True).where(~F.col("rejected"))
    return found.select(*(F.col("text" if name == "text" else f"row.others.{name}") for name in docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    dropped = neardup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; a character cut in part goes as a whole."""
    found = repeats.without_repeats(_carried(docs), key="row", characters=True)
    return _with_text(found, F.col("kept").cast("string"), docs)


def masked_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_text(personal.personal_data(_carried(docs), personal.trained_tagger(docs), key="row"), F.col("masked"), docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents tokenised and packed into sequences of at most 2048 tokens."""
    return packing.pack_texts(docs)


STAGES = [
    ("languages", known_languages),
    ("near-duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("personal data", masked_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
