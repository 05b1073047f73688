"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text's subwords are its runs of two to four bytes, lower-cased, with signs and
digits read as spaces. The model is trained by stochastic gradient descent in
numpy. Its confidence is calibrated on rows kept out of training, which also
set the confidence below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citytrace.llm.common import hashed_sample, map_batches, read_table, row_blocks, sums, text_bytes

UNDETERMINED = "und"
LENGTHS = (2, 3, 4)
BITS = 16


def _fold() -> np.ndarray:
    table = np.full(256, 32, np.uint32)
    table[128:] = np.arange(128, 256)
    for upper, lower in zip(range(65, 91), range(97, 123)):
        table[upper] = table[lower] = lower
    return table


_FOLD = _fold()


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """Bucket of the subword that starts at each byte, for each length in ``LENGTHS``."""
    folded = _FOLD[data]
    out, mixed = [], folded
    for length in range(2, LENGTHS[-1] + 1):
        mixed = mixed[:-1] * np.uint32(257) + folded[length - 1 :]
        out.append((mixed * np.uint32(2654435769)) >> np.uint32(32 - BITS))
    return out


@dataclass
class LanguageModel:
    """``embeddings`` (buckets x size), ``weights`` (size x languages) and their calibration."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    reject_below: float = 0.0

    def folded(self) -> LanguageModel:
        """The same model with each bucket's votes in place of its embedding: small enough to send with every task."""
        votes = (self.embeddings @ self.weights).astype(np.float32)
        return replace(self, embeddings=votes, weights=np.eye(len(self.languages), dtype=np.float32))

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language (columns) for each text (rows)."""
        votes = np.ascontiguousarray((self.embeddings @ self.weights).T.astype(np.float32))
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        for first, last in row_blocks(bounds, 1 << 18):
            at = bounds[first : last + 1] - bounds[first]
            block = data[bounds[first] : bounds[last]]
            count = np.zeros(last - first)
            for length, buckets in zip(LENGTHS, subwords(block) if len(block) >= LENGTHS[-1] else []):
                ends = np.maximum(at[:-1], at[1:] - (length - 1))
                count += ends - at[:-1]
                for k, vote in enumerate(votes):
                    out[first:last, k] += sums(vote[buckets], at[:-1], ends)
            out[first:last] /= np.maximum(count, 1)[:, None]
        return softmax((out + self.bias) * self.sharpness)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    if len(text) < LENGTHS[-1]:
        return np.zeros(0, np.int64), np.zeros(0)
    buckets, counts = np.unique(np.concatenate(subwords(np.frombuffer(text, np.uint8))), return_counts=True)
    return buckets, counts / counts.sum()


def train(rows: list[tuple[str, str]], size: int = 16, epochs: int = 3, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit on (text, language) rows; every fifth row calibrates.

    Besides the whole text, pieces of 20 to 400 bytes are learned, so that short texts are told apart too.
    """
    languages = sorted({language for _, language in rows})
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, rng.normal(0, 0.1, (1 << BITS, size)), np.zeros((size, len(languages))), np.zeros(len(languages)))
    model.weights[:] = rng.normal(0, 0.1, model.weights.shape)
    learned, kept = [], []
    for i, (text, language) in enumerate(rows):
        raw, label = text.encode(), languages.index(language)
        if i % 5 == 4:
            kept.append((raw, label))
        else:
            learned.append((*_features(raw), label))
        for length in rng.integers(20, 400, 2):
            at = int(rng.integers(0, max(1, len(raw) - length)))
            piece = raw[at : at + length]
            if i % 5 == 4:
                kept.append((piece, label))
            else:
                learned.append((*_features(piece), label))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(learned)):
            buckets, share, label = learned[i]
            if not len(buckets):
                continue
            mean = share @ model.embeddings[buckets]
            error = softmax(mean @ model.weights + model.bias)
            error[label] -= 1
            back = model.weights @ error
            model.weights -= step * np.outer(mean, error)
            model.bias -= 0.01 * step * error
            model.embeddings[buckets] -= (step * len(buckets) ** 0.5) * share[:, None] * back
    if kept:
        _calibrate(model, kept)
    return model


def _calibrate(model: LanguageModel, rows: list[tuple[bytes, int]], lost: float = 0.001) -> None:
    """Fit the sharpness by likelihood; reject below the score that ``lost`` of the right answers fall under, one half at most."""
    bounds = np.cumsum([0, *(len(text) for text, _ in rows)])
    data = np.frombuffer(b"".join(text for text, _ in rows), np.uint8)
    labels = np.array([label for _, label in rows])
    at = np.arange(len(rows))

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(np.maximum(model.scores(data, bounds)[at, labels], 1e-12)).mean()

    model.sharpness = min(np.geomspace(0.25, 8, 11), key=loss)
    found = model.scores(data, bounds)
    right = found.max(axis=1)[found.argmax(axis=1) == labels]
    model.reject_below = min(0.5, float(np.quantile(right, lost))) if len(right) else 0.0


def training_rows(docs: DataFrame, limit: int = 2000) -> list[tuple[str, str]]:
    """At most ``limit`` labelled rows, chosen by a hash of the id; the model's only input."""
    rows = docs.select("doc_id", "text", "lang")
    return [(row.text, row.lang) for row in hashed_sample(rows, limit, "language", "text is not null and lang is not null")]


def identify(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text", keep_text: bool = False) -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (0 to 1) and ``rejected``, one row for each input row.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text where no model could be trained; those are rejected. With ``keep_text``, the
    column ``text`` follows. Other columns are ignored.
    """
    model = model and model.folded()
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema[0], *T._parse_datatype_string("lang_pred string, score double, rejected boolean")])
    schema = schema.add(rows.schema["text"]) if keep_text else schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            letters = sums(((_FOLD[data] != 32) & (data < 128)).astype(np.int32), bounds[:-1], bounds[1:]) > 0
            for i in np.flatnonzero(~letters):
                letters[i] = any(map(str.isalpha, data[bounds[i] : bounds[i + 1]].tobytes().decode()))
            if model is None:
                letters[:] = False
                found, names = np.zeros((len(letters), 1)), np.array([UNDETERMINED], object)
            else:
                found, names = model.scores(data, bounds), np.array(model.languages, object)
            score = np.where(letters, found.max(axis=1), 0.0)
            named = np.where(letters, names[found.argmax(axis=1)], UNDETERMINED)
            rejected = ~letters | (score < (model.reject_below if model else 1))
            verdict = [pa.array(named, pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *verdict, *batch.columns[1 : 1 + keep_text]], names=schema.names)

    return map_batches(rows, predict, schema)


def held_out() -> F.Column:
    """True for the quarter of documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def trained_model(docs: DataFrame) -> LanguageModel | None:
    """A model of the documents outside the held-out quarter, or None if no row is labelled."""
    rows = training_rows(docs.where(~held_out()))
    return train(rows) if rows else None


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model of the labelled documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    return identify(docs, trained_model(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
