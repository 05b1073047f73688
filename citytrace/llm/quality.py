"""Text quality by co-training of two views: what a page says, and what is known about it.

The content view reads hashed subwords. The page view reads source, language,
length and the shares of capitals, digits, signs, spaces and line breaks. Each
is a logistic model trained on labelled rows. In every round, each view reads all
unlabelled pages and gives those it is surest about, with its own verdict, to the
other view as further training rows. Scores of both are calibrated on labelled rows kept
apart, then averaged.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citytrace.llm.common import map_batches, read_table, row_blocks, stored, sums, text_bytes
from citytrace.llm.language import BITS, LENGTHS, subwords

PAGE_BITS = 8
_CLASSES = np.zeros((5, 256), np.int32)
for _row, _signs in enumerate((range(65, 91), range(48, 58), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], [32, 9], [10])):
    _CLASSES[_row, list(_signs)] = 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def content_votes(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's subwords."""
    out = np.zeros(len(bounds) - 1)
    for first, last in row_blocks(bounds, 1 << 18):
        at = bounds[first : last + 1] - bounds[first]
        block, count = data[bounds[first] : bounds[last]], np.zeros(last - first)
        for length, buckets in zip(LENGTHS, subwords(block) if len(block) >= LENGTHS[-1] else []):
            ends = np.maximum(at[:-1], at[1:] - (length - 1))
            count += ends - at[:-1]
            out[first:last] += sums(weights[buckets], at[:-1], ends)
        out[first:last] /= np.maximum(count, 1)
    return out


def page_features(data: np.ndarray, bounds: np.ndarray, sources: list[str | None], languages: list[str | None]) -> np.ndarray:
    """One row of numbers for each page."""
    size = np.diff(bounds)
    shares = np.zeros((len(_CLASSES), len(size)))
    for first, last in row_blocks(bounds, 1 << 18):
        at = bounds[first : last + 1] - bounds[first]
        block = data[bounds[first] : bounds[last]]
        for share, row in zip(shares, _CLASSES):
            share[first:last] = sums(row[block], at[:-1], at[1:])
    shares /= np.maximum(size, 1)
    named = np.zeros((len(size), 1 << PAGE_BITS))
    for i, names in enumerate(zip(sources, languages)):
        for field, name in zip(("source", "lang"), names):
            named[i, zlib.crc32(f"{field}={name}".encode()) % (1 << PAGE_BITS)] = 1
    return np.column_stack([np.ones(len(size)), np.log1p(size) / 10, *(np.sqrt(share) * 3 for share in shares), named])


@dataclass
class QualityModel:
    """Weights of both views, each with its calibration (slope, offset)."""

    content: np.ndarray
    page: np.ndarray
    content_scale: tuple[float, float] = (1.0, 0.0)
    page_scale: tuple[float, float] = (1.0, 0.0)

    def votes(self, data: np.ndarray, bounds: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Verdicts by content and by page: above 0 for good, surer the further from it."""
        return content_votes(data, bounds, self.content), pages @ self.page

    def scores(self, data: np.ndarray, bounds: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Calibrated probability of good quality by content and by page."""
        votes = self.votes(data, bounds, pages)
        return tuple(_sigmoid(a * vote + b) for vote, (a, b) in zip(votes, (self.content_scale, self.page_scale)))


def _fit_content(texts: list[bytes], labels: np.ndarray, epochs: int = 4, rate: float = 200.0) -> np.ndarray:
    weights, rng = np.zeros(1 << BITS, np.float64), np.random.default_rng(1)
    rows = []
    for text in texts:
        found = np.concatenate(subwords(np.frombuffer(text, np.uint8))) if len(text) >= LENGTHS[-1] else np.zeros(0, np.int64)
        buckets, counts = np.unique(found, return_counts=True)
        rows.append((buckets, counts / max(1, len(found))))
    for epoch in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, share = rows[i]
            weights[buckets] -= rate / (1 + epoch) * (_sigmoid(share @ weights[buckets]) - labels[i]) * share
    return weights


def _fit_page(pages: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 1.0) -> np.ndarray:
    weights = np.zeros(pages.shape[1])
    for _ in range(steps):
        weights -= rate * (pages.T @ (_sigmoid(pages @ weights) - labels) / len(labels) + 1e-4 * weights)
    return weights


def _scale(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make votes probabilities."""
    spread = votes.std() or 1.0
    x = np.column_stack([votes / spread, np.ones(len(votes))])
    slope, offset = _fit_page(x, labels)
    return slope / spread, offset


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = text_bytes(batch.column("text"))
    return data, bounds, page_features(data, bounds, batch.column("source").to_pylist(), batch.column("lang").to_pylist())


def _pages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    return docs.select(key, *(F.col(name).cast("string").alias(name) for name in ("text", "source", "lang")))


@dataclass
class _Examples:
    """Training rows of a view: texts, page features and labels (0 or 1)."""

    texts: list[bytes]
    pages: np.ndarray
    labels: np.ndarray

    def where(self, chosen: np.ndarray) -> _Examples:
        return _Examples([self.texts[i] for i in np.flatnonzero(chosen)], self.pages[chosen], self.labels[chosen])

    def __add__(self, more: _Examples) -> _Examples:
        return _Examples(self.texts + more.texts, np.concatenate([self.pages, more.pages]), np.concatenate([self.labels, more.labels]))


def _examples(table: pa.Table) -> _Examples:
    data, bounds, pages = _columns(table.combine_chunks().to_batches()[0])
    return _Examples([data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pages, table["quality"].to_numpy().astype(float))


def _by_hash() -> list[F.Column]:
    return [F.xxhash64(F.col("doc_id").cast("string"), F.lit("quality")), F.col("doc_id")]


def _surest(docs: DataFrame, named: DataFrame, model: QualityModel, given: dict[str, list], share: float, most: int) -> DataFrame:
    """What each view gives the other: ``doc_id``, ``view`` (the one that gets it) and ``quality`` (the giver's verdict)."""
    rows = _pages(docs).where("doc_id is not null")
    schema = T.StructType([rows.schema[0], *T._parse_datatype_string("content double, page double")])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, model.votes(*_columns(batch)))], names=schema.names)

    votes = stored(map_batches(rows, vote, schema).join(named, "doc_id", "left_anti"), "votes")
    count = min(most, math.ceil(share * votes.count()))
    parts = []
    for view, other in (("content", "page"), ("page", "content")):
        fresh = votes.where(~F.col("doc_id").isin(given[other]))
        for quality, verdict in enumerate((F.col(view) <= 0, F.col(view) > 0)):
            first = fresh.where(verdict).orderBy(F.abs(view).desc(), *_by_hash()).limit(count)
            parts.append(first.select("doc_id", F.lit(other).alias("view"), F.lit(quality).alias("quality")))
    return reduce(DataFrame.unionByName, parts)


def trained_model(
    docs: DataFrame, labels: DataFrame, limit: int = 2000, rounds: int = 3, share: float = 0.05, most: int = 100
) -> QualityModel | None:
    """A model co-trained on at most ``limit`` labelled rows, chosen by a hash of the id, and on all unlabelled ones; None without labels.

    Every fifth labelled row calibrates. In each round, both views score every
    unlabelled document. Each gives the other those it is surest about that the
    other has not been given before: of good and of bad ones ``share`` of the
    unlabelled documents each, but no more than ``most``.
    """
    named = labels.select("doc_id", "quality").where("quality in (0, 1)")
    chosen = named.orderBy(*_by_hash()).limit(limit)
    table = _pages(docs).join(F.broadcast(chosen), "doc_id").orderBy(*_by_hash()).toArrow()
    if not table.num_rows:
        return None
    known = _examples(table)
    apart = np.arange(len(known.texts)) % 5 == 4
    rows = dict.fromkeys(("content", "page"), known.where(~apart))
    given: dict[str, list] = {view: [] for view in rows}
    for turn in range(rounds + 1):
        model = QualityModel(_fit_content(rows["content"].texts, rows["content"].labels), _fit_page(rows["page"].pages, rows["page"].labels))
        if turn == rounds:
            break
        surest = _surest(docs, named, model, given, share, most)
        more = _pages(docs).join(F.broadcast(surest), "doc_id").orderBy("view", *_by_hash()).toArrow()
        for view in rows:
            own = more.filter(pc.equal(more["view"], view))
            if own.num_rows:
                rows[view] += _examples(own)
                given[view] += own["doc_id"].to_pylist()
    if apart.any():
        kept = known.where(apart)
        data, bounds = np.frombuffer(b"".join(kept.texts), np.uint8), np.cumsum([0, *map(len, kept.texts)])
        model.content_scale, model.page_scale = (_scale(votes, kept.labels) for votes in model.votes(data, bounds, kept.pages))
    return model


def rate(docs: DataFrame, model: QualityModel | None, key: str = "doc_id") -> DataFrame:
    """``key``, ``content_score``, ``page_score`` and their mean ``score`` (0 to 1: good), one row for each input row.

    ``docs`` has ``text``, ``source`` and ``lang``; null texts count as empty, null names
    as names of their own. Without a model all scores are null. Other columns are ignored.
    """
    rows = _pages(docs, key)
    schema = T.StructType([rows.schema[0], *T._parse_datatype_string("content_score double, page_score double, score double")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                scores = [pa.nulls(batch.num_rows, pa.float64())] * 3
            else:
                content, page = model.scores(*_columns(batch))
                scores = [pa.array(content), pa.array(page), pa.array((content + page) / 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *scores], names=schema.names)

    return map_batches(rows, run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model co-trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return rate(docs, trained_model(docs, read_table(spark, data_dir, "labels")))
