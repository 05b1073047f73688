"""Toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors over the words and word beginnings that tell the labels
apart. The examples lie in an inverted index that knows the largest weight of
each term in each block of examples, so that a search opens only the blocks that
can hold one of the nearest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citytrace.llm.common import map_batches, read_table, stored

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings; compounds and endings of a word share them.
_STEMS = range(4, 8)
#: Weight that stands for all other words of a text; it makes a term count for more in a short text.
_OTHERS = 0.02
_BLOCK = 64


def parts(word: str) -> list[str]:
    """A word, marked by its end, and its beginnings."""
    return [word + "$", *(word[:n] for n in _STEMS if n <= len(word))]


def words(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


class Examples:
    """Labelled examples in blocks, with their terms' weights and the largest one of each term in each block."""

    def __init__(self, terms: dict[str, int], rarity: np.ndarray, k: int):
        self.terms, self.rarity, self.k = terms, rarity, k
        self.stems = {term[:4] for term in terms}
        self.nothing: tuple | None = None

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a text and their weights, of length 1 in all; the last term stands for all other words."""
        counts = words(text)
        found: Counter = Counter()
        for word, count in counts.items():
            if (word + "$")[:4] in self.stems:
                for part in parts(word):
                    if part in self.terms:
                        found[self.terms[part]] += count
        at = np.array(sorted(found), np.int64)
        weights = np.array([found[i] for i in at.tolist()]) / max(1, counts.total()) * self.rarity[at]
        at, weights = np.append(at, len(self.terms)), np.append(weights, _OTHERS)
        return at, weights / np.linalg.norm(weights)

    def fill(self, ids: list, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Take in the examples, those with the same strongest term next to each other, and calibrate on them."""
        order = sorted(range(len(ids)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()], i))
        self.ids, self.toxic, vectors = [ids[i] for i in order], toxic[order].astype(float), [vectors[i] for i in order]
        term, weight = (np.concatenate(column) for column in zip(*vectors))
        example = np.repeat(np.arange(len(order)), [len(terms) for terms, _ in vectors])
        by_term = np.argsort(term, kind="stable")
        self.example, self.weight = example[by_term], weight[by_term]
        blocks, cells = -(-len(ids) // _BLOCK), len(self.terms) + 1
        cell = term[by_term] * blocks + self.example // _BLOCK
        self.peaks = np.zeros((cells, blocks))
        np.maximum.at(self.peaks.ravel(), cell, self.weight)
        self.starts = np.searchsorted(cell, np.arange(cells * blocks + 1))
        self.blocks = blocks
        self._calibrate(vectors)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine, and it; equal ones in index order."""
        limits = weights @ self.peaks[terms] + 1e-9
        order = np.argsort(-limits, kind="stable")
        best, near = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), 4):
            chosen = order[at : at + 4]
            chosen = chosen[limits[chosen] >= (near[-1] if len(near) == k else 0)]
            if not len(chosen):
                break
            cells = (terms[:, None] * self.blocks + chosen).ravel()
            sizes = self.starts[cells + 1] - self.starts[cells]
            rows = np.arange(sizes.sum()) + np.repeat(self.starts[cells] - np.cumsum(sizes) + sizes, sizes)
            products = self.weight[rows] * np.repeat(np.repeat(weights, len(chosen)), sizes)
            members = (chosen[:, None] * _BLOCK + np.arange(_BLOCK)).ravel()
            members = members[members < len(self.ids)]
            found = np.bincount(self.example[rows], products, len(self.ids))[members]
            best, near = np.append(best, members), np.append(near, found)
            first = np.lexsort((best, -near))[:k]
            best, near = best[first], near[first]
        return best, near

    @staticmethod
    def vote(near: np.ndarray, toxic: np.ndarray) -> float:
        """Share of toxic examples, the nearer ones counting for more."""
        weights = 1 / (1.05 - near)
        return float(weights @ toxic / weights.sum())

    def _calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fit what makes votes probabilities, on each example's vote by the others."""
        votes, known = [], {}
        for i, (terms, weights) in enumerate(vectors):
            same = (terms.tobytes(), weights.tobytes())
            best, near = known.get(same) or known.setdefault(same, self.nearest(terms, weights, self.k + 1))
            others = best != i if (best == i).any() else np.arange(len(best)) < self.k
            votes.append(self.vote(near[others], self.toxic[best[others]]) if others.any() else 0.0)
        x = np.column_stack([votes, np.ones(len(votes))])
        positive = self.toxic.sum()
        target = np.where(self.toxic > 0, (positive + 1) / (positive + 2), 1 / (len(votes) - positive + 2))
        line = np.zeros(2)
        for _ in range(50):
            found = 1 / (1 + np.exp(-x @ line))
            step = x.T @ (found - target) + 1e-3 * line
            line -= np.linalg.solve((x * (found * (1 - found))[:, None]).T @ x + 1e-3 * np.eye(2), step)
        self.slope, self.offset = line

    def judge(self, text: str | None) -> tuple[float, list[int], np.ndarray]:
        """Score of a text, and the examples that speak for it with their cosines; none if it shares no term with any."""
        terms, weights = self.vector(text)
        if len(terms) == 1 and self.nothing is not None:
            return self.nothing
        best, near = self.nearest(terms, weights, self.k)
        score = 1 / (1 + np.exp(-self.slope * self.vote(near, self.toxic[best]) - self.offset))
        if len(terms) == 1:  # the same for all such texts
            self.nothing = (score, [], near[:0])
            return self.nothing
        return score, best.tolist(), near


def _sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``doc_id``, ``toxic`` and ``text`` of about ``limit`` labelled documents, chosen by a hash of the id, or of all if fewer."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = max(1, -(-known.count() // limit))
    chosen = known.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("toxic")), F.lit(share)) == 0)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return stored(texts.join(F.broadcast(chosen), "doc_id"), "examples")  # the limit bounds what is broadcast


def _telling_terms(sample: DataFrame, count: int, least: float) -> list[tuple[str, int]]:
    """The ``count`` terms that the labels differ most in, and how many examples have each; ``least`` is in standard errors."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = [Counter(), Counter()]
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                both[toxic].update({part for word in words(text.as_py()) for part in parts(word)})
        terms = list(both[0] | both[1])
        counts = [pa.array([own[term] for term in terms], pa.int64()) for own in both]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], names=["term", "clean", "toxic"])

    clean, toxic = (sample.where(F.col("toxic") == label).count() for label in (0, 1))
    if not clean or not toxic:
        return []
    tallied = map_batches(sample.select("toxic", "text"), tally, "term string, clean long, toxic long")
    found = tallied.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3")
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    error = F.sqrt(share * (1 - share) * (1 / clean + 1 / toxic)) + 1e-9
    found = found.withColumn("sign", (F.col("toxic") / toxic - F.col("clean") / clean) / error).where(F.col("sign") >= least)
    return [(row.term, row.clean + row.toxic) for row in found.orderBy(F.desc("sign"), "term").limit(count).collect()]


def labelled_examples(docs: DataFrame, labels: DataFrame, limit: int = 8000, terms: int = 1000, least: float = 5, k: int = 15) -> Examples | None:
    """An index of about ``limit`` labelled documents over at most ``terms`` terms; None if the labels don't hold both 0 and 1.

    Terms are at least ``least`` standard errors more frequent in toxic examples. Rows of
    ``labels`` with another or no value for ``toxic`` are left out, and so are those without a document.
    """
    sample = _sample(docs, labels, limit)
    total, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return None
    found = _telling_terms(sample, terms, least)
    index = Examples({term: i for i, (term, _) in enumerate(found)}, np.log((1 + total) / (1 + np.array([n for _, n in found], float))), k)
    schema = T.StructType([sample.schema["doc_id"], *T._parse_datatype_string("toxic int, terms array<long>, weights array<double>")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, weights = zip(*(index.vector(text.as_py()) for text in batch.column(2)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(at), pa.array(weights)], names=schema.names)

    rows = map_batches(sample.select("doc_id", "toxic", "text"), weigh, schema).orderBy("doc_id", "toxic", "weights").collect()
    vectors = [(np.array(row.terms), np.array(row.weights)) for row in rows]
    index.fill([row.doc_id for row in rows], np.array([row.toxic for row in rows]), vectors)
    return index


def judge(docs: DataFrame, examples: Examples | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1: toxic) and ``evidence``, one row for each input row.

    ``evidence`` lists the nearest examples with ``id``, ``similarity`` (cosine) and ``toxic``,
    nearest first; it is empty for a text without a telling term, such as a null or
    empty one, which gets the score of examples without any. Without examples, scores
    are 0. Other columns are ignored.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema[0], *T._parse_datatype_string("score double, evidence array<struct<id: string, similarity: double, toxic: int>>")])
    evidence = pa.list_(pa.struct([("id", pa.string()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
    held = docs.sparkSession.sparkContext.broadcast(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        for batch in batches:
            found = [index.judge(value.as_py()) if index else (0.0, [], []) for value in batch.column(1)]
            near = [
                [{"id": str(index.ids[i]), "similarity": x, "toxic": int(index.toxic[i])} for i, x in zip(best, cosines)] for _, best, cosines in found
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([score for score, *_ in found], pa.float64()), pa.array(near, evidence)], names=schema.names)

    return map_batches(rows, run, schema)


def held_out() -> F.Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    examples = labelled_examples(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    found = judge(docs, examples)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
