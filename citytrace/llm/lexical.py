"""Ranked lexical search: the highest BM25 scores of each query among all documents, exactly.

Scores are integer inner products of sparse document and query vectors. Each
task arranges its documents in ball trees and searches them best first: what the
centre and radius of a ball allow at most decides whether it is opened at all.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citytrace.llm.common import map_batches, read_table, stored
from citytrace.llm.vectors import chunks

#: A term in UTF-8: ASCII letters and digits and everything beyond ASCII.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Documents of a tree, and documents of a leaf at most.
_TREE, _LEAF = 8192, 128
#: Centre components held for one tree (32 MiB).
_CELLS = 1 << 22


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; only A to Z are lower-cased."""
    return _TERM.findall((text or "").encode(errors="surrogatepass").lower())


@dataclass
class Queries:
    """A block of queries: how often each of its distinct terms occurs in each query."""

    ids: list
    terms: dict[bytes, int]
    counts: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        found = [Counter(terms(text)) for _, text in rows]
        known = {term: i for i, term in enumerate(sorted(set().union(*found)))}
        counts = np.zeros((len(rows), len(known)), np.int64)
        for row, counter in zip(counts, found):
            for term, count in counter.items():
                row[known[term]] = count
        return cls([row[0] for row in rows], known, counts)


def term_counts(docs: DataFrame, queries: Queries, key: str, text: str) -> DataFrame:
    """``doc``, ``length`` (terms of the whole text), and the queries' terms in it: ``terms`` and their ``counts``."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for value in batch.column(1):
                words = terms(value.as_py())
                own = Counter(filter(known.value.__contains__, words))
                lengths.append(len(words))
                found.append([known.value[word] for word in own])
                counts.append(list(own.values()))
            arrays = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc", "length", "terms", "counts"])

    return map_batches(rows, count, "doc long, length long, terms array<int>, counts array<long>")


class BallTree:
    """Sparse vectors in a binary tree of balls, halved along the line between two far members.

    Node ``i`` has the children ``2 i + 1`` and ``2 i + 2``; every leaf has the same depth.
    """

    def __init__(self, bounds: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        n = len(bounds) - 1
        self.depth = 0
        while n > _LEAF << self.depth and (4 << self.depth) * width <= _CELLS:
            self.depth += 1
        sizes, weights = np.diff(bounds), values.astype(float)
        row = np.repeat(np.arange(n), sizes)
        squares = np.bincount(row, weights**2, n)
        order, cuts = np.arange(n), np.array([0, n])
        centres, radii = [], []
        for level in range(self.depth + 1):
            nodes = len(cuts) - 1
            node = np.empty(n, np.int64)
            node[order] = np.repeat(np.arange(nodes), np.diff(cuts))
            cell = node[row] * width + terms
            centre = np.bincount(cell, weights, nodes * width).reshape(nodes, width) / np.maximum(1, np.diff(cuts))[:, None]

            def distance(points: np.ndarray) -> np.ndarray:
                return squares - 2 * np.bincount(row, weights * points.ravel()[cell], n) + (points**2).sum(axis=1)[node]

            away = distance(centre)
            # Rounding of the three sums stays far below this share of their size.
            safe = away + 1e-9 * (squares + (centre**2).sum(axis=1)[node])
            centres.append(centre)
            radii.append(np.sqrt(np.maximum(np.maximum.reduceat(safe[order], cuts[:-1]), 0)))
            if level == self.depth:
                break
            far = self._farthest(away, node, cuts, order)
            ends = [self._dense(far, bounds, terms, weights, width)]
            far = self._farthest(distance(ends[0]), node, cuts, order)
            ends.append(self._dense(far, bounds, terms, weights, width))
            order = np.lexsort((distance(ends[0]) - distance(ends[1]), node))
            cuts = np.sort(np.concatenate([cuts, (cuts[:-1] + cuts[1:]) // 2]))
        self.centres, self.radii = np.concatenate(centres), np.concatenate(radii)
        self.order, self.cuts = order, cuts
        starts = np.concatenate([[0], np.cumsum(sizes[order])])
        at = np.arange(len(terms)) - np.repeat(starts[:-1], sizes[order]) + np.repeat(bounds[:-1][order], sizes[order])
        self.starts, self.terms, self.values = starts, terms[at], values[at]

    @staticmethod
    def _farthest(away: np.ndarray, node: np.ndarray, cuts: np.ndarray, order: np.ndarray) -> np.ndarray:
        return np.lexsort((away, node))[cuts[1:] - 1]

    @staticmethod
    def _dense(rows: np.ndarray, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
        out = np.zeros((len(rows), width))
        for i, row in enumerate(rows):
            part = slice(bounds[row], bounds[row + 1])
            out[i, terms[part]] = weights[part]
        return out

    def limits(self, queries: np.ndarray) -> np.ndarray:
        """What no inner product of a query with a member of a node exceeds."""
        lengths = np.linalg.norm(queries, axis=1)
        reach = self.centres @ queries.T.astype(float) + np.outer(self.radii, lengths)
        return reach + 1e-9 * (np.outer(np.linalg.norm(self.centres, axis=1) + self.radii, lengths) + 1)

    def leaf(self, node: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Members of a leaf and their exact scores."""
        first, last = self.cuts[node - (1 << self.depth) + 1 : node - (1 << self.depth) + 3]
        part = slice(self.starts[first], self.starts[last])
        return self.order[first:last], np.add.reduceat(self.values[part] * query[self.terms[part]], self.starts[first:last] - self.starts[first])


class _Best:
    """The ``k`` highest scores of one query so far, equal ones by smaller id; none below ``least``."""

    def __init__(self, k: int, least: int):
        self.k, self.least = k, least
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        high = scores >= self.least
        if high.any():
            ids, scores = np.concatenate([self.ids, ids[high]]), np.concatenate([self.scores, scores[high]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.least = int(self.scores[-1])

    def search(self, tree: BallTree, ids: np.ndarray, query: np.ndarray, limits: np.ndarray) -> None:
        """Open the tree's balls from the most promising one on, until none can hold a better document."""
        leaves, queue = (1 << tree.depth) - 1, [(-limits[0], 0)]
        while queue and -queue[0][0] >= self.least:
            node = heapq.heappop(queue)[1]
            if node >= leaves:
                rows, scores = tree.leaf(node, query)
                self.add(ids[rows], scores)
            else:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(queue, (-limits[child], child))


def _matches(vectors: DataFrame, weights: np.ndarray, totals: tuple[int, int], k: int, least: np.ndarray) -> DataFrame:
    """Each task's ``k`` best documents of each query: ``query`` (its number), ``doc`` and ``score``."""
    total, length = totals

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, BallTree]]:
        for part in chunks(batches, _TREE):
            sizes = part.column(2).value_lengths().to_numpy()
            found, counts = (part.column(i).flatten().to_numpy() for i in (2, 3))
            long = 100 - 25 + 25 * np.repeat(part.column(1).to_numpy(), sizes) * total // length
            values = 10**9 * counts // (1000 * counts + 12 * long)
            yield part.column(0).to_numpy(), BallTree(np.concatenate([[0], np.cumsum(sizes)]), found, values, weights.shape[1])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k, int(floor)) for floor in least]
        for ids, tree in trees(batches):
            limits = tree.limits(weights)
            for i, own in enumerate(best):
                own.search(tree, ids, weights[i], limits[:, i])
        query = np.repeat(np.arange(len(best)), [len(own.ids) for own in best])
        if len(query):
            ids, scores = np.concatenate([own.ids for own in best]), np.concatenate([own.scores for own in best])
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["query", "doc", "score"])

    return map_batches(vectors, search, "query long, doc long, score long")


def _first(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(docs: DataFrame, queries: Queries, k: int, sample: int, key: str, text: str) -> DataFrame:
    """``query``, ``rank``, ``doc`` and ``score`` of one block of queries."""
    vectors = stored(term_counts(docs, queries, key, text), "terms")
    total, length = vectors.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    holding = np.zeros(len(queries.terms), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the queries
        holding[term] = count
    weights = queries.counts * np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    vectors = vectors.where(F.size("terms") > 0)
    least = np.ones(len(queries.ids), np.int64)
    if total > sample:
        some = vectors.where(F.pmod(F.xxhash64("doc"), F.lit(total // sample)) == 0)
        for row in _first(_matches(some, weights, (total, length), k, least), k).where(F.col("rank") == k).collect():  # one for each query
            least[row.query] = row.score
    return _first(_matches(vectors, weights, (total, length), k, least), k)


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, sample: int = 20_000, block: int = 256,
    key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``queries``.

    Returns ``query_key``, ``rank`` (from 1), ``key`` (long) and ``score`` (long); equal scores
    rank by smaller id. Texts that are null or hold no term match nothing, and a query without
    matches has no rows. Rows that share an id are documents, or queries, of their own. Other
    columns are ignored.

    Queries are taken in blocks of about ``block`` rows, or fewer long ones; each
    block reads the documents once. The scores among about ``sample`` documents are a
    first bound for the others; they decide only how much work is skipped.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_key).alias("id"), F.col(query_text).cast("string").alias("text"))
    rows, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(rows / block), math.ceil(size / (2048 * block)))
    asked = stored(asked.repartition(blocks).withColumn("block", F.spark_partition_id()), "queries")
    found = []
    for number in range(blocks):
        part = Queries.of(asked.where(F.col("block") == number).select("id", "text").collect())
        names = spark.createDataFrame(list(enumerate(part.ids)), T.StructType([T.StructField("query", T.LongType()), asked.schema["id"]]))
        found.append(_search(docs, part, k, sample, key, text).join(F.broadcast(names), "query"))
    return reduce(DataFrame.unionByName, found).select(F.col("id").alias(query_key), "rank", F.col("doc").alias(key), "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
