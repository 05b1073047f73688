"""Exact search for the largest inner products of integer vectors.

Vectors are kept in blocks of falling length. A query skips what cannot reach
its tenth best score so far: first by the product of lengths, then by the inner
product of the leading components after a rotation to the axes of largest
spread, plus the Cauchy-Schwarz bound of the remaining ones. Whatever is left is
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.llm.common import map_batches, read_table, stored
from citytrace.llm.vectors import Best, chunks, matrix, ranked, usable

_BLOCK = "block long, ids binary, vectors binary"


def _blocks(rows: DataFrame, width: int, scale: float, size: int) -> DataFrame:
    """Rows as blocks of ``size`` integer vectors in their order: ids and components as 64-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, size):
            ids = block.column(0).to_numpy()
            scaled = np.floor(scale * matrix(block.column(1), width))
            if (np.abs(scaled) >= 2.0**63).any():
                raise OverflowError("a scaled component does not fit a 64-bit integer")
            vectors = scaled.astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(ids[0])]), pa.array([ids.tobytes()]), pa.array([vectors.tobytes()])], names=["block", "ids", "vectors"]
            )

    return map_batches(rows.select("id", "vector"), cut, _BLOCK)


def _rotation(blocks: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, largest singular value first, from their summed products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for raw in batch.column(0):
                vectors = np.frombuffer(raw.as_buffer(), np.int64).reshape(-1, width).astype(float)
                total += vectors.T @ vectors
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "x"])

    cells = map_batches(blocks.select("vectors"), products, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x"))
    total = np.zeros((width, width))
    for i, j, x in cells.collect():  # width x width numbers
        total[i, j] = x
    return np.linalg.eigh(total)[1][:, ::-1]


def _products(a: np.ndarray, b: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows; those that may leave 64 bits on the way (``largest``) are summed without a limit."""
    out = np.einsum("ij,ij->i", a, b)
    for i in np.flatnonzero(largest >= 2.0**62):
        score = sum(x * y for x, y in zip(a[i].tolist(), b[i].tolist()))
        if abs(score) >= 2**63:
            raise OverflowError("a score does not fit a 64-bit integer")
        out[i] = score
    return out


class _Search:
    """Matches of query blocks in candidate blocks; what is found raises the bounds for later blocks."""

    def __init__(self, k: int, width: int, rotation: np.ndarray, head: int = 24):
        self.k, self.width, self.rotation, self.head = k, width, rotation, min(head, width)
        self.best = Best(k, np.int64)

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leading components after the rotation, length of the others, length of all.

        One more leading component makes up for rounding, which grows with the lengths and not with the score.
        """
        turned = vectors @ self.rotation
        rest, length = np.linalg.norm(turned[:, self.head :], axis=1), np.linalg.norm(turned, axis=1)
        return np.column_stack([turned[:, : self.head], 1e-6 * length]), rest, length

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Score of each query's k-th match so far."""
        last = np.searchsorted(self.best.query, queries, side="right") - 1
        first = np.searchsorted(self.best.query, queries)
        out = np.full(len(queries), -np.inf)
        full = last - first + 1 == self.k
        out[full] = self.best.score[last[full]]
        return out

    def add(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, known: np.ndarray) -> None:
        head, rest, length = self.split(queries)
        heads, rests, lengths = self.split(vectors)
        for first in range(0, len(ids), 512):
            part = slice(first, first + 512)
            need = np.maximum(known, self.bounds(query_ids))
            need = need - 1e-6 * (1 + np.abs(need))
            live = np.flatnonzero(length * lengths[part].max() >= need)
            reach = head[live] @ heads[part].T + np.outer(rest[live], rests[part])
            q, v = np.nonzero(reach >= need[live, None])
            q, v = live[q], v + first
            own = query_ids[q] == ids[v]
            q, v = q[~own], v[~own]
            for at in range(0, len(q), 1 << 17):
                i, j = q[at : at + (1 << 17)], v[at : at + (1 << 17)]
                self.best.add(query_ids[i], ids[j], _products(queries[i], vectors[j], length[i] * lengths[j]))


def largest_products(
    rows: DataFrame, queries: F.Column, k: int = 10, scale: float = 1024, key: str = "vec_id", vector: str = "embedding", block: int = 2048
) -> DataFrame:
    """The ``k`` largest inner products of each query row with all other rows.

    Components are first turned into ``floor(scale * x)``. ``queries`` is a
    condition on the column ``id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``
    (long); equal scores rank by smaller id, and a query has fewer rows if there
    are fewer candidates. Vectors that are null, empty or hold a null or non-finite
    component take no part. Shorter vectors count as filled up with zeros. Rows of
    one id count once, with their best score. The search stops with an error where
    a scaled component or a score that it needs does not fit a long.
    """
    rows = stored(usable(rows, key, vector), "vectors")
    found = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    count, width = found[0], found[1] or 1
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest_first = [F.desc("length"), F.col("id")]
    ordered = rows.withColumn("length", length).repartitionByRange(max(1, count // (8 * block)), *longest_first)
    blocks = stored(_blocks(ordered.sortWithinPartitions(*longest_first), width, scale, block), "blocks")
    rotation = _rotation(blocks, width)
    leading = rows.withColumn("length", length).orderBy(*longest_first).limit(block)
    leaders = _blocks(leading, width, scale, block).collect()  # one block
    asked = _blocks(rows.where(queries), width, scale, 256)

    def unpack(raw: pa.Scalar) -> np.ndarray:
        return np.frombuffer(raw.as_buffer(), np.int64)

    def first_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in zip(batch.column(1), batch.column(2)):
                search, query_ids = _Search(k, width, rotation), unpack(ids)
                for leader in leaders:
                    search.add(
                        query_ids, unpack(vectors).reshape(-1, width),
                        np.frombuffer(leader.ids, np.int64), np.frombuffer(leader.vectors, np.int64).reshape(-1, width),
                        np.full(len(query_ids), -np.inf),
                    )
                bounds = search.bounds(query_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.as_py()]), pa.array([vectors.as_py()]), pa.array([bounds.tobytes()])], names=["query_ids", "queries", "bounds"]
                )

    asked = map_batches(asked, first_bounds, "query_ids binary, queries binary, bounds binary")
    parts = max(1, min(4096, count // (2 * block)))
    everywhere = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    pairs = blocks.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")).join(everywhere, "part")

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(k, width, rotation)
        for batch in batches:
            for ids, vectors, query_ids, asking, bounds in zip(*batch.columns):
                search.add(
                    unpack(query_ids), unpack(asking).reshape(-1, width), unpack(ids), unpack(vectors).reshape(-1, width),
                    np.frombuffer(bounds.as_buffer(), float),
                )
        yield search.best.batch(["query_id", "vec_id", "score"])

    matches = map_batches(
        pairs.select("ids", "vectors", "query_ids", "queries", "bounds"), search_pairs, "query_id long, vec_id long, score long"
    )
    return ranked(matches, k)


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest integer inner products of every hundredth embedding with all others."""
    return largest_products(read_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)
