"""Approximate nearest neighbours on shifted space-filling curves.

Vectors are projected to a few dimensions, and their cells are numbered along a
Hilbert curve. Near vectors tend to get near numbers; where one curve tears them
apart, another with its own projection and shift may not. Each curve's order is
cut into blocks. A query is compared with the blocks around its own place on
every curve, and the best of all curves are ranked by their exact score.

How far to look is measured, not guessed: for a bounded sample of queries the
exact neighbours are found first, and the window is made as wide as needed to
hold the wanted share of them, on as many of the curves as make for the fewest comparisons. On clustered vectors it stays narrow; on vectors
without structure no ordering helps, and it grows to a large part of the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytrace.llm.common import map_batches, read_table, stored
from citytrace.llm.vectors import Best, chunks, matrix, ranked, usable


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (rows of integers below ``2**bits``) on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip = np.where(x[-1] & bit, flip ^ (bit - 1), flip)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def _curve_blocks(rows: DataFrame, width: int, count: int, curves: int, size: int, dims: int, bits: int, seed: int) -> DataFrame:
    """Blocks of vectors in the order of each curve: ``curve``, ``place`` (number of vectors before it), ``ids``, ``vectors``."""
    rng = np.random.default_rng(seed)
    dims = min(dims, width)
    axes = [np.linalg.qr(rng.normal(size=(width, width)))[0][:, :dims] for _ in range(curves)]
    shifts = rng.random((curves, dims))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), width)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            for curve in range(curves):
                spread = unit @ axes[curve] * (width**0.5 / 6) + 0.5  # three standard deviations to each side
                cells = np.clip(np.floor(spread * (2**bits - 1) + shifts[curve]), 0, 2**bits - 1)
                key = pa.array(hilbert_keys(cells, bits))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), curve)), key, *batch.columns], names=["curve", "key", "id", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, size):
            curve = block.column(0).to_numpy()
            for c in np.unique(curve):
                part = block.filter(pa.array(curve == c))
                first = part.slice(0, 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        first.column(0), first.column(1), first.column(2),
                        pa.array([part.column(2).to_numpy().tobytes()]), pa.array([matrix(part.column(3), width).tobytes()]),
                    ],
                    names=["curve", "key", "first", "ids", "vectors"],
                )

    placed = map_batches(rows, keys, "curve long, key long, id long, vector array<double>")
    ordered = placed.repartitionByRange(max(curves, curves * count // (4 * size)), "curve", "key", "id")
    blocks = stored(
        map_batches(ordered.sortWithinPartitions("curve", "key", "id"), cut, "curve long, key long, first long, ids binary, vectors binary"),
        "curves",
    )
    before = Window.partitionBy("curve").orderBy("key", "first").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("curve", "key", "first", F.expr("octet_length(ids) div 8").alias("size"))
    places = sizes.select("curve", "key", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("place"))
    return stored(blocks.join(places, ["curve", "key", "first"]).select("curve", "place", "ids", "vectors"), "places")


def _unpack(raw: pa.Scalar, kind: type, width: int | None = None) -> np.ndarray:
    found = np.frombuffer(raw.as_buffer(), kind)
    return found.reshape(-1, width) if width else found


def _compare(best: Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Add each query's best vectors of a block; scores are summed alike for equal vectors, so ties stay ties."""
    near = queries @ vectors.T
    near[query_ids[:, None] == ids] = -np.inf
    k = min(best.k, near.shape[1])
    least = np.partition(near, near.shape[1] - k, axis=1)[:, near.shape[1] - k]
    q, v = np.nonzero((near >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (near > -np.inf))
    for at in range(0, len(q), 1 << 17):
        i, j = q[at : at + (1 << 17)], v[at : at + (1 << 17)]
        best.add(query_ids[i], ids[j], (queries[i] * vectors[j]).sum(axis=1))


def _window(blocks: DataFrame, sample: list, width: int, k: int, wanted: float, block: int, count: int) -> tuple[int, int]:
    """How many curves to search, and how far to each side, to find ``wanted`` of the sample's exact neighbours with the least work."""
    query_ids = np.array([row.id for row in sample])
    queries = np.zeros((len(sample), width))
    for i, row in enumerate(sample):
        queries[i, : len(row.vector)] = row.vector

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k, float)
        for batch in batches:
            for ids, vectors in zip(*batch.columns):
                _compare(best, query_ids, queries, _unpack(ids, np.int64), _unpack(vectors, float, width))
        yield best.batch(["query_id", "vec_id", "score"])

    matches = map_batches(blocks.where("curve = 0").select("ids", "vectors"), exact, "query_id long, vec_id long, score double")
    wanted_ids = defaultdict(list)
    for row in ranked(matches, k).collect():  # k rows for each query of the sample
        wanted_ids[row.query_id].append(row.vec_id)
    members = np.array(sorted({*wanted_ids, *(i for found in wanted_ids.values() for i in found)}), np.int64)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, place, ids in zip(*batch.columns):
                found = np.intersect1d(_unpack(ids, np.int64), members)
                fill = np.ones(len(found), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(curve.as_py() * fill), pa.array(place.as_py() * fill), pa.array(found)], names=["curve", "place", "id"]
                )

    place = {(r.curve, r.id): r.place for r in map_batches(blocks.select("curve", "place", "ids"), locate, "curve long, place long, id long").collect()}
    curves = sorted({curve for curve, _ in place})
    apart = np.array([[abs(place[c, q] - place[c, v]) for c in curves] for q, found in wanted_ids.items() for v in found])
    if not len(apart):
        return 1, 0
    reaches = [int(np.quantile(apart[:, :n].min(axis=1), wanted, method="higher")) for n in range(1, len(curves) + 1)]
    work = [n * min(2 * reach + block, count) for n, reach in enumerate(reaches, 1)]
    best = int(np.argmin(work))
    return best + 1, reaches[best]


def nearest(
    rows: DataFrame, queries: F.Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", curves: int = 3,
    block: int = 1024, dims: int = 6, bits: int = 8, recall: float = 0.95, sample: int = 200, seed: int = 11,
) -> DataFrame:
    """About the ``k`` largest inner products of each query row with all other rows.

    ``queries`` is a condition on the column ``id``. At most ``sample`` queries measure the window and how many of the ``curves`` are needed;
    every row is indexed and every query answered. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (exact, double); equal scores rank by smaller id.
    Vectors that are null, empty, zero or hold a null or non-finite component take no part.
    Shorter vectors count as filled up with zeros. Rows of one id count once, with their best score.
    """
    rows = stored(usable(rows, key, vector).where(F.exists("vector", lambda x: x != 0)), "vectors")
    found = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    count, width = found[0], found[1] or 1
    blocks = _curve_blocks(rows, width, count, curves, block, dims, bits, seed)
    asked = rows.where(queries)
    chosen = asked.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    needed, reach = _window(blocks, chosen, width, k, recall, block, count)
    blocks = blocks.where(F.col("curve") < needed)
    places = blocks.select("curve", "place", "ids")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, place, ids in zip(*batch.columns):
                each = _unpack(ids, np.int64)
                fill = np.ones(len(each), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(curve.as_py() * fill), pa.array(place.as_py() * fill), pa.array(each)], names=["curve", "at", "id"]
                )

    at = map_batches(places, single, "curve long, at long, id long").where(queries).distinct()
    return _search(blocks, at.join(asked, "id"), reach, width, k, block)


def _search(blocks: DataFrame, asked: DataFrame, reach: int, width: int, k: int, block: int) -> DataFrame:
    """Compare queries (``id``, ``vector``, ``curve``, ``at``) with all blocks at most ``reach`` away.

    Stretches of 16 blocks' length on a curve stay together, so that a query's matches are merged before they are shuffled.
    """
    stretch = 16 * block

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in chunks(batches, block):
            places = np.column_stack([group.column(0).to_numpy(), group.column(1).to_numpy()])
            for c, p in np.unique(places, axis=0):
                part = group.filter(pa.array((places == (c, p)).all(axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c]), pa.array([p]), pa.array([part.column(2).to_numpy().tobytes()]), pa.array([matrix(part.column(3), width).tobytes()])],
                    names=["curve", "at", "query_ids", "queries"],
                )

    together = asked.select("curve", "at", "id", "vector").repartition("curve", "at").sortWithinPartitions("curve", "at")
    groups = map_batches(together, gather, "curve long, at long, query_ids binary, queries binary")
    first, last = F.greatest(F.col("at") - reach, F.lit(0)), F.col("at") + reach
    end = blocks.agg(F.max("place")).first()[0] or 0
    reached = F.sequence(F.floor(first / stretch), F.floor(F.least(last, F.lit(end)) / stretch))
    near = groups.withColumn("stretch", F.explode(reached))
    placed = blocks.withColumn("stretch", F.floor(F.col("place") / stretch))
    pairs = placed.join(near, ["curve", "stretch"]).where(F.abs(F.col("place") - F.col("at")) <= reach)
    pairs = pairs.select("ids", "vectors", "query_ids", "queries")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, Best] = defaultdict(lambda: Best(k, float))  # small tables of matches are quick to update
        for batch in batches:
            for ids, vectors, query_ids, queries in zip(*batch.columns):
                asking = _unpack(query_ids, np.int64)
                _compare(groups[int(asking[0])], asking, _unpack(queries, float, width), _unpack(ids, np.int64), _unpack(vectors, float, width))
        for best in groups.values():
            yield best.batch(["query_id", "vec_id", "score"])

    return ranked(map_batches(pairs, compare, "query_id long, vec_id long, score double"), k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest other embeddings of every twentieth embedding, by inner product."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
