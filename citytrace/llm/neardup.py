"""Near-duplicate documents: MinHash bands propose, Bayesian tests discard, full sets decide.

A document is the set of its distinct five-word shingles. Documents with equal
sets form one class. Classes that agree in a band of their MinHash sketches
meet in a bucket. There, sketches are compared a batch of hashes at a time, and
a pair is given up as soon as a similarity of the threshold has become less
likely than the chosen miss probability. Pairs that survive are linked only if
their full sets are similar enough.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citytrace.llm.common import filtered, map_batches, read_table, row_blocks, stored, text_bytes
from citytrace.llm.components import components

WORDS = 5
HASHES, BAND = 128, 4
THRESHOLD = Fraction(3, 4)
_BASE = 0x9E3779B97F4A7C15
_SCALES, _OFFSETS = np.random.default_rng(2024).integers(0, 2**32, (2, HASHES), np.uint32)
_SCALES |= np.uint32(1)

_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(length, _BASE, np.uint64), np.full(length, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A
    text of fewer than five words has one shingle, its whole sequence; without words it has none.
    """
    for first, last in row_blocks(bounds, 1 << 18):
        at = bounds[first : last + 1] - bounds[first]
        block = data[bounds[first] : bounds[last]]
        inside = ~_SPACE[block]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        cuts = at[:-1][at[:-1] < len(block)]
        starts[cuts] = inside[cuts]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | starts[1:]
        s, e = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        up, down = _powers(1 << max(18, len(block).bit_length()))
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_LOWER[block] * up[: len(block)], out=total[1:])
        words = _mix((total[e] - total[s]) * down[s])
        pairs = words[:-1] * np.uint64(3) + _mix(words[1:])
        fives = _mix(_mix(pairs[:-3] * np.uint64(5) + _mix(pairs[2:-1])) + words[4:]) if len(words) >= WORDS else words[:0]
        rows = np.searchsorted(s, at)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= WORDS:
                yield np.unique(fives[a : b - WORDS + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for word in words[a:b]:
                    whole = _mix(np.array([whole]) * np.uint64(7) + word)[0]
                yield np.array([whole])
            else:
                yield words[:0]


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash sketches (rows) of sets that are not empty."""
    out = np.zeros((len(sets), HASHES), np.uint32)
    bounds = np.cumsum([0, *map(len, sets)])
    for first, last in row_blocks(bounds, 1 << 15):
        hashes = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = bounds[first:last] - bounds[first]
        for k in range(HASHES):
            out[first:last, k] = np.minimum.reduceat(hashes * _SCALES[k] + _OFFSETS[k], starts)
    return out


@functools.cache
def least_matches(threshold: float, miss: float, batch: int = 32) -> dict[int, int]:
    """For each number of compared hashes, the fewest matches with which a pair stays.

    With a uniform prior, the similarity after ``m`` of ``n`` matches follows a beta
    distribution; below this number its part above ``threshold`` is under ``miss``.
    """

    def above(m: int, n: int) -> float:
        return sum(math.comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if above(m, n) >= miss) for n in range(batch, HASHES + 1, batch)}


class _Group:
    """The documents of a bucket; finds links that connect all similar ones."""

    def __init__(self, texts: pa.Array, miss: float):
        self.sets = list(shingle_sets(*text_bytes(texts)))
        self.sketches = sketch(self.sets)
        self.sizes = np.array([len(s) for s in self.sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        vocabulary, self.terms = np.unique(np.concatenate(self.sets), return_inverse=True)
        self.marks = np.zeros(len(vocabulary), bool)
        self.least = least_matches(float(THRESHOLD), miss)

    def similar(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` whose sets are similar enough to the pivot's."""
        size = self.sizes[pivot]
        small, large = np.minimum(size, self.sizes[others]), np.maximum(size, self.sizes[others])
        others = others[small * THRESHOLD.denominator >= large * THRESHOLD.numerator]
        matches, before = np.zeros(len(others), np.int64), 0
        for hashes, least in self.least.items():
            part = slice(before, hashes)
            matches += (self.sketches[others, part] == self.sketches[pivot, part]).sum(axis=1)
            others, matches, before = others[matches >= least], matches[matches >= least], hashes
        if not len(others):
            return others
        own = self.terms[self.starts[pivot] : self.starts[pivot] + size]
        self.marks[own] = True
        lengths = self.sizes[others]
        at = np.cumsum(lengths) - lengths
        where = np.arange(lengths.sum()) - np.repeat(at - self.starts[others], lengths)
        shared = np.add.reduceat(self.marks[self.terms[where]].astype(np.int64), at)
        self.marks[own] = False
        return others[shared * THRESHOLD.denominator >= (size + lengths - shared) * THRESHOLD.numerator]

    def links(self, asks: np.ndarray, labels: np.ndarray) -> list[tuple[int, int]]:
        """Links from rows that ``ask``; rows of one label are linked already."""
        labels, found = labels.copy(), []
        for pivot in np.flatnonzero(asks):
            for other in self.similar(pivot, np.flatnonzero(labels != labels[pivot])):
                if labels[other] != labels[pivot]:
                    labels[labels == labels[other]] = labels[pivot]
                    found.append((pivot, other))
        return found


def _linked(rows: DataFrame, miss: float) -> DataFrame:
    """Links (``a``, ``b``) within each group of ``rows`` (``group``, ``id``, ``asks``, ``label``, ``text``)."""

    def close(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        group = pa.concat_batches(held)
        ids, asks, labels = (group.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
        found = np.array(_Group(group.column(4), miss).links(asks, labels), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["a", "b"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            groups = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1), len(groups)]
            for first, last in zip(cuts, cuts[1:]):
                if held and held[0].column(0)[0].as_py() != groups[first]:
                    yield close(held)
                    held = []
                held.append(batch.slice(first, last - first))
        if held:
            yield close(held)

    sorted_rows = rows.select("group", "id", "asks", "label", "text").repartition("group").sortWithinPartitions("group", "id")
    return map_batches(sorted_rows, find, "a long, b long")


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``copy_key`` (equal for equal sets) and ``sketch``."""
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n_shingles long, copy_key binary, sketch binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(*text_bytes(batch.column(1))))
            full = [s for s in sets if len(s)]
            sketches = iter(sketch(full)) if full else iter(())
            keys = [np.array([len(s), s.sum(), _mix(s).sum()], np.uint64).tobytes() if len(s) else None for s in sets]
            found = [next(sketches).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(found, pa.binary())],
                names=schema.names,
            )

    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), run, schema)


def near_duplicates(docs: DataFrame, miss: float = 1e-7, block: int = 2048) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    0.75. ``component_id`` is the smallest id that links lead to; that document is
    ``kept``. Texts that are null or without words have no shingles and are linked
    with nothing. Rows without an id are kept and have no component. Other columns are ignored.
    Buckets of more than ``block`` texts are compared in blocks.
    """
    sketches = stored(_sketched(docs), "sketches")
    classes = stored(  # equal sets have equal sketches
        sketches.where("copy_key is not null and doc_id is not null")
        .groupBy("copy_key")
        .agg(F.min("doc_id").alias("first"), F.any_value("sketch").alias("sketch")),
        "classes",
    )
    bands = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), lambda i: F.substring("sketch", i * 4 * BAND + 1, F.lit(4 * BAND))))
    members = classes.select(F.col("first").alias("id"), bands).select("id", F.xxhash64("pos", "col").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("hub"), F.sum(F.xxhash64("id") % (1 << 40)).alias("who"))
    crowded = crowded.where("n > 1").groupBy("n", "hub", "who").agg(F.min("bucket").alias("bucket"))
    crowded = stored(crowded, "crowded")
    met = stored(filtered(members, "bucket", crowded.select("bucket")).join(crowded, "bucket").select("bucket", "n", "hub", "id"), "buckets")
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"), F.xxhash64("doc_id").alias("hash")
    )
    # The filter lets a few others pass; the joins below leave them out.
    texts = stored(filtered(texts, "hash", met.select(F.xxhash64("id"))).drop("hash"), "candidates")

    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)
    # First, every block of a bucket by itself, each with the bucket's smallest id.
    placed = met.withColumn("part", F.explode(F.when(F.col("id") == F.col("hub"), every).otherwise(F.array(own))))
    first = placed.select(F.xxhash64("bucket", "part").alias("group"), "id", F.lit(True).alias("asks"), F.col("id").alias("label"))
    links = stored(_linked(first.join(texts, "id"), miss), "links")
    large = met.where(F.col("n") > block)
    if not large.isEmpty():
        # Then, in large buckets, what did not come to the smallest id's component against all other blocks.
        labels = components(links)
        named = large.join(labels, "id", "left").withColumn("label", F.coalesce("component", "id"))
        hubs = labels.select(F.col("id").alias("hub"), F.col("component").alias("home"))
        named = stored(named.join(hubs, "hub", "left").withColumn("asks", F.col("label") != F.coalesce("home", "hub")), "labelled")
        asking = named.where("asks").select("bucket", own.alias("asked")).distinct()
        left = named.where("asks").select("bucket", own.alias("asked"), F.explode(every).alias("part"), "id", "asks", "label")
        right = named.join(asking, "bucket").select("bucket", "asked", own.alias("part"), "id", F.lit(False).alias("asks"), "label")
        cross = left.union(right.where("asked != part")).select(F.xxhash64("bucket", "asked", "part").alias("group"), "id", "asks", "label")
        links = links.union(_linked(cross.join(texts, "id"), miss))
    linked = components(links).select(F.col("id").alias("first"), "component")
    merged = classes.join(linked, "first", "left").select("copy_key", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "copy_key")
        .join(merged, "copy_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
