"""Removal of passages that repeat an earlier text, by sorting suffixes.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier is a
repeat. Suffixes are compared only from anchors: the positions whose hashed
``GRAM`` bytes are the smallest within reach. Equal strings of ``LENGTH`` bytes hold
equal anchors at equal places, so no repeat is missed. Anchors whose
surroundings equal earlier ones are repeats as a whole. The others, at the ends
of repeated passages, are sorted by the text to their right and to their left
(deep-shallow: multikey sorting to a shallow depth, then blind tries for the
groups that still agree), and common lengths to both sides show what repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citytrace.llm.common import bit_filter, filtered, map_batches, passes, read_table, row_blocks, stored, text_bytes

LENGTH, GRAM = 100, 32
SIDE = LENGTH - GRAM


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = pick(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return pick(x[:-rest], x[rest:]) if rest else x


def anchors(text: np.ndarray, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors; every ``LENGTH`` bytes hold at least one.

    A long text is taken in pieces that overlap by what decides about an anchor.
    """
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(text) <= piece + 2 * LENGTH:
        return _anchors(text)
    places, keys = [], []
    for first in range(0, len(text), piece):
        begin = max(0, first - SIDE)
        if len(text) - begin >= LENGTH:
            at, key = _anchors(text[begin : first + piece + LENGTH])
            own = (at + begin >= first) & (at + begin < first + piece)
            places.append(at[own] + begin)
            keys.append(key[own])
    return np.concatenate(places), np.concatenate(keys)


def _anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams, span = text.astype(np.uint64) + np.uint64(1), 1
    while span < GRAM:
        grams = (grams[:-span] * np.uint64(0x9E3779B97F4A7C15)) ^ grams[span:]
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        span *= 2
    grams ^= grams >> np.uint64(32)
    least = _slide(grams, SIDE + 1, np.minimum)
    edge = np.zeros(SIDE, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), SIDE + 1, np.maximum) == grams)
    return at, grams[at]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    data, bounds = text_bytes(batch.column(1))
    for i, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        yield i, data[first:last]


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a mebibyte of text, since what is made of a text can be many times its size."""
    for batch in batches:
        for first, last in row_blocks(text_bytes(batch.column(1))[1], 1 << 20):
            yield batch.slice(first, last - first)


def _repeated_anchors(docs: DataFrame) -> DataFrame:
    """Anchor hashes (``key``) that occur more than once."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(text)[1] for _, text in _texts(batch)]
            keys, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts > 1)], names=["key", "many"])

    found = map_batches(docs, hashes, "key long, many boolean").groupBy("key")
    return found.agg((F.max("many") | (F.count("*") > 1)).alias("many")).where("many").select("key")


def _surroundings(docs: DataFrame, repeated: Broadcast) -> DataFrame:
    """Repeated anchors (``key``, ``doc_id``, ``at``) with ``left``, the bytes of text before them, and ``around``, all within reach."""
    schema = "key long, doc_id long, at long, left int, around binary"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = repeated.value
        for batch in _small(batches):
            rows, places, keys, around = [], [], [], []
            for i, text in _texts(batch):
                at, key = anchors(text)
                held = passes(field, key)
                at, raw = at[held], text.tobytes()
                rows.append(np.full(len(at), i))
                places.append(at)
                keys.append(key[held].view(np.int64))
                around += [raw[max(0, a - SIDE) : a + LENGTH] for a in at.tolist()]
            if around:
                at = np.concatenate(places)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(keys)), batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(at),
                        pa.array(np.minimum(at, SIDE).astype(np.int32)), pa.array(around, pa.binary()),
                    ],
                    names=["key", "doc_id", "at", "left", "around"],
                )

    return map_batches(docs, find, schema)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def sort_strings(strings: np.ndarray, groups: np.ndarray, shallow: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long strings (rows) within their groups, and each one's common length with the one before it.

    Multikey sorting takes eight bytes at a time to the ``shallow`` depth. What still
    agrees goes into blind tries, which know only where and by which byte a string
    branches off the first of its group; those that branch off alike go on among themselves.
    """
    words = np.ascontiguousarray(strings[:, :shallow]).view(">u8").astype(np.uint64)
    order = np.lexsort((*words.T[::-1], groups))
    keys = np.column_stack([groups.astype(np.uint64), words])[order]
    new = np.ones(len(order), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    while True:
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(order)))
        trie = np.repeat(first, size)
        open_ = np.flatnonzero(np.repeat(size, size) > 1)
        head, own = strings[order[trie[open_]]], strings[order[open_]]
        depth = _common(own, head)
        if (depth == strings.shape[1]).all():
            break
        last = np.minimum(depth, strings.shape[1] - 1)
        row = np.arange(len(open_))
        byte, other = own[row, last].astype(np.int64), head[row, last].astype(np.int64)
        side = np.where(depth == strings.shape[1], 0, np.sign(byte - other))
        nearness = np.where(side < 0, depth, -depth) * (side != 0)
        branch = np.column_stack([trie[open_], side, nearness, byte * (side != 0)])
        again = np.lexsort(branch.T[::-1])
        order[open_] = order[open_[again]]
        branch = branch[again]
        new[open_[1:]] |= (branch[1:] != branch[:-1]).any(axis=1)
    common = np.zeros(len(order), np.int64)
    common[1:] = np.where(groups[order[1:]] == groups[order[:-1]], _common(strings[order[1:]], strings[order[:-1]]), -1)
    return order, common


def repeated_spans(groups: np.ndarray, before: np.ndarray, after: np.ndarray, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """How far a repeat of an earlier row reaches to the left and right of each anchor; -1 where there is none.

    Rows come in order of position within their groups. ``before`` holds the bytes to
    the left (nearest first), ``after`` those to the right, of which ``lefts`` and ``rights`` exist.
    """
    n = len(groups)
    sides = []
    for strings in (before, after):
        order, common = sort_strings(strings, groups)
        sides.append((order, common))
    out = np.full((n, 2), -1)
    ids = np.zeros((2, n), np.int64)
    for left in range(SIDE + 1):
        right = SIDE - left
        for k, reach in enumerate((left, right)):
            order, common = sides[k]
            ids[k, order] = np.cumsum(common < reach)
        usable = np.flatnonzero((lefts >= left) & (rights >= right))
        both = ids[0, usable] * (n + 1) + ids[1, usable]
        # Equal ends within one group only: groups differ in both numbers, as ``common`` is -1 between them.
        both = both if 0 < left < SIDE else both * (n + 1) + groups[usable]
        by_class = np.argsort(both, kind="stable")
        again = usable[by_class[1:][both[by_class[1:]] == both[by_class[:-1]]]]
        out[again, 0] = left
        out[again[out[again, 1] < 0], 1] = right
    return out


def _padded(around: list[bytes], lefts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes before (nearest first) and after each anchor's gram, filled up with zeros, and how many follow."""
    rows = b"".join((b"\0" * (SIDE - left) + text).ljust(SIDE + LENGTH, b"\0") for text, left in zip(around, lefts.tolist()))
    table = np.frombuffer(rows, np.uint8).reshape(-1, SIDE + LENGTH)
    rights = np.array([len(text) for text in around]) - lefts - GRAM
    return table[:, SIDE - 1 :: -1], np.ascontiguousarray(table[:, SIDE + GRAM :]), rights


def _at_ends(firsts: DataFrame) -> DataFrame:
    """Repeats among different surroundings of one anchor."""

    def solve(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(held)
        keys, at, lefts = (rows.column(i).to_numpy() for i in (0, 2, 3))
        before, after, rights = _padded(rows.column(4).to_pylist(), lefts)
        groups = np.cumsum(np.append(0, keys[1:] != keys[:-1]))
        reach = repeated_spans(groups, np.ascontiguousarray(before), after, lefts, rights)
        found = np.flatnonzero(reach[:, 0] >= 0)
        return pa.RecordBatch.from_arrays(
            [rows.column(1).take(pa.array(found)), pa.array(at[found] - reach[found, 0]), pa.array(at[found] + GRAM + reach[found, 1])],
            names=["doc_id", "start", "end"],
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if held and held[-1].column(0)[-1].as_py() != keys[0]:
                cuts = np.append(0, cuts)
            if len(cuts) and sum(b.num_rows for b in held) + cuts[-1] > 20_000:  # whole groups only
                yield solve([*held, batch.slice(0, cuts[-1])])
                held, batch = [], batch.slice(cuts[-1])
            held.append(batch)
        if held:
            yield solve(held)

    ordered = firsts.select("key", "doc_id", "at", "left", "around").repartition("key").sortWithinPartitions("key", "doc_id", "at")
    return map_batches(ordered, find, "doc_id long, start long, end long")


def _by_string(firsts: DataFrame) -> DataFrame:
    """The same for anchors with very many surroundings: each string of ``LENGTH`` bytes by its hash, in partial sums."""
    place = F.struct("doc_id", "at")
    strings = firsts.select("key", "doc_id", "at", F.explode(F.expr(f"sequence(greatest(0, left + {LENGTH} - length(around)), left)")).alias("reach"), "left", "around")
    strings = strings.select("key", "doc_id", "at", "reach", F.expr(f"xxhash64(substring(around, left - reach + 1, {LENGTH}))").alias("string"))
    strings = strings.where("reach >= 0")
    earliest = strings.groupBy("key", "reach", "string").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    again = strings.join(earliest, ["key", "reach", "string"]).where(place > F.col("earliest"))
    start = F.col("at") - F.col("reach")
    return again.select("doc_id", start.alias("start"), (start + LENGTH).alias("end"))


def repeated_passages(docs: DataFrame, most: int = 50_000) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes) of repeats; they overlap, and their union is what repeats.

    ``most`` surroundings of one anchor are sorted in a task; beyond that, strings are compared by hash.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    context = docs.sparkSession.sparkContext
    found = _surroundings(docs, context.broadcast(bit_filter(_repeated_anchors(docs))))
    found = found.withColumn("same", F.xxhash64("left", "around"))
    earliest = F.min(F.struct("doc_id", "at")).alias("earliest")
    kinds = stored(found.groupBy("key", "same").agg(earliest, F.count("*").alias("n")), "surroundings")
    whole = (
        found.select("key", "same", "doc_id", "at", "left", F.length("around").alias("size"))
        .where(f"size >= {LENGTH}")
        .join(kinds.where("n > 1").select("key", "same", "earliest"), ["key", "same"])
        .where(F.struct("doc_id", "at") > F.col("earliest"))
        .select("doc_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") - F.col("left") + F.col("size")).alias("end"))
    )
    counts = kinds.groupBy("key").agg(F.count("*").alias("different")).where("different > 1")
    ends = stored(kinds.join(counts, "key").select("key", "earliest.*", "different"), "ends")
    placed = found.select("key", "doc_id", "at", "left", "around", F.xxhash64("doc_id", "at").alias("place"))
    placed = filtered(placed, "place", ends.select(F.xxhash64("doc_id", "at"))).drop("place")
    others = placed.join(ends, ["key", "doc_id", "at"])
    spans = whole.union(_at_ends(others.where(F.col("different") <= most)))
    large = counts.where(F.col("different") > most)
    if not large.isEmpty():
        spans = spans.union(_by_string(others.where(F.col("different") > most)))
    return spans


def without_repeats(docs: DataFrame, key: str = "doc_id", characters: bool = False) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``): ``key``, ``n_bytes``, ``kept`` (binary) and ``spans``.

    Texts are taken as UTF-8, nulls as empty. ``spans`` are the removed runs of bytes
    (``start``, ``end``), in order; ``kept`` is what remains. Of repeats, the one with
    the smallest ``doc_id`` and position stays. Rows without an id stay whole and count as no one's original.
    Rows that share an id are the same place: each loses the positions at which any of them repeats an earlier one.
    With ``characters``, a character that is cut in part goes as a whole, so that ``kept`` is valid text.
    ``key`` names the column to return beside them; others are ignored.
    """
    spans = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    rows = docs.select(F.col(key).alias("key"), "doc_id", F.col("text").cast("string").alias("text")).join(spans, "doc_id", "left")
    schema = T.StructType([docs.schema[key], *T._parse_datatype_string("n_bytes long, kept binary, spans array<struct<start: long, end: long>>")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, spans = [], [], []
            for i, text in _texts(batch):
                found = batch.column(2)[i].values
                change = np.zeros(len(text) + 1, np.int64)
                if found is not None:
                    np.add.at(change, np.minimum(found.field(0).to_numpy(), len(text)), 1)
                    np.add.at(change, np.minimum(found.field(1).to_numpy(), len(text)), -1)
                gone = np.cumsum(change) > 0
                if characters and gone.any():
                    character = np.cumsum(text & 0xC0 != 0x80)
                    gone[:-1] = (np.bincount(character, gone[:-1]) > 0)[character]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)))
                sizes.append(len(text))
                kept.append(text[~gone[:-1]].tobytes())
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=schema.names,
            )

    return map_batches(rows.select("key", "text", "found"), cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
