"""Packing of tokenised documents into sequences of fixed length, by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths). Pieces are placed longest first; among the
sequences with room in all three, the one that a piece fits best takes it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citytrace.llm.common import map_batches, read_table, ship_package, stored

_TABLES: dict[str, WordIds] = {}
#: Bytes that byte-level vocabularies write as themselves; the others follow from code point 256 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}
#: Words of ASCII signs (but for apostrophes) and accented Latin letters, and the parts in which the vocabulary sees them.
_LATIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]*")
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class WordIds:
    """Ids of each distinct word of texts, for a vocabulary that drops white space.

    Words in Latin letters go straight to the vocabulary's merges; all others take
    the tokenizer's whole path. When ``limit`` words are held (about 100 MB), the table
    starts anew; results don't depend on it.
    """

    def __init__(self, tokenizer: str, limit: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.merge = self.tokenizer.model.tokenize
        self.limit = limit
        self.ids: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.ids.get(part)  # a part that is also a word by itself
        if ids is None:
            ids = self.parts.get(part)
        if ids is None:
            named = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_NAMES)
            ids = self.parts[part] = array("I", [token.id for token in self.merge(named)]).tobytes()
        return ids

    def word(self, word: str) -> bytes:
        if _LATIN.fullmatch(word) and "<|" not in word:
            return b"".join(map(self._part, _PARTS.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, little-endian, 4 bytes each."""
        if len(self.ids) > self.limit:
            self.ids.clear()
            self.parts.clear()
        rows = [text.replace("\n", " ").split(" ") for text in texts]
        for word in set().union(*rows).difference(self.ids):
            self.ids[word] = self.word(word)
        ids = self.ids.__getitem__
        return [b"".join(map(ids, row)) for row in rows]


def word_ids(tokenizer: str) -> WordIds:
    """This worker's table for a tokenizer; it outlives a task."""
    if tokenizer not in _TABLES:
        _TABLES[tokenizer] = WordIds(tokenizer)
    return _TABLES[tokenizer]


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's ids followed by ``end``, cut into pieces of at most ``capacity`` ids.

    Columns: ``key``, ``piece`` (from 0), ``start`` (ids before the piece), ``length``
    and ``ids`` (binary: little-endian unsigned 32-bit). A null text counts as
    empty and has the end id only. Other columns are ignored.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema[0], *T._parse_datatype_string("piece int, start long, length long, ids binary")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, stop, width = word_ids(tokenizer), array("I", [end]).tobytes(), 4 * capacity
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [ids + stop for ids in table.encode([t or "" for t in part.column(1).to_pylist()])]
                cuts = [(row, i) for row, ids in enumerate(found) for i in range(0, len(ids), width)]
                ids = [found[row][i : i + width] for row, i in cuts]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array([row for row, _ in cuts], pa.int64())),
                        pa.array([i // width for _, i in cuts], pa.int32()),
                        pa.array([i // 4 for _, i in cuts], pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=schema.names,
                )

    return map_batches(rows, cut, schema)


def best_fit(
    lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float], rule: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; ``lengths`` must fall.

    ``norm`` takes the sequence whose weighted residual after placing is shortest,
    ``dot`` the one whose residual has the largest weighted dot product with the
    piece. A piece that fits nowhere opens a sequence, even if it exceeds the
    document or cost capacity by itself.
    """
    room = np.zeros((len(lengths), 3))
    need = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / np.array(capacities)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled = np.zeros(len(lengths), np.int64)
    w, opened, slack = np.array(weights), 0, 1e-12
    live = np.zeros(0, np.int64)
    smallest = need[-1] if len(need) else None
    for i, item in enumerate(need):
        fits = live[(room[live] >= item - slack).all(axis=1)]
        if len(fits):
            left = room[fits]
            best = fits[np.argmin(((left - item) ** 2) @ w) if rule == "norm" else np.argmax((left * item) @ w)]
        else:
            best, opened = opened, opened + 1
            room[best] = 1.0
            live = np.append(live, best)
        bins[i], offsets[i] = best, filled[best]
        filled[best] += lengths[i]
        room[best] -= item
        if (room[best] < smallest - slack).any():
            live = live[live != best]
    return bins, offsets


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    max_documents: int | None = None,
    max_cost: float | None = None,
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6),
    rule: str = "norm",
    pieces_per_task: int = 4096,
    key: str = "doc_id",
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in that sequence.

    ``pieces`` needs ``key``, ``piece`` and ``length`` (at most ``capacity``). Without
    ``max_documents`` and ``max_cost`` only the tokens limit a sequence. Pieces are
    dealt by hash into groups of about ``pieces_per_task``; each group is packed by
    itself and leaves at most a few sequences partly filled.
    """
    capacities = (capacity, max_documents or capacity, max_cost or float(capacity) ** 2)
    pieces = stored(pieces, "pieces")
    groups = max(1, round(pieces.count() / pieces_per_task))
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64(key, "piece"), F.lit(groups)))
    schema = T.StructType([*dealt.schema, T.StructField("offset", T.LongType())])

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", key, "piece"], ascending=[False, True, True], ignore_index=True)
        bins, offsets = best_fit(group["length"].to_numpy(), capacities, weights, rule)
        return group.assign(sequence_id=group["sequence_id"] * 2**32 + bins, offset=offsets)

    ship_package(pieces.sparkSession)
    return dealt.groupBy("sequence_id").applyInPandas(place, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row for each piece.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    return pack_texts(read_table(spark, data_dir, "documents"), tokenizer_path)


def pack_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` tokenised and packed; ids are given by their CRC-32."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = token_pieces(docs, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)
