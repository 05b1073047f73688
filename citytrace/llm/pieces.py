"""Subword ids of whole texts from a SentencePiece model, through a table of distinct words.

No piece of the model reaches from a word into the white space marker of the
next one, so a text can be cut before each marker and every part segmented on
its own. Each distinct part is segmented once and kept in a table; a text's ids
are the parts' ids joined in order of position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citytrace.llm.common import map_batches, read_table

MARKER = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")
_TABLES: dict[bytes, PieceTable] = {}


class PieceTable:
    """Ids and decoded text of each distinct marked word, for one model.

    When ``limit`` words are held, the table starts anew; results don't depend on it.
    """

    def __init__(self, model: bytes, limit: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("a piece of this model crosses a white space marker")
        self.begin, self.end = (array("I", [i]).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.ids = {"": array("I", [self.model.piece_to_id(MARKER)]).tobytes()}
        self.texts = {"": ""}

    @staticmethod
    def words(text: str) -> list[str]:
        """The text's marked words, each without its first marker (the model puts it back)."""
        if not text:
            return []
        text = text.replace(MARKER, " ")
        if text[0] != " " and "  " not in text:
            return text.split(" ")
        return [word[1:] for word in _MARKED_WORD.findall(" " + text)]

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Ids (little-endian, 4 bytes each, with begin and end) and decoded text of every text."""
        if len(self.ids) > self.limit:
            self.clear()
        rows = [self.words(text) for text in texts]
        new = list(set().union(*rows).difference(self.ids))
        found = self.model.encode(new, num_threads=1)
        self.ids.update(zip(new, (array("I", ids).tobytes() for ids in found)))
        self.texts.update(zip(new, self.model.decode(found, num_threads=1) if new else []))
        ids, decoded = self.ids.__getitem__, self.texts.__getitem__
        return (
            [b"".join([self.begin, *map(ids, row), self.end]) for row in rows],
            [" ".join(map(decoded, row)) for row in rows],
        )


def piece_table(model: bytes) -> PieceTable:
    """This worker's table for ``model``; it outlives a task."""
    if model not in _TABLES:
        _TABLES[model] = PieceTable(model)
    return _TABLES[model]


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``piece_ids`` (binary: little-endian unsigned 32-bit ids) and ``decoded``.

    One row for each input row, repeated or not. A null text counts as empty:
    its ids are begin and end only. Other columns are ignored.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema[0], T.StructField("piece_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, decoded = table.encode([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=schema.names
                )

    return map_batches(rows, encode, schema)


def piece_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of ids, digest of the ids and digest of the decoded text of every document.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return encode_texts(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
