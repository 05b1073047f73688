"""Ids against the tokenizers' own, and packing within its capacities."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest

from citytrace.llm import packing, pieces


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model"), os.path.join(folder, "word_bpe_49k.json")


def test_piece_ids_and_text_equal_the_library(docs, rows, tokenizers):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizers[0])
    with open(tokenizers[0], "rb") as file:
        found = {r.doc_id: r for r in pieces.encode_texts(docs, file.read()).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        ids = [model.bos_id(), *model.encode(text or ""), model.eos_id()]
        assert bytes(found[doc_id].piece_ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert found[doc_id].decoded == model.decode(ids)


def test_token_pieces_equal_the_library(docs, rows, tokenizers):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizers[1])
    with open(tokenizers[1], encoding="utf-8") as file:
        found = packing.token_pieces(docs, file.read(), capacity=100).orderBy("doc_id", "piece").collect()
    for doc_id, text, *_ in rows:
        parts = [r for r in found if r.doc_id == doc_id]
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(bytes(r.ids) for r in parts) == struct.pack(f"<{len(ids)}I", *ids)
        assert [r.start for r in parts] == list(range(0, len(ids), 100))


def _least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """No packing needs fewer: long pieces can't share a sequence, and the others fill what these leave."""

    def needed(short: int) -> int:
        alone, halves = lengths[lengths > capacity - short], lengths[(lengths > capacity / 2) & (lengths <= capacity - short)]
        rest = lengths[(lengths >= short) & (lengths <= capacity / 2)].sum() - (len(halves) * capacity - halves.sum())
        return len(alone) + len(halves) + max(0, -(-rest // capacity))

    return max(map(needed, range(capacity // 2 + 1)))


def test_packing_respects_every_capacity(spark):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 101, 500)
    given = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    for limits in ({}, {"max_documents": 3, "max_cost": 5000.0}, {"rule": "dot"}):
        packed = packing.pack(given, capacity=100, **limits).toPandas()
        assert sorted(packed.doc_id) == list(range(500))
        for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
            assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 100
            if "max_cost" in limits:
                assert len(sequence) <= 3 and (len(sequence) == 1 or (sequence.length**2).sum() <= 5000)
        if not limits:
            assert packed.sequence_id.nunique() <= 1.01 * _least_sequences(lengths, 100)
    assert packing.pack(given.limit(0)).count() == 0
