"""Manifest digests against the same tree built in plain Python."""

from __future__ import annotations

import hashlib
from zlib import crc32

import pytest

from citytrace.llm import manifest


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def _paths(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Last remaining node, and each leaf's siblings to the left and right on every level."""
    paths, nodes, covered = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in covered[i]:
                    paths[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes, covered = [_hash(*nodes[run[0] : run[-1] + 1]) for run in runs], [sum((covered[i] for i in run), []) for run in runs]
    return nodes[0] if nodes else "", paths


def _expected(rows: list[tuple]) -> set[tuple]:
    """Documents as (doc_id, source, lang, n_chars, text)."""
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    lower = {lang: _paths([_leaf(row) for row in trees[lang]]) for lang in order}
    root, upper = _paths([lower[lang][0] for lang in order])
    out = set()
    for lang, above in zip(order, upper):
        for row, below in zip(trees[lang], lower[lang][1]):
            path, text = below + above, row[4]
            if crc32(str(row[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = _leaf((*row[:4], text))
            for left, right in path:
                node = _hash(left, node, right)
            out.add((row[0], _leaf(row), lower[lang][0], root, _hash(*(a + b for a, b in path)), node, node == root))
    return out


LANGUAGES = ["en"] * 130 + [None] * 9 + ["Zz", "é"] + ["de"] * 8 + ["", "-"] + [f"l{i}" for i in range(12)]


@pytest.mark.parametrize("languages", [LANGUAGES, ["en"], ["en", "en"], ["en", None], []])
def test_digests_equal_a_tree_built_in_python(spark, tmp_path, languages):
    texts = ["Some Text", None, "", "ÄÖ é\n" * 30, "no capitals"]
    rows = [(i * 7 % 1009, None if i % 5 == 0 else "s", lang, None if i % 4 == 0 else i, texts[i % 5]) for i, lang in enumerate(languages)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, source string, lang string, n_chars long, text string, first int")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = manifest.document_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {tuple(row) for row in found.collect()} == _expected(rows)


def test_repeated_rows_have_equal_roots_in_any_order(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (1, "b"), (2, None)] * 5
    roots = set()
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string").withColumn("lang", manifest.F.lit("en"))
        found = manifest.manifest(docs, manifest.row_digest(*map(manifest.F.col, ["doc_id", "text"])), "lang", "doc_id").collect()
        assert len(found) == len(rows) and all(row.folded_root == row.root for row in found)
        roots |= {row.root for row in found}
    assert len(roots) == 1
