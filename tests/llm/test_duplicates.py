"""Near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import re

import numpy as np

from citytrace.llm import neardup, repeats
from citytrace.llm.components import components


def _shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _groups(rows: list[tuple]) -> dict[int, int]:
    """Smallest id reachable over links between all similar pairs."""
    sets = {row[0]: _shingles(row[1]) for row in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_near_duplicates(docs, rows):
    want = _groups(rows)
    for block in (2048, 3):  # the second compares buckets in blocks
        found = neardup.near_duplicates(docs, block=block).collect()
        assert {r.doc_id: r.component_id for r in found} == want and len(found) == len(rows)
        assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(_shingles(rows[r.doc_id][1])) for r in found)


def test_chain_of_near_copies_is_one_component(spark):
    words = [f"w{i}" for i in range(260)]
    rows = [(i, " ".join(words[3 * i : 3 * i + 60])) for i in range(60)]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block=16).collect()
    assert {r.doc_id: r.component_id for r in found} == _groups(rows)


def test_rows_without_id_and_empty_tables(spark, docs):
    given = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, None)], "doc_id long, text string")
    found = {(r.doc_id, r.component_id, r.kept) for r in neardup.near_duplicates(given).collect()}
    assert found == {(None, None, True), (1, 1, True), (2, 2, True)}
    assert neardup.near_duplicates(docs.limit(0)).count() == 0 == repeats.without_repeats(docs.limit(0)).count()


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (35, 30), (35, 50), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys((30, 35, 40, 50), 30)}


def _without_repeats(rows: list[tuple]) -> dict[int, bytes]:
    seen, out = set(), {}
    for row in sorted(rows, key=lambda r: r[0]):
        text = (row[1] or "").encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 99):
            gone[i : i + 100] |= text[i : i + 100] in seen
            seen.add(text[i : i + 100])
        out[row[0]] = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return out


def test_repeated_passages(docs, rows):
    found = repeats.without_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == _without_repeats(rows)
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in found)


def test_characters_go_whole(spark):
    rng = np.random.default_rng(7)
    passage = "".join(rng.choice(list("абвгдежз\ufffd"), 80))
    rows = [(1, "1" + passage + "конец\ufffd"), (2, "2я" + passage[1:] + "Ѐ!"), (3, "я" * 300), (3, passage), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, bytes(r.kept).decode()) for r in repeats.without_repeats(docs, characters=True).collect()]
    assert dict(found)[1] == rows[0][1] and dict(found)[4] == "" and len(found) == 5
    assert [text for i, text in found if i == 2] == ["2я!"]  # "Ѐ" begins with the same byte as what follows the passage above


def test_anchors_of_long_texts_do_not_depend_on_pieces():
    text = np.random.default_rng(3).integers(97, 101, 5000).astype(np.uint8)
    text[1000:3000] = 97
    for piece in (130, 700, 4995):
        for whole, part in zip(repeats.anchors(text), repeats.anchors(text, piece)):
            assert whole.tolist() == part.tolist()


def test_anchors_with_many_surroundings_are_compared_by_hash(spark):
    rng = np.random.default_rng(1)
    base = "".join(rng.choice(list("abcdefgh"), 400))
    cuts = rng.integers(0, 300, (60, 2))
    rows = [(i, base[a : a + 150] + base[b : b + 90]) for i, (a, b) in enumerate(cuts.tolist())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    unions = []
    for most in (50_000, 2):
        covered = set()
        for r in repeats.repeated_passages(docs, most).collect():
            covered.update((r.doc_id, i) for i in range(r.start, r.end))
        unions.append(covered)
    assert unions[0] == unions[1]
    assert all(len(text) - sum(d == i for d, _ in unions[0]) == len(_without_repeats(rows)[i]) for i, text in rows)


def test_deep_shallow_order():
    rng = np.random.default_rng(2)
    strings, groups = rng.integers(97, 99, (400, 68)).astype(np.uint8), np.sort(rng.integers(0, 4, 400))
    strings[::3], strings[1::3, :60] = strings[0], strings[1, :60]
    order, common = repeats.sort_strings(strings, groups)
    named = [(groups[i], strings[i].tobytes()) for i in order]
    assert named == sorted(named)
    for (g, a), (h, b), n in zip(named, named[1:], common[1:]):
        assert n == (next((i for i in range(68) if a[i] != b[i]), 68) if g == h else -1)
