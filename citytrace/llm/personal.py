"""Personal data in texts: patterns with checks, and a trained character tagger for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Their
matches in a bounded sample are the labelled spans that train the tagger,
together with rewritten ones (such as phone numbers without a country code), so
that it learns forms the patterns don't know. The tagger reads overlapping
windows. Spans are taken where a window sees them whole, and from the tags of
all windows joined, each deciding its middle part, so that longer ones are found
too; of overlapping spans the longest stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citytrace.llm.common import hashed_sample, map_batches, read_table
from citytrace.llm.tagger import Tagger, codes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile("[0-9@]")
#: What a span of each kind that the tagger adds must look like.
_FORMS = (
    re.compile(r"[^\s@]+\s?@\s?[^\s@]+\.[^\s@]*\w"),
    re.compile(r"[0-9]{1,3}(\s?[.]\s?[0-9]{1,3}){3}"),
    re.compile(r"[0-9][0-9 .-]+[0-9]"),
    re.compile(r"[+(0-9][0-9 ()./-]+[0-9]"),
)

#: Phone numbers of 8 or 9 digits: with a country or area code, or in groups that dates, years and amounts don't have.
_SHORT_PHONE = re.compile(
    r"\+.+|\([0-9]+\).+|[0-9]{3}([ -])[0-9]{3}\1[0-9]{3}|[0-9]{3}([ -])[0-9]{2}(\2[0-9]{2}){2}|[0-9]{2}([ -])[0-9]{2}(\4[0-9]{2}){2}"
    r"|(?!(19|20)[0-9]{2}.(19|20))[0-9]{4}[ -][0-9]{4}"
)

WINDOW, STEP = 80, 40


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def is_card(text: str) -> bool:
    """16 to 19 digits with a right check digit."""
    digits = _digits(text)
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def is_ip(text: str) -> bool:
    """Every part is at most 255."""
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in re.findall("[0-9]+", text))


def is_phone(text: str, least: int = 8) -> bool:
    return least <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        if match := _DOMAIN.match(text, at):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = match.end()
                yield start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) by kind and start; leftmost matches of each kind that pass its check."""
    if not _HINT.search(text):
        return []
    found = [(0, *span) for span in _emails(text)]
    for kind, pattern, check in ((1, _IP, is_ip), (2, _CARD, is_card), (3, _PHONE, is_phone)):
        found += [(kind, *match.span()) for match in pattern.finditer(text) if check(match[0])]
    return found


def _is_clear_phone(text: str) -> bool:
    return is_phone(text, 10) or is_phone(text) and bool(_SHORT_PHONE.fullmatch(text))


def _valid(kind: int, text: str) -> bool:
    return bool(_FORMS[kind].fullmatch(text)) and (kind == 0 or (is_ip, is_card, _is_clear_phone)[kind - 1](text))


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and codes of the text's windows that hold a digit or are near an @; elsewhere there is no span of any kind."""
    signs = codes(text)
    starts = np.arange(0, max(1, len(signs) - WINDOW + STEP), STEP)
    filled = np.zeros(starts[-1] + WINDOW, np.int64)
    filled[: len(signs)] = signs
    digits, ats = (np.cumsum(np.append(0, found)) for found in ((filled >= 48) & (filled < 58), filled == 64))
    near = ats[np.minimum(starts + 2 * WINDOW, len(filled))] > ats[np.maximum(starts - WINDOW, 0)]
    starts = starts[near | (digits[starts + WINDOW] > digits[starts])]
    return starts, filled[starts[:, None] + np.arange(WINDOW)]


def _tag_spans(tags: np.ndarray) -> list[Span]:
    """Runs of one kind; odd tags begin a span, even ones continue it."""
    spans: list[Span] = []
    kinds = (tags + 1) // 2
    for i in np.flatnonzero(kinds).tolist():
        kind = int(kinds[i]) - 1
        if spans and spans[-1][0] == kind and spans[-1][2] == i and tags[i] % 2 == 0:
            spans[-1] = (kind, spans[-1][1], i + 1)
        else:
            spans.append((kind, i, i + 1))
    return spans


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text."""
    found: list[set[Span]] = [set() for _ in texts]
    joined: dict[int, np.ndarray] = {}
    edge = (WINDOW - STEP) // 2
    parts = [(i, *_windows(text)) for i, text in enumerate(texts) if _HINT.search(text)]
    if not parts:
        return [[] for _ in texts]
    rows = np.concatenate([np.full(len(starts), i) for i, starts, _ in parts])
    begins, signs = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
    for first in range(0, len(signs), 1024):
        tags = tagger.decode(signs[first : first + 1024])
        for k in np.flatnonzero(tags.any(axis=1)):
            row, begin = int(rows[first + k]), int(begins[first + k])
            size = len(texts[row])
            low, high = begin and begin + edge, size if begin + WINDOW >= size else begin + WINDOW - edge
            joined.setdefault(row, np.zeros(size, np.int8))[low:high] = tags[k, low - begin : high - begin]
            for kind, a, b in _tag_spans(tags[k]):
                whole = (a > 0 or begin == 0) and (b < WINDOW or begin + WINDOW >= size)
                if whole and begin + b <= size and _valid(kind, texts[row][begin + a : begin + b]):
                    found[row].add((kind, begin + a, begin + b))
    for row, tags in joined.items():
        found[row].update(span for span in _tag_spans(tags) if _valid(span[0], texts[row][span[1] : span[2]]))
    return [_apart(sorted(spans, key=lambda s: (s[1] - s[2], s))) for spans in found]


def _apart(spans: list[Span], taken: list[Span] | None = None) -> list[Span]:
    """Those spans, in order, that overlap none taken before."""
    kept, taken = [], list(taken or [])
    for span in spans:
        if all(span[2] <= other[1] or span[1] >= other[2] for other in taken):
            kept.append(span)
            taken.append(span)
    return sorted(kept)


def _variants(text: str, span: Span, rng: np.random.Generator) -> tuple[str, Span]:
    """The text with a span rewritten to a form that patterns miss, and its new bounds."""
    kind, start, end = span
    value = text[start:end]
    if kind == 3:
        value = re.sub(r"^\+[0-9]+[ .-]*", "", value)
        value = value if rng.random() < 0.5 else re.sub("[() ]+", "-", value).strip("-")
    elif kind == 0 and rng.random() < 0.5:
        value = value.replace("@", " @ ")
    return text[:start] + value + text[end:], (kind, start, start + len(value))


def train_tagger(labelled: list[tuple[str, list[Span]]], windows: int = 4000, seed: int = 3) -> Tagger | None:
    """A tagger fitted on windows around labelled spans and on windows elsewhere; None without any span."""
    rng = np.random.default_rng(seed)
    spots = [(text, spans, span) for text, spans in labelled for span in spans if span[2] - span[1] <= STEP]
    if not spots:
        return None
    signs, tags = np.zeros((windows, WINDOW), np.int64), np.zeros((windows, WINDOW), np.int64)
    for i in range(windows):
        text, spans, span = spots[rng.integers(len(spots))]
        low, high = max(0, span[1] - 2 * WINDOW), span[2] + 2 * WINDOW
        text, spans = text[low:high], [(k, a - low, b - low) for k, a, b in spans if a >= low and b <= high]
        span = (span[0], span[1] - low, span[2] - low)
        if i % 4 == 0:
            text, span = _variants(text, span, rng)
            spans = [span]
            text = text[: span[2] + 1] if len(text) > span[2] else text
        begin = int(rng.integers(max(0, span[2] - WINDOW), span[1] + 1)) if i % 4 != 3 else int(rng.integers(0, max(1, len(text) - WINDOW)))
        part = codes(text)[begin : begin + WINDOW]
        signs[i, : len(part)] = part
        for kind, a, b in spans:
            a, b = a - begin, b - begin
            if 0 <= b and a < WINDOW:
                tags[i, max(a, 0) : max(b, 0)] = 2 * kind + 2
                if a >= 0:
                    tags[i, a] = 2 * kind + 1
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.fit(signs, tags)
    return tagger


def trained_tagger(docs: DataFrame, limit: int = 300) -> Tagger | None:
    """A tagger trained on the pattern matches of at most ``limit`` documents, chosen by a hash of the id."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = [row.text for row in hashed_sample(rows, limit, "personal", r"text rlike r'@|\+[0-9]|[0-9][0-9.-]{6}'")]
    return train_tagger([(text, pattern_spans(text)) for text in texts])


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def _spans_array(rows: list[list[Span]]) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans] for spans in rows], pa.list_(kind))


def personal_data(docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base`` (spans of the patterns), ``added`` (spans of the tagger) and ``masked`` (the text with each span replaced by its kind).

    Spans have ``kind``, ``start`` and ``end`` in characters and are sorted by kind, as
    in :data:`KINDS`, then start. One row for each input row. A null text counts as empty and stays null
    when masked. Other columns are ignored.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema[0], *T._parse_datatype_string(f"base {_SPANS}, added {_SPANS}, masked string")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(1).to_pylist()
            texts = [t or "" for t in given]
            base = [pattern_spans(t) for t in texts]
            tagged = tagged_spans(texts, tagger) if tagger else [[]] * len(texts)
            added = [_apart(more, known) if more else [] for more, known in zip(tagged, base)]
            masked = [mask(t, b + a) if b or a else t for t, b, a in zip(given, base, added)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _spans_array(base), _spans_array(added), pa.array(masked, pa.string())], names=schema.names
            )

    return map_batches(rows, find, schema)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by ``<kind>``; overlapping ones by the kind of the first."""
    out, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"<{KINDS[kind]}>"]
        end = max(end, b)
    return "".join(out) + text[end:]


def _of_kind(spans: F.Column, kind: str) -> F.Column:
    return F.filter(spans, lambda span: span.kind == kind)


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches by kind and their digest, and all spans with those that the tagger adds."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data(docs, trained_tagger(docs)).drop("masked")
    ordered = F.flatten(F.array(*(F.array_sort(_of_kind(F.concat("base", "added"), kind)) for kind in KINDS)))
    counts = [F.size(_of_kind(F.col("base"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(ordered).alias("spans"))
