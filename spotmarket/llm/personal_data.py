"""Personal data in texts: email and IP addresses, card and phone numbers.

Fixed patterns find the usual forms. A character tagger trained on what they
find, also written in other ways, adds spans that the patterns miss, such
as phone numbers without a country code. All kinds hold a digit or an @, so
the tagger reads the text around those characters; its overlapping windows
are averaged and each stretch of text is then decoded as a whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmarket.llm import tagger
from spotmarket.llm.batches import column, flat, texts, with_columns

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
STRIDE = 32
#: Documents that the tagger is trained on at most, windows taken from each, and from all of them.
MOST_FITTED = 1500
WINDOWS_PER_DOCUMENT = 20
MOST_WINDOWS = 3000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_PHONE_CHARACTERS = re.compile(r"[\x20().0-9+-]+")
_COUNTRY_CODE = re.compile(r"\+[0-9]+[\x20.-]*")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(x) for x in reversed(digits)]
    return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_address(dotted: str) -> bool:
    parts = [part.lstrip("0") for part in dotted.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, found from their @: the name reaches back to where its characters end."""
    done = 0
    at = text.find("@")
    while at >= 0:
        match = _DOMAIN.match(text, at)
        if match:
            start = at
            while start > done and not _NAME_END.match(text[start - 1]):
                start -= 1
            if start < at:
                yield start, match.end()
                done = match.end()
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the fixed patterns, each kind leftmost and without overlaps."""
    if not _MARK.search(text):
        return []
    found = [(0, start, end) for start, end in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if _is_address(m[0])]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(_digits(m[0])) <= 19 and luhn(_digits(m[0]))]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged span can be of its kind at all."""
    digits = _digits(text)
    if kind == 0:
        return _DOMAIN.search(text) is not None and text[0] != "@"
    if kind == 1:
        return _IP.fullmatch(text) is not None and _is_address(text)
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and _PHONE_CHARACTERS.fullmatch(text) is not None


def _by_turns(spans: list[Span]) -> list[Span]:
    """The spans of all kinds by turns, those of a kind in an order that doesn't follow the text."""
    turns = []
    for kind in range(len(KINDS)):
        own = sorted((crc32(b"%d" % start), start, end) for k, start, end in spans if k == kind)
        turns += [(turn, kind, start, end) for turn, (_, start, end) in enumerate(own)]
    return [(kind, start, end) for _, kind, start, end in sorted(turns)]


def training_windows(text: str, most: int = WINDOWS_PER_DOCUMENT) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes and tags around spans, and around digits outside them; phones also without country code.

    A document gives ``most`` windows at most, taken from all kinds by turns,
    so that many spans of one kind leave room for the others.
    """
    spans, out = pattern_spans(text), []
    tags = np.zeros(len(text), np.int8)
    for kind, start, end in reversed(spans):
        tags[start:end] = kind + 1

    def cut(source: str, labels: np.ndarray, middle: int) -> None:
        start = max(0, min(middle - WINDOW // 2, len(source) - WINDOW))
        part = tagger.codes(source[start : start + WINDOW])
        pad = WINDOW - len(part)
        out.append((np.pad(part, (0, pad)), np.pad(labels[start : start + WINDOW].astype(np.int64), (0, pad))))

    others = [m.start() for m in _MARK.finditer(text) if not tags[m.start()]]
    for middle in others[:: max(1, -(-len(others) // 3))]:
        cut(text, tags, middle)
    for kind, start, end in _by_turns(spans)[:most]:
        cut(text, tags, (start + end) // 2)
        code = _COUNTRY_CODE.match(text, start, end) if kind == 3 else None
        if code:
            before, after = max(0, start - WINDOW), end + WINDOW
            cut(text[before:start] + text[code.end() : after], np.concatenate([tags[before:start], tags[code.end() : after]]), start - before + 4)
    return out[:most]


def train_tagger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tagger.Weights | None:
    """Train on windows of a bounded choice of documents, in one task; None if no document has any."""
    marked = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter(F.col("text").rlike("[0-9@]"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            rows = [(doc, i, c.astype(np.int8).tobytes(), t.astype(np.int8).tobytes()) for doc, x in zip(column(batch, "key"), texts(batch, "text"), strict=True) for i, (c, t) in enumerate(training_windows(x))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["key", "nth", "codes", "tags"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, tags = [], []
        for batch in batches:
            windows += [np.frombuffer(x, np.int8) for x in column(batch, "codes")]
            tags += [np.frombuffer(x, np.int8) for x in column(batch, "tags")]
        if windows:
            weights = tagger.train(np.stack(windows).astype(np.int64), np.stack(tags).astype(np.int64), len(KINDS) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(list(weights)), pa.array([x.tobytes() for x in weights.values()])], names=["name", "weights"])

    kind = docs.schema[key].dataType.simpleString()
    chosen = marked.select("key").filter("key IS NOT NULL").orderBy(F.xxhash64("key"), "key").limit(MOST_FITTED)
    windows = marked.join(F.broadcast(chosen), "key", "left_semi").mapInArrow(cut, f"key {kind}, nth long, codes binary, tags binary")
    few = windows.orderBy(F.xxhash64("key", "nth"), "codes").limit(MOST_WINDOWS)
    found = few.repartition(1).sortWithinPartitions(F.xxhash64("key", "nth"), "codes").mapInArrow(learn, "name string, weights binary").collect()
    shapes = tagger.new_weights(len(KINDS) + 1)
    return {row.name: np.frombuffer(row.weights, np.float32).reshape(shapes[row.name].shape) for row in found} or None


def _stretches(text: str) -> list[tuple[int, int]]:
    """Ranges of window numbers around digits and @; window w starts at (w - 1) * STRIDE."""
    numbers = sorted({w for m in _MARK.finditer(text) for w in range(m.start() // STRIDE - 1, m.start() // STRIDE + 4)})
    out: list[tuple[int, int]] = []
    for w in numbers:
        if out and out[-1][1] == w:
            out[-1] = (out[-1][0], w + 1)
        else:
            out.append((w, w + 1))
    return out


def tagged_spans(contents: list[str], weights: tagger.Weights) -> list[list[Span]]:
    """Plausible spans the tagger finds in each text."""
    places = [(i, begin, end) for i, text in enumerate(contents) for begin, end in _stretches(text)]
    padded: dict[int, np.ndarray] = {}
    found: list[list[Span]] = [[] for _ in contents]
    for start in range(0, len(places), 400):
        some = places[start : start + 400]
        windows = []
        for i, begin, end in some:
            if i not in padded:
                padded = {i: np.pad(tagger.codes(contents[i]), (2 * STRIDE, 5 * STRIDE + WINDOW))}
            windows += [padded[i][(w + 1) * STRIDE : (w + 1) * STRIDE + WINDOW] for w in range(begin, end)]
        scores = np.concatenate([tagger.emissions(weights, np.stack(windows[k : k + 2048])) for k in range(0, len(windows), 2048)], 1)
        at = 0
        for i, begin, end in some:
            total = np.zeros(((end - begin + 1) * STRIDE, scores.shape[2]), np.float32)
            times = np.zeros((len(total), 1), np.float32)
            for w in range(end - begin):
                total[w * STRIDE : w * STRIDE + WINDOW] += scores[:, at + w]
                times[w * STRIDE : w * STRIDE + WINDOW] += 1
            at += end - begin
            tags = tagger.best_tags(total / times, weights["pair"])
            edges = np.flatnonzero(np.diff(np.concatenate([[0], tags, [0]])))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if tags[a]:
                    first = (begin - 1) * STRIDE + a
                    piece = contents[i][max(0, first) : max(0, first + b - a)]
                    first = max(0, first) + len(piece) - len(piece.lstrip())
                    piece = piece.strip()
                    if piece and _plausible(int(tags[a]) - 1, piece):
                        found[i].append((int(tags[a]) - 1, first, first + len(piece)))
    return found


def merged(base: list[Span], added: list[Span]) -> list[Span]:
    """All base spans and those added ones that overlap none, by kind and start."""
    taken = sorted((start, end) for _, start, end in base)
    starts = [start for start, _ in taken]
    reach = [0, *accumulate((end for _, end in taken), max)]
    # Of the base spans that start before an added one ends, none may reach into it.
    free = [(kind, start, end) for kind, start, end in added if reach[bisect_left(starts, end)] <= start]
    return sorted([*base, *free])


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def all_spans(contents: list[str], weights: tagger.Weights | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans, and these with the tagger's added."""
    base = [pattern_spans(text) for text in contents]
    added = tagged_spans(contents, weights) if weights else [[] for _ in contents]
    return [(x, merged(x, y)) for x, y in zip(base, added, strict=True)]


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping ones, replaced by the first's kind in square brackets."""
    out, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame, weights: tagger.Weights | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every document: key, counts of pattern spans, their digest, and all ``spans``.

    A null or empty text has none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            found = all_spans(texts(batch, "text"), weights)
            counts = [pa.array([sum(kind == k for kind, _, _ in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
            digests = pa.array([sha256(written(base).encode()).hexdigest() for base, _ in found], pa.string())
            spans = pa.array([written(everything) for _, everything in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, spans], names=["key", *(f"n_{x}" for x in KINDS), "base_sha256", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, {', '.join(f'n_{x} long' for x in KINDS)}, base_sha256 string, spans string"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(find, schema).withColumnRenamed("key", key)


def mask_personal_data(docs: DataFrame, weights: tagger.Weights | None, text: str = "text") -> DataFrame:
    """The documents with every span of personal data masked; other columns and null texts stay."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            contents = column(batch, text)
            found = all_spans([x or "" for x in contents], weights)
            clean = [None if x is None else masked(x, spans) for x, (_, spans) in zip(contents, found, strict=True)]
            yield with_columns(batch, {text: pa.array(clean, pa.string())})

    return docs.mapInArrow(mask, docs.schema)
