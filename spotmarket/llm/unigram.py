"""Encoding and decoding texts with a SentencePiece vocabulary as a unigram model.

A text's pieces are those with the highest sum of log scores (Viterbi). A
double-array trie over the pieces' UTF-8 bytes finds all pieces that begin
at a place; many words walk it side by side. Spaces are written as a marker
that only begins a piece, so words are encoded on their own and repeated
words only once. Characters in no piece are spelled out in byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmarket.llm.batches import flat, texts
from spotmarket.llm.encoding import LONGEST_KEPT, stretches

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
#: Words of more bytes than this are encoded one by one.
LONG_WORD = 500
MOST_KEPT = 500_000


class Vocabulary(NamedTuple):
    """Bytes and log score of each piece, None and minus infinity for control pieces, and the first byte piece."""

    pieces: list[bytes | None]
    scores: np.ndarray
    first_byte: int


class Trie(NamedTuple):
    """A double array: node n goes by byte c to ``base[n] + c`` if that slot's ``check`` is n; ``piece`` is its id or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a model file.

    A byte-pair model scores pieces by minus their merge rank. Ranks become
    log probabilities by Zipf's law: the r-th piece has -ln(r H), where H
    is the sum of all 1/r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    first_byte = next(i for i in ids if model.is_byte(i))
    normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.full(len(ids), -np.inf)
    own = np.array([model.get_score(i) for i in normal])
    if (own <= -1).mean() > 0.9 and np.all(own == np.round(own)):
        ranks = np.arange(1, len(normal) + 1)
        own = -np.log(ranks * (1 / ranks).sum())
    scores[normal] = own
    kept = set(normal)
    return Vocabulary([model.id_to_piece(i).encode() if i in kept else None for i in ids], scores, first_byte)


def build_trie(pieces: list[bytes | None]) -> Trie:
    """Place every node's children at the first free slots that fit them."""
    tree: list[dict[int, int]] = [{}]
    ids = [-1]
    for i, piece in enumerate(pieces):
        node = 0
        for byte in piece or b"":
            if byte not in tree[node]:
                tree[node][byte] = len(tree)
                tree.append({})
                ids.append(-1)
            node = tree[node][byte]
        if piece:
            ids[node] = i
    size = 4 * len(tree) + 1024
    base, check, piece_of = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = bytearray(b"\1" * size)
    free[0] = 0
    slots, first_free, wide_start = [0] * len(tree), 1, 1
    for node, children in enumerate(tree):
        codes = sorted(children)
        if not codes:
            continue
        if len(codes) == 1:  # an only child fills the first gap
            first_free = free.index(1, max(first_free, 257))
            start = first_free - codes[0]
        else:  # siblings go behind the last ones, so that nobody searches the full part again
            start = wide_start
            while not all(free[start + code] for code in codes):
                start += 1
            wide_start = start
        base[slots[node]] = start
        for code in codes:
            slot = start + code
            free[slot], check[slot] = 0, slots[node]
            slots[children[code]] = slot
            piece_of[slot] = ids[children[code]]
    return Trie(base, check, piece_of)


class UnigramEncoder:
    """Encodes words in batches and keeps what it has encoded."""

    def __init__(self, vocabulary: Vocabulary, trie: Trie):
        self.vocabulary, self.trie = vocabulary, trie
        self._unknown = float(vocabulary.scores[np.isfinite(vocabulary.scores)].min()) - UNKNOWN_PENALTY
        self._known: dict[str | tuple[str], bytes] = {}

    def encode(self, contents: list[str]) -> list[bytes]:
        """Piece ids of each text as little-endian 32-bit integers; none for an empty text."""
        known = self._known
        cut = [stretches(" " + text) if text else [] for text in contents]
        new = list({word: None for words in cut for word in words if word not in known})
        plain = [word[0] if isinstance(word, tuple) else word if word[:1] == "\n" else " " + word for word in new]
        encoded = [word.replace(" ", MARKER).encode("utf-8", "replace") for word in plain]
        order = sorted(range(len(new)), key=lambda i: len(encoded[i]))
        start = 0
        while start < len(order):
            end = start + 1
            while end < len(order) and (end - start) * len(encoded[order[end]]) < 100_000:
                end += 1
            some = order[start:end]
            for i, ids in zip(some, self.best([encoded[i] for i in some]), strict=True):
                known[new[i]] = np.array(ids, "<i4").tobytes()
            start = end
        out = [b"".join(map(known.__getitem__, words)) for words in cut]
        for word, text in zip(new, plain, strict=True):
            if len(text) > LONGEST_KEPT:
                del known[word]
        if len(known) > MOST_KEPT:
            for word in list(islice(reversed(known), MOST_KEPT // 4)):
                del known[word]
        return out

    def best(self, words: list[bytes]) -> list[list[int]]:
        """Best pieces of each word, all words advancing together; long ones, of which a batch has few, one by one."""
        base, check, piece = self.trie
        lengths = np.array([len(word) for word in words])
        longest = int(lengths.max(initial=0))
        if longest > LONG_WORD:
            return [self._traced(word, *self._best_of_long(word)) for word in words]
        data = np.frombuffer(b"".join(word.ljust(longest + 1, b"\0") for word in words), np.uint8).reshape(len(words), longest + 1)
        score = np.full((len(words), longest + 1), -np.inf)
        score[:, 0] = 0
        came = np.zeros((len(words), longest + 1), np.int64)
        by = np.full((len(words), longest + 1), -1, np.int64)
        for start in range(longest):
            row = np.flatnonzero((start < lengths) & ((data[:, start] & 0xC0) != 0x80))
            if not len(row):
                continue
            lead = data[row, start]
            width = np.where(lead < 0x80, 1, np.where(lead < 0xE0, 2, np.where(lead < 0xF0, 3, 4)))
            alone = np.zeros(len(words), bool)
            wide = np.zeros(len(words), np.int64)
            wide[row] = width
            walking, node, at = row, np.zeros(len(row), np.int64), start
            while True:
                slot = base[node] + data[walking, at]
                on = (check[slot] == node) & (at < lengths[walking])
                walking, node, at = walking[on], slot[on].astype(np.int64), at + 1
                if not len(walking):
                    break
                found = piece[node] >= 0
                ends, ids = walking[found], piece[node[found]]
                alone[ends] |= wide[ends] == at - start
                total = score[ends, start] + self.vocabulary.scores[ids]
                better = total > score[ends, at]
                ends = ends[better]
                score[ends, at], came[ends, at], by[ends, at] = total[better], start, ids[better]
            spelled = row[~alone[row]]
            end = np.minimum(start + wide[spelled], lengths[spelled])
            total = score[spelled, start] + self._unknown
            better = total > score[spelled, end]
            spelled, end = spelled[better], end[better]
            score[spelled, end], came[spelled, end], by[spelled, end] = total[better], start, -1
        return [self._traced(*found) for found in zip(words, came.tolist(), by.tolist(), strict=True)]

    def _best_of_long(self, word: bytes) -> tuple[list[int], list[int]]:
        """Where the best last piece up to each byte begins, and which it is, for text without spaces."""
        base, check, piece = map(memoryview, self.trie)
        scores, n = memoryview(self.vocabulary.scores), len(word)
        score, came, by = [-np.inf] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        score[0] = 0.0
        for start, lead in enumerate(word):
            if lead & 0xC0 == 0x80:
                continue
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            alone, node, at = False, 0, start
            while at < n and check[slot := base[node] + word[at]] == node:
                node, at = slot, at + 1
                if piece[node] >= 0:
                    alone = alone or at - start == width
                    total = score[start] + scores[piece[node]]
                    if total > score[at]:
                        score[at], came[at], by[at] = total, start, piece[node]
            end, total = min(start + width, n), score[start] + self._unknown
            if not alone and total > score[end]:
                score[end], came[end], by[end] = total, start, -1
        return came, by

    def _traced(self, word: bytes, came: list[int], by: list[int]) -> list[int]:
        """Piece ids of the word, followed back from its end; characters without a piece are spelled in bytes."""
        pieces, end = [], len(word)
        while end:
            begin = came[end]
            pieces.append([by[end]] if by[end] >= 0 else [self.vocabulary.first_byte + byte for byte in word[begin:end]])
            end = begin
        return [i for some in reversed(pieces) for i in some]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids: byte pieces are bytes again, markers spaces, the first of which is no part of the text."""
        first = self.vocabulary.first_byte
        written = [self.vocabulary.pieces[i] or (bytes([i - first]) if first <= i < first + 256 else b"") for i in ids.tolist()]
        return b"".join(written).decode("utf-8", "replace").replace(MARKER, " ").removeprefix(" ")


_encoders: dict[str, UnigramEncoder] = {}


def encoder(path: str) -> UnigramEncoder:
    """The worker's own encoder for a model file, built once."""
    if path not in _encoders:
        vocabulary = load_vocabulary(path)
        _encoders[path] = UnigramEncoder(vocabulary, build_trie(vocabulary.pieces))
    return _encoders[path]


def encode_documents(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Piece ids of every document: key, ``n_pieces``, ``ids``, and whether they decode to the text.

    A null text is empty and has no pieces. Texts that hold the marker
    itself read as having a space there.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            contents, own = texts(batch, "text"), encoder(model)
            found = [np.frombuffer(ids, "<i4") for ids in own.encode(contents)]
            sizes = [len(ids) for ids in found]
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(np.concatenate(found)))
            decoded = [own.decode(x) for x in found]
            same = [x == y for x, y in zip(contents, decoded, strict=True)]
            checks = [crc32(x.encode("utf-8", "replace")) for x in decoded]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), ids, pa.array(checks, pa.int64()), pa.array(same)], names=["key", "n_pieces", "ids", "decoded_crc32", "round_trip"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_pieces long, ids array<int>, decoded_crc32 long, round_trip boolean"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, schema).withColumnRenamed("key", key)
