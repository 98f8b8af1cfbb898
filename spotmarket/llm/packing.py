"""Packing token pieces of documents into training sequences of fixed length.

Bounded-space online best fit: a packer keeps a fixed number of sequences
open. Each piece goes into the open sequence it fills best; a new one opens
when none has room, and when too many are open the fullest closes first.
Open sequences are found through a bitset with one bit for each amount of
free space, so placing a piece takes the same time however many are open.

Documents are cut only if they are longer than a sequence: all their pieces
fill a sequence, except the first, which may be shorter.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmarket.llm.batches import column, flat, texts
from spotmarket.llm.encoding import encoder

OPEN_SEQUENCES = 4096

PIECES = pa.schema([("key", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


class BestFit:
    """Open sequences by free space; ``place`` gives a piece its sequence and offset."""

    def __init__(self, capacity: int, most_open: int = OPEN_SEQUENCES):
        self.capacity = capacity
        self._most_open = most_open
        self._free = 0  # bit f is set while a sequence with f free places is open
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._n_open = 0
        self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        if not 0 <= length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens does not fit into {self.capacity}")
        roomy = self._free >> length
        if roomy:
            free = length + (roomy & -roomy).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self._made
            self._made += 1
        if free > length:
            self._put(free - length, sequence)
            if self._n_open > self._most_open:
                self._take((self._free & -self._free).bit_length() - 1)
        return sequence, self.capacity - free

    def _put(self, free: int, sequence: int) -> None:
        self._open[free].append(sequence)
        self._free |= 1 << free
        self._n_open += 1

    def _take(self, free: int) -> int:
        sequence = self._open[free].pop()
        if not self._open[free]:
            self._free &= ~(1 << free)
        self._n_open -= 1
        return sequence


def cut_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full sequences behind a first piece that may be shorter."""
    whole = (n_tokens - 1) // capacity
    return [n_tokens - whole * capacity] + [capacity] * whole


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of every document: key, piece, start in the document, length and checksum of the ids.

    A null text is the empty one, whose only token is the end id. Rows that
    share a key, or have none, each get pieces of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            rows = []
            for doc, ids in zip(column(batch, "key"), encoder(tokenizer).encode(texts(batch, "text")), strict=True):
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids) // 4, capacity)):
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), PIECES, strict=True)], schema=PIECES)

    chosen = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(cut, "key long, piece int, start long, length long, ids_crc32 long")


def _packer(capacity: int, most_open: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        packer = BestFit(capacity, most_open)
        for batch in flat(batches):
            placed = np.array([packer.place(length) for length in column(batch, "length")], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns)), pa.array(placed[:, 0] + first), pa.array(placed[:, 1])],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    return pack


def pack(pieces: DataFrame, capacity: int, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Only lengths travel, not tokens, so one task packs millions of pieces
    and the sequences left open at its end hardly count. Pieces are dealt
    and ordered by a hash of the document: a mix of lengths packs well, and
    a task that runs again after a loss packs the same way.
    """
    mixed = pieces.withColumn("dealt", F.xxhash64("key", "piece"))
    dealt = mixed.hint("rebalance", "dealt").sortWithinPartitions("dealt", "key", "piece", "start", "length", "ids_crc32").drop("dealt")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"
    return dealt.mapInArrow(_packer(capacity, most_open), schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut and pack whole documents; an empty table gives no pieces."""
    return pack(token_pieces(docs, tokenizer, capacity, key, text), capacity).withColumnRenamed("key", key)
