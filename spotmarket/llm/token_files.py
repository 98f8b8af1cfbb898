"""Token ids of documents in plain binary files with keyed access.

A shard is a file of raw ids in ascending key order and an index file
beside it. The index holds a minimal perfect hash function over the
shard's keys: each key has a place of its own in tables of exactly as many
rows as there are keys, which store a fingerprint of the key, the first
record of the key and how many records share it. A lookup computes one
place, compares the fingerprint and reads the ids from their offset.

The hash function works by levels: keys that hash to a bit of their own
settle on that bit, the others go on to the next, smaller level. A key's
place is the number of set bits before its own.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmarket.llm.batches import column, flat, texts
from spotmarket.llm.encoding import encoder

NO_KEY = np.int64(-(2**63))
MOST_LEVELS = 64
MANIFEST = pa.schema([("shard", pa.int64()), ("path", pa.string()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of integer keys (the splitmix64 finalizer)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct integer keys."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._begins = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self._before = np.cumsum(bits, dtype=np.int64) - bits

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels, left = [], [], keys
        while len(left):
            if len(levels) == MOST_LEVELS:
                raise ValueError("keys of a perfect hash must be distinct")
            size = 2 * len(left)
            at = (mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate([*levels, np.zeros(0, bool)]))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; any place, or -1, for keys it was not made over."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self._begins[level] + (mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            found = self.bits[at]
            out[left[found]] = self._before[at[found]]
            left = left[~found]
            if not len(left):
                break
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 10**6) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """Finds the records of a key: ``offsets`` holds where each record's ids begin, and their end."""

    def __init__(self, sizes, bits, fingerprints, first, count, offsets):
        self.hash = PerfectHash(sizes, bits)
        self.fingerprints, self.first, self.count, self.offsets = fingerprints, first, count, offsets

    @classmethod
    def over(cls, sorted_keys: np.ndarray, lengths: np.ndarray) -> ShardIndex:
        distinct, first, count = np.unique(sorted_keys, return_index=True, return_counts=True)
        found = PerfectHash.over(distinct)
        order = np.argsort(found.places(distinct))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return cls(found.sizes, found.bits, _fingerprints(distinct)[order], first[order], count[order], offsets)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, sizes=self.hash.sizes, bits=np.packbits(self.hash.bits), n_bits=len(self.hash.bits), fingerprints=self.fingerprints, first=self.first.astype(np.uint32), count=self.count.astype(np.uint32), offsets=self.offsets)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        x = np.load(io.BytesIO(data))
        return cls(x["sizes"], np.unpackbits(x["bits"], count=int(x["n_bits"])).astype(bool), x["fingerprints"], x["first"].astype(np.int64), x["count"].astype(np.int64), x["offsets"])

    def records(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First record and number of records of each key; no records for unknown keys."""
        places = self.hash.places(keys)
        known = places >= 0
        known[known] = self.fingerprints[places[known]] == _fingerprints(keys[known])
        return np.where(known, self.first[places], 0), np.where(known, self.count[places], 0)


def _key_array(values: list[int | None]) -> np.ndarray:
    return np.array([NO_KEY if value is None else value for value in values], np.int64)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, dtype: str = "<u2", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every document and write the shards; return their manifest.

    Documents are range-partitioned by key, so shards follow each other in
    ascending key order. Each attempt of a task writes files of its own and
    the manifest, a Parquet table in ``folder``, names only those of the
    attempts that Spark committed: a lost executor or a repeated task leaves
    unnamed files and no wrong rows. ``folder`` may be on any shared file
    system that Arrow opens. A null key comes first; a null text is empty.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder)
        context = TaskContext.get()
        path = f"{root}/ids-{context.partitionId():06d}-{context.taskAttemptId()}"
        keys, lengths, out = [], [], None
        width = np.dtype(dtype).itemsize
        for batch in flat(batches):
            out = out or store.open_output_stream(f"{path}.bin")
            encoded = encoder(tokenizer, dtype).encode(texts(batch, "text"))
            keys.append(_key_array(column(batch, "key")))
            lengths.append(np.array([len(ids) // width for ids in encoded], np.int64))
            out.write(b"".join(encoded))
        if out:
            out.close()
            all_keys, all_lengths = np.concatenate(keys), np.concatenate(lengths)
            with store.open_output_stream(f"{path}.idx") as index:
                index.write(ShardIndex.over(all_keys, all_lengths).to_bytes())
            row = [context.partitionId(), path, int(all_keys[0]), int(all_keys[-1]), len(all_keys), int(all_lengths.sum())]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, MANIFEST, strict=True)], schema=MANIFEST)

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    chosen = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = chosen.repartitionByRange("key").sortWithinPartitions("key", "text")
    manifest = ordered.mapInArrow(write, "shard long, path string, first_key long, last_key long, n_docs long, n_tokens long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(keys: DataFrame, folder: str, dtype: str = "<u2", key: str = "doc_id") -> DataFrame:
    """Look up documents by key: their place among all ids, their length and checksum.

    Returns a row for each record of a key: ``start`` counts the ids of all
    documents before it, ``ids_crc32`` is over the ids as unsigned 32-bit
    little-endian integers. Keys without a record give no row. The manifest
    has a row for each file, and every task holds it; indexes are opened
    when a key falls into their shard. Keys are sorted first, so a task
    reads neighbouring places of few files.
    """
    spark = keys.sparkSession
    files = [(row.path, row.first_key, row.last_key, row.n_tokens) for row in spark.read.parquet(f"{folder}/manifest").orderBy("shard").collect()]
    starts = np.concatenate([[0], np.cumsum([n for *_, n in files])]).astype(np.int64)
    last_keys = np.array([last for _, _, last, _ in files], np.int64)
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        held, width = None, np.dtype(dtype).itemsize
        for batch in flat(batches):
            wanted = np.unique(_key_array(column(batch, "key")))
            shards = np.searchsorted(last_keys, wanted)
            rows = []
            for shard in np.unique(shards[shards < len(files)]):
                if held is None or held[0] != shard:
                    with store.open_input_file(f"{files[shard][0]}.idx") as file:
                        held = shard, ShardIndex.from_bytes(file.read())
                index, here = held[1], wanted[shards == shard]
                first, count = index.records(here)
                with store.open_input_file(f"{files[shard][0]}.bin") as file:
                    for doc, record, n in zip(here.tolist(), first.tolist(), count.tolist(), strict=True):
                        for begin, end in zip(index.offsets[record : record + n].tolist(), index.offsets[record + 1 : record + n + 1].tolist(), strict=True):
                            ids = np.frombuffer(file.read_at((end - begin) * width, begin * width), dtype)
                            rows.append((None if doc == NO_KEY else doc, int(starts[shard]) + begin, end - begin, zlib.crc32(ids.astype("<u4").tobytes())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    chosen = keys.select(F.col(key).cast("long").alias("key")).distinct()
    # As many tasks as shards: the keys are small, but the ids read for them are not.
    ordered = chosen.repartitionByRange(max(1, len(files)), "key").sortWithinPartitions("key")
    return ordered.mapInArrow(look_up, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)


def new_folder(root: str) -> str:
    """A fresh folder name under the shared root for one run's files."""
    return f"{root}/token-files-{uuid.uuid4().hex}"


