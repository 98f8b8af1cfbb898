"""Removal of passages that an earlier document has, word for word.

Documents are streamed through suffix automata of the passages that repeat.
No automaton holds the corpus and no document meets all of them:

1. Every window of ``width`` words has an anchor, the run of five words in
   it with the smallest hash. Equal windows have equal anchors, so only
   windows whose anchor several documents have can repeat; the others, most
   of a corpus, drop out after one aggregation over anchors.
2. What is left is cut into passages of windows with the same anchor. Equal
   passages become one, owned by the first document that has it.
3. Anchors decide into which shard a passage goes. Each shard's passages
   make an automaton, and stream through it: the longest match that ends at
   a word tells which document had the window first.
4. A document loses every word in a window that an earlier one has.

An anchor of very many documents would bring all their passages to one
shard. Its windows go by their whole content instead; equal ones are one
passage by then, so no shard is fuller than others.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotmarket.llm.automaton import SuffixAutomaton
from spotmarket.llm.batches import column, flat, packed, unpacked
from spotmarket.llm.components import saved
from spotmarket.llm.hashing import window_hashes, word_hashes

ANCHOR = 5
WORDS_PER_SHARD = 150_000
#: Windows of an anchor that more documents have than this go by their whole content.
MANY = 1000
#: Bytes of a word's hash in a passage. Words are compared within a shard only, and passages are most of what is shuffled.
WORD_BYTES = 6
#: Passages that a task remembers so as to write the words of equal ones once.
REMEMBERED = 500_000

_WORD = re.compile(rb"[^\x20\x09-\x0d]+")


def _encoded(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column of the batch as UTF-8."""
    return batch.column(batch.schema.get_field_index(name)).cast(pa.binary()).to_pylist()


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """The anchor of every window of ``width`` words, given the words' hashes."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    runs = window_hashes(hashes, min(ANCHOR, width))
    n = len(hashes) - width + 1
    anchors = runs[:n].copy()
    for i in range(1, len(runs) - n + 1):
        np.minimum(anchors, runs[i : i + n], out=anchors)
    return anchors.view(np.int64)


def _anchors(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            found = [np.unique(window_anchors(word_hashes(text), width)) for text in _encoded(batch, "text")]
            docs = np.repeat(np.array(column(batch, "doc"), np.int64), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(docs)], names=["anchor", "doc"])

    return find


def _short(hashes: np.ndarray) -> np.ndarray:
    """The low bytes of each word's hash, a row for each word."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES])


def _words(short: bytes) -> list[int]:
    """Words of a passage as integers."""
    whole = np.zeros((len(short) // WORD_BYTES, 8), np.uint8)
    whole[:, :WORD_BYTES] = np.frombuffer(short, np.uint8).reshape(-1, WORD_BYTES)
    return whole.view("<i8").ravel().tolist()


def _passages(width: int):
    """Passages of windows whose anchor is among ``anchors``, and single windows of those among ``common``.

    ``passage`` identifies their words, which are null where the task has written them before.
    """
    schema = pa.schema([("place", pa.int64()), ("passage", pa.int64()), ("words", pa.binary()), ("doc", pa.int64()), ("row", pa.int64()), ("start", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written: set[int] = set()
        for batch in unpacked(batches, "text"):
            rows = []
            if len(written) > REMEMBERED:
                written.clear()
            for text, anchors, common, doc, row in zip(_encoded(batch, "text"), *(column(batch, x) for x in ("anchors", "common", "doc", "row")), strict=True):
                hashes = word_hashes(text)
                own = window_anchors(hashes, width)
                repeats = np.isin(own, np.array(anchors, np.int64))
                alone = np.isin(own, np.array(common, np.int64))
                new = np.ones(len(own), bool)
                new[1:] = (own[1:] != own[:-1]) | alone[1:] | alone[:-1]
                starts = np.flatnonzero(new)
                ends = np.append(starts[1:], len(own))
                here = repeats[starts]
                whole, short = window_hashes(hashes, width).view(np.int64), _short(hashes)
                for start, end in zip(starts[here].tolist(), ends[here].tolist(), strict=True):
                    passage = int.from_bytes(hashlib.blake2b(hashes[start : end + width - 1].tobytes(), digest_size=8).digest(), "little", signed=True)
                    words = None if passage in written else short[start : end + width - 1].tobytes()
                    rows.append((int(whole[start] if alone[start] else own[start]), passage, words, doc, row, start))
                    written.add(passage)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return cut


def _matched(width: int):
    def match(group: pa.Table) -> pa.Table:
        """First owner of each window of the shard's passages."""
        group = group.sort_by("doc")
        passages = [_words(words) for words in group["words"].to_pylist()]
        automaton = SuffixAutomaton()
        for words, doc in zip(passages, group["doc"].to_pylist(), strict=True):
            automaton.add(words, doc)
        owners = [list(automaton.first_owners(words, width))[width - 1 :] for words in passages]
        return pa.table({"passage": group["passage"], "owners": pa.array(owners, pa.list_(pa.int64()))})

    return match


def _cleaned(width: int):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches, "text"):
            n_words, n_removed, kept = [], [], []
            for text, gone in zip(_encoded(batch, "text"), column(batch, "gone"), strict=True):
                words = _WORD.findall(text)
                n_words.append(len(words))
                if gone:
                    stays = np.ones(len(words), bool)
                    starts = np.array(gone)
                    for i in range(width):
                        stays[starts + i] = False
                    words = list(compress(words, stays.tolist()))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            texts = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("key")), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), texts], names=["key", "n_words", "n_removed", "kept"])

    return clean


def shared_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Anchors that several documents have, for each of these: ``doc``, ``anchor``, and whether ``many`` have it.

    Windows over the anchor shuffle the anchors once; a join with their
    counts would shuffle them twice.
    """
    anchors = texts.select("doc", "text").mapInArrow(_anchors(width), "anchor long, doc long")
    same = Window.partitionBy("anchor")
    spread = anchors.select("anchor", "doc", F.min("doc").over(same).alias("first"), F.max("doc").over(same).alias("last"), F.count("*").over(same).alias("n"))
    return spread.filter("first < last").select("doc", "anchor", (F.col("n") > MANY).alias("many"))


def repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Where windows begin that a document with a smaller ``doc`` has: ``row``, ``gone``.

    ``texts`` has ``doc``, ``text`` and ``row``, which tells rows apart.
    """
    by_doc = shared_anchors(texts, width).groupBy("doc").agg(F.collect_list("anchor").alias("anchors"), F.collect_list(F.when(F.col("many"), F.col("anchor"))).alias("common"))
    cut = packed(texts, "text").join(by_doc, "doc").select("doc", "row", "text", "anchors", "common").mapInArrow(_passages(width), "place long, passage long, words binary, doc long, row long, start int")
    passages = saved(cut, "passages")
    n_words = passages.agg(F.sum(F.length("words") / WORD_BYTES)).first()[0] or 0
    shard = F.pmod(F.xxhash64("place"), F.lit(math.ceil(n_words / WORDS_PER_SHARD) or 1))
    # Dealt out by shard, equal passages meet where their shard's automaton is made.
    dealt = passages.select(shard.alias("shard"), "passage", "doc", "words").repartition("shard")
    distinct = dealt.groupBy("shard", "passage").agg(F.min("doc").alias("doc"), F.first("words", ignorenulls=True).alias("words"))
    owners = distinct.groupBy("shard").applyInArrow(_matched(width), "passage long, owners array<long>")
    met = passages.select("passage", "doc", "row", "start").join(owners, "passage")
    earlier = F.filter(F.transform("owners", lambda owner, i: F.when(owner < F.col("doc"), F.col("start") + i)), lambda x: x.isNotNull())
    gone = met.select("row", earlier.alias("gone")).filter(F.size("gone") > 0)
    return gone.groupBy("row").agg(F.flatten(F.collect_list("gone")).alias("gone"))


def remove_repeats(docs: DataFrame, width: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word in a window of ``width`` words that a document with a smaller key has too.

    Windows are judged on the texts as given, not on what is left of them.
    Returns the key, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by single spaces. Keys are integers. A null text has no words;
    shorter texts than a window lose nothing. Rows that share a key are one
    document and don't take words from each other; rows without a key are
    together the last one.
    """
    last = F.lit(2**63 - 1)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), last).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc", "text"))
    whole = packed(texts, "text").join(repeated_windows(texts.select("doc", "text", "row"), width), "row", "left")
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_words long, n_removed long, kept string"
    return whole.select("key", "text", "gone").mapInArrow(_cleaned(width), schema).withColumnRenamed("key", key)
