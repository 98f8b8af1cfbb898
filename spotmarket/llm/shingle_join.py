"""Exact Jaccard similarity join of documents on their word shingles.

A grouped prefix join. Shingles are ordered from rare to frequent. Two sets
that are similar enough share a shingle among the first few of each, the
prefix, whose length follows from the set's size. The join

1. collapses documents with equal shingle sets into one class,
2. counts in how many classes each shingle occurs; a shingle of one class
   can't link anything, so most documents drop out here,
3. collapses classes with identical prefixes and size into one group, and
   connects groups that share a prefix shingle and whose sizes are close,
4. expands connected groups to their classes and verifies these against
   each other, in blocks if there are many, until all are connected.

Nothing is sampled or capped, and only links that connect classes are
written, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotmarket.llm.batches import flat, texts
from spotmarket.llm.components import components, saved
from spotmarket.llm.hashing import shingle_set, spread

WIDTH = 5
SHINGLES_PER_BLOCK = 700_000
SHINGLES_PER_BUCKET = 2_000_000
CLASSES_PER_BLOCK = 512
#: A shingle's token: how many classes have it in the upper bits, up to this, and 48 bits of its hash below.
MOST_COUNTED = 32_767
HASH_BITS = 48


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a shingle set, as a signed integer."""
    return int((spread(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def document_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """Size and key of each document's shingle set: ``doc``, ``n_shingles``, ``class``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            sets = [shingle_set(x, width) for x in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array([set_key(x) for x in sets], pa.int64())],
                names=["doc", "n_shingles", "class"],
            )

    return docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(measure, f"doc {docs.schema[key].dataType.simpleString()}, n_shingles long, class long")


def _dealt(sets: list[np.ndarray], keys: list[int], bits: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """Deal shingles to buckets by their upper bits: bucket, classes, their sizes, shingles of each, lower 40 bits."""
    sizes = np.array([len(x) for x in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.concatenate(sets)
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    owner, bucket = owner[order], bucket[order]
    low = (hashes[order] >> np.uint64(24 - bits)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    all_keys = np.array(keys, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    for begin, end in zip(starts, np.append(starts[1:], len(bucket)), strict=True):
        here = owner[begin:end]
        first = np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]]))
        runs = np.diff(np.append(first, len(here)))
        yield int(bucket[begin]), all_keys[here[first]].tobytes(), sizes[here[first]].astype("<u4").tobytes(), runs.astype("<u4").tobytes(), low[begin:end].tobytes()


def _joined(parts: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Packed numbers of several rows as one array."""
    return np.frombuffer(b"".join(parts.to_pylist()), kind)


def _shared_tokens(bucket: int, owner: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(class, token) of every shingle of the bucket that several classes have, by class."""
    padded = np.zeros((len(owner), 8), np.uint8)
    padded[:, :5] = low.reshape(-1, 5)
    hashes = padded.view("<u8").ravel()
    order = np.argsort(hashes)
    hashes, owner = hashes[order], owner[order]
    same = hashes[1:] == hashes[:-1]
    several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    hashes, owner = hashes[several], owner[several]
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
    count = count[which]
    hashes, owner, count = hashes[count > 1], owner[count > 1], count[count > 1]
    tokens = (np.minimum(count, MOST_COUNTED).astype(np.int64) << HASH_BITS) | ((np.int64(bucket) << 40 | hashes.astype(np.int64)) & ((1 << HASH_BITS) - 1))
    order = np.argsort(owner, kind="stable")
    return owner[order], tokens[order]


def _runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where the runs of equal keys start, and the end."""
    if not len(sorted_keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1, [len(sorted_keys)]])


def candidates(docs: DataFrame, n_shingles: int, text: str = "text", percent: int = 75, width: int = WIDTH) -> DataFrame:
    """Classes that share enough shingles with others to link: ``class``, ``n_shingles``, ``tokens`` by frequency.

    Shingles travel as five bytes each, in blocks. ``n_shingles``, how many
    all documents have, sets how finely they are dealt, so that a task holds
    some two million of them at any size of input. What classes share goes
    on in one row for each bucket of shingles and block of classes.
    """
    bits = min(24, max(2, (n_shingles // SHINGLES_PER_BUCKET).bit_length()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, keys, held, seen = [], [], 0, set()

        def block() -> pa.RecordBatch:
            rows = list(zip(*_dealt(sets, keys, bits), strict=True))
            return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), *(pa.array(x, pa.binary()) for x in rows[1:])], names=["bucket", "classes", "sizes", "runs", "low"])

        for batch in flat(batches):
            for content in texts(batch, "text"):
                shingles = shingle_set(content, width)
                key = set_key(shingles)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                sets.append(shingles)
                keys.append(key)
                held += len(shingles)
                if held > SHINGLES_PER_BLOCK:
                    yield block()
                    sets, keys, held = [], [], 0
            if len(seen) > 1_000_000:
                seen.clear()
        if sets:
            yield block()

    def share(group: pa.Table) -> pa.Table:
        classes, sizes = _joined(group["classes"], "<i8"), _joined(group["sizes"], "<u4")
        owner, tokens = _shared_tokens(group["bucket"][0].as_py(), np.repeat(classes, _joined(group["runs"], "<u4")), _joined(group["low"], np.uint8))
        known, at = np.unique(classes, return_index=True)
        first = _runs(owner)
        found, runs = owner[first[:-1]], np.diff(first)
        sizes = sizes[at[np.searchsorted(known, found)]]
        blocks = found >> (64 - bits)
        ends = _runs(blocks)
        rows = [
            (int(blocks[i]), found[i:j].tobytes(), sizes[i:j].tobytes(), runs[i:j].astype("<u4").tobytes(), tokens[first[i] : first[j]].tobytes())
            for i, j in zip(ends[:-1], ends[1:], strict=True)
        ]
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate([pa.int64()] + [pa.binary()] * 4)], names=["block", "classes", "sizes", "runs", "tokens"])

    def gather(group: pa.Table) -> pa.Table:
        classes, runs, tokens = _joined(group["classes"], "<i8"), _joined(group["runs"], "<u4"), _joined(group["tokens"], "<i8")
        known, at = np.unique(classes, return_index=True)
        sizes = _joined(group["sizes"], "<u4")[at].astype(np.int64)
        owner = np.repeat(np.searchsorted(known, classes), runs)
        enough = 100 * np.bincount(owner, minlength=len(known)) >= percent * sizes
        tokens, owner = tokens[enough[owner]], owner[enough[owner]]
        tokens = tokens[np.lexsort((tokens, owner))]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(known))[enough])])
        return pa.table({"class": known[enough], "n_shingles": sizes[enough], "tokens": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens))})

    dealt = docs.select(F.col(text).alias("text")).mapInArrow(deal, "bucket int, classes binary, sizes binary, runs binary, low binary")
    shared = dealt.groupBy("bucket").applyInArrow(share, "block long, classes binary, sizes binary, runs binary, tokens binary")
    return shared.groupBy("block").applyInArrow(gather, "class long, n_shingles long, tokens array<long>")


def _with_prefix(classes: DataFrame, percent: int) -> DataFrame:
    """Add the part of each class's prefix that others share, as ``prefix``."""
    needed = F.ceil(F.col("n_shingles") * percent / F.lit(100)).cast("int")
    return classes.withColumn("prefix", F.slice("tokens", F.lit(1), F.size("tokens") - needed + 1))


def _neighbours(groups: DataFrame, percent: int) -> DataFrame:
    """Edges (``link``, ``node``) that connect groups with a common prefix shingle and close sizes.

    Groups with a shingle are put in order of size; where the next size is
    too far above, no group beyond links with one before. The groups up to
    there are each tied to their first. Similar documents have many
    shingles in common and give the same few edges for all of them.
    """
    by_size = Window.partitionBy("token").orderBy("n_shingles", "node")
    below = F.lag("n_shingles").over(by_size)
    starts = below.isNull() | (F.col("n_shingles") * percent > 100 * below)
    postings = groups.select(F.explode("prefix").alias("token"), "n_shingles", "node")
    started = postings.withColumn("start", F.when(starts, F.col("node")))
    tied = started.select("node", F.last("start", ignorenulls=True).over(by_size).alias("first"))
    edges = tied.filter("first != node").distinct()
    return edges.select(F.xxhash64("first", "node").alias("link"), F.explode(F.array("first", "node")).alias("node"))


def _verified(percent: int):
    def verify(group: pa.Table) -> pa.Table:
        """Links that connect the similar classes of a block: a tree over each set of them."""
        keys = group["class"].to_numpy()
        sizes = group["n_shingles"].to_numpy()
        lists = group["tokens"].combine_chunks()
        offsets = lists.offsets.to_numpy()
        # A token's count may differ nowhere: it is the same for all classes.
        tokens = lists.values.to_numpy()[offsets[0] : offsets[-1]]
        owner = np.repeat(np.arange(len(keys)), np.diff(offsets))
        distinct, column_of = np.unique(tokens, return_inverse=True)
        common = np.zeros((len(keys), len(keys)), np.float32)
        order = np.argsort(column_of, kind="stable")
        owner, column_of = owner[order], column_of[order]
        for start in range(0, len(distinct), 4096):
            begin, end = np.searchsorted(column_of, [start, start + 4096])
            part = np.zeros((len(keys), min(4096, len(distinct) - start)), np.float32)
            part[owner[begin:end], column_of[begin:end] - start] = 1
            common += part @ part.T
        union = sizes[:, None] + sizes[None, :] - common
        similar = 100 * common.astype(np.float64) >= percent * union
        left, links = np.ones(len(keys), bool), []
        for root in range(len(keys)):
            if left[root]:
                left[root], edge = False, [root]
                while edge:
                    node = edge.pop()
                    near = np.flatnonzero(similar[node] & left)
                    left[near] = False
                    edge.extend(near.tolist())
                    links.extend((keys[root], keys[x]) for x in near)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return verify


def _ends(links: DataFrame) -> DataFrame:
    """Both ends of each link, as ``components`` takes them."""
    return links.select(F.xxhash64("a", "b").alias("link"), F.explode(F.array("a", "b")).alias("node"))


def _links(candidates: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect similar classes.

    Large sets of connected groups are compared in blocks, each at first
    with one common block only. That joins most of a set of near copies.
    Only the classes outside its largest part then meet all blocks, since
    classes that are connected need no further link.
    """
    grouped = candidates.withColumn("node", F.xxhash64("prefix", "n_shingles"))
    groups = grouped.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("prefix").alias("prefix"))
    near = components(saved(_neighbours(groups, percent), "neighbours"))
    members = grouped.select("class", "n_shingles", "tokens", "node").join(near, "node", "left").withColumn("component", F.coalesce("component", "node"))
    blocks = members.groupBy("component").agg(F.count("*").alias("n")).filter("n > 1").withColumn("blocks", F.ceil(F.col("n") / CLASSES_PER_BLOCK).cast("int"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    placed = saved(placed.select("component", "blocks", "own", "class", "n_shingles", "tokens"), "placed")
    with_first = F.when((F.col("own") == 0) & (F.col("blocks") > 1), F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array("own"))
    links = saved(placed.withColumn("at", F.explode(with_first)).groupBy("component", "at").applyInArrow(_verified(percent), "a long, b long"), "links")
    large = placed.filter("blocks > 2")
    if large.isEmpty():
        return links
    parts = components(_ends(links)).select(F.col("node").alias("class"), F.col("component").alias("part"))
    parted = large.select("component", "class").join(parts, "class", "left").withColumn("part", F.coalesce("part", "class"))
    largest = parted.groupBy("component", "part").count().groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    outside = parted.join(largest, "component").filter("part != largest").select("component", "class")
    rows = outside.groupBy("component").agg(F.ceil(F.count("*") / CLASSES_PER_BLOCK).cast("int").alias("rows"))
    row = F.pmod(F.xxhash64("class", F.lit(1)), F.col("rows")).cast("int")
    across = large.join(outside, ["component", "class"]).join(rows, "component").withColumn("row", row).withColumn("own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    down = large.join(rows, "component").withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
    met = across.unionByName(down).groupBy("component", "row", "own").applyInArrow(_verified(percent), "a long, b long")
    return links.unionByName(saved(met, "links"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75, width: int = WIDTH) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns the key, ``n_shingles`` and ``component_id``, the smallest key
    reachable by links. Texts of fewer than ``width`` words have one
    shingle, the whole text. Null, empty and blank texts have none and link
    with nothing; they are their own component, as are rows without a key
    unless they link with one that has it.
    """
    sets = saved(document_sets(docs, key, text, width), "document-sets")
    filled = sets.filter("n_shingles > 0")
    n_shingles = filled.agg(F.sum("n_shingles")).first()[0] or 0
    close = saved(_with_prefix(candidates(docs, n_shingles, text, percent, width), percent), "candidates")
    linked = components(_ends(_links(close, percent))).withColumnRenamed("node", "class")
    # Copies are brought down to one row a class first, so that no group of them is gathered in one task.
    firsts = filled.groupBy("class").agg(F.min("doc").alias("first"))
    joined = linked.join(firsts, "class")
    smallest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
    named = firsts.join(linked.join(smallest, "component"), "class", "left").select("class", F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("smallest")).alias("component_id"))
    full = filled.join(named, "class").select(F.col("doc").alias(key), "n_shingles", "component_id")
    return full.unionByName(sets.filter("n_shingles = 0").select(F.col("doc").alias(key), "n_shingles", F.col("doc").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Keep one document of each group, the one with the smallest key.

    Rows that share a key are one document and stay or go together; rows
    without a key stay.
    """
    found = near_duplicates(docs, key, text, percent)
    return docs.join(found.filter(F.col(key) != F.col("component_id")).select(key).distinct(), key, "left_anti").select(docs.columns)
