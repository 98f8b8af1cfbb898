"""Merkle manifest of a table: one root for all rows, and for each row the proof that it belongs to it.

Rows are leaves of their group's tree and groups are leaves of the root's,
both in ascending order with runs of ``FANOUT`` nodes under each parent.
The tree is built by a butterfly exchange between aligned partitions of
``FANOUT ** LEVELS`` leaves:

1. every partition hashes its own leaves up to one subtree root,
2. round by round, groups of ``FANOUT`` partitions, one from each subtree
   below the same parent, swap the roots that they hold. Each hashes the
   parent itself, as all others in its subtree do, and adds the roots it
   was sent to its proof.

After the last round every partition holds the root and the upper part of
its leaves' proofs, so nothing has to be sent back down. What is exchanged
has one row for each partition, whatever the size of the largest group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotmarket.llm.batches import column, flat
from spotmarket.llm.components import saved

FANOUT = 16
LEVELS = 3
PER_PARTITION = FANOUT**LEVELS

Step = tuple[str, str]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """Hash of a row's values, each with its length in bytes before it, so that no two rows write the same."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def fold(own: str, path: Sequence[Step]) -> str:
    """The root that a node's digest leads to, by the digests before and after it in every run."""
    for before, after in path:
        own = digest(before + own + after)
    return own


def numbered(rows: DataFrame, tree: str, order: str | Sequence[str]) -> DataFrame:
    """Number the rows of each tree from 0 by the given order: ``place``, and ``size``, the tree's rows.

    Rows are sorted over all partitions, a large tree over many; what each
    place starts from follows from one count for each partition and tree.
    """
    by = [tree, order] if isinstance(order, str) else [tree, *order]
    spread = saved(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("at", 33).alias("part")
    runs = spread.groupBy(tree, part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(tree, "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy(tree)).alias("size"))
    placed = spread.withColumn("part", F.shiftright("at", 33)).join(starts, [tree, "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _levels(leaves: list[str], partial: bool) -> list[list[str]]:
    """Digests of a partition's nodes, level by level; a partition of a larger tree has all levels."""
    levels = [leaves]
    while len(levels[-1]) > 1 or (partial and len(levels) <= LEVELS):
        nodes = levels[-1]
        levels.append([digest("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)])
    return levels


def _hexes(digests: bytes) -> list[str]:
    return [digests[i : i + 32].hex() for i in range(0, len(digests), 32)]


def _packed(group: pa.Table) -> pa.Table:
    """One row for a partition: its leaves in order, and the root of their subtree."""
    group = group.sort_by("place")
    leaves, claimed = (b"".join(group[name].to_pylist()) for name in ("leaf", "claimed"))
    partitions = -(-group["size"][0].as_py() // PER_PARTITION)
    root = _levels(_hexes(leaves), partitions > 1)[-1][0]
    keys = pa.array([group["key"].to_pylist()], pa.list_(pa.int64()))
    return pa.table({"tree": group["tree"][:1], "block": group["block"][:1], "blocks": pa.array([partitions], pa.int64()), "keys": keys, "leaves": pa.array([leaves], pa.binary()), "claims": pa.array([claimed], pa.binary()), "digest": [root]})


def _swapped(parts: DataFrame, tree: Column, node: Column, slot: Column, copies: Column, slots: Column, sends: Column, receives: Column) -> DataFrame:
    """One round: partitions below the same parent swap the roots of their subtrees and hash the parent.

    Of the partitions that hold the same ``node``, numbered by ``slot``,
    each meets one partition of every other node. ``copies`` of them serve
    the ``slots`` of the fullest node, so those of a last, smaller node
    serve several.
    """
    parent = F.floor(node / FANOUT).cast("long")
    own = parts.withColumns({"_tree": tree, "_parent": parent, "_node": node, "_slot": slot})
    offered = own.filter(sends & receives).select("_tree", "_parent", F.struct("_node", "digest").alias("root"), F.explode(F.sequence(slot, slots - 1, copies)).alias("_slot"))
    runs = offered.groupBy("_tree", "_parent", "_slot").agg(F.array_sort(F.collect_list("root")).alias("run"))

    def joined(keep) -> Column:
        return F.array_join(F.transform(F.filter("run", keep), lambda root: root["digest"]), "")

    met = own.filter(receives).join(runs, ["_tree", "_parent", "_slot"])
    step = F.struct(joined(lambda x: x["_node"] < F.col("_node")).alias("before"), joined(lambda x: x["_node"] > F.col("_node")).alias("after"))
    hashed = met.withColumns({"path": F.concat("path", F.array(step)), "digest": F.sha2(joined(lambda x: F.lit(True)), 256)})
    return saved(hashed.select(*parts.columns).unionByName(parts.filter(~receives)), "swapped")


def _exchanged(blocks: DataFrame) -> DataFrame:
    """Give every partition the root of its tree, the root of all trees and the path to it."""
    trees = numbered(blocks.filter("block = 0").select("tree", F.lit(0).alias("all")), "all", "tree").select("tree", F.col("place").alias("tree_no"), F.col("size").alias("trees"))
    none = F.array().cast("array<struct<before: string, after: string>>")
    parts = saved(blocks.select("tree", "block", "blocks", "digest").join(trees, "tree").withColumn("path", none), "partitions")
    most = parts.agg(F.max("blocks").alias("blocks"), F.max("trees").alias("trees")).first()
    span = 1
    while span < (most.blocks or 0):
        node = F.floor(F.col("block") / span).cast("long")
        first = F.floor(node / FANOUT).cast("long") * FANOUT
        width = F.lit(span).cast("long")
        parts = _swapped(parts, F.col("tree"), node, F.col("block") % span, F.least(width, F.col("blocks") - node * span), F.least(width, F.col("blocks") - first * span), F.lit(True), F.col("blocks") > span)
        span *= FANOUT
    parts = parts.withColumn("subroot", F.col("digest"))
    span, nil, one = 1, F.lit(0).cast("long"), F.lit(1).cast("long")
    while span < (most.trees or 0):
        # All partitions of a tree hold the same root by now; its first one speaks for them.
        speaks = (F.col("block") == 0) & (F.col("tree_no") % span == 0)
        parts = _swapped(parts, F.lit(""), F.floor(F.col("tree_no") / span).cast("long"), nil, one, one, speaks, F.lit(True))
        span *= FANOUT
    return parts.select("tree", "block", "subroot", F.col("digest").alias("root"), "path")


def _proofs(with_paths: bool):
    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            for keys, leaves, claims, blocks, subroot, root, upper in zip(*(column(batch, x) for x in ("keys", "leaves", "claims", "blocks", "subroot", "root", "path")), strict=True):
                levels = _levels(_hexes(leaves), blocks > 1)
                around = [[("".join(nodes[i - i % FANOUT : i]), "".join(nodes[i + 1 : i - i % FANOUT + FANOUT])) for i in range(len(nodes))] for nodes in levels[:-1]]
                above = [(step["before"], step["after"]) for step in upper]
                paths = [[around[level][i // FANOUT**level] for level in range(len(around))] + above for i in range(len(keys))]
                folded = [fold(own, path) for own, path in zip(_hexes(claims), paths, strict=True)]
                out = {
                    "key": pa.array(keys, pa.int64()),
                    "leaf": pa.array(levels[0]),
                    "subroot": pa.array([subroot] * len(keys)),
                    "root": pa.array([root] * len(keys)),
                    "proof_sha256": pa.array([digest("".join(before + after for before, after in path)) for path in paths]),
                    "folded_root": pa.array(folded),
                    "verified": pa.array([x == root for x in folded]),
                }
                if with_paths:
                    out["path"] = pa.array([[{"before": b, "after": a} for b, a in path] for path in paths], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
                yield pa.RecordBatch.from_pydict(out)

    return prove


def manifest(docs: DataFrame, values: Sequence[str], claims: dict[str, Column] | None = None, key: str = "doc_id", group: str = "source", with_paths: bool = False) -> DataFrame:
    """Commit to every row of a table and check a claimed version of it against the commitment.

    A row's leaf is the hash of the columns ``values``. ``claims`` gives the
    values that some copy of the table has instead; each claimed row is
    folded up with its original neighbours, so ``verified`` tells whether it
    is unaltered. Returns the key, ``leaf``, ``subroot`` of its group,
    ``root``, ``proof_sha256`` over the neighbours' digests from the leaf to
    the root, ``folded_root`` and ``verified``; with ``with_paths`` also the
    neighbours themselves, to be passed to ``fold``.

    Keys are integers. Rows without a key come first in their group, rows
    without a group are a group of their own and the first; rows that share
    a key are in order of their leaves. An empty table gives no rows.
    """
    claimed = leaf_digest([(claims or {}).get(name, F.col(name)) for name in values])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(F.col(key).cast("long").alias("key"), tree.alias("tree"), F.unhex(leaf_digest([F.col(name) for name in values])).alias("leaf"), F.unhex(claimed).alias("claimed"))
    placed = numbered(leaves, "tree", ["key", "leaf"]).withColumn("block", F.floor(F.col("place") / PER_PARTITION).cast("long"))
    blocks = saved(placed.groupBy("tree", "block").applyInArrow(_packed, "tree string, block long, blocks long, keys array<long>, leaves binary, claims binary, digest string"), "blocks")
    whole = blocks.drop("digest").join(_exchanged(blocks), ["tree", "block"])
    texts = ", ".join(f"{name} string" for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root"))
    path = ", path array<struct<before: string, after: string>>" if with_paths else ""
    return whole.mapInArrow(_proofs(with_paths), f"key long, {texts}, verified boolean{path}").withColumnRenamed("key", key)
