"""Hard negatives for training embeddings: vectors of another label that score almost as high as a positive.

All vectors are dealt to cover trees of bounded size, which are built once
and stored. Anchors are packed into blocks, and every block is searched in
every tree: first for each anchor's positives, then, with the window of
scores that each positive opens, for negatives. Trees stand in rows of
several, so that a block is sent once for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotmarket.llm.batches import flat
from spotmarket.llm.components import saved
from spotmarket.llm.cover_tree import CoverTree

VECTORS_PER_TREE = 4096
TREES_PER_ROW = 16
#: With fewer rows than this, each tree has a row of its own and so its own place in a task.
LEAST_ROWS = 64
QUERIES_PER_BLOCK = 2048


def labelled_vectors(rows: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """Rows (``key``, ``label``, ``vector``) with components floor(scale * x).

    Rows without a key, label or vector, or with a null or non-finite
    component, take no part. Of rows that share a key, the one with the
    smallest label and then vector stands.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    one = usable.select(F.col(key).cast("long").alias("key"), F.struct(F.col(label).cast("long").alias("label"), scaled.alias("vector")).alias("row"))
    return one.groupBy("key").agg(F.min("row").alias("row")).select("key", "row.*")


def _matrix(lists: list[list[int]], width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(lists), width), np.int64)
    for row, values in zip(out, lists, strict=True):
        row[: len(values)] = values
    return out


def _trees(vectors: DataFrame, n: int, width: int) -> DataFrame:
    """One stored cover tree for each share of the vectors: ``tree``, ``index``."""

    def build(group: pa.Table) -> pa.Table:
        tree = CoverTree.over(group["key"].to_numpy(), group["label"].to_numpy(), _matrix(group["vector"].to_pylist(), width))
        return pa.table({"tree": group["tree"][:1], "index": pa.array([tree.to_bytes()], pa.binary())})

    dealt = vectors.withColumn("tree", F.pmod(F.xxhash64("key"), F.lit(n)).cast("int"))
    return saved(dealt.groupBy("tree").applyInArrow(build, "tree int, index binary"), "cover-trees")


def _searched(trees: DataFrame, n: int, queries: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """The k best vectors of each query (``query``, ``anchor``, ``label``, ``vector``, ``low``, ``high``): ``query``, ``rank``, ``key``, ``score``."""
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")
    packed = queries.groupBy(block.alias("block")).agg(F.collect_list(F.struct("query", "anchor", "label", "vector", "low", "high")).alias("queries"))
    per_row = max(1, min(TREES_PER_ROW, n // LEAST_ROWS))
    row = F.floor(F.col("tree") / per_row).cast("int")
    bundles = trees.groupBy(row.alias("row")).agg(F.collect_list("index").alias("indexes"))
    copies = packed.withColumn("row", F.explode(F.sequence(F.lit(0), F.lit((n - 1) // per_row))))
    # Spark takes the copies for as small as one block of each and would gather them on the driver to broadcast them.
    met = copies.hint("merge").join(bundles, "row")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            names = batch.schema.get_field_index
            for indexes, lists in zip(batch.column(names("indexes")), batch.column(names("queries")), strict=True):
                fields = dict(zip(("query", "anchor", "label", "vector", "low", "high"), lists.values.flatten(), strict=True))
                plain = {name: values.to_numpy(zero_copy_only=False) for name, values in fields.items() if name != "vector"}
                wanted = _matrix(fields["vector"].to_pylist(), width)
                for index in indexes.values:
                    at, keys, scores = CoverTree.from_bytes(index.as_py()).search(plain["anchor"], plain["label"], wanted, plain["low"], plain["high"], k, same_label)
                    yield pa.RecordBatch.from_arrays([pa.array(plain["query"][at]), pa.array(keys), pa.array(scores)], names=["query", "key", "score"])

    found = met.select("queries", "indexes").mapInArrow(search, "query long, key long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key")))
    return ranked.filter(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, least_percent: int = 80, positives: int = 5, negatives: int = 5, key: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The best negatives of each anchor and positive.

    Anchors are the rows for which ``is_anchor``, a condition on the column
    ``key``, holds. Scores are inner products of the vectors with components
    floor(scale * x); they are exact below 2 ** 53. An anchor's positives are
    the other vectors of its label with the highest scores, its negatives for
    one of them those of other labels whose score is at least
    ``least_percent`` percent of the positive's and not above it. Ties go to
    the smaller key. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; a positive
    without such negatives, as all with a score below 0, has no row.
    """
    vectors = saved(labelled_vectors(rows, key, label, vector, scale), "vectors")
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = max(1, math.ceil(size.n / VECTORS_PER_TREE)), size.width or 1
    trees = _trees(vectors, n, width)
    everything = F.lit(2**53).cast("long")
    anchors = vectors.filter(is_anchor).select(F.col("key").alias("anchor"), "label", "vector")
    first = anchors.select(F.col("anchor").alias("query"), "anchor", "label", "vector", (-everything).alias("low"), everything.alias("high"))
    found = _searched(trees, n, first, width, positives, same_label=True)
    chosen = saved(found.select(F.col("query").alias("anchor"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("positive")), "positives")
    least = F.ceil(F.col("positive_score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    second = chosen.join(anchors, "anchor").select(F.xxhash64("anchor", "positive").alias("query"), "anchor", "label", "vector", least.alias("low"), F.col("positive_score").alias("high"))
    mined = _searched(trees, n, second.filter("low <= high"), width, negatives, same_label=False)
    named = mined.join(chosen.withColumn("query", F.xxhash64("anchor", "positive")), "query")
    return named.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
