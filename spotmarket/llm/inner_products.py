"""Exact top-k search by inner product.

Vectors are dealt into blocks, and every block of queries meets every block
of vectors in one task. There, vectors are taken in order of descending
length: once a query's length times theirs can't reach its k-th best score,
no later one can either. Before that, vectors are rotated so that their
first coordinates hold most of their length; the product over those, plus
the lengths of both remainders (Cauchy-Schwarz), bounds the whole product
and spares most full ones. Scores are integers and computed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotmarket.llm.components import saved

QUERIES_PER_BLOCK = 4096
VECTORS_PER_BLOCK = 16_384
#: The longest vectors, and as many by hash, that every task holds: first scores to beat, and the rotation.
LONGEST = 1024
STEP = 1024
LEADING = 4  # a quarter of the coordinates comes first


def integer_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Rows (``key``, ``vector``, ``length``) with components floor(scale * x).

    Rows without a key or vector, or with a null or non-finite component,
    take no part. Of rows that share a key, the smallest vector stands.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = rows.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
    scaled: Column = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    distinct = usable.select(F.col(key).alias("key"), scaled.alias("vector")).groupBy("key").agg(F.min("vector").alias("vector"))
    return distinct.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))


def _matrix(vectors: pa.ChunkedArray | list, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = vectors.to_pylist() if isinstance(vectors, pa.ChunkedArray) else vectors
    out = np.zeros((len(lists), width), np.int64)
    for row, values in zip(out, lists, strict=True):
        row[: len(values)] = values
    return out


def rotation(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes in order of how much of the vectors' squared length they hold."""
    scale = max(1.0, float(np.abs(vectors).max(initial=0)))
    return np.linalg.svd(vectors / scale, full_matrices=True)[2].T


def _kept(query: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best (query, key, score) of each query, ties to the smaller key."""
    order = np.lexsort((key, -score, query))
    ordered = query[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k]


def search(query_keys: np.ndarray, queries: np.ndarray, keys: np.ndarray, vectors: np.ndarray, axes: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of each query, itself left out: query position, key and score.

    ``floor`` is a score that the k-th best is known to reach; vectors below it may be missing.
    """
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    order = np.lexsort((keys, -lengths))
    keys, vectors, lengths = keys[order], vectors[order], lengths[order]
    lead = max(1, vectors.shape[1] // LEADING)
    turned_q, turned_v = queries @ axes, vectors @ axes
    rest_q, rest_v = (np.sqrt((x[:, lead:] ** 2).sum(1)) for x in (turned_q, turned_v))
    query_lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    bar = floor.astype(np.float64).copy()
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    for start in range(0, len(keys), STEP):
        part = slice(start, start + STEP)
        slack = 1e-6 * (1 + query_lengths * lengths[start])
        active = np.flatnonzero(query_lengths * lengths[start] + slack >= bar)
        if not len(active):
            break
        bound = turned_q[active, :lead] @ turned_v[part, :lead].T + rest_q[active, None] * rest_v[None, part]
        near_q, near_v = np.nonzero((bound + slack[active, None] >= bar[active, None]) & (query_keys[active, None] != keys[None, part]))
        near_q, near_v = active[near_q], near_v + start
        for some in range(0, len(near_q), 200_000):
            q, v = near_q[some : some + 200_000], near_v[some : some + 200_000]
            score = np.einsum("ij,ij->i", queries[q], vectors[v])
            good = score >= bar[q]
            found = tuple(np.concatenate(x) for x in zip(found, (q[good], keys[v[good]], score[good]), strict=True))
            best = _kept(*found, k)
            found = tuple(x[best] for x in found)
        count = np.bincount(found[0], minlength=len(bar))
        lowest = np.full(len(bar), np.inf)
        np.minimum.at(lowest, found[0], found[2].astype(np.float64))
        bar = np.where(count >= k, np.maximum(bar, lowest), bar)
    return found


def _first_bars(query_keys: np.ndarray, queries: np.ndarray, keys: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query among the given vectors; minus infinity if there are fewer."""
    if len(keys) <= k:
        return np.full(len(queries), -np.inf)
    scores = (queries.astype(np.float64) @ vectors.astype(np.float64).T) * (1 - 1e-12)
    scores[query_keys[:, None] == keys[None, :]] = -np.inf
    kth = np.partition(scores, len(keys) - k, axis=1)[:, len(keys) - k]
    return np.floor(kth)


def top_products(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The k vectors with the highest inner product with each query: ``query_id``, ``rank``, key, ``score``.

    Queries are the rows for which ``is_query``, a condition on the column
    ``key``, holds; all rows but the query's own are searched. Fewer than k
    others give as many ranks as there are.
    """
    vectors = saved(integer_vectors(rows, key, vector, scale), "vectors")
    size = vectors.agg(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("queries"), F.max(F.size("vector")).alias("width")).first()
    width, query_blocks, vector_blocks = size.width or 1, max(1, math.ceil(size.queries / QUERIES_PER_BLOCK)), max(1, math.ceil(size.n / VECTORS_PER_BLOCK))
    longest = vectors.orderBy(F.desc("length"), "key").limit(LONGEST).collect()
    mixed = vectors.orderBy(F.xxhash64("key")).limit(LONGEST).collect()
    long_keys, long_vectors = np.array([row.key for row in longest], np.int64), _matrix([row.vector for row in longest], width)
    axes = rotation(_matrix([row.vector for row in mixed], width)) if mixed else np.eye(width)

    def meet(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if queries.num_rows and block.num_rows:
            query_keys, wanted = queries["key"].to_numpy(), _matrix(queries["vector"], width)
            floor = _first_bars(query_keys, wanted, long_keys, long_vectors, k)
            position, keys, scores = search(query_keys, wanted, block["key"].to_numpy(), _matrix(block["vector"], width), axes, floor, k)
            found = [query_keys[position], keys, scores]
        return pa.table(dict(zip(("query_id", "key", "score"), map(pa.array, found), strict=True)))

    def placed(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        dealt = side.select("key", "vector", F.pmod(F.xxhash64("key"), F.lit(n_own)).cast("int").alias(own))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    left = placed(vectors.filter(is_query), "query_block", query_blocks, "vector_block", vector_blocks)
    right = placed(vectors, "vector_block", vector_blocks, "query_block", query_blocks)
    blocks = ["query_block", "vector_block"]
    met = left.groupBy(blocks).cogroup(right.groupBy(blocks)).applyInArrow(meet, "query_id long, key long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = met.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")
