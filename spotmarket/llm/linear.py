"""Logistic regression on hashed word and character n-grams of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmarket.llm.batches import column, flat, texts
from spotmarket.llm.hashing import spread, word_hashes

BUCKETS = 1 << 16
#: Rows that a model is fitted on at most, the first by a hash of their key. Their n-grams fit one task.
MOST_FITTED = 3000
HELD_OUT = 5
ROUNDS = 300
_REPEAT = np.uint64(1)


class Model(NamedTuple):
    """Weight of each bucket, bias, and the line that turns scores into calibrated log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def ngrams(encoded: bytes, hashes: np.ndarray | None = None) -> list[np.ndarray]:
    """Buckets of a text's words, word pairs and character triples; a word that follows itself has a bucket of its own."""
    hashes = word_hashes(encoded) if hashes is None else hashes
    first, second = hashes[:-1], hashes[1:]
    pairs = np.where(first == second, _REPEAT, spread(first * np.uint64(3) + second))
    data = np.frombuffer(encoded, np.uint8).astype(np.uint32)
    triples = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return [(hashes & np.uint64(BUCKETS - 1)).astype(np.int32), (pairs & np.uint64(BUCKETS - 1)).astype(np.int32), triples.astype(np.int32)]


def score(model: Model, encoded: bytes, hashes: np.ndarray | None = None) -> float:
    """Calibrated probability of the positive class: each kind of n-gram counts by its mean weight."""
    total = model.bias + sum(float(model.weights[kind].mean()) for kind in ngrams(encoded, hashes) if len(kind))
    return float(1 / (1 + np.exp(-np.clip(model.slope * total + model.offset, -30, 30))))


def shares(encoded: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the weight each has in its score."""
    kinds = [kind for kind in ngrams(encoded) if len(kind)]
    if not kinds:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    buckets, which = np.unique(np.concatenate(kinds), return_inverse=True)
    each = np.concatenate([np.full(len(kind), 1 / len(kind)) for kind in kinds])
    return buckets.astype(np.int32), np.bincount(which, each).astype(np.float32)


def _descend(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, wanted: np.ndarray, size: int, parts: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Fit weights and bias by gradient steps that adapt to each bucket (AdaGrad).

    ``parts`` says how much each example counts; without it all count the same.
    """
    total_over_part = len(wanted) if parts is None else parts.sum() / parts
    weights, bias = np.zeros(size), 0.0
    squares, bias_square = np.full(size, 1e-8), 1e-8
    for _ in range(ROUNDS):
        total = bias + np.bincount(rows, values * weights[buckets], minlength=len(wanted))
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - wanted) / total_over_part
        slope = np.bincount(buckets, values * error[rows], minlength=size) + 1e-7 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias_square += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    return weights, bias


def fit(examples: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray, negative_share: float | None = None) -> Model:
    """Fit on four fifths of the examples and calibrate on the rest.

    If negatives were chosen apart from positives, ``negative_share`` is
    their true share, and each class counts by its own. The calibration then
    takes a fifth of each class, so a single negative is always fitted on.

    Examples that all want the same class, or none at all, give a model
    that answers with their share of positives for any text.
    """
    share = float((wanted.sum() + 1) / (len(wanted) + 1)) if len(wanted) else 1.0
    if not len(wanted) or wanted.min() > 0.5 or wanted.max() < 0.5:
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share + 1e-9))))
    rows = np.repeat(np.arange(len(examples)), [len(buckets) for buckets, _ in examples])
    buckets = np.concatenate([buckets for buckets, _ in examples])
    values = np.concatenate([values for _, values in examples]).astype(np.float64)
    held, parts = np.arange(len(wanted)) % HELD_OUT == 0, None
    if negative_share is not None:
        negative = wanted < 0.5
        held = np.where(negative, np.cumsum(negative), np.cumsum(~negative)) % HELD_OUT == 0
        parts = np.where(negative, negative_share / negative.sum(), (1 - negative_share) / (~negative).sum())
    seen = ~held[rows]
    places = np.cumsum(~held) - 1
    weights, bias = _descend(places[rows[seen]], buckets[seen], values[seen], wanted[~held], BUCKETS, None if parts is None else parts[~held])
    totals = bias + np.bincount(rows, values * weights[buckets], minlength=len(wanted))
    if len(np.unique(wanted[held] > 0.5)) < 2:
        return Model(weights.astype(np.float32), bias, 1.0, 0.0)
    n = int(held.sum())
    slope, offset = _descend(np.arange(n), np.zeros(n, np.int64), totals[held], np.clip(wanted[held], 1 / (n + 2), 1 - 1 / (n + 2)), 1, None if parts is None else parts[held])
    return Model(weights.astype(np.float32), bias, float(max(slope[0], 0.0)), offset)


def fit_on(labelled: DataFrame, label: Callable[[str], float] | None = None, negative_share: float | None = None) -> Model:
    """Fit on rows (``key``, ``text``, ``wanted``), at most ``MOST_FITTED`` of them, in one task.

    With ``label`` given, it says what is wanted of each text, not the column.
    ``negative_share`` is as for ``fit``.

    The n-grams are counted where the texts are; only the model reaches the
    driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            contents = texts(batch, "text")
            found = [shares(text.encode("utf-8", "surrogatepass")) for text in contents]
            wanted = pa.array([label(text) for text in contents], pa.float64()) if label else batch.column(2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), wanted, pa.array([b.tobytes() for b, _ in found], pa.binary()), pa.array([v.tobytes() for _, v in found], pa.binary())],
                names=["key", "wanted", "buckets", "values"],
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, wanted = [], []
        for batch in batches:
            examples += [(np.frombuffer(b, np.int32), np.frombuffer(v, np.float32)) for b, v in zip(column(batch, "buckets"), column(batch, "values"), strict=True)]
            wanted += column(batch, "wanted")
        model = fit(examples, np.array(wanted, np.float64), negative_share)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()], pa.binary()), *(pa.array([float(x)]) for x in model[1:])], names=["weights", "bias", "slope", "offset"]
        )

    key = labelled.schema["key"].dataType.simpleString()
    counted = labelled.select("key", "text", F.col("wanted").cast("double").alias("wanted")).mapInArrow(count, f"key {key}, wanted double, buckets binary, values binary")
    ordered = counted.repartition(1).sortWithinPartitions(F.xxhash64("key"), "wanted", "buckets")
    found = ordered.mapInArrow(learn, "weights binary, bias double, slope double, offset double").collect()
    if not found:
        return fit([], np.zeros(0))
    return Model(np.frombuffer(found[0].weights, np.float32), found[0].bias, found[0].slope, found[0].offset)


def first_by_hash(keys: DataFrame, n: int = MOST_FITTED) -> DataFrame:
    """The ``n`` rows whose ``key`` has the smallest hashes: a fixed random choice."""
    return keys.orderBy(F.xxhash64("key"), "key").limit(n)


