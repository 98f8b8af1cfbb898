"""Quality verdicts on whole documents: fixed rules, then a calibrated n-gram model.

The rules reject texts that are too short or repeat themselves. The model is
a logistic regression on hashed word and character n-grams, fitted on
documents labelled good or bad; a text stays if its calibrated probability
of being good reaches a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmarket.llm.batches import filter_texts, flat, texts
from spotmarket.llm.hashing import word_hashes
from spotmarket.llm.linear import Model, first_by_hash, fit_on, score
from spotmarket.llm.measures import Measures, measure

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_PROBABILITY = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Model:
    """Fit on labelled documents, a bounded choice of them; rows without a label or document don't count."""
    named = labels.select(F.col(key).alias("key"), F.col(label).alias("wanted")).filter("key IS NOT NULL AND wanted IS NOT NULL")
    chosen = F.broadcast(first_by_hash(named))
    return fit_on(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key"))


def verdict(text: str, model: Model) -> tuple[Measures, bool, float, bool]:
    """Counts of a text, whether it fails the fixed rules, its probability of being good, and whether it stays."""
    encoded = text.encode("utf-8", "surrogatepass")
    hashes = word_hashes(encoded)
    found = measure(text, encoded, hashes)
    failed = found.n_words < FEWEST_WORDS or 100 * found.n_repeat_words > MOST_REPEATED_PERCENT * found.n_words
    good = score(model, encoded, hashes)
    return found, failed, good, not failed and good >= LEAST_PROBABILITY


def keep_good(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    return filter_texts(docs, text, lambda content: verdict(content, model)[3])


def judge(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdicts for every document: key, ``COUNTS``, ``base_failed``, ``probability`` and ``kept``.

    A null text has no words and fails. Every row is judged on its own, so
    repeated rows and rows without a key get verdicts too.
    """

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            found, failed, good, kept = zip(*(verdict(content, model) for content in texts(batch, "text")), strict=True)
            columns = [pa.array(x, pa.int64()) for x in zip(*([getattr(y, name) for name in COUNTS] for y in found), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(failed), pa.array(good), pa.array(kept)], names=["key", *COUNTS, "base_failed", "probability", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, probability double, kept boolean"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(verdicts, schema).withColumnRenamed("key", key)
