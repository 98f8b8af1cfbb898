"""A quality classifier that needs no labels.

Simple heuristics vote good, bad or nothing on each document. They overlap
and err, each in its own way. Expectation-maximisation over the counts of
all vote patterns estimates how each heuristic votes on good and on bad
documents, and from that how likely a document with given votes is good.
These posteriors are the labels on which a hashed linear scorer is trained,
which then judges every document by its n-grams. Good and bad documents are
chosen for training separately, so that rare bad ones are not missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmarket.llm.batches import filter_texts, flat, texts
from spotmarket.llm.components import saved
from spotmarket.llm.linear import MOST_FITTED, Model, first_by_hash, fit_on, score
from spotmarket.llm.measures import Measures, measure

NOTHING, GOOD, BAD = 0, 1, 2
LEAST_PROBABILITY = 0.5
ROUNDS = 100


def _by_share(share: Callable[[Measures], float], good: float, bad: float) -> Callable[[Measures], int]:
    """Vote good up to one share and bad from another on; good below zero never, as the lack of a flaw proves nothing."""

    def vote(x: Measures) -> int:
        value = share(x)
        return BAD if value >= bad else GOOD if value <= good else NOTHING

    return vote


def _sentences(x: Measures) -> int:
    """Prose ends a sentence now and then; words that follow themselves are no prose, whatever ends them."""
    if x.n_words < 20 or x.n_echoes > 0.05 * x.n_words:
        return NOTHING
    return GOOD if 0.02 <= x.n_sentence_ends / x.n_words <= 0.4 else BAD


def _word_length(x: Measures) -> int:
    return NOTHING if x.n_words and 3.5 <= x.word_chars / x.n_words <= 7 else BAD


LABELLERS: dict[str, Callable[[Measures], int]] = {
    "symbols": _by_share(lambda x: x.n_symbols / max(1, x.n_words), -1, 0.1),
    "marked words": _by_share(lambda x: x.n_marked_words / max(1, x.n_words), -1, 0.2),
    "capitals": _by_share(lambda x: x.n_upper / max(1, x.n_letters), -1, 0.4),
    "exclamations": _by_share(lambda x: x.n_exclamations / max(1, x.n_words), -1, 0.2),
    "repetition": _by_share(lambda x: x.n_repeat_words / max(1, x.n_words), 0.1, 0.5),
    "echoes": _by_share(lambda x: x.n_echoes / max(1, x.n_words), -1, 0.2),
    "repeated lines": _by_share(lambda x: x.n_dup_lines / max(1, x.n_words), -1, 0.02),
    "sentences": _sentences,
    "word length": _word_length,
}


def votes(text: str) -> int:
    """All labellers' votes as one number, a base-3 digit each."""
    found = measure(text, text.encode("utf-8", "surrogatepass"))
    return sum(vote(found) * 3**i for i, vote in enumerate(LABELLERS.values()))


def estimate(patterns: np.ndarray, counts: np.ndarray, n_labellers: int = len(LABELLERS)) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of being good for each vote pattern, and each labeller's accuracy where it votes.

    Starts from the majority of votes and treats the labellers as
    independent given the class.
    """
    cast = patterns[:, None] // 3 ** np.arange(n_labellers) % 3
    good = ((cast == GOOD).sum(1) + 0.5) / ((cast != NOTHING).sum(1) + 1)
    for _ in range(ROUNDS):
        weight = np.stack([good * counts, (1 - good) * counts])
        table = np.stack([(weight[:, :, None] * (cast == vote)).sum(1) for vote in (NOTHING, GOOD, BAD)], 2) + 0.1
        table /= table.sum(2, keepdims=True)
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        logs = np.log(prior)[:, None] + np.log(table[:, np.arange(n_labellers), cast]).sum(2)
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    right = prior[0] * table[0, :, GOOD] + prior[1] * table[1, :, BAD]
    wrong = prior[0] * table[0, :, BAD] + prior[1] * table[1, :, GOOD]
    return good, right / (right + wrong)


def _voted(docs: DataFrame) -> DataFrame:
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([votes(x) for x in texts(batch, "text")], pa.int64())], names=["key", "votes"])

    return docs.select("key", "text").mapInArrow(vote, f"key {docs.schema['key'].dataType.simpleString()}, votes long")


def fit_weak_labels(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Model:
    """Estimate the labellers over all documents and train the scorer on a bounded choice of them.

    The vote patterns number 3 to the power of the labellers at most, so
    their counts fit the driver for any number of documents. Half of the
    choice are documents more likely bad than good, or all of them if they are
    fewer; in training they count by their true share.
    """
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    voted = saved(_voted(chosen), "votes")
    counted = voted.groupBy("votes").count().collect()
    if not counted:
        return fit_on(chosen.withColumn("wanted", F.lit(1.0)))
    patterns = np.array([row.votes for row in counted])
    counts = np.array([row["count"] for row in counted], np.int64)
    good, _ = estimate(patterns, counts.astype(np.float64))
    posterior = dict(zip(patterns.tolist(), good.tolist(), strict=True))

    n_bad = int(counts[good < 0.5].sum())
    n_good = int(counts.sum()) - n_bad
    most_bad = min(n_bad, max(MOST_FITTED // 2, MOST_FITTED - n_good))
    bad = F.broadcast(docs.sparkSession.createDataFrame([(pattern,) for pattern in patterns[good < 0.5].tolist()], "votes long"))
    some = [
        first_by_hash(voted.join(bad, "votes", how).select("key").filter("key IS NOT NULL").distinct(), most)
        for how, most in (("left_semi", most_bad), ("left_anti", MOST_FITTED - most_bad))
    ]
    rows = chosen.join(F.broadcast(some[0].union(some[1]).distinct()), "key").withColumn("wanted", F.lit(None))
    return fit_on(rows, lambda content: posterior.get(votes(content), 0.5), n_bad / (n_bad + n_good))


def keep_good(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The documents that the model takes for good, with all their columns."""
    return filter_texts(docs, text, lambda content: score(model, content.encode("utf-8", "surrogatepass")) >= LEAST_PROBABILITY)


def classify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of being good and verdict for every document: key, ``probability``, ``kept``.

    An empty or null text has no n-grams and gets the model's bias.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            good = [score(model, x.encode("utf-8", "surrogatepass")) for x in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(good, pa.float64()), pa.array([p >= LEAST_PROBABILITY for p in good])], names=["key", "probability", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(judge, f"key {kind}, probability double, kept boolean").withColumnRenamed("key", key)
