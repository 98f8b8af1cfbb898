"""Removal of repeated passages against a plain version that looks at every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from spotmarket.llm import repeats
from spotmarket.llm.automaton import SuffixAutomaton
from spotmarket.llm.hashing import word_hashes

LAST = 2**63 - 1


def _plain(rows, width):
    """Rows (key, words, removed, kept) by looking every window up in all others."""
    words = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for _, text in rows]
    owner = [LAST if key is None else key for key, _ in rows]
    first = {}
    for own, seq in zip(owner, words, strict=True):
        for i in range(len(seq) - width + 1):
            window = tuple(seq[i : i + width])
            first[window] = min(own, first.get(window, own))
    out = []
    for (key, _), own, seq in zip(rows, owner, words, strict=True):
        gone = {i + j for i in range(len(seq) - width + 1) if first[tuple(seq[i : i + width])] < own for j in range(width)}
        out.append((key, len(seq), len(gone), " ".join(w for i, w in enumerate(seq) if i not in gone)))
    return sorted(out, key=str)


def _found(frame, width):
    return sorted((tuple(r) for r in repeats.remove_repeats(frame, width).collect()), key=str)


def _texts():
    """Made-up texts that share passages: in chains, at their ends, inside loops of a few words, and a common one."""
    rng = random.Random(8)
    shared = [" ".join(rng.choices("abcdefgh", k=rng.randint(10, 40))) for _ in range(6)]
    texts = []
    for _ in range(80):
        parts = [" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randint(0, 30))) for _ in range(3)]
        texts.append("\n".join([parts[0], rng.choice(shared), parts[1], rng.choice(shared), parts[2]]))
    texts += ["la " * 40, "la " * 13, "la " * 12, "x " + "la " * 30, "ab cd " * 30, "cd ab " * 20]
    return texts


@pytest.mark.parametrize("many", [1000, 5])
@pytest.mark.parametrize("words_per_shard", [150_000, 60])
def test_removed_words_equal_plain_version(spark, monkeypatch, many, words_per_shard):
    monkeypatch.setattr(repeats, "MANY", many)
    monkeypatch.setattr(repeats, "WORDS_PER_SHARD", words_per_shard)
    texts = _texts()
    keys = list(range(len(texts)))
    random.Random(1).shuffle(keys)
    rows = list(zip(keys, texts, strict=True))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for width in (13, 5, 3):
        assert _found(frame, width) == _plain(rows, width)


def test_odd_rows_have_results(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert _found(docs, 13) == _plain(rows, 13)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_automaton_names_the_first_owner():
    automaton = SuffixAutomaton()
    for owner, text in enumerate(["abcabd", "xabcab", "bcabdx"]):
        automaton.add(text, owner)
    assert list(automaton.first_owners("abcabdx", 3)) == [-1, -1, 0, 0, 0, 0, 2]
    assert list(automaton.first_owners("zxabz", 3)) == [-1, -1, -1, 1, -1]


def test_passages_take_six_bytes_a_word():
    hashes = word_hashes(" ".join(f"w{i % 20}" for i in range(40)).encode())
    anchors = np.unique(repeats.window_anchors(hashes, 13)).tolist()
    text = pa.array([" ".join(f"w{i % 20}" for i in range(40)).encode()], pa.binary())
    packed = pa.array([len(text[0].as_py()).to_bytes(8, "little") + pa.Codec("zstd").compress(text[0].as_py(), asbytes=True)])
    batch = pa.RecordBatch.from_pydict({"text": packed, "anchors": [anchors], "common": pa.array([[]], pa.list_(pa.int64())), "doc": [1], "row": [1]})
    first = next(repeats._passages(13)(iter([batch]))).column("words")[0].as_py()
    words = repeats._words(first)
    assert len(first) == 6 * len(words) and words == [int(x) % 2**48 for x in hashes[: len(words)]]


def test_anchors_are_shuffled_once(docs):
    texts = docs.selectExpr("doc_id AS doc", "coalesce(text, '') AS text")
    plan = repeats.shared_anchors(texts, 13)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
