"""Learned operators on held-out rows, and rule counts by hand."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from spotmarket.llm import personal_data, quality_rules, tagger, weak_labels
from tests.llm.conftest import sentence


def _labelled(spark, n=400):
    """Made-up good texts and junk with capitals, symbols or repetition."""
    rng, rows = random.Random(9), []
    for i in range(n):
        text = " ".join(sentence(rng, 12) for _ in range(8))
        junk = i % 4 == 0
        if junk:
            text = [text.upper().replace(" ", "!! "), text.replace(" ", "%%% "), " ".join(w for w in text.split() for _ in range(9))][i // 4 % 3]
        rows.append((i, text, int(not junk)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return table.filter("doc_id < 300"), table.filter("doc_id >= 300")


def _accuracy(verdicts, wanted):
    truth = {r.doc_id: bool(r.quality) for r in wanted.collect()}
    return np.mean([r.kept == truth[r.doc_id] for r in verdicts.collect()])


def test_quality_model_on_held_out_rows(spark):
    seen, unseen = _labelled(spark)
    model = quality_rules.fit_quality(seen.select("doc_id", "text"), seen.select("doc_id", "quality"))
    assert _accuracy(quality_rules.judge(unseen, model), unseen) > 0.95
    assert quality_rules.keep_good(unseen, model).columns == unseen.columns


def test_weak_labels_need_no_labels(spark):
    seen, unseen = _labelled(spark)
    assert _accuracy(weak_labels.classify(unseen, weak_labels.fit_weak_labels(seen)), unseen) > 0.95


def test_one_bad_document_in_ten_thousand_is_found(spark):
    """Made-up texts; the bad one is the last that a choice by hash alone would take."""
    rng = random.Random(3)
    bad = spark.range(10_000).orderBy(F.xxhash64("id").desc()).first().id
    rows = [(i, " ".join(sentence(rng, 12) for _ in range(4))) for i in range(10_000)]
    rows[bad] = (bad, rows[bad][1].upper().replace(" ", "!! "))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    verdicts = weak_labels.classify(docs, weak_labels.fit_weak_labels(docs))
    assert [r.doc_id for r in verdicts.filter("NOT kept").collect()] == [bad]


def test_estimated_accuracies_follow_the_labellers():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.7
    right = np.array([0.95, 0.9, 0.8, 0.6])
    votes = np.where((rng.random((20_000, 4)) < right) == truth[:, None], weak_labels.GOOD, weak_labels.BAD)
    patterns, counts = np.unique(votes @ 3 ** np.arange(4), return_counts=True)
    good, accuracy = weak_labels.estimate(patterns, counts.astype(float), 4)
    assert np.abs(accuracy - right).max() < 0.05
    assert np.mean((good[np.searchsorted(patterns, votes @ 3 ** np.arange(4))] > 0.5) == truth) > 0.93


def test_models_take_odd_rows(docs):
    model = quality_rules.fit_quality(docs.limit(0), docs.limit(0).withColumnRenamed("slot", "quality"))
    assert quality_rules.judge(docs, model).count() == docs.count()
    assert weak_labels.classify(docs, weak_labels.fit_weak_labels(docs)).count() == docs.count()
    assert weak_labels.fit_weak_labels(docs.limit(0)).slope == 0
    assert personal_data.find_personal_data(docs, personal_data.train_tagger(docs)).count() == docs.count()


def test_counts_of_a_text(spark):
    text = "a b c\nx a b c #\n\nx a b c #\né|\n"
    row = quality_rules.judge(spark.createDataFrame([(1, text)], "doc_id long, text string"), quality_rules.fit_quality(*[spark.createDataFrame([], "doc_id long, text string, quality int")] * 2)).first()
    assert [row[name] for name in quality_rules.COUNTS] == [14, 15, 3, 1, 13]
    assert row.base_failed and not row.kept


# Invented addresses and numbers.
PERSONAL = "Mail a.b+c@mail.example.com, 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (212) 555-0100."


def test_pattern_spans():
    spans = personal_data.pattern_spans(PERSONAL)
    assert [PERSONAL[a:b] for _, a, b in sorted(spans)] == ["a.b+c@mail.example.com", "10.0.0.25", "4111 1111 1111 1111", "+1 (212) 555-0100"]
    assert personal_data.masked(PERSONAL, spans).startswith("Mail [email], 10.0.0.256 or [ip]; card [card], not")


def test_tagger_finds_held_out_spans():
    rng = random.Random(1)
    number = lambda: f"+{rng.randint(1, 9)} ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = [f"{sentence(rng, 9)} {number()} {sentence(rng, 9)} version {rng.randint(1, 9)}.{rng.randint(0, 9)}" for _ in range(300)]
    windows = [w for text in texts[:240] for w in personal_data.training_windows(text)]
    weights = tagger.train(np.stack([c for c, _ in windows]), np.stack([t for _, t in windows]), 5)
    found = personal_data.tagged_spans(texts[240:], weights)
    want = [personal_data.pattern_spans(text) for text in texts[240:]]
    assert np.mean([set(a) == set(b) for a, b in zip(found, want, strict=True)]) > 0.8
    bare = [text.replace("+", "").replace(" (", " 1 (", 0) for text in texts[240:]]
    assert not any(personal_data.pattern_spans(text) for text in bare)
    assert sum(map(len, personal_data.tagged_spans(bare, weights))) > 20


def _plain_spans(text):
    """Spans by the patterns as they are stated, each kind leftmost and without overlaps."""
    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and personal_data.luhn(digits(x))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m[0])]


def test_pattern_spans_equal_plain_patterns():
    """Random strings of the characters that the patterns are made of."""
    rng = random.Random(3)
    for alphabet in ("ab@.-_ 1", "0125.", "0123 -+()", "a@.1+ -\u0661\n"):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
            assert sorted(personal_data.pattern_spans(text)) == sorted(_plain_spans(text)), text


def test_merged_spans_equal_all_pairs():
    rng = random.Random(4)
    some = lambda n: [(rng.randrange(4), start, start + rng.randint(1, 9)) for start in rng.sample(range(200), n)]
    for _ in range(200):
        base, added = some(rng.randint(0, 12)), some(rng.randint(0, 12))
        free = [x for x in added if not any(a < x[2] and x[1] < b for _, a, b in base)]
        assert personal_data.merged(base, added) == sorted([*base, *free])


def test_training_windows_hold_all_kinds():
    """A made-up text with many addresses and one phone number at its end."""
    text = " ".join(f"user{i}@mail.example.com" for i in range(500)) + " call +1 (212) 555-0100"
    windows = personal_data.training_windows(text)
    assert len(windows) <= personal_data.WINDOWS_PER_DOCUMENT
    assert any((tags == 4).any() for _, tags in windows) and any((tags == 1).any() for _, tags in windows)
