"""Small documents made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

from spotmarket.llm.batches import bound_batches

SCHEMA = "doc_id long, text string, key string, slot int, component string, dealt int"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="session")
def docs(spark):
    """Plain texts, near and exact copies, repeated rows, nulls, blanks, a very long text and clashing column names."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(3, 200)) for _ in range(60)]
    copies = [t.replace(" ", "  ", 1) for t in texts[:5]] + [t.upper() for t in texts[5:10]] + [t + " more words" for t in texts[10:20]]
    odd = [None, "", " ", "\n\t", "one", "one two", "Ü ß 日本語 𝔘", "a" * 3000, sentence(rng, 20_000), "x\x1cy   z", " lead and trail "]
    rows = [(i, t, "k", 1, "c", 2) for i, t in enumerate(texts + copies + odd)]
    rows += [rows[3], (None, "no key at all", None, None, None, None), (None, None, None, None, None, None)]
    return bound_batches(spark).createDataFrame(rows, SCHEMA)
