"""Counts that quality rules and weak labellers read off a whole text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spotmarket.llm.hashing import window_hashes, word_hashes, words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_IS_UPPER = np.zeros(256, bool)
_IS_UPPER[65:91] = True
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[192:] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?")] = True


class Measures(NamedTuple):
    """``n_repeat_words`` counts words inside three-word windows that occur again in the text, ``n_echoes`` words that follow themselves."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_letters: int
    n_upper: int
    n_exclamations: int
    n_sentence_ends: int
    n_marked_words: int
    n_echoes: int


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, width: int = 3) -> int:
    """Words covered by windows of ``width`` words that occur twice or more."""
    if len(hashes) < width:
        return 0
    _, which, count = np.unique(window_hashes(hashes, width), return_inverse=True, return_counts=True)
    again = count[which] > 1
    covered = np.zeros(len(hashes), bool)
    for i in range(width):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def measure(text: str, encoded: bytes, hashes: np.ndarray | None = None) -> Measures:
    """All counts of one text, given also as UTF-8."""
    data, begin, end = words(encoded)
    hashes = word_hashes(encoded) if hashes is None else hashes
    starts_char = (data & 0xC0) != 0x80
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    symbols = _IS_SYMBOL[data]
    last = data[end - 1]
    return Measures(
        n_words=len(begin),
        word_chars=int((starts_char & ~blank).sum()),
        n_symbols=int(symbols.sum()),
        n_dup_lines=repeated_lines(text),
        n_repeat_words=repeated_words(hashes),
        n_letters=int(_IS_LETTER[data].sum()),
        n_upper=int(_IS_UPPER[data].sum()),
        n_exclamations=int((data == 33).sum()),
        n_sentence_ends=int(_ENDS_SENTENCE[last].sum()),
        n_marked_words=int(symbols[end - 1].sum()),
        n_echoes=int((hashes[1:] == hashes[:-1]).sum()),
    )
