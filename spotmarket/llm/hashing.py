"""Hashes of words and word windows of many texts at once.

Words are maximal runs of characters other than space and the control
characters 9 to 13. All hashes depend on the bytes alone, so every worker
computes the same ones.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def spread(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd number and of its inverse, modulo 2 ** 64."""
    if len(_powers[0]) <= n:
        size = 1 << n.bit_length()
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the text, and where its words begin and end."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(inside)
    return data, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of the text."""
    data, begin, end = words(text)
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return spread((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each window of ``width`` words; one of all words if there are fewer."""
    width = min(width, len(hashes))
    if not width:
        return np.zeros(0, np.uint64)
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = spread(total * np.uint64(_BASE) + hashes[i : i + n])
    return total


def shingle_set(text: str, width: int = 5) -> np.ndarray:
    """Sorted distinct window hashes of a text, letters A to Z read as a to z."""
    return np.unique(window_hashes(word_hashes(text.encode("utf-8", "surrogatepass").lower()), width))
