"""Token ids of whole texts with a ready-made byte-level BPE tokenizer.

A byte-level BPE tokenizer never joins characters across a single space or
line end that stands between two other characters, so a text's ids are the
ids of the stretches between those places in a row. Natural text repeats
its stretches, so each worker encodes a stretch once and keeps its ids.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import islice

import numpy as np

END_ID = 0
MOST_KEPT = 1_000_000
LONGEST_KEPT = 40

_TWO_SPACES = re.compile(r"\s\s")
_CUTS = re.compile(r"(?<=\S)(?=[ \n]\S)")
_encoders: dict[tuple[str, str], TextEncoder] = {}


def stretches(text: str) -> list[str | tuple[str]]:
    """The text cut where no token crosses.

    A plain string stands for itself behind a space, or for itself alone if
    it begins with a line end; a one-element tuple stands for its string.
    """
    if _TWO_SPACES.search(text):
        return [(part,) for part in _CUTS.split(text)]
    words = text.replace("\n", " \n").split(" ")
    words[0] = (words[0],)
    return words


def _written(stretch: str | tuple[str]) -> str:
    if isinstance(stretch, tuple):
        return stretch[0]
    return stretch if stretch[:1] == "\n" else " " + stretch


class TextEncoder:
    """Ids of texts as little-endian bytes, ready for files and checksums."""

    def __init__(self, path: str, dtype: str = "<u4"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._code = np.dtype(dtype).char
        self._ids: dict[str | tuple[str], bytes] = {}
        self.end = array(self._code, [END_ID]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with the end id behind them."""
        known = self._ids
        cut = []
        new: dict[str | tuple[str], None] = {}
        for text in texts:
            words = stretches(text)
            found = list(map(known.get, words))
            cut.append((words, found))
            if None in found:
                new.update((word, None) for word, ids in zip(words, found, strict=True) if ids is None)
        unseen = list(new)
        for start in range(0, len(unseen), 1000):
            some = unseen[start : start + 1000]
            encoded = self._tokenizer.encode_batch_fast([_written(word) for word in some], add_special_tokens=False)
            for word, encoding in zip(some, encoded, strict=True):
                known[word] = array(self._code, encoding.ids).tobytes()
        out = [b"".join([known[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]) + self.end for words, found in cut]
        self._forget(unseen)
        return out

    def _forget(self, unseen: list[str | tuple[str]]) -> None:
        """Keep the memory bounded: frequent stretches come early, so the latest go first."""
        for word in unseen:
            if len(_written(word)) > LONGEST_KEPT:
                del self._ids[word]
        if len(self._ids) > MOST_KEPT:
            for word in list(islice(reversed(self._ids), MOST_KEPT // 4)):
                del self._ids[word]


def encoder(path: str, dtype: str = "<u4") -> TextEncoder:
    """The worker's own encoder for a tokenizer file, loaded once."""
    if (path, dtype) not in _encoders:
        _encoders[path, dtype] = TextEncoder(path, dtype)
    return _encoders[path, dtype]
