"""Suffix automaton over many word sequences, for the longest matches of other texts with any of them."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Recognises every run of words in the sequences added to it.

    Sequences are added in ascending order of their owners. A state stands
    for runs that end at the same places, so ``owner`` of a state is the
    first sequence's that holds them.
    """

    def __init__(self):
        self.follow: list[dict[Hashable, int]] = [{}]
        self.shorter = [-1]
        self.length = [0]
        self.owner: list[int] = [-1]

    def _state(self, follow: dict[Hashable, int], shorter: int, length: int, owner: int) -> int:
        self.follow.append(follow)
        self.shorter.append(shorter)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.length) - 1

    def _split(self, before: int, word: Hashable, state: int) -> int:
        """Give the runs that reach ``state`` from ``before`` a state of their own."""
        own = self._state(dict(self.follow[state]), self.shorter[state], self.length[before] + 1, self.owner[state])
        self.shorter[state] = own
        while before >= 0 and self.follow[before].get(word) == state:
            self.follow[before][word] = own
            before = self.shorter[before]
        return own

    def add(self, words: Iterable[Hashable], owner: int) -> None:
        follow, shorter, length = self.follow, self.shorter, self.length
        last = 0
        for word in words:
            known = follow[last].get(word)
            if known is not None:
                last = known if length[known] == length[last] + 1 else self._split(last, word, known)
                continue
            new = self._state({}, 0, length[last] + 1, owner)
            before = last
            while before >= 0 and word not in follow[before]:
                follow[before][word] = new
                before = shorter[before]
            if before >= 0:
                known = follow[before][word]
                shorter[new] = known if length[known] == length[before] + 1 else self._split(before, word, known)
            last = new

    def first_owners(self, words: Iterable[Hashable], width: int) -> Iterator[int]:
        """For each word, the first owner of the run of ``width`` words that ends there; -1 if none has it.

        The state always stands for the longest match that ends at the
        word, cut to ``width`` words.
        """
        follow, shorter, length = self.follow, self.shorter, self.length
        state = matched = 0
        for word in words:
            while state and word not in follow[state]:
                state = shorter[state]
                matched = length[state]
            if word in follow[state]:
                state = follow[state][word]
                matched += 1
            while state and length[shorter[state]] >= width:
                state = shorter[state]
            matched = min(matched, length[state])
            yield self.owner[state] if matched >= width else -1
