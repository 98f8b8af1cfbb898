"""Cover tree over vectors for finding high inner products within a window of scores.

Vectors get one more coordinate that makes them all equally long. Then the
nearer a vector lies to a query, the higher their inner product, and a
node's covering radius bounds the inner products of all that it covers.
"""

from __future__ import annotations

import io

import numpy as np

#: A node that covers so few vectors is not split further.
LEAF = 32


def _distances(squares: np.ndarray, others: float | np.ndarray, products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares + others - 2 * products, 0))


def best(query: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of each query, higher scores first, ties to the smaller key."""
    order = np.lexsort((key, -score, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


class CoverTree:
    """Levels of nodes, each covering its vectors within half the radius of the level above.

    ``levels`` has for each level the nodes' parents on the level before,
    centres, radii and, for leaves, where their vectors begin and end
    (elsewhere both are 0). Vectors that have no other one near them stay
    together in a leaf with the centre of the node that covered them.
    """

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, levels: list[tuple[np.ndarray, ...]]):
        self.keys, self.labels, self.vectors, self.levels = keys, labels, vectors, levels
        self.square = float((vectors.astype(np.float64) ** 2).sum(1).max(initial=0))

    @classmethod
    def over(cls, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        plain = vectors.astype(np.float64)
        squares = (plain**2).sum(1)
        lengthened = np.hstack([plain, np.sqrt(squares.max(initial=0) - squares)[:, None]])
        square = float(squares.max(initial=0))

        def apart(centre: int, members: np.ndarray) -> np.ndarray:
            return _distances(square, square, lengthened[members] @ lengthened[centre])

        order, filled, levels = [], 0, []
        reach = apart(0, np.arange(len(keys))).max(initial=0)
        # A node on its way: parent, centre, vectors, and whether it may be split.
        level = [(0, 0, np.arange(len(keys)), True)] if len(keys) else []
        while level:
            rows, below = [], []
            reach /= 2
            for parent, centre, members, splits in level:
                radius = apart(centre, members).max()
                if splits and len(members) > LEAF and radius > 0:
                    at, left, alone = len(rows), members, []
                    first = centre
                    while len(left):
                        near = apart(first, left) <= reach
                        near[left == first] = True
                        if near.sum() > 1:
                            below.append((at, first, left[near], True))
                        else:
                            alone.append(left[near])
                        left = left[~near]
                        first = left[0] if len(left) else -1
                    if alone:
                        below.append((at, centre, np.concatenate(alone), False))
                    rows.append((parent, centre, radius, 0, 0))
                else:
                    rows.append((parent, centre, radius, filled, filled + len(members)))
                    order.append(members)
                    filled += len(members)
            parents, centres, radii, begins, ends = map(np.array, zip(*rows, strict=True))
            levels.append((parents, vectors[centres], radii, begins, ends))
            level = below
        placed = np.concatenate(order) if order else np.zeros(0, np.int64)
        return cls(keys[placed], labels[placed], vectors[placed], levels)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        levels = {f"level{i}_{j}": x for i, level in enumerate(self.levels) for j, x in enumerate(level)}
        np.savez(out, keys=self.keys, labels=self.labels, vectors=self.vectors, n=len(self.levels), **levels)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        x = np.load(io.BytesIO(data))
        return cls(x["keys"], x["labels"], x["vectors"], [tuple(x[f"level{i}_{j}"] for j in range(5)) for i in range(int(x["n"]))])

    def _leaves(self, queries: np.ndarray, squares: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Leaves that may hold scores of some query's window, and each query's highest possible score there."""
        open_, leaves, bounds = np.ones((len(queries), 1), bool), [], []
        for parents, centres, radii, begins, ends in self.levels:
            away = _distances(squares[:, None], self.square, queries @ centres.astype(np.float64).T)
            total = squares[:, None] + self.square
            slack = 1e-9 * total + 1e-6
            most = (total - np.maximum(away - radii, 0) ** 2) / 2 + slack
            least = (total - (away + radii) ** 2) / 2 - slack
            open_ = open_[:, parents] & (most >= low[:, None]) & (least <= high[:, None])
            for i in np.flatnonzero((ends > begins) & open_.any(0)):
                leaves.append((int(begins[i]), int(ends[i])))
                bounds.append(np.where(open_[:, i], most[:, i], -np.inf))
        return leaves, np.array(bounds).reshape(len(leaves), len(queries)).T

    def search(self, own: np.ndarray, labels: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best vectors of each query within its window of scores: query position, key, score.

        Only vectors with the query's label take part, or only those with
        another one; the query itself, known by its key, never does. Each
        query descends to the leaves with the highest bounds first, and is
        done when its k-th best score is above the bounds of all others.
        """
        queries = queries.astype(np.float64)
        squares = (queries**2).sum(1)
        leaves, bounds = self._leaves(queries, squares, low, high)
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        if not leaves:
            return found
        bar = low.astype(np.float64).copy()
        turn = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
        begin, end = 0, 1
        while begin < len(leaves):
            wanted = (turn >= begin) & (turn < end) & (bounds >= bar[:, None]) & np.isfinite(bounds)
            parts = [found]
            for leaf in np.flatnonzero(wanted.any(0)):
                who, here = np.flatnonzero(wanted[:, leaf]), slice(*leaves[leaf])
                score = queries[who] @ self.vectors[here].astype(np.float64).T
                fits = (self.labels[None, here] == labels[who, None]) == same_label
                fits &= (score >= bar[who, None]) & (score <= high[who, None]) & (self.keys[None, here] != own[who, None])
                if fits.shape[1] > k:
                    score[~fits] = -np.inf
                    fits &= score >= np.partition(score, -k, axis=1)[:, -k][:, None]
                q, v = np.nonzero(fits)
                parts.append((who[q], self.keys[here][v], score[q, v].astype(np.int64)))
            found = tuple(np.concatenate(x) for x in zip(*parts, strict=True))
            top = best(*found, k)
            found = tuple(x[top] for x in found)
            lowest = np.full(len(bar), np.inf)
            np.minimum.at(lowest, found[0], found[2].astype(np.float64))
            bar = np.where(np.bincount(found[0], minlength=len(bar)) >= k, np.maximum(bar, lowest), bar)
            begin, end = end, 2 * end + 1
        return found
