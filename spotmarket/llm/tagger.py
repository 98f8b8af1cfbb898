"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Characters are embedded, read in both directions by a small LSTM each, and
scored per tag; a conditional random field adds a score for each pair of
neighbouring tags. Training maximises the likelihood of labelled windows.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
EMBEDDED = 12
#: Printable ASCII has a code each; letters beyond it share one, other characters another.
CODES = 98

Weights = dict[str, np.ndarray]


def codes(text: str) -> np.ndarray:
    """Character codes of a text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where((points >= 32) & (points < 127), points - 31, np.where(points >= 192, 96, 97)).astype(np.int64)


def new_weights(tags: int, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    shape = {"embed": (CODES, EMBEDDED), "out": (2 * HIDDEN, tags)}
    for way in ("f", "b"):
        shape |= {f"x{way}": (EMBEDDED, 4 * HIDDEN), f"h{way}": (HIDDEN, 4 * HIDDEN)}
    weights = {name: rng.normal(0, 1 / np.sqrt(size[0] if name != "embed" else 1), size) for name, size in shape.items()}
    weights |= {"cf": np.zeros(4 * HIDDEN), "cb": np.zeros(4 * HIDDEN), "bias": np.zeros(tags), "pair": np.zeros((tags, tags))}
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(inputs: np.ndarray, recurrent: np.ndarray, trace: list | None) -> np.ndarray:
    """Run an LSTM along the first axis of (time, window, 4 * hidden) inputs."""
    steps, windows, _ = inputs.shape
    h = np.zeros((windows, HIDDEN), np.float32)
    cell = np.zeros_like(h)
    out = np.empty((steps, windows, HIDDEN), np.float32)
    for t in range(steps):
        gates = inputs[t] + h @ recurrent
        opened = _sigmoid(gates[:, : 3 * HIDDEN])
        i, f, o = opened[:, :HIDDEN], opened[:, HIDDEN : 2 * HIDDEN], opened[:, 2 * HIDDEN :]
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, cell = cell, f * cell + i * g
        squashed = np.tanh(cell)
        if trace is not None:
            trace.append((h, before, i, f, o, g, squashed))
        h = o * squashed
        out[t] = h
    return out


def emissions(weights: Weights, windows: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """Tag scores (time, window, tag) of windows given as codes (window, time); code 0 pads."""
    states = []
    for way, order in (("f", 1), ("b", -1)):
        inputs = (weights["embed"] @ weights[f"x{way}"] + weights[f"c{way}"])[windows.T[::order]]
        steps = None if trace is None else trace.setdefault(way, [])
        states.append(_read(inputs, weights[f"h{way}"], steps)[::order])
    joined = np.concatenate(states, 2)
    if trace is not None:
        trace["joined"] = joined
    return joined @ weights["out"] + weights["bias"]


def _read_back(slopes: np.ndarray, recurrent: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of an LSTM's inputs and recurrent weights from those of its outputs."""
    inputs = np.empty((*slopes.shape[:2], 4 * HIDDEN), np.float32)
    weights = np.zeros_like(recurrent)
    d_h = np.zeros(slopes.shape[1:], np.float32)
    d_cell = np.zeros_like(d_h)
    for t in range(len(slopes) - 1, -1, -1):
        h, before, i, f, o, g, squashed = trace[t]
        d_h = d_h + slopes[t]
        d_cell = d_cell + d_h * o * (1 - squashed**2)
        inputs[t] = np.concatenate([d_cell * g * i * (1 - i), d_cell * before * f * (1 - f), d_h * squashed * o * (1 - o), d_cell * i * (1 - g**2)], 1)
        weights += h.T @ inputs[t]
        d_h = inputs[t] @ recurrent.T
        d_cell = d_cell * f
    return inputs, weights


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _field_slopes(scores: np.ndarray, pair: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the mean negative log-likelihood of ``tags`` (time, window)."""
    steps, windows, _ = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + pair, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        back[t] = _log_sum(pair + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    d_scores = np.exp(ahead + back - total[:, None])
    np.put_along_axis(d_scores, tags[:, :, None], np.take_along_axis(d_scores, tags[:, :, None], 2) - 1, 2)
    both = np.exp(ahead[:-1, :, :, None] + pair + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None])
    d_pair = both.sum((0, 1))
    np.add.at(d_pair, (tags[:-1], tags[1:]), -1)
    return d_scores / windows, d_pair / windows


def train(windows: np.ndarray, tags: np.ndarray, n_tags: int, passes: int = 12, batch: int = 64, rate: float = 0.01) -> Weights:
    """Fit to windows of codes and their tags, both (window, time), with Adam."""
    weights = new_weights(n_tags)
    means = {name: np.zeros_like(x) for name, x in weights.items()}
    squares = {name: np.zeros_like(x) for name, x in weights.items()}
    rng, step = np.random.default_rng(11), 0
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            some, step, trace, slopes = order[start : start + batch], step + 1, {}, {}
            scores = emissions(weights, windows[some], trace)
            d_scores, slopes["pair"] = _field_slopes(scores, weights["pair"], tags[some].T)
            slopes["out"] = np.einsum("tbh,tbk->hk", trace["joined"], d_scores)
            slopes["bias"] = d_scores.sum((0, 1))
            d_states = d_scores @ weights["out"].T
            slopes["embed"] = np.zeros_like(weights["embed"])
            for way, order_t, part in (("f", 1, slice(None, HIDDEN)), ("b", -1, slice(HIDDEN, None))):
                d_inputs, slopes[f"h{way}"] = _read_back(d_states[::order_t, :, part], weights[f"h{way}"], trace[way])
                per_code = np.zeros((CODES, 4 * HIDDEN), np.float32)
                np.add.at(per_code, windows[some].T[::order_t], d_inputs)
                slopes[f"x{way}"] = weights["embed"].T @ per_code
                slopes[f"c{way}"] = per_code.sum(0)
                slopes["embed"] += per_code @ weights[f"x{way}"].T
            for name, slope in slopes.items():
                slope = np.clip(slope, -1, 1)
                means[name] += 0.1 * (slope - means[name])
                squares[name] += 0.001 * (slope**2 - squares[name])
                moved = means[name] / (1 - 0.9**step) / (np.sqrt(squares[name] / (1 - 0.999**step)) + 1e-8)
                weights[name] = (weights[name] - rate * moved).astype(np.float32)
    return weights


def best_tags(scores: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """The best tag sequence (Viterbi) for one stretch of scores (time, tag)."""
    steps, tags = scores.shape
    came = np.zeros((steps, tags), np.int8)
    total = scores[0]
    for t in range(1, steps):
        ways = total[:, None] + pair
        came[t] = ways.argmax(0)
        total = ways.max(0) + scores[t]
    out = np.empty(steps, np.int64)
    out[-1] = total.argmax()
    for t in range(steps - 1, 0, -1):
        out[t - 1] = came[t, out[t]]
    return out
