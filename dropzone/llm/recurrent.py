"""A small gated recurrent network over words, trained and run in numpy.

The words are laid out class by class.  The network predicts the class of the
next word, and then the word among those of its class.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, fields

import numpy as np


# States whose next word is predicted together; their probabilities fit in a core's cache.
ROWS = 1024


@dataclass
class Network:
    """Weights: input word -> gates, state -> gates, gate bias, state -> classes, class bias, state -> words, word bias.

    The gates are update, reset and candidate, side by side.  The words of
    class k are ``first[k]`` to ``first[k + 1]``.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray
    first: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)[:-1]]

    def kinds(self) -> np.ndarray:
        """The class of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def new_network(first: np.ndarray, hidden: int, counts: np.ndarray, seed: int = 0) -> Network:
    """Random weights, and biases that start at the log shares of the classes and of the words in them.

    Words of a class start out alike as inputs.
    """
    random = np.random.default_rng(seed)
    normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
    gates = np.zeros(3 * hidden, np.float32)
    gates[:hidden] = -1.0  # keep most of the state at first
    counts = counts + 0.5
    sums, sizes = np.add.reduceat(counts, first[:-1]), np.diff(first)
    return Network(
        np.repeat(normal(len(sizes), 3 * hidden, scale=0.3), sizes, axis=0), normal(hidden, 3 * hidden, scale=hidden**-0.5), gates,
        normal(hidden, len(sizes), scale=0.05), np.log(sums / sums.sum()).astype(np.float32),
        np.zeros((len(counts), hidden), np.float32), np.log(counts / np.repeat(sums, sizes)).astype(np.float32), first,
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _step(net: Network, h: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, ...]:
    """One word further for every lane: the new state, and what led to it."""
    n = h.shape[1]
    x, r = net.inputs[given] + net.gates, h @ net.recurrent
    both = _sigmoid(x[:, : 2 * n] + r[:, : 2 * n])
    update, reset = both[:, :n], both[:, n:]
    candidate = np.tanh(x[:, 2 * n :] + reset * r[:, 2 * n :])
    return h + update * (candidate - h), update, reset, candidate, r[:, 2 * n :]


def _softmax(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, wanted: np.ndarray, total: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The log-probability of each state's wanted column.

    With ``total``, the number of rows in the whole loss, the second result is
    the loss's gradient.
    """
    x = states @ weights
    x += bias
    if np.abs(weights).sum(0).max() + np.abs(bias).max() > 80:  # states lie between -1 and 1; below that, nothing overflows
        x -= x.max(1, keepdims=True)
    at = np.arange(len(x)) * x.shape[1] + wanted
    picked = x.ravel()[at]
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], np.float32)
    if total:
        x *= (np.float32(1 / total) / sums)[:, None]
        x.reshape(-1)[at] -= np.float32(1 / total)
    return picked - np.log(sums), x


def _predict(net: Network, kinds: np.ndarray, states: np.ndarray, wanted: np.ndarray, slopes: list[np.ndarray] | None = None):
    """The log-probability of each wanted word after its state.

    With ``slopes``, the gradients of the mean loss are put there for the
    output weights, and those for the states are returned too.
    """
    # Words of one class lie side by side, so each class is a slice.
    order = np.argsort(wanted.astype(np.int16), kind="stable")
    states, wanted = states[order], wanted[order]
    kind, scores, total = kinds[wanted], np.empty(len(wanted), np.float32), len(wanted) if slopes else 0
    down = np.empty_like(states)
    for start in range(0, len(states), ROWS):
        rows = slice(start, start + ROWS)
        scores[rows], x = _softmax(states[rows], net.outputs, net.bias, kind[rows], total)
        if slopes:
            slopes[3] += states[rows].T @ x
            slopes[4] += x.sum(0)
            np.matmul(x, net.outputs.T, out=down[rows])
    edges = np.searchsorted(kind, np.arange(len(net.first)))
    for k in np.flatnonzero((np.diff(edges) > 0) & (np.diff(net.first) > 1)).tolist():
        rows, own = slice(edges[k], edges[k + 1]), slice(net.first[k], net.first[k + 1])
        inner, x = _softmax(states[rows], net.words[own].T, net.word_bias[own], wanted[rows] - net.first[k], total)
        scores[rows] += inner
        if slopes:
            slopes[5][own], slopes[6][own] = x.T @ states[rows], x.sum(0)
            down[rows] += x @ net.words[own]
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return scores[back], down[back] if slopes else None


def lanes(sequences: Sequence[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Lay sequences end to end in ``count`` lanes of about equal length, longest first.

    Returns the words to predict (steps x lanes, -1 for none), where a
    sequence starts, and each sequence's lane and first step.
    """
    count = max(1, min(count, len(sequences)))
    free, place = [(0, k) for k in range(count)], [(0, 0)] * len(sequences)
    for i in sorted(range(len(sequences)), key=lambda i: -len(sequences[i])):
        used, lane = heapq.heappop(free)
        place[i] = (lane, used)
        heapq.heappush(free, (used + len(sequences[i]), lane))
    target = np.full((max(free)[0], count), -1, np.int16)
    start = np.zeros(target.shape, bool)
    for (lane, step), s in zip(place, sequences):
        target[step : step + len(s), lane] = s
        start[step, lane] = True
    return target, start, place


def log_likelihoods(net: Network, sequences: Sequence[np.ndarray], end: int, count: int = 512) -> np.ndarray:
    """The natural log-likelihood of each whole sequence of words.

    Each starts from an empty state after the word ``end``.  The state is
    carried from window to window, so length has no limit.
    """
    longest, total = max(map(len, sequences)), sum(map(len, sequences))
    target, start, place = lanes(sequences, min(count, max(32, total // longest)))
    h, kinds = np.zeros((target.shape[1], net.recurrent.shape[0]), np.float32), net.kinds()
    before, scores, window = np.full(target.shape[1], end), np.zeros(target.shape), max(16, 16 * ROWS // target.shape[1])
    for first in range(0, len(target), window):
        part, states = target[first : first + window], []
        live = np.flatnonzero((part >= 0).any(0))  # lanes that are done drop out
        for row, fresh in zip(part, start[first : first + window]):
            h[fresh], before[fresh] = 0, end
            h[live] = state = _step(net, h[live], before[live])[0]
            before = np.maximum(row, 0)
            states.append(state)
        wanted = part[:, live]
        there = wanted >= 0
        found = np.zeros(wanted.shape)
        found[there] = _predict(net, kinds, np.stack(states)[there], wanted[there])[0]
        scores[first : first + window, live] = found
    total = np.vstack([np.zeros((1, target.shape[1])), np.cumsum(scores, axis=0)])
    return np.array([total[step + len(s), lane] - total[step, lane] for (lane, step), s in zip(place, sequences)])


class Trainer:
    """Fits a network by truncated backpropagation through time: gradients stop at each window, the state goes on."""

    def __init__(self, net: Network, end: int, rate: float, window: int = 16):
        self.net, self.end, self.rate, self.window = net, end, rate, window
        self.kinds, self.step = net.kinds(), 0
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]

    def learn(self, words: np.ndarray, count: int = 1024, updates: int = 100) -> None:
        """Learn from whole texts laid end to end, each closed by the word ``end``.

        They are read in up to ``count`` lanes of equal length, and in fewer
        where that would leave less than so many ``updates``.
        """
        count = max(1, min(count, len(words) // (updates * self.window)))
        steps = -(-len(words) // count)
        target = np.full(steps * count, -1, np.int64)
        target[: len(words)] = words
        before = np.append(self.end, target[:-1])
        target, before = target.reshape(count, steps).T, np.maximum(before, 0).reshape(count, steps).T
        h = np.zeros((count, self.net.recurrent.shape[0]), np.float32)
        for first in range(0, steps, self.window):
            h, rows, slopes = self._window(h, before[first : first + self.window], target[first : first + self.window])
            self._update(rows, slopes)

    def _update(self, rows: np.ndarray, slopes: list[np.ndarray]) -> None:
        """Adam; of the input words, only those that were read move."""
        norm = np.sqrt(sum(float(np.vdot(g, g)) for g in slopes))
        self.step += 1
        rate = self.rate * np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step)
        for i, (w, g, (m, v)) in enumerate(zip(self.net.weights(), slopes, self.moments)):
            at = rows if i == 0 else slice(None)
            g = g * np.float32(min(1.0, 1.0 / max(norm, 1e-9)))
            m[at] = mean = m[at] + np.float32(0.1) * (g - m[at])
            v[at] = square = v[at] + np.float32(0.01) * (g * g - v[at])
            w[at] -= np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-6))

    def _window(self, h: np.ndarray, before: np.ndarray, target: np.ndarray):
        """Run one window forwards and backwards: the last state, the words read, and the weights' gradients."""
        net, n, kept, states = self.net, h.shape[1], [], []
        going = (before != self.end).astype(np.float32)[:, :, None]  # 0 where a text starts
        for given, on in zip(before, going):
            old = h * on
            h, *led = _step(net, old, given)
            kept.append((old, *led))
            states.append(h)
        there = target >= 0
        slopes = [np.zeros_like(w) for w in net.weights()[1:]]
        slopes.insert(0, None)
        down = np.zeros((*target.shape, n), np.float32)
        down[there] = _predict(net, self.kinds, np.stack(states)[there], target[there], slopes)[1]
        carried, entered = np.zeros_like(h), np.empty((*target.shape, 3 * n), np.float32)
        for t in range(len(kept) - 1, -1, -1):
            old, update, reset, candidate, r = kept[t]
            g = down[t] + carried
            g_candidate = g * update * (1 - candidate**2)
            back = np.hstack([g * (candidate - old) * update * (1 - update), g_candidate * r * reset * (1 - reset), g_candidate])
            entered[t] = back
            back[:, 2 * n :] *= reset
            slopes[1] += old.T @ back
            carried = (g * (1 - update) + back @ net.recurrent.T) * going[t]
        entered, given = entered.reshape(-1, 3 * n), before.ravel()
        order = np.argsort(given.astype(np.int16), kind="stable")
        rows, at = np.unique(given[order], return_index=True)
        slopes[0], slopes[2] = np.add.reduceat(entered[order], at, axis=0), entered.sum(0)
        return h, rows, slopes
