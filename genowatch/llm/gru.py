"""A small gated recurrent language model in numpy: truncated backpropagation
through time, and an output softmax factored into classes of symbols.

A sequence starts with a zero state and ends with symbol 0, which is also the
first input, so the probabilities of all sequences add up to one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

HIDDEN = 32
CLASSES = 64
END = 0
CACHED = 1 << 14  # numbers


def sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.negative(x)
    np.exp(out, out=out)
    out += 1
    return np.divide(1, out, out=out)


@dataclass
class Moments:
    """Running means of gradients and of their squares, for training that goes on with further sequences."""

    mean: dict[str, np.ndarray] = field(default_factory=dict)
    square: dict[str, np.ndarray] = field(default_factory=dict)
    count: int = 0


@dataclass
class GatedModel:
    """``inputs``: what each symbol adds to the three gates; ``recurrent``: what
    the state adds; then weights and offsets of classes and of symbols within their class."""

    inputs: np.ndarray
    recurrent: np.ndarray
    by_class: np.ndarray
    class_offset: np.ndarray
    by_symbol: np.ndarray  # class, state, symbol in class
    symbol_offset: np.ndarray

    @classmethod
    def start(cls, frequency: np.ndarray, seed: int = 5) -> GatedModel:
        """A model that gives each symbol its share of ``frequency`` whatever came before."""
        rng = np.random.default_rng(seed)
        size = -(-len(frequency) // CLASSES)
        share = np.full(CLASSES * size, 1e-12)
        share[:len(frequency)] = (frequency + 0.5) / (frequency + 0.5).sum()
        share = share.reshape(CLASSES, size)
        make = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return cls(make(len(frequency), 3 * HIDDEN), make(HIDDEN, 3 * HIDDEN), make(HIDDEN, CLASSES) * 0,
                   np.log(share.sum(1)).astype(np.float32), make(CLASSES, HIDDEN, size) * 0,
                   np.log(share / share.sum(1, keepdims=True)).astype(np.float32))

    @property
    def class_size(self) -> int:
        return self.symbol_offset.shape[1]

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what backpropagation needs."""
        own, carried = self.inputs[symbols], state @ self.recurrent
        gates = sigmoid(own[:, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(own[:, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
        return new + keep * (state - new), keep, reset, new, carried[:, 2 * HIDDEN:]

    def log_probability(self, states: np.ndarray, targets: np.ndarray, changes: dict[str, np.ndarray] | None = None):
        """Natural log probability of each target. With ``changes``, adds the
        weights' gradients there and returns the states' gradient too."""
        kind, place = targets // self.class_size, targets % self.class_size
        out, back = np.empty(len(targets), np.float32), np.zeros_like(states) if changes is not None else None

        def softmax(rows, weights, offset, wanted, names, at):
            scores = states[rows] @ weights + offset
            scores -= scores.max(1, keepdims=True)
            every = np.arange(len(wanted))
            own = scores[every, wanted]
            np.exp(scores, out=scores)
            total = scores.sum(1)
            if changes is not None:
                scores /= -total[:, None]
                scores[every, wanted] += 1
                changes[names[0]][at] += states[rows].T @ scores
                changes[names[1]][at] += scores.sum(0)
                back[rows] += scores @ weights.T
            return own - np.log(total)

        out[:] = softmax(slice(None), self.by_class, self.class_offset, kind, ("by_class", "class_offset"), slice(None))
        order = np.argsort(kind, kind="stable")
        bounds = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            rows = order[bounds[c]:bounds[c + 1]]
            out[rows] += softmax(rows, self.by_symbol[c], self.symbol_offset[c], place[rows], ("by_symbol", "symbol_offset"), c)
        return out if changes is None else (out, back)

    def train(self, sequences: list[np.ndarray], streams: int = 128, window: int = 16, passes: int = 2, rate: float = 0.01,
              moments: Moments | None = None) -> None:
        """Sequences follow each other in parallel streams; gradients go back
        to the start of a window, states on into the next."""
        text = np.concatenate([[END], *sequences])
        streams = max(1, min(streams, (len(text) - 1) // window))
        length = -(-(len(text) - 1) // streams)
        text = np.concatenate([text, np.full(streams * length + 1 - len(text), -1)])  # the last stream may be shorter
        before, after = (text[i:i + streams * length].reshape(streams, length).T for i in (0, 1))
        before = np.maximum(before, END)
        weights, moments = self.weights(), moments or Moments()
        for n, w in weights.items():
            moments.mean.setdefault(n, np.zeros_like(w))
            moments.square.setdefault(n, np.zeros_like(w))
        for _ in range(passes):
            state = np.zeros((streams, HIDDEN), np.float32)
            for first in range(0, length, window):
                symbols, targets = before[first:first + window], after[first:first + window].ravel()
                states, saved = [], []
                for now in symbols:
                    state = state * (now != END)[:, None]
                    state_before = state
                    state, *rest = self.step(now, state)
                    states.append(state)
                    saved.append((state_before, *rest))
                changes = {n: np.zeros_like(w) for n, w in weights.items()}
                there = targets >= 0
                back = np.zeros((len(targets), HIDDEN), np.float32)
                back[there] = self.log_probability(np.concatenate(states)[there], targets[there], changes)[1]
                self._backpropagate(symbols, saved, back.reshape(len(symbols), streams, HIDDEN), changes)
                moments.count += 1
                for n, change in changes.items():
                    self._follow(weights[n], change, int(there.sum()), moments.mean[n], moments.square[n], moments.count, rate)

    @staticmethod
    def _follow(weights: np.ndarray, change: np.ndarray, targets: int, mean: np.ndarray, square: np.ndarray, count: int, rate: float) -> None:
        """Moves ``weights`` along the gradient's running mean. Weights are many, so each part is small enough to stay in the cache."""
        parts = [a.reshape(-1) for a in (weights, change, mean, square)]
        for first in range(0, weights.size, CACHED):
            w, c, m, s = (a[first:first + CACHED] for a in parts)
            c /= targets
            step = c - m
            step *= 0.1
            m += step
            c *= c
            c -= s
            c *= 0.01
            s += c
            np.divide(s, 1 - 0.99 ** count, out=c)
            np.sqrt(c, out=c)
            c += 1e-6
            np.divide(m, 1 - 0.9 ** count, out=step)
            step *= rate
            step /= c
            w += step

    def weights(self) -> dict[str, np.ndarray]:
        return {n: getattr(self, n) for n in self.__dataclass_fields__}

    def _backpropagate(self, symbols, saved, back, changes) -> None:
        later, to_inputs = np.zeros_like(back[0]), np.empty((*symbols.shape, 3 * HIDDEN), np.float32)
        for now, (state, keep, reset, new, carried), own, to_gates in zip(symbols[::-1], saved[::-1], back[::-1], to_inputs):
            later = later + own
            to_new = later * (1 - keep) * (1 - new * new)
            to_gates[:, :HIDDEN] = later * (state - new) * keep * (1 - keep)
            to_gates[:, HIDDEN:2 * HIDDEN] = to_new * carried * reset * (1 - reset)
            to_gates[:, 2 * HIDDEN:] = to_new
            from_state = to_gates.copy()
            from_state[:, 2 * HIDDEN:] *= reset
            changes["recurrent"] += state.T @ from_state
            later = (later * keep + from_state @ self.recurrent.T) * (now != END)[:, None]
        seen = symbols[::-1].ravel()
        order = np.argsort(seen, kind="stable")
        found, starts = np.unique(seen[order], return_index=True)
        changes["inputs"][found] += np.add.reduceat(to_inputs.reshape(-1, 3 * HIDDEN)[order], starts)

    def score(self, sequences: list[np.ndarray], window: int = 64, together: int = 4096) -> np.ndarray:
        """Natural log probability of each whole sequence; the state goes on from window to window."""
        total = np.zeros(len(sequences))
        lengths = np.array([len(s) for s in sequences], np.int64)
        for some in self._blocks(np.argsort(-lengths, kind="stable"), together):
            state, last = np.zeros((len(some), HIDDEN), np.float32), np.full(len(some), END)
            for first in range(0, int(lengths[some].max(initial=0)), window):
                active = int((lengths[some] > first).sum())  # the longest come first
                symbols = np.full((window, active), -1)
                for i, s in enumerate(some[:active]):
                    part = sequences[s][first:first + window]
                    symbols[:len(part), i] = part
                state, states, last = state[:active], [], last[:active]
                for row in symbols:
                    going = int((row >= 0).sum())
                    if not going:
                        break
                    state = self.step(last[:going], state[:going])[0]
                    states.append(state)
                    last = row[:going]
                here = symbols >= 0
                found = self.log_probability(np.concatenate(states), symbols[here])
                total[some[:active]] += np.bincount(np.nonzero(here)[1], found, active)
        return total

    @staticmethod
    def _blocks(order: np.ndarray, size: int) -> Iterator[np.ndarray]:
        return (order[i:i + size] for i in range(0, len(order), size))
