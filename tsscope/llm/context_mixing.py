"""Logistic context mixing over binary codes.

A symbol is predicted bit by bit along its path in a binary code.  Each context
and the current place in the code select a slot of a hashed table, which holds
how often a 0 and a 1 followed.  The tables' predictions are added in the
logistic domain with weights that a gate picks by how much the last contexts
have seen, and a last table maps the mixed probability to the share of ones
observed at it.  The probabilities of all symbols add up to one whatever the
slots hold, so collisions cost accuracy but never make a text look likelier.
"""

from __future__ import annotations

import copy
import heapq

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SALT = np.uint64(0xBF58476D1CE4E5B9)
_PRIOR = np.float32(0.1)
_STEPS = 33  # levels of the mixed probability
_GATED = 2  # contexts that choose the weights
_AMOUNTS = 4
_BLOCK = 1 << 15  # symbols between two corrections of the weights


def hashed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all 64 bits."""
    mixed = values.astype(np.uint64) * _MIX
    return (mixed ^ (mixed >> np.uint64(32))) * _SALT


def binary_code(frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A Huffman code: every symbol's steps and the log odds of a 1 at every place.

    A step is twice the place plus the bit; steps run from the symbol to the
    root, and -1 fills up short codes.
    """
    size = len(frequency)
    heap = [(int(n) + 1, i) for i, n in enumerate(frequency)]
    heapq.heapify(heap)
    above, odds = np.full(2 * size - 1, -1, np.int32), np.zeros(size - 1, np.float32)
    for place in range(size - 1):
        n0, zero = heapq.heappop(heap)
        n1, one = heap[0]
        heapq.heapreplace(heap, (n0 + n1, size + place))
        above[zero], above[one] = 2 * place, 2 * place + 1
        odds[place] = np.log(n1 / n0)
    steps = [above[:size]]
    while (steps[-1] >= 0).any():
        steps.append(np.where(steps[-1] >= 0, above[size + (steps[-1] >> 1)], -1))
    return np.stack(steps[:-1], axis=1), odds


class ContextMixer:
    """Predicts symbols of one code: a ``started`` copy learns, a ``finished`` one scores."""

    def __init__(self, frequency: np.ndarray, slot_bits: tuple[int, ...]):
        self.steps, self.odds = binary_code(frequency)
        self.length = (self.steps >= 0).sum(1)
        self.slot_bits = slot_bits
        self.starts = np.concatenate([[0], np.cumsum([1 << b for b in slot_bits])])
        gates, inputs = _AMOUNTS**_GATED, len(slot_bits) + 2
        self.weights = np.full((gates, inputs), 0.8 / (inputs - 1))
        self.weights[:, -1] = 0
        self.curvature = np.repeat(50 * np.eye(inputs)[None], gates, 0)
        share = 1 / (1 + np.exp(-np.linspace(-8, 8, _STEPS)))
        self.observed = np.repeat(20 * np.stack([1 - share, share], 1)[None], gates, 0)
        self.counts = self.stretch = self.seen = None

    def started(self) -> ContextMixer:
        """A copy that can learn: it has counts of zeros and ones, slot by slot."""
        new = copy.copy(self)
        new.weights, new.curvature, new.observed = self.weights.copy(), self.curvature.copy(), self.observed.copy()
        new.counts = np.zeros(2 * self.starts[-1], np.float32)
        return new

    def finished(self, weights: np.ndarray, observed: np.ndarray, stretch: np.ndarray, seen: np.ndarray) -> ContextMixer:
        """A copy that predicts with what was learned elsewhere; the last two come from ``predictions``."""
        new = copy.copy(self)
        new.weights, new.observed, new.stretch, new.seen = weights.reshape(self.weights.shape), observed.reshape(self.observed.shape), stretch, seen
        new.counts = new.curvature = None
        return new

    @classmethod
    def predictions(cls, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of a 1 at every slot, in half precision, and how much it has seen."""
        zeros, ones = counts[::2], counts[1::2]
        return cls._stretched(zeros, ones).astype(np.float16), cls._amount(zeros + ones)

    @staticmethod
    def _stretched(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        return np.log((ones + _PRIOR) / (zeros + _PRIOR))

    @staticmethod
    def _amount(count: np.ndarray) -> np.ndarray:
        """0 to 3 for contexts seen never, once or twice, up to 20 times or more often."""
        return (count > 0.5).astype(np.uint8) + (count > 2.5) + (count > 20.5)

    def _bits(self, symbols: np.ndarray, contexts: list[np.ndarray]):
        """For each bit of the codes: bit, slots, inputs, gate and mixed log odds; longest codes come first."""
        lengths = self.length[symbols]
        for k in range(lengths[0] if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -k))
            step = self.steps[symbols[:n], k]
            place, bit = step >> 1, step & 1
            salt = place.astype(np.uint64) * _SALT
            inputs = np.ones((len(self.slot_bits) + 2, n), np.float32)
            inputs[-2] = self.odds[place]
            slots, gate = [], np.zeros(n, np.uint8)
            for i, (context, bits, start) in enumerate(zip(contexts, self.slot_bits, self.starts)):
                slot = (((context[:n] ^ salt) * _MIX) >> np.uint64(64 - bits)).astype(np.int64) + start
                if self.stretch is None:
                    zeros, ones = self.counts[2 * slot], self.counts[2 * slot + 1]
                    inputs[i] = self._stretched(zeros, ones)
                else:
                    inputs[i] = self.stretch[slot]
                if i >= len(self.slot_bits) - _GATED:
                    gate = gate * _AMOUNTS + (self._amount(zeros + ones) if self.stretch is None else self.seen[slot])
                slots.append(slot)
            weights = self.weights.T.astype(np.float32)
            dot = sum(x * w[gate] for x, w in zip(inputs, weights))
            yield bit, slots, inputs, gate, np.clip(dot, -12, 12)

    @staticmethod
    def _level(dot: np.ndarray) -> np.ndarray:
        return np.rint((np.clip(dot, -8, 8) + 8) * ((_STEPS - 1) / 16)).astype(np.int64)

    def learn(self, symbols: np.ndarray, contexts: list[np.ndarray], times: np.ndarray) -> None:
        """Predict each block of symbols, correct the weights by the errors, then count it."""
        for i in range(0, len(symbols), _BLOCK):
            part = slice(i, i + _BLOCK)
            self._learn(symbols[part], [c[part] for c in contexts], times[part])

    def _learn(self, symbols: np.ndarray, contexts: list[np.ndarray], times: np.ndarray) -> None:
        order = np.argsort(-self.length[symbols], kind="stable")
        times = times[order].astype(np.float32)
        seen = []
        for bit, slots, inputs, gate, dot in self._bits(symbols[order], [c[order] for c in contexts]):
            t = times[: len(bit)]
            cell = (gate * np.int64(_STEPS) + self._level(dot)) * 2 + bit
            self.observed += np.bincount(cell, t, self.observed.size).reshape(self.observed.shape)
            one = 1 / (1 + np.exp(-dot))
            seen.append((inputs, gate, (bit.astype(np.float32) - one) * t, one * (1 - one) * t))
            for slot in slots:
                np.add.at(self.counts, 2 * slot + bit, t)
        if not seen:
            return
        inputs, gate, error, spread = (np.concatenate(part, axis=-1) for part in zip(*seen))
        by_gate = np.argsort(gate, kind="stable")
        inputs, error, spread = inputs.take(by_gate, axis=1), error[by_gate], spread[by_gate]
        ends = np.cumsum(np.bincount(gate, minlength=len(self.weights)))
        slope = np.zeros_like(self.weights)
        for g, (start, stop) in enumerate(zip([0, *ends], ends)):
            x = inputs[:, start:stop]
            slope[g] = x @ error[start:stop]
            self.curvature[g] += (x * spread[start:stop]) @ x.T
        self.weights += np.linalg.solve(self.curvature, slope[:, :, None])[:, :, 0]

    def score(self, symbols: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each symbol after its contexts."""
        parts = [slice(i, i + _BLOCK) for i in range(0, len(symbols), _BLOCK)]
        return np.concatenate([np.zeros(0), *(self._score(symbols[p], [c[p] for c in contexts]) for p in parts)])

    def _score(self, symbols: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
        order = np.argsort(-self.length[symbols], kind="stable")
        total = np.zeros(len(symbols))
        share = (self.observed / self.observed.sum(2, keepdims=True)).astype(np.float32)
        for bit, _, _, gate, dot in self._bits(symbols[order], [c[order] for c in contexts]):
            mixed = 1 / (1 + np.exp(dot * (1 - 2 * bit).astype(np.float32)))  # of the bit that came
            total[: len(bit)] += np.log10((mixed + share[gate, self._level(dot), bit]) / 2)
        result = np.empty_like(total)
        result[order] = total
        return result
