"""An online, bitwise context-mixing model over bytes.

See Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). For each
bit, every order counts the zeros and ones observed in the same context (the preceding bytes and
the current byte's earlier bits) and predicts their log odds. The counts are exact, with no hash
collisions between contexts. A logistic mixer combines the predictions, using a weight set selected
by the bit position and the observation counts of the two longest contexts. An adaptive probability
map (APM) then calibrates the mixed log odds against past outcomes.

A byte's code length depends only on its n-gram (*gram*): the byte and those preceding it, packed
into an integer with the current byte least significant. Duplicate n-grams within a chunk are
therefore processed once, weighted by their count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from marketmart.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, run_start_mask

_PRIOR_COUNT = 0.4
_CONFIDENCE_LEVELS = 6
_NUM_WEIGHT_SETS = 8 * _CONFIDENCE_LEVELS**2
_MAX_LOG_ODDS = 12.0
_APM_BINS = 25
_APM_PRIOR = 30.0
_LEARNING_RATE = 0.05
_TRAIN_BATCH_SIZE = 1024
_LOOKUP_BATCH_SIZE = 1 << 16

_BIT_SHIFTS = np.arange(7, -1, -1)


@dataclass(frozen=True)
class ContextConfig:
    """Model configuration. ``orders`` lists the context lengths in ascending order, up to 7."""

    orders: tuple[int, ...] = (1, 2, 3, 4, 5)

    def __post_init__(self):
        if len(self.orders) < 2 or list(self.orders) != sorted(
            set(self.orders) & set(range(8))
        ):
            raise ValueError("orders must be two or more ascending numbers from 0 to 7")

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the APM, weight set usage counts and mixer weights within the flat state."""
        return [(3, 256 * _APM_BINS), (_NUM_WEIGHT_SETS,), self.weights_shape]

    @property
    def weights_shape(self) -> tuple[int, int]:
        """Shape of the mixer weights: (number of orders, number of weight sets)."""
        return len(self.orders), _NUM_WEIGHT_SETS

    def blank_state(self) -> np.ndarray:
        """Return the state of an untrained model, which assigns eight bits to every byte."""
        return np.zeros(sum(map(math.prod, self.shapes)), np.float32)


class ContextCounts:
    """Frequency of each byte after each context of a given ``order``.

    ``grams`` are truncated to that order and sorted, so those sharing a bit prefix are contiguous.
    """

    def __init__(
        self, order: int, grams: Sequence[int] = (), counts: Sequence[int] = ()
    ):
        self.order = order
        self._mask = np.uint64((1 << 8 * (order + 1)) - 1)
        gram_counts = np.asarray(grams, np.uint64) & self._mask, np.asarray(
            counts, np.int64
        )
        self.grams, self.counts = merge_gram_counts([gram_counts])
        self._before = lengths_to_offsets(self.counts)

    def plus(self, grams: np.ndarray, counts: np.ndarray) -> ContextCounts:
        """Return a new instance with the given n-gram counts merged in."""
        combined = np.append(self.grams, grams), np.append(self.counts, counts)
        return ContextCounts(self.order, *combined)

    def of_bits(self, grams: np.ndarray) -> np.ndarray:
        """Return zero and one counts for each bit of each n-gram's last byte, shaped (2, n, 8)."""
        keys, inverse = np.unique(grams & self._mask, return_inverse=True)
        low = self._before[np.searchsorted(self.grams, keys >> 8 << 8)]
        high = self._before[np.searchsorted(self.grams, keys | 0xFF, "right")]
        bit_counts = np.empty((2, len(keys), 8), np.float32)
        for bit_pos, shift in enumerate(_BIT_SHIFTS.tolist()):
            middle = self._before[
                np.searchsorted(self.grams, (keys >> shift | 1) << shift)
            ]
            bit_counts[0, :, bit_pos], bit_counts[1, :, bit_pos] = (
                middle - low,
                high - middle,
            )
            is_one = (keys >> shift & 1) == 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return bit_counts.take(inverse, axis=1)


class _Prediction(NamedTuple):
    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    cells: np.ndarray


class ContextMixer:
    """A context-mixing model backed by a flat state and per-order ``counts`` (empty by default).

    Models can be merged by summing their states and their counts.
    """

    def __init__(
        self,
        config: ContextConfig,
        state: np.ndarray,
        counts: Sequence[ContextCounts] = (),
    ):
        self.contexts, self._state = config, state
        self.counts = counts or [ContextCounts(order) for order in config.orders]
        parts = np.split(state, np.cumsum(list(map(math.prod, config.shapes)))[:-1])
        self._map, self._use, self._weight_sums = map(np.reshape, parts, config.shapes)
        uniform_weight = np.float32(1 / len(config.orders))
        self.weights = np.where(
            self._use > 0, self._weight_sums / np.maximum(self._use, 1), uniform_weight
        )

    def state(self) -> np.ndarray:
        """Return the flat state, with weights scaled by usage so summing states averages them."""
        self._weight_sums[:] = self.weights * self._use
        return self._state

    def learn(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """Train on a chunk, adding its counts last so predictions use only earlier chunks' counts."""
        grad_sq_sums = np.ones_like(self.weights)
        for batch in _strided_slices(len(grams), _LOOKUP_BATCH_SIZE):
            batch_grams = grams[batch]
            sample_weights = counts[batch].astype(np.float32)
            bit_counts = self._evidence(batch_grams)
            for minibatch in _strided_slices(
                len(batch_grams), _TRAIN_BATCH_SIZE, at_least=4
            ):
                prediction = self._predict(
                    batch_grams[minibatch], bit_counts[:, :, minibatch]
                )
                self._adapt(
                    prediction, np.repeat(sample_weights[minibatch], 8), grad_sq_sums
                )
        self.counts = [order_counts.plus(grams, counts) for order_counts in self.counts]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte."""
        totals, expected_ones, errors = self._map.astype(np.float64)
        expected = np.array([expected_ones, totals - expected_ones])
        observed = expected + [errors, -errors]
        ratios = (observed.clip(0) + _APM_PRIOR) / (expected.clip(0) + _APM_PRIOR)
        corrections = np.log(ratios[0] / ratios[1])
        lengths = np.empty(len(grams), np.float32)
        for batch in _contiguous_slices(len(grams), _LOOKUP_BATCH_SIZE):
            prediction = self._predict(grams[batch], self._evidence(grams[batch]))
            error_logits = (prediction.mixed + corrections[prediction.cells]) * (
                1 - 2 * prediction.bits
            )
            lengths[batch] = np.log1p(np.exp(error_logits)).reshape(-1, 8).sum(
                axis=1
            ) / math.log(2)
        return lengths

    def _adapt(
        self,
        prediction: _Prediction,
        sample_weights: np.ndarray,
        grad_sq_sums: np.ndarray,
    ) -> None:
        """Apply one AdaGrad step and update the APM. Modifies ``grad_sq_sums`` in place."""
        expected = sample_weights / (1 + np.exp(-prediction.mixed))
        errors = sample_weights * prediction.bits - expected
        grads = np.array(
            [
                np.bincount(prediction.gates, errors * x, _NUM_WEIGHT_SETS)
                for x in prediction.inputs
            ]
        )
        grad_sq_sums += grads**2
        self.weights += _LEARNING_RATE * grads / np.sqrt(grad_sq_sums)
        self._use += np.bincount(prediction.gates, sample_weights, _NUM_WEIGHT_SETS)
        for totals, increments in zip(self._map, (sample_weights, expected, errors)):
            totals += np.bincount(prediction.cells, increments, len(totals))

    def _evidence(self, grams: np.ndarray) -> np.ndarray:
        """Return the zero and one counts, each indexed by order, n-gram and bit position."""
        return np.stack(
            [order_counts.of_bits(grams) for order_counts in self.counts], axis=1
        )

    def _predict(self, grams: np.ndarray, bit_counts: np.ndarray) -> _Prediction:
        prefixes = (
            ((grams & 0xFF).astype(np.int64) + 256)[:, None] >> _BIT_SHIFTS
        ).reshape(-1)
        bit_contexts, bits = prefixes >> 1, prefixes & 1
        zeros, ones = (bit_counts + _PRIOR_COUNT).reshape(2, len(self.counts), -1)
        inputs = np.log(ones / zeros)
        confidence = np.log(zeros[-2:] + ones[-2:] + 1)
        levels = confidence.clip(max=_CONFIDENCE_LEVELS - 1).astype(np.int64)
        bit_positions = np.tile(np.arange(8), len(grams))
        weight_set_ids = (
            bit_positions * _CONFIDENCE_LEVELS + levels[0]
        ) * _CONFIDENCE_LEVELS + levels[1]
        logits = (self.weights.take(weight_set_ids, axis=1) * inputs).sum(axis=0)
        logits = logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        apm_indices = bit_contexts * _APM_BINS + (logits + _APM_BINS / 2).astype(
            np.int64
        )
        return _Prediction(
            bits.astype(np.float32), inputs, weight_set_ids, logits, apm_indices
        )


class CodeLengthTable:
    """Code length lookup over sorted ``grams`` with a direct-mapped cache; NaN for unknown ones."""

    def __init__(self, grams: np.ndarray, lengths: np.ndarray, cache_bits: int = 22):
        self._known = (grams, lengths)
        self._shift = 64 - cache_bits
        # Every slot is initialized to n-gram 0, which hashes to slot 0, so preload that entry.
        self._grams = np.zeros(1 << cache_bits, np.uint64)
        self._lengths = np.zeros(1 << cache_bits, np.float32)
        self._lengths[:1] = self._search(self._grams[:1])

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        all_lengths = np.empty(len(grams), np.float32)
        for batch in _contiguous_slices(len(grams), _LOOKUP_BATCH_SIZE):
            batch_grams = grams[batch]
            slots = ((batch_grams * GOLDEN_GAMMA) >> self._shift).view(np.int64)
            lengths = self._lengths[slots]
            misses = np.flatnonzero(self._grams[slots] != batch_grams)
            uncached_grams, inverse = np.unique(
                batch_grams[misses], return_inverse=True
            )
            lengths[misses] = self._search(uncached_grams)[inverse]
            self._grams[slots[misses]], self._lengths[slots[misses]] = (
                batch_grams[misses],
                lengths[misses],
            )
            all_lengths[batch] = lengths
        return all_lengths

    def _search(self, query_grams: np.ndarray) -> np.ndarray:
        grams, lengths = self._known
        if not len(grams):
            return np.full(len(query_grams), np.nan, np.float32)
        indices = np.searchsorted(grams, query_grams).clip(max=len(grams) - 1)
        return np.where(grams[indices] == query_grams, lengths[indices], np.nan)


def merge_gram_counts(
    gram_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(grams, counts)`` pairs into sorted distinct n-grams and their total counts."""
    grams, counts = map(np.concatenate, zip(*gram_counts))
    order = np.argsort(grams, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(grams[order]))
    return grams[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _contiguous_slices(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]


def _strided_slices(count: int, size: int, at_least: int = 1) -> list[slice]:
    """Return strided slices of at most ``size`` items, so each samples a sorted array evenly."""
    n_slices = max(-(-count // size), min(count, at_least))
    return [slice(start, None, n_slices) for start in range(n_slices)]
