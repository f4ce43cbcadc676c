"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020). The probability that two signatures match in a register equals this similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from marketmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
    split_words,
)

_SHINGLES_PER_MATMUL = 8192


class Shingles(NamedTuple):
    """Sorted distinct shingle hashes and their counts for each text, delimited by ``offsets``."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> Shingles:
        """Build shingles of ``ngram_size`` lowercased words. A shorter or empty text yields one shingle."""
        words, word_offsets = split_words(texts)
        encoded = words.dictionary_encode()
        vocabulary = pc.utf8_lower(encoded.dictionary).cast(pa.binary()).to_numpy(False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        n_words = np.diff(word_offsets)
        padded_offsets = lengths_to_offsets(np.maximum(n_words, ngram_size))
        padded = np.zeros(padded_offsets[-1] + ngram_size, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[
            encoded.indices.to_numpy()
        ]
        ngram_hashes = padded[:-ngram_size]
        for shift in range(1, ngram_size):
            ngram_hashes = mix64(ngram_hashes) + padded[shift : shift - ngram_size]

        n_shingles = np.diff(padded_offsets) - ngram_size + 1
        hashes = ngram_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
        offsets = lengths_to_offsets(n_shingles)
        for start, end in zip(offsets[:-1], offsets[1:]):
            hashes[start:end].sort()
        run_starts = np.flatnonzero(
            run_start_mask(offsets_to_segment_ids(offsets), hashes)
        )
        counts = np.diff(run_starts, append=len(hashes))
        return cls(hashes[run_starts], counts, np.searchsorted(run_starts, offsets))

    def run(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and counts of the text at index ``number``."""
        text_slice = slice(self.offsets[number], self.offsets[number + 1])
        return self.hashes[text_slice], self.counts[text_slice]

    def texts(self, start: int, stop: int) -> Shingles:
        """Return the shingles of the texts in the index range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        text_slice = slice(offsets[0], offsets[-1])
        return Shingles(
            self.hashes[text_slice], self.counts[text_slice], offsets - offsets[0]
        )


def shingle_weights(counts: np.ndarray) -> np.ndarray:
    """Return log-scaled weights, so that a frequently repeated shingle cannot dominate."""
    return 1 + np.log(counts)


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute one signature per text, where each register identifies its earliest-arriving shingle.

    Each shingle's hash seeds a Poisson process with its weight as the rate, and every arrival is
    assigned to a random register. A shingle is pruned once its arrival time exceeds those in all of
    its text's registers, since it can no longer update any. The cost is about one arrival per
    shingle plus ``n_registers * log(n_registers)`` per text.
    """
    # Arrival time is in the high bits and shingle hash in the low bits, so the minimum is the first arrival.
    registers = np.full(
        (len(shingles.offsets) - 1, n_registers), np.iinfo(np.uint64).max, np.uint64
    )
    text_indices = offsets_to_segment_ids(shingles.offsets)
    seeds = shingles.hashes
    inverse_rates = (1 / shingle_weights(shingles.counts)).astype(np.float32)
    last_times = np.zeros(len(seeds), np.float32)
    n_draws = 0
    while len(seeds):
        # Use the same stride schedule for every text so that arrival times round identically.
        stride = 1 + n_draws // 3
        steps = np.arange(n_draws + 1, n_draws + stride + 1, dtype=np.uint64)
        random_bits = mix64(seeds + steps[:, None] * GOLDEN_GAMMA)
        uniform = (
            (random_bits >> 32).astype(np.uint32).astype(np.float32) + 1
        ) * np.float32(2.0**-32)
        times = np.abs(np.log(uniform)) * inverse_rates
        for row in times:
            row += last_times
            last_times = row
        arrivals = times.view(np.uint32).astype(np.uint64) << 32 | seeds & 0xFFFFFFFF
        register_indices = ((random_bits & 0xFFFFFFFF) * n_registers >> 32).view(
            np.int64
        ) + text_indices * n_registers
        np.minimum.at(
            registers.reshape(-1), register_indices.reshape(-1), arrivals.reshape(-1)
        )

        active = np.flatnonzero(arrivals[-1] < registers.max(axis=1)[text_indices])
        text_indices = text_indices[active]
        seeds = seeds[active]
        inverse_rates = inverse_rates[active]
        last_times = last_times[active]
        n_draws += stride
    return registers & 0xFFFFFFFF


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two ``(hashes, counts)`` pairs.

    This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i), which
    reduces to the standard Jaccard index for equal weights. Sorting the shingles by x / y determines
    which argument of each max is larger, so the inner sums become cumulative sums.
    """
    (left_hashes, left_counts), (right_hashes, right_counts) = left, right
    positions = np.searchsorted(right_hashes, left_hashes).clip(
        max=len(right_hashes) - 1
    )
    is_shared = right_hashes[positions] == left_hashes
    all_x = shingle_weights(left_counts)
    all_y = shingle_weights(right_counts)
    x = all_x[is_shared]
    y = all_y[positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_above = all_x.sum() - x.cumsum()
    y_below = all_y.sum() - y.sum() + y.cumsum()
    return float((1 / (x_above / x + y_below / y)).sum())


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Compute pairwise upper bounds on text similarity. The bounds are exact for equal weights.

    If the shared shingles account for fractions p and q of the two texts' weights, the similarity
    is at most 1 / (1 / p + 1 / q - 1). All these fractions come from one blockwise matrix product.
    """
    n_texts = len(shingles.offsets) - 1
    text_indices = offsets_to_segment_ids(shingles.offsets)
    weights = shingle_weights(shingles.counts)
    weights /= np.bincount(text_indices, weights)[text_indices]
    codes = pa.array(shingles.hashes).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]

    overlap = np.zeros((n_texts, n_texts))
    for start in range(0, is_shared.sum(), _SHINGLES_PER_MATMUL):
        block_indices = np.flatnonzero(
            (columns >= start) & (columns < start + _SHINGLES_PER_MATMUL)
        )
        block_weights = np.zeros(
            (n_texts, columns[block_indices].max() - start + 1), np.float32
        )
        block_weights[text_indices[block_indices], columns[block_indices] - start] = (
            weights[block_indices]
        )
        overlap += block_weights @ np.sign(block_weights).T
    overlap_product = overlap * overlap.T
    return overlap_product / np.maximum(
        overlap + overlap.T - overlap_product, np.finfo(float).tiny
    )
