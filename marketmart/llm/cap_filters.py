"""Spherical-cap locality-sensitive filters whose directions are codewords of random product codes.

See Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching with
Applications to Lattice Sieving" (2016). A unit vector passes a filter if its inner product with the
filter's direction is at least ``height``. Each code rotates the space and splits it into three
blocks, each with a small codebook of random unit vectors. A direction combines one vector from each
block, so evaluating millions of filters takes only a few hundred inner products.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from marketmart.llm.arrays import mix64

_NUM_BLOCKS = 3
_FILTERS_PER_CODE = 1.0
# Target number of unrelated vectors that pass each filter, regardless of table size.
_RANDOM_MATCH_RATE = 0.02
# Lower-dimensional vectors are zero-padded, which preserves angles.
_MIN_DIMENSIONS = 12
_CALIBRATION_PAIRS = 4000

ProductCode = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SphericalCapFilters:
    """Independent product codes with ``words`` vectors per block, all derived from ``seed``."""

    dimensions: int
    words: int
    height: float
    seed: int
    n_codes: int = 0

    @classmethod
    def design(
        cls,
        dimensions: int,
        n_vectors: int,
        cosine: float,
        recall: float,
        seed: int = 0,
    ) -> SphericalCapFilters:
        """Size the caps for ``n_vectors`` and add codes until pairs at ``cosine`` reach ``recall``.

        Recall is measured on random pairs with exactly that cosine similarity. The codes are
        randomly rotated, so the estimate holds for any data, and recall is higher for closer pairs.
        """
        if not (0 < cosine <= 1 and 0 < recall < 1):
            raise ValueError("the cosine must lie in (0, 1] and the recall in (0, 1)")
        dimensions = max(dimensions, _MIN_DIMENSIONS)
        angle = math.acos(cosine)
        radii = np.linspace(0, math.pi, 20_001)[1:]
        angle_cdf = np.cumsum(np.sin(radii) ** (dimensions - 2))
        angle_cdf /= angle_cdf[-1]
        radius = np.interp(_RANDOM_MATCH_RATE / max(n_vectors, 100), angle_cdf, radii)
        # In low dimensions this cap could be too narrow to contain both vectors of a similar pair.
        radius = max(radius, min(2.5 * angle, np.interp(0.01, angle_cdf, radii)))
        codebook_size = math.ceil(
            (_FILTERS_PER_CODE / np.interp(radius, radii, angle_cdf))
            ** (1 / _NUM_BLOCKS)
        )
        filters = cls(dimensions, codebook_size, math.cos(radius), seed)

        anchors, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _CALIBRATION_PAIRS, dimensions)
        )
        anchors = _l2_normalize(anchors)
        orthogonal = _l2_normalize(
            orthogonal - anchors * np.vecdot(anchors, orthogonal)[:, None]
        )
        neighbors = cosine * anchors + math.sin(angle) * orthogonal
        missed_pairs = np.array([anchors, neighbors])
        for code_index in itertools.count():
            if missed_pairs.shape[1] <= (1 - recall) * _CALIBRATION_PAIRS:
                return replace(filters, n_codes=code_index)
            code = filters.code(code_index)
            decoded = (filters.decode(code, vectors) for vectors in missed_pairs)
            collisions = np.intersect1d(
                *(codewords * _CALIBRATION_PAIRS + rows for rows, codewords in decoded)
            )
            missed_pairs = np.delete(
                missed_pairs, collisions % _CALIBRATION_PAIRS, axis=1
            )

    def code(self, code_index: int) -> ProductCode:
        """Generate a product code: each block's subspace basis and codebook, as column vectors."""
        rng = np.random.default_rng([self.seed, self.dimensions, code_index])
        rotation = np.linalg.qr(rng.normal(size=(self.dimensions, self.dimensions))).Q
        return [
            (
                basis,
                _l2_normalize(rng.normal(size=(self.words, basis.shape[1]))).T
                / math.sqrt(_NUM_BLOCKS),
            )
            for basis in np.array_split(rotation, _NUM_BLOCKS, axis=1)
        ]

    def decode(
        self, code: ProductCode, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode unit vectors into the rows and codewords with inner product >= ``height``.

        A partial codeword is pruned unless the best scores of the remaining blocks would bring it
        to the threshold, so every explored branch yields a match.
        """
        scores = [
            vectors @ basis[: vectors.shape[1]] @ codebook for basis, codebook in code
        ]
        max_scores = [score.max(axis=1) for score in scores]
        slack = sum(max_scores) - self.height
        rows = np.arange(len(vectors))
        codewords = np.zeros(len(vectors), np.int64)
        for score, max_score in zip(scores, max_scores):
            remaining_slack = score[rows] + (slack - max_score[rows])[:, None]
            branches, codebook_indices = np.nonzero(remaining_slack >= 0)
            rows = rows[branches]
            codewords = codewords[branches] * self.words + codebook_indices
            slack = remaining_slack[branches, codebook_indices]
        return rows, codewords

    @cached_property
    def _codes(self) -> list[ProductCode]:
        return [self.code(code_index) for code_index in range(self.n_codes)]

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit filter ID for each filter a non-zero vector passes."""
        unit_vectors = _l2_normalize(vectors)
        rows = []
        filter_ids = []
        for code_index, code in enumerate(self._codes):
            matched_rows, codewords = self.decode(code, unit_vectors)
            salt = np.uint64(vectors.shape[1] << 32 | code_index)
            rows.append(matched_rows)
            filter_ids.append(
                mix64(mix64(codewords.view(np.uint64)) + salt).view(np.int64)
            )
        return np.concatenate(rows), np.concatenate(filter_ids)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
