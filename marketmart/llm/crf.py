"""A linear-chain conditional random field (CRF) with binary labels.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Sequences are concatenated
and processed as one batch, with ``offsets`` marking their boundaries.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Scores are clipped to this magnitude before exponentiation.
_SCORE_LIMIT = 50.0


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF: ``weights`` score label 1, and ``transitions[a, b]`` scores label b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        return self._forward_backward(features, offsets)[0][:, 1].sum(axis=0)

    def _forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return pairwise marginals by (previous label, label, position) and the log partition."""
        scores = self.transitions[:, :, None] * _has_predecessor(offsets)
        scores[:, 1] += features @ self.weights
        potentials = np.exp(scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT))
        forward = _forward_messages(potentials)
        backward = _forward_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
        forward_scores = forward[:, None] * potentials
        pair_scores = forward_scores * backward[None, :]
        return (
            pair_scores / pair_scores.sum(axis=(0, 1)),
            np.log(forward_scores.sum(axis=(0, 1))).sum(),
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float,
    ) -> LinearChainCRF:
        """Maximize the conditional log-likelihood minus ``penalty`` times half the squared L2 norm."""
        transition_mask = _has_predecessor(offsets)
        label_pairs = (2 * np.roll(labels, 1) + labels)[transition_mask]
        observed = np.concatenate(
            [labels @ features, np.bincount(label_pairs, minlength=4)]
        )

        def build_model(parameters: np.ndarray) -> LinearChainCRF:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            pair_marginals, log_partition = build_model(parameters)._forward_backward(
                features, offsets
            )
            expected = [
                pair_marginals[:, 1].sum(axis=0) @ features,
                (pair_marginals @ transition_mask).ravel(),
            ]
            loss = (
                log_partition
                - parameters @ observed
                + penalty * parameters @ parameters / 2
            )
            return loss, np.concatenate(expected) - observed + penalty * parameters

        return build_model(_minimize_lbfgs(loss_and_gradient, np.zeros(len(observed))))


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask that is true everywhere except at the first position of each sequence."""
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask[:-1]


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the normalized forward message into each position, starting from a uniform one.

    Uses a parallel prefix scan: adjacent potentials are multiplied in pairs and the half-length
    chain is solved recursively, so the number of array operations is logarithmic in the length.
    """
    messages = np.full((2, potentials.shape[2]), 0.5)
    if potentials.shape[2] > 1:
        even = potentials[:, :, ::2]
        odd = potentials[:, :, 1::2]
        n_pairs = odd.shape[2]
        reduced = even.copy()
        reduced[:, :, :n_pairs] = np.einsum("abn,bcn->acn", even[:, :, :n_pairs], odd)
        messages[:, ::2] = _forward_messages(reduced / reduced.sum(axis=(0, 1)))
        odd_messages = np.einsum(
            "an,abn->bn", messages[:, : 2 * n_pairs : 2], even[:, :, :n_pairs]
        )
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iterations: int = 80,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iterations):
        direction, alphas = gradient.copy(), []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            direction /= max(1.0, np.linalg.norm(gradient))
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += delta_x * (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            )

        while (expected_decrease := gradient @ direction) > 1e-6 * max(1.0, loss):
            new_loss, new_gradient = objective(x - direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            return x
        history.append((-direction, new_gradient - gradient))
        x = x - direction
        loss = new_loss
        gradient = new_gradient
    return x
