"""A second-order factorization machine (Rendle, 2010) for binary classification of sparse rows.

Each feature has a linear weight and a low-rank vector of latent factors. The interaction weight of
two features is the dot product of their vectors, so no explicit feature crosses are needed.
"""

import math
from dataclasses import dataclass

import numpy as np

from tapeworks.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)

RANK = 8
EPOCHS = 3
_MIN_STEPS = 300
_BATCH_ROWS = 16
_WEIGHT_RATE, _FACTOR_RATE = 0.5, 0.1
_WEIGHT_DECAY, _FACTOR_DECAY = 1e-4, 1e-3
_INIT_SCALE = 0.02
_INITIAL_ACCUMULATOR = 0.1


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` spans ``edges[i]:edges[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``row_indices``, in the given order."""
        lengths = self.edges[row_indices + 1] - self.edges[row_indices]
        offsets = lengths_to_offsets(lengths)
        entry_indices = np.arange(offsets[-1]) + np.repeat(
            self.edges[row_indices] - offsets[:-1], lengths
        )
        return SparseRows(
            self.features[entry_indices], self.values[entry_indices], offsets
        )


class FactorizationMachine:
    """A binary classifier with a global ``bias`` and per-feature ``weights`` and ``factors``."""

    def __init__(self, features: int, rank: int = RANK):
        self.bias = np.zeros(1, np.float32)
        self.weights = np.zeros(features, np.float32)
        self.factors = np.zeros((features, rank), np.float32)

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        return self._forward(rows)[0]

    def fit(self, rows: SparseRows, labels: np.ndarray, epochs: int = EPOCHS) -> None:
        """Minimise the logistic loss with AdaGrad. Training is deterministic."""
        if not len(labels):
            return
        rng = np.random.default_rng(0)
        # Skip factors for features that occur only once, since they would overfit that row.
        is_recurring = np.bincount(rows.features, minlength=len(self.weights)) > 1
        shape = np.count_nonzero(is_recurring), self.factors.shape[1]
        self.factors[is_recurring] = _INIT_SCALE * rng.standard_normal(
            shape, np.float32
        )
        bias_optimizer = _AdaGrad(self.bias, _WEIGHT_RATE, 0)
        weight_optimizer = _AdaGrad(self.weights, _WEIGHT_RATE, _WEIGHT_DECAY)
        factor_optimizer = _AdaGrad(self.factors, _FACTOR_RATE, _FACTOR_DECAY)

        steps_per_epoch = math.ceil(len(labels) / _BATCH_ROWS)
        for _ in range(max(epochs, math.ceil(_MIN_STEPS / steps_per_epoch))):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), steps_per_epoch
            ):
                batch = rows.take(batch_indices)
                log_odds, scaled_factors, factor_sums = self._forward(batch)
                errors = sigmoid(log_odds) - labels[batch_indices]
                row_ids = offsets_to_segment_ids(batch.edges)
                linear_grads = errors[row_ids] * batch.values
                entry_grads = np.vstack(
                    [
                        linear_grads,
                        linear_grads * (factor_sums[:, row_ids] - scaled_factors),
                    ]
                )
                feature_ids, inverse = np.unique(batch.features, return_inverse=True)
                gradients = np.stack(
                    [np.bincount(inverse, grads) for grads in entry_grads], axis=1
                )
                bias_optimizer.step(0, errors.sum())
                weight_optimizer.step(feature_ids, gradients[:, 0])
                factor_optimizer.step(
                    feature_ids[is_recurring[feature_ids]],
                    gradients[is_recurring[feature_ids], 1:],
                )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score rows in linear time: pairwise terms total (squared sum - sum of squares) / 2."""
        scaled_factors = (
            self.factors.take(rows.features, axis=0) * rows.values[:, None]
        ).T
        factor_sums = sum_segments(scaled_factors, rows.edges)
        squared_norms = np.einsum("fc,fc->c", scaled_factors, scaled_factors)
        unary_terms = self.weights[rows.features] * rows.values - squared_norms / 2
        return (
            self.bias
            + sum_segments(unary_terms, rows.edges)
            + (factor_sums**2).sum(axis=0) / 2,
            scaled_factors,
            factor_sums,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds.astype(np.float64)))


class _AdaGrad:
    """A sparse AdaGrad optimizer that updates selected rows of ``parameters`` in place."""

    def __init__(
        self, parameters: np.ndarray, learning_rate: float, weight_decay: float
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._decay = weight_decay
        self._squares = np.full_like(parameters, _INITIAL_ACCUMULATOR)

    def step(self, indices: np.ndarray | int, gradient: np.ndarray) -> None:
        current = self._parameters[indices]
        gradient = gradient + self._decay * current
        accumulator = self._squares[indices] = self._squares[indices] + gradient**2
        self._parameters[indices] = current - self._rate * gradient / np.sqrt(
            accumulator
        )
