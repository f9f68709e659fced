"""Logistic regression with sparse features and soft labels, fitted on a single partition of the training set."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tremorline.llm.weak_labels import sigmoid

_GRADIENT_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by conjugate gradient, stopping once the residual norm falls to 10% of its initial value."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_norm := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution


def fit_logistic(features: SparseRows, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights by Newton's method, minimizing mean cross-entropy plus the L2 penalty ``ridge / 2 * ||w||^2``."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds) + ridge / 2 * (
            weights @ weights
        )

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        curvature = probabilities * (1 - probabilities) / len(labels)
        return (
            features.transposed_times(curvature * features.times(direction))
            + ridge * direction
        )

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times((probabilities - labels) / len(labels))
            + ridge * weights
        )
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            return weights
        step = _solve_conjugate_gradient(apply_hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss - 0.1 * (gradient @ step):
            step = step / 2
        weights = weights - step
