"""Logistic regression on a sparse sample that fits in memory."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Stop fitting when a step's relative loss improvement is at most this value.
TOLERANCE = 1e-6
LBFGS_HISTORY_SIZE = 10


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _minimize(loss_and_grad: Callable, x: np.ndarray) -> np.ndarray:
    """Minimize a strictly convex, positive function using L-BFGS with backtracking line search."""
    loss, grad = loss_and_grad(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        step, alphas = -grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
        while (trial := loss_and_grad(x + step))[0] > loss + 1e-4 * (grad @ step):
            step = step / 2
        if loss - trial[0] <= TOLERANCE * loss:
            return x + step
        history = [*history, (step, trial[1] - grad)][-LBFGS_HISTORY_SIZE:]
        x, (loss, grad) = x + step, trial


def fit_logistic(
    sparse: SparseRows,
    dense: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights for the sparse and dense features, with a standard normal prior (L2 penalty)."""

    def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sparse_weights, dense_weights = np.split(weights, [sparse.shape[1]])
        logits = sparse.times(sparse_weights) + dense @ dense_weights
        errors = sample_weights * (sigmoid(logits) - targets)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + weights @ weights / 2
        )
        return (
            loss,
            np.concatenate([sparse.transposed_times(errors), errors @ dense]) + weights,
        )

    fitted_weights = _minimize(
        loss_and_grad, np.zeros(sparse.shape[1] + dense.shape[1])
    )
    return fitted_weights[: sparse.shape[1]], fitted_weights[sparse.shape[1] :]
