"""L2-regularised (ridge) logistic regression on an in-memory sparse matrix."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_NEWTON_STEPS = 30
_MAX_CG_STEPS = 25
# Accumulate products in batches to avoid temporary arrays as large as the matrix.
_ENTRIES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[0])
        for rows, columns, values in self._steps():
            np.add.at(sums, rows, values * weights.take(columns))
        return sums

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        sums = np.zeros(self.shape[1])
        for rows, columns, values in self._steps():
            np.add.at(sums, columns, values**power * row_weights.take(rows))
        return sums

    def with_only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return a copy with all columns outside ``column_mask`` set to zero."""
        entry_mask = column_mask[self.columns]
        return SparseRows(
            self.rows[entry_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.shape,
        )

    def beside(self, dense: np.ndarray) -> "WidenedRows":
        return WidenedRows(self, dense)

    def _steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, len(self.values), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            yield self.rows[batch], self.columns[batch], self.values[batch].astype(
                float
            )


@dataclass(frozen=True)
class WidenedRows:
    """Zero-copy horizontal stack of a sparse matrix (left) and a dense matrix (right)."""

    sparse: SparseRows
    dense: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.dense), self.sparse.shape[1] + self.dense.shape[1]

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse_weights, dense_weights = np.split(weights, [self.sparse.shape[1]])
        return self.sparse.times(sparse_weights) + (self.dense * dense_weights).sum(
            axis=1
        )

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        dense_sums = (self.dense.T**power * row_weights).sum(axis=1)
        return np.append(self.sparse.column_sums(row_weights, power), dense_sums)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    features: WidenedRows, targets: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that predict ``targets`` on the rows in ``train_mask``, using a truncated Newton method."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = features.times(weights)
        return (np.logaddexp(0, margins) - targets * margins)[
            train_mask
        ].sum() + penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    loss = compute_loss(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(features.times(weights))
        gradient = (
            features.column_sums((probabilities - targets) * train_mask)
            + penalty * weights
        )
        step = _solve_newton_step(
            features,
            probabilities * (1 - probabilities) * train_mask,
            penalty,
            gradient,
        )
        if gradient @ step <= 1e-3 * loss:
            break
        while (new_loss := compute_loss(weights - step)) > loss:
            step /= 2
        weights, loss = weights - step, new_loss
    return weights


def _solve_newton_step(
    features: WidenedRows, curvatures: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve the Newton system by conjugate gradients, preconditioned with the Hessian diagonal."""
    diagonal = features.column_sums(curvatures, power=2) + penalty
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / diagonal
    error = initial_error = residual @ direction
    for _ in range(_MAX_CG_STEPS):
        if error <= 1e-2 * initial_error:
            break
        hessian_product = (
            features.column_sums(curvatures * features.times(direction))
            + penalty * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        prev_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / prev_error * direction
    return step
