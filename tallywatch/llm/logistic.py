"""Logistic regression on a small sparse sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Logit magnitude used when all examples of a category belong to one class.
_SATURATION_LOGIT = 20.0


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: ``rows``, ``columns`` and non-negative ``values``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one element per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one element per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        """Return a new matrix with ``values`` appended as the last column."""
        num_rows, num_cols = self.shape
        coo_parts = zip(
            (self.rows, self.columns, self.values),
            (np.arange(num_rows), np.full(num_rows, num_cols), values),
        )
        return SparseMatrix(*map(np.concatenate, coo_parts), (num_rows, num_cols + 1))


def probabilities(features: SparseMatrix, weights: np.ndarray) -> np.ndarray:
    """Return the predicted probability for each row. The last weight is the bias."""
    return 0.5 + 0.5 * np.tanh((features.times(weights[:-1]) + weights[-1]) / 2)


def fit_logistic(
    features: SparseMatrix,
    target: np.ndarray,
    l1: float = 0.1,
    l2: float = 0.001,
    steps: int = 400,
) -> np.ndarray:
    """Fit elastic-net weights to a 0/1 ``target`` (NaN if unlabelled) by accelerated projected gradient descent.

    Feature weights are constrained to be non-negative, so harmless words cannot offset harmful ones.
    Each feature's L1 penalty is scaled by the ratio of its frequency in negative examples to that in positive ones.
    """
    is_labelled = ~np.isnan(target)
    is_positive = target == 1
    weights = np.zeros(features.shape[1] + 1)
    if not is_positive.any() or is_positive.sum() == is_labelled.sum():
        weights[-1] = _SATURATION_LOGIT if is_positive.any() else -_SATURATION_LOGIT
        return weights

    def sum_columns(row_weights: np.ndarray) -> np.ndarray:
        return np.append(features.transposed_times(row_weights), row_weights.sum())

    negative_odds = (sum_columns(is_labelled & ~is_positive) + 1) / (
        sum_columns(is_positive) + 1
    )
    penalty_mask = np.append(np.ones(features.shape[1]), 0)
    # Row sums of the Hessian's upper bound give a safe step size for each weight.
    curvature = (
        sum_columns(is_labelled * (features.times(penalty_mask[:-1]) + 1)) / 4 + l2
    )
    weights[-1] = -np.log(negative_odds[-1])
    lookahead = weights
    for step in range(steps):
        gradient = sum_columns(
            is_labelled * (probabilities(features, lookahead) - is_positive)
        )
        new_weights = (
            lookahead
            - (gradient + penalty_mask * (l1 * negative_odds + l2 * lookahead))
            / curvature
        )
        new_weights[:-1] = np.maximum(new_weights[:-1], 0)
        lookahead = new_weights + step / (step + 3) * (new_weights - weights)
        weights = new_weights
    return weights
