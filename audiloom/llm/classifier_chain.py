"""Classifier chains of sparse logistic models (Read, Pfahringer, Holmes and Frank, 2009).

Categories are predicted in a fixed order, and each model takes the probabilities of the preceding categories as extra
features. Training uses out-of-fold probabilities, so later models learn how reliable they are on unseen rows.
"""

from dataclasses import dataclass

import numpy as np

from audiloom.llm.arrays import sigmoid

L1_PENALTY = 0.3
L2_PENALTY = 0.02
TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )

    def only(self, row_mask: np.ndarray) -> "SparseMatrix":
        """Return the rows where `row_mask` is true."""
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return SparseMatrix(
            rows,
            self.columns[entry_mask],
            self.values[entry_mask],
            int(row_mask.sum()),
            self.width,
        )

    def scaled(self, factors: np.ndarray) -> "SparseMatrix":
        """Return the matrix with each column multiplied by its factor."""
        values = self.values * factors[self.columns]
        nonzero = values != 0
        return SparseMatrix(
            self.rows[nonzero],
            self.columns[nonzero],
            values[nonzero],
            self.height,
            self.width,
        )

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        rows = np.append(self.rows, np.arange(self.height))
        columns = np.append(self.columns, np.full(self.height, self.width))
        return SparseMatrix(
            rows, columns, np.append(self.values, values), self.height, self.width + 1
        )


def fit_logistic(features: SparseMatrix, labels: np.ndarray) -> np.ndarray:
    """Fit elastic-net logistic regression by coordinate descent until a sweep's relative gain is below `TOLERANCE`."""
    weights = np.zeros(features.width)
    margins = np.zeros(features.height)
    column_offsets = np.searchsorted(features.columns, np.arange(features.width + 1))
    previous_loss = np.inf
    while True:
        penalty = (
            L1_PENALTY * np.abs(weights).sum() + L2_PENALTY / 2 * weights @ weights
        )
        loss = (np.logaddexp(0, margins) - labels * margins).sum() + penalty
        if previous_loss - loss <= TOLERANCE * loss:
            return weights
        previous_loss = loss
        abs_gradient = np.abs(features.column_sums(sigmoid(margins) - labels))
        active_set = np.flatnonzero((weights != 0) | (abs_gradient > L1_PENALTY))
        for column in active_set[np.argsort(-abs_gradient[active_set], kind="stable")]:
            entries = slice(column_offsets[column], column_offsets[column + 1])
            rows = features.rows[entries]
            values = features.values[entries]
            step = _newton_step(
                weights[column], values, sigmoid(margins[rows]), labels[rows]
            )
            weights[column] += step
            margins[rows] += step * values


def predict_out_of_fold(
    features: SparseMatrix, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the labelled rows of the other folds."""
    probabilities = np.zeros(features.height)
    for fold in np.unique(folds):
        train_mask = (folds != fold) & ~np.isnan(labels)
        weights = fit_logistic(features.only(train_mask), labels[train_mask])
        probabilities[folds == fold] = sigmoid(features.times(weights))[folds == fold]
    return probabilities


def fit_chain(
    features: SparseMatrix, labels: np.ndarray, folds: np.ndarray
) -> list[np.ndarray]:
    """Fit one model per column of `labels` and return their weights. Labels are 0, 1, or NaN for unknown."""
    chain = []
    for targets in labels.T:
        is_labelled = ~np.isnan(targets)
        chain.append(fit_logistic(features.only(is_labelled), targets[is_labelled]))
        if len(chain) < labels.shape[1]:
            features = features.with_column(
                predict_out_of_fold(features, targets, folds)
            )
    return chain


def predict_chain(chain: list[np.ndarray], features: SparseMatrix) -> list[np.ndarray]:
    """Return the predicted probabilities of all rows for each category, in chain order."""
    predictions = []
    for weights in chain:
        predictions.append(sigmoid(features.times(weights)))
        features = features.with_column(predictions[-1])
    return predictions


def _newton_step(
    weight: float, values: np.ndarray, probabilities: np.ndarray, labels: np.ndarray
) -> float:
    """Return the update for one weight, clipped to [-1, 1] because the curvature vanishes for confident predictions."""
    curvature = values**2 @ (probabilities * (1 - probabilities)) + L2_PENALTY
    newton_weight = (
        weight - (values @ (probabilities - labels) + L2_PENALTY * weight) / curvature
    )
    soft_thresholded = np.sign(newton_weight) * max(
        abs(newton_weight) - L1_PENALTY / curvature, 0.0
    )
    return min(max(soft_thresholded - weight, -1.0), 1.0)
