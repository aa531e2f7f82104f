"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of a row are an intercept plus one lookup table value per feature and per selected feature pair.
The tables are learned by cyclic boosting: for each term in turn, a tree with at most four leaves is fitted to
that term's bins alone, scaled by the learning rate and added to the term's table.
"""

import json
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from audiloom.llm.arrays import sigmoid

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Training stops when a cycle reduces the mean log loss by less than `tolerance`.

    A split must gain `min_evidence` times the expected gain on pure noise, so uninformative features stay flat.
    """

    bins: int = 128
    pairs: int = 6
    learning_rate: float = 0.05
    leaf_penalty: float = 0.01
    min_evidence: float = 10.0
    tolerance: float = 1e-5


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: `edges` holds each feature's bin edges, and `tables` each term's log-odds per bin."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to each row's log-odds, with shape (terms, rows)."""
        bins = _bin_features(self.edges, features)
        return np.stack(
            [table[tuple(bins[list(term)])] for term, table in self.tables.items()]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.contributions(features).sum(axis=0))

    def to_json(self) -> str:
        tables = [[term, table.tolist()] for term, table in self.tables.items()]
        return json.dumps(
            {
                "intercept": self.intercept,
                "edges": [e.tolist() for e in self.edges],
                "tables": tables,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        payload = json.loads(text)
        tables = {tuple(term): np.array(table) for term, table in payload["tables"]}
        return cls(
            payload["intercept"],
            [np.array(edges) for edges in payload["edges"]],
            tables,
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts a probability of 0.5.
    """
    edges = [_compute_bin_edges(column, config.bins) for column in features.T]
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    booster = _Booster(
        _bin_features(edges, features),
        [len(feature_edges) + 1 for feature_edges in edges],
        labels,
        intercept,
        config,
    )
    tables = booster.boost([(feature,) for feature in range(len(edges))])
    pairs = sorted(
        combinations(range(len(edges)), 2),
        key=booster.interaction_strength,
        reverse=True,
    )
    return AdditiveModel(
        intercept, edges, tables | booster.boost(pairs[: config.pairs])
    )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges at midpoints between adjacent values: half at quantiles and half in the widest gaps.

    Quantiles alone would put a small cluster of outliers in the same bin as the nearest inliers.
    """
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    if not len(gaps):
        return np.empty(0)
    quantile_indices = len(gaps) * np.arange(1, num_bins // 2) // (num_bins // 2)
    edge_indices = np.append(
        quantile_indices, np.argsort(-gaps, kind="stable")[: num_bins // 2]
    )
    return np.unique(sorted_values[edge_indices] + gaps[edge_indices] / 2)


def _bin_features(edges: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, features.T, strict=True)
        ]
    )


class _Booster:
    """Cyclic boosting state: the binned training rows and their current log-odds."""

    def __init__(
        self,
        bins: np.ndarray,
        bins_per_feature: list[int],
        labels: np.ndarray,
        intercept: float,
        config: BoostingConfig,
    ):
        self._bins = bins
        self._sizes = bins_per_feature
        self._labels = labels
        self._margins = np.full(len(labels), intercept)
        self._boosting = config

    def boost(self, terms: list[Term]) -> dict[Term, np.ndarray]:
        tables = {
            term: np.zeros([self._sizes[feature] for feature in term]) for term in terms
        }
        previous_loss = np.inf
        while previous_loss - (loss := self._loss()) >= self._boosting.tolerance:
            previous_loss = loss
            min_gain = self._boosting.min_evidence * self._noise()
            for term, table in tables.items():
                fit_tree = self._feature_tree if len(term) == 1 else self._pair_tree
                step = self._boosting.learning_rate * fit_tree(
                    self._histogram(term), min_gain
                )
                table += step
                self._margins += step[tuple(self._bins[list(term)])]
        return tables

    def interaction_strength(self, pair: Term) -> float:
        """Return the score of the best four-quadrant split of a feature pair's grid."""
        return float(self._quadrant_worth(self._histogram(pair)).max())

    def _loss(self) -> float:
        losses = np.logaddexp(0, self._margins) - self._labels * self._margins
        return losses.sum() / max(len(losses), 1)

    def _noise(self) -> float:
        """Estimate the expected gain of a random split: the sum of squared residuals over the Hessian sum."""
        probs = sigmoid(self._margins)
        return np.sum((self._labels - probs) ** 2) / (
            probs @ (1 - probs) + self._boosting.leaf_penalty
        )

    def _histogram(self, term: Term) -> np.ndarray:
        """Return the residual and Hessian sums for each cell of the term's grid, stacked on the first axis."""
        shape = [self._sizes[feature] for feature in term]
        cell_indices = np.ravel_multi_index(tuple(self._bins[list(term)]), shape)
        probs = sigmoid(self._margins)
        sums = [
            np.bincount(cell_indices, weights, np.prod(shape))
            for weights in (self._labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, [2, *shape])

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self._boosting.leaf_penalty)

    def _quadrant_worth(self, histogram: np.ndarray) -> np.ndarray:
        """Score the four-quadrant split immediately after each cell of a feature pair's grid."""
        top_left = histogram.cumsum(axis=1).cumsum(axis=2)
        top = top_left[:, :, -1:]
        left = top_left[:, -1:, :]
        total = top_left[:, -1:, -1:]
        return sum(
            map(
                self._worth,
                (
                    top_left,
                    top - top_left,
                    left - top_left,
                    total - top - left + top_left,
                ),
            )
        )

    def _leaf(self, histogram: np.ndarray) -> np.ndarray:
        """Return a leaf's Newton step, repeated for each of its cells."""
        return np.full(
            histogram.shape[1:],
            histogram[0].sum() / (histogram[1].sum() + self._boosting.leaf_penalty),
        )

    def _feature_tree(
        self, histogram: np.ndarray, min_gain: float, depth: int = 2
    ) -> np.ndarray:
        """Fit a greedy regression tree over the bins of one feature."""
        left_sums = histogram.cumsum(axis=1)
        gains = (
            self._worth(left_sums)
            + self._worth(left_sums[:, -1:] - left_sums)
            - self._worth(left_sums[:, -1])
        )
        if not depth or gains.max() <= min_gain:
            return self._leaf(histogram)
        children = np.split(histogram, [gains.argmax() + 1], axis=1)
        return np.concatenate(
            [self._feature_tree(child, min_gain, depth - 1) for child in children]
        )

    def _pair_tree(self, histogram: np.ndarray, min_gain: float) -> np.ndarray:
        """Fit the best four-quadrant split of a feature pair.

        Both split points are chosen jointly, since in a pure interaction neither has any gain on its own.
        """
        scores = self._quadrant_worth(histogram)
        if scores.max() - scores[-1, -1] <= 2 * min_gain:
            return self._leaf(histogram)
        row, column = np.unravel_index(scores.argmax(), scores.shape)
        halves = np.split(histogram, [row + 1], axis=1)
        return np.block(
            [
                [
                    self._leaf(quadrant)
                    for quadrant in np.split(half, [column + 1], axis=2)
                ]
                for half in halves
            ]
        )
