"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling probabilities, capped at one.

A cell is a combination of one value from each dimension. Every value has a factor, and a cell's probability is the
product of its values' factors, capped at one. Only the factors are updated; cells are only aggregated, so they can be
local or distributed. Factors are stored in log space: +inf takes all of a value's remaining tokens, -inf takes none of
them, and NaN excludes the value entirely.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Factors = Sequence[np.ndarray]

# Maximum change to a log factor in a single update.
_MAX_STEP = 20.0
# A log probability this far below zero underflows to a probability of exactly zero.
_UNDERFLOW = 1000.0


class MarginalSums(NamedTuple):
    """Token totals for each value of a dimension.

    `forced` counts cells included by an infinite factor, `possible` cells not excluded by one, and `full` cells with
    probability one. `partial` is the expected token count from cells with probability below one.
    """

    forced: np.ndarray
    possible: np.ndarray
    full: np.ndarray
    partial: np.ndarray

    @property
    def expected(self) -> np.ndarray:
        return self.full + self.partial


class RakingResult(NamedTuple):
    """The fitted factor, target token count and expected token count for each dimension and value."""

    factors: list[np.ndarray]
    targets: list[np.ndarray]
    expected: list[np.ndarray]


def log_weights(factors: Factors, values: Sequence[np.ndarray]) -> np.ndarray:
    """Sum each cell's log factors. Any NaN factor gives -inf; otherwise the first infinite factor takes precedence."""
    total = np.zeros(len(values[0]))
    for dim_factors, indices in zip(factors, values, strict=True):
        np.add(
            total,
            dim_factors[indices],
            out=total,
            where=np.isfinite(total) | np.isnan(dim_factors[indices]),
        )
    return np.where(np.isnan(total), -np.inf, total)


def sum_cells(
    values: Sequence[np.ndarray], tokens: np.ndarray, dimension: int, factors: Factors
) -> MarginalSums:
    weights = log_weights(factors, values)
    fractions = (
        weights == np.inf,
        weights > -np.inf,
        weights >= 0,
        np.exp(np.minimum(weights, 0)) * (weights < 0),
    )
    return MarginalSums(
        *(
            np.bincount(values[dimension], tokens * frac, len(factors[dimension]))
            for frac in fractions
        )
    )


def allocate_budget(
    weights: np.ndarray, low: np.ndarray, high: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights` within the bounds, redistributing any excess to other values.

    The targets sum to the budget unless the bounds make that infeasible. A zero-weight value gets its lower bound.
    """
    caps = np.where(weights > 0, high, low)
    if caps.sum() <= budget or low.sum() >= budget:
        return caps if caps.sum() <= budget else low
    min_scale = 0.0
    max_scale = (high[weights > 0] / weights[weights > 0]).max()
    while min_scale < (mid_scale := (min_scale + max_scale) / 2) < max_scale:
        under_budget = np.clip(mid_scale * weights, low, high).sum() < budget
        min_scale, max_scale = (
            (mid_scale, max_scale) if under_budget else (min_scale, mid_scale)
        )
    return np.clip(max_scale * weights, low, high)


def rake(
    marginals_fn: Callable[[int, Factors], MarginalSums],
    weights: Sequence[np.ndarray],
    budget: float,
    tolerance: float,
) -> RakingResult:
    """Fit the factors to a token `budget`, allocated according to each dimension's target `weights`.

    Exhausted and excluded values are fixed first, one dimension at a time, each constrained by the earlier ones.
    Iteration stops when the total error is within `tolerance * budget` or stops improving, so conflicting targets
    also terminate. In that case the first dimension's targets are met, and `expected` shows what the others achieve.
    """
    factors = [np.where(w > 0, 0.0, np.nan) for w in weights]
    targets = []
    free_masks = []
    for dimension, dim_weights in enumerate(weights):
        low, high, *_ = marginals_fn(dimension, factors)
        targets.append(
            allocate_budget(
                dim_weights, low, high, targets[0].sum() if targets else budget
            )
        )
        free_masks.append((low < targets[-1]) & (targets[-1] < high))
        factors[dimension] += np.select(
            [free_masks[-1], targets[-1] <= low], [0.0, -np.inf], np.inf
        )

    def rescale(dimension: int) -> float:
        """Scale a dimension's factors towards its targets and return its absolute token error before the update."""
        marginals = marginals_fn(dimension, factors)
        dim_targets = targets[dimension]
        residuals = np.where(
            free_masks[dimension],
            np.clip(dim_targets, marginals.forced, marginals.possible)
            - marginals.expected,
            0,
        )
        # Cells at probability one cannot increase, so the rest cover a deficit. A surplus reduces all unforced cells.
        adjustable_tokens = np.where(
            residuals > 0, marginals.partial, marginals.expected - marginals.forced
        )
        ratio = 1 + np.divide(
            residuals,
            adjustable_tokens,
            out=np.zeros(len(residuals)),
            where=adjustable_tokens > 0,
        )
        factors[dimension] += np.log(
            np.clip(ratio, np.exp(-_MAX_STEP), np.exp(_MAX_STEP))
        )
        return np.abs(residuals).sum()

    prev_error, abs_tol = np.inf, tolerance * budget
    while (
        error := sum(map(rescale, reversed(range(len(weights)))))
    ) > abs_tol and prev_error - error > abs_tol / 100:
        prev_error = error
    # Clip infinite factors in later dimensions to large finite values so the first dimension can override them.
    for dimension in reversed(range(1, len(weights))):
        clip_bound = _UNDERFLOW + 2 * sum(
            np.abs(f[np.isfinite(f)]).max(initial=0) for f in factors
        )
        factors[dimension] = factors[dimension].clip(-clip_bound, clip_bound)
    _bisect_first_dimension(marginals_fn, factors, targets[0], abs_tol)
    return RakingResult(
        factors,
        targets,
        [
            marginals_fn(dimension, factors).expected
            for dimension in range(len(weights))
        ],
    )


def _bisect_first_dimension(
    marginals_fn: Callable[[int, Factors], MarginalSums],
    factors: list[np.ndarray],
    targets: np.ndarray,
    abs_tol: float,
) -> None:
    """Fit the first dimension in place by bisection, which works even if conflicting targets made factors diverge."""
    low = np.full(len(targets), -np.inf)
    high = np.full(len(targets), np.inf)
    max_step = 1.0
    while (
        np.abs(
            residuals := (targets - marginals_fn(0, factors).expected)
            * np.isfinite(factors[0])
        ).sum()
        > abs_tol
    ):
        unconverged = np.flatnonzero(residuals)
        low = np.where(residuals > 0, factors[0], low)
        high = np.where(residuals < 0, factors[0], high)
        max_step = 2 * max_step
        current = factors[0][unconverged]
        candidate = np.clip(
            (low[unconverged] + high[unconverged]) / 2,
            current - max_step,
            current + max_step,
        )
        if np.array_equal(candidate, current):
            return
        factors[0][unconverged] = candidate
