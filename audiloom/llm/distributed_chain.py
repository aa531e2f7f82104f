"""Distributed training of a classifier chain, without collecting rows to the driver.

The models and penalties match `classifier_chain`. Each optimizer step is one aggregation over all rows, producing a
gradient and a Hessian diagonal entry per feature. A category's full model and its per-fold models share the same scans.
"""

import pickle
from collections import deque
from collections.abc import Callable, Generator, Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from audiloom.llm.arrays import sigmoid
from audiloom.llm.classifier_chain import (
    L1_PENALTY,
    L2_PENALTY,
    TOLERANCE,
    SparseMatrix,
)

HISTORY_SIZE = 20
# A fit has converged when the relative loss improvement over this many steps is below `TOLERANCE`.
CONVERGENCE_STEPS = 3

# The `fit_chain` arguments for a batch of rows: features, labels and folds.
Examples = tuple[SparseMatrix, np.ndarray, np.ndarray]


def fit_distributed_chain(
    df: DataFrame,
    examples: Callable[[pa.RecordBatch], Examples],
    num_features: int,
    num_categories: int,
    num_folds: int,
) -> list[np.ndarray]:
    """Distributed `fit_chain`. `examples` converts a batch to `num_features` features, labels and zero-based folds."""
    blocks = df.mapInArrow(
        partial(_serialize_batches, examples), "block binary"
    ).rdd.map(lambda row: row.block)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        chain, held_out = [], []
        for category in range(num_categories):
            num_models = 1 + num_folds if category < num_categories - 1 else 1
            full_weights, *fold_weights = _fit_category(
                blocks, held_out, num_features + category, num_models
            )
            chain.append(full_weights)
            held_out.append(fold_weights)
        return chain
    finally:
        blocks.unpersist()


def _serialize_batches(
    examples: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pickle each batch into a single value so that repeated training scans avoid row-by-row decoding."""
    for features, labels, folds in map(examples, batches):
        yield pa.record_batch(
            [pa.array([pickle.dumps((vars(features), labels, folds))])], ["block"]
        )


def _fit_category(
    blocks: RDD, held_out: list[list[np.ndarray]], num_features: int, num_models: int
) -> list[np.ndarray]:
    """Return weights fitted on all rows, then with each fold held out. `held_out` has earlier categories' fold weights."""
    optimizers = {model: _minimize_owlqn(num_features) for model in range(num_models)}
    weights = [next(optimizer) for optimizer in optimizers.values()]
    while optimizers:
        trials = {model: weights[model] for model in optimizers}
        loss_terms = blocks.map(
            partial(_compute_loss_terms, held_out, trials)
        ).treeReduce(np.add)
        for model, model_terms in zip(trials, loss_terms, strict=True):
            try:
                weights[model] = optimizers[model].send(model_terms)
            except StopIteration as stop:
                weights[model] = stop.value
                del optimizers[model]
    return weights


def _compute_loss_terms(
    held_out: list[list[np.ndarray]], trials: dict[int, np.ndarray], block: bytes
) -> np.ndarray:
    """Return one row of loss, gradient and Hessian diagonal per model in `trials`. Model n holds out fold n - 1."""
    matrix_fields, labels, folds = pickle.loads(block)
    features, terms = SparseMatrix(**matrix_fields), []
    for fold_weights in held_out:
        margins = np.stack([features.times(weights) for weights in fold_weights])
        features = features.with_column(sigmoid(margins[folds, np.arange(len(folds))]))
    is_labelled = ~np.isnan(labels[:, len(held_out)])
    targets = labels[:, len(held_out)] == 1
    squared_features = replace(features, values=features.values**2)
    for model, weights in trials.items():
        train_mask = is_labelled & (folds != model - 1)
        margins = features.times(weights)
        probs = sigmoid(margins)
        loss = (np.logaddexp(0, margins) - targets * margins)[train_mask].sum()
        gradient = features.column_sums(train_mask * (probs - targets))
        terms.append(
            np.concatenate(
                [
                    [loss],
                    gradient,
                    squared_features.column_sums(train_mask * probs * (1 - probs)),
                ]
            )
        )
    return np.stack(terms)


def _minimize_owlqn(num_features: int) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Run OWL-QN (Andrew and Gao, 2007), yielding trial weights and receiving their `_compute_loss_terms` sums."""
    weights = np.zeros(num_features)
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient, hessian_diag = _add_regularization(weights, (yield weights))
    losses = [np.inf] * CONVERGENCE_STEPS + [loss]
    while losses[-1 - CONVERGENCE_STEPS] - loss > TOLERANCE * loss:
        pseudo_gradient = _pseudo_gradient(weights, gradient)
        orthant = np.where(weights == 0, -np.sign(pseudo_gradient), np.sign(weights))
        step = -_quasi_newton_direction(
            pseudo_gradient, hessian_diag, history, orthant != 0
        )
        while True:
            trial_weights = np.where((weights + step) * orthant > 0, weights + step, 0)
            if np.abs(trial_weights - weights).max() < 1e-9:
                return weights
            trial_terms = _add_regularization(trial_weights, (yield trial_weights))
            if trial_terms[0] < loss + 1e-4 * min(
                pseudo_gradient @ (trial_weights - weights), 0
            ):
                break
            step /= 3
        history.append((trial_weights - weights, trial_terms[1] - gradient))
        weights, (loss, gradient, hessian_diag) = trial_weights, trial_terms
        losses.append(loss)
    return weights


def _add_regularization(
    weights: np.ndarray, loss_terms: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Add the L1 and L2 penalties to the loss, and only the L2 penalty to the gradient and Hessian diagonal."""
    gradient, hessian_diag = loss_terms[1:].reshape(2, -1)
    penalty = L1_PENALTY * np.abs(weights).sum() + L2_PENALTY / 2 * weights @ weights
    return (
        loss_terms[0] + penalty,
        gradient + L2_PENALTY * weights,
        hessian_diag + L2_PENALTY,
    )


def _pseudo_gradient(weights: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Return the L1 pseudo-gradient, set to zero for inactive weights that are deferred to a later step.

    Weights with the largest gradients are activated first, roughly doubling the active set. This takes fewer steps.
    """
    violation = np.maximum(np.abs(gradient) - L1_PENALTY, 0) * (weights == 0)
    violation[
        violation
        < np.sort(violation)[-min(8 + np.count_nonzero(weights), len(violation))]
    ] = 0
    return np.where(
        weights == 0,
        np.sign(gradient) * violation,
        gradient + L1_PENALTY * np.sign(weights),
    )


def _quasi_newton_direction(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: deque, active: np.ndarray
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to the `active` weights' gradient, preconditioned by the Hessian diagonal."""
    pairs = [
        (step[active], grad_delta[active])
        for step, grad_delta in history
        if step[active] @ grad_delta[active] > 1e-12
    ]
    direction, alphas = gradient[active], []
    for step, grad_delta in reversed(pairs):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= hessian_diag[active]
    for step, grad_delta in pairs[-1:]:
        direction *= step @ grad_delta / (grad_delta**2 @ (1 / hessian_diag[active]))
    for step, grad_delta in pairs:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return np.bincount(np.flatnonzero(active), direction, len(gradient))
