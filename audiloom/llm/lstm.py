"""A bidirectional LSTM in NumPy that predicts a probability for every element of a sequence.

Variable-length sequences are packed into one matrix. They are processed together, one time step at a time and in
both directions at once, without padding.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from audiloom.llm.arrays import sigmoid

_DIRECTIONS = np.array([[0], [1]])


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and hyperparameters for training with Adam.

    A `held_out` fraction of the sequences is used for validation. An epoch stalls if it improves the validation loss
    by less than `min_gain` (relative) or `tolerance` (absolute). Each stall divides the learning rate by three, and
    training stops after `stalls` of them.
    A feature is learned if it occurs in at least `min_sequences` sequences. Rarer ones are ignored, like unseen ones.
    """

    embedding: int = 32
    hidden: int = 16
    batch: int = 48
    learning_rate: float = 0.01
    weight_decay: float = 0.02
    held_out: float = 0.1
    min_gain: float = 0.05
    tolerance: float = 1e-4
    stalls: int = 4
    min_sequences: int = 3
    seed: int = 0


class Sequences(NamedTuple):
    """Packed sequences: a dense vector per position, and hashed features as `spans` of (feature, start, end)."""

    vectors: np.ndarray
    spans: np.ndarray
    lengths: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Sequences"]) -> "Sequences":
        vectors, spans, lengths = map(np.concatenate, zip(*parts, strict=True))
        sizes = np.array([len(part.vectors) for part in parts])
        spans[:, 1:] += np.repeat(
            np.cumsum(sizes) - sizes, [len(part.spans) for part in parts]
        )[:, None]
        return cls(vectors, spans, lengths)


@dataclass(frozen=True)
class BiLSTM:
    """An embedding of dense vectors and sorted `features`, one LSTM layer per direction, and a logistic output."""

    features: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls,
        input_dim: int,
        features: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "BiLSTM":
        rng = np.random.default_rng(config.seed)
        embed_dim = config.embedding
        hidden_dim = config.hidden
        # Gate order is input, forget, output, then the cell candidate. A bias of 1 starts the forget gate open.
        gate_bias = np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden_dim), (2, 1, 1))
        weights = {
            "features": np.zeros((len(features), embed_dim)),
            "embed": rng.normal(0, input_dim**-0.5, (input_dim, embed_dim)),
            "embed_bias": np.zeros(embed_dim),
            "input": rng.normal(0, embed_dim**-0.5, (2, embed_dim, 4 * hidden_dim)),
            "recurrent": rng.normal(
                0, hidden_dim**-0.5, (2, hidden_dim, 4 * hidden_dim)
            ),
            "gate_bias": gate_bias,
            "output": rng.normal(0, 0.1, 2 * hidden_dim + embed_dim),
            "output_bias": np.zeros(1),
        }
        return cls(
            features,
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    def probabilities(self, inputs: Sequences) -> np.ndarray:
        return self._output(self._summaries(inputs))

    def loss(self, inputs: Sequences, labels: np.ndarray) -> float:
        """Return the mean log loss."""
        return -np.log(
            np.maximum(np.abs(1 - labels - self.probabilities(inputs)), 1e-7)
        ).mean()

    def gradients(self, inputs: Sequences, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the loss by backpropagation through time."""
        weights, tape = self.weights, []
        hidden_dim = weights["recurrent"].shape[1]
        encoded = self._summaries(inputs, tape)
        d_logits = (self._output(encoded) - labels) / len(labels)
        d_forward, d_backward, d_embedded = np.split(
            np.outer(d_logits, weights["output"]), [hidden_dim, 2 * hidden_dim], 1
        )
        d_preacts, d_recurrent = self._unwind(tape, np.stack([d_forward, d_backward]))
        embedded = encoded[:, 2 * hidden_dim :]
        d_embedded = (d_embedded + (d_preacts @ weights["input"].mT).sum(axis=0)) * (
            1 - embedded**2
        )
        rows, starts, ends = self._known(inputs.spans)
        d_cumsum = np.cumulative_sum(d_embedded, axis=0, include_initial=True)
        return {
            "features": _scatter_add(
                rows, d_cumsum[ends] - d_cumsum[starts], len(self.features)
            ).astype(embedded.dtype),
            "embed": inputs.vectors.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": embedded.T @ d_preacts,
            "recurrent": d_recurrent,
            "gate_bias": d_preacts.sum(axis=1, keepdims=True),
            "output": encoded.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _known(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedding rows, starts and ends of the spans whose feature is in the vocabulary."""
        rows = np.searchsorted(self.features, spans[:, 0])
        in_vocab = np.append(self.features, -1)[rows] == spans[:, 0]
        return rows[in_vocab], spans[in_vocab, 1], spans[in_vocab, 2]

    def _embedded(self, inputs: Sequences) -> np.ndarray:
        """Embed each position. Span features use a difference array, so their cost is independent of span length."""
        rows, starts, ends = self._known(inputs.spans)
        values = self.weights["features"][rows]
        size = len(inputs.vectors) + 1
        span_sums = np.cumsum(
            _scatter_add(starts, values, size) - _scatter_add(ends, values, size),
            axis=0,
        )[:-1]
        dense = inputs.vectors @ self.weights["embed"] + self.weights["embed_bias"]
        return np.tanh(dense + span_sums.astype(dense.dtype))

    def _output(self, encoded: np.ndarray) -> np.ndarray:
        return sigmoid(encoded @ self.weights["output"] + self.weights["output_bias"])

    def _summaries(self, inputs: Sequences, tape: list | None = None) -> np.ndarray:
        """Return each element's forward state, backward state and embedding, concatenated.

        If given, `tape` records the activations that `_unwind` needs for backpropagation.
        """
        weights = self.weights
        hidden_dim = weights["recurrent"].shape[1]
        embedded = self._embedded(inputs)
        lengths = inputs.lengths
        states = np.zeros((2, len(embedded), hidden_dim), embedded.dtype)
        state = cell = np.zeros((2, len(lengths), hidden_dim), embedded.dtype)
        for positions in _steps(lengths):
            prev_state = state[:, : positions.shape[1]]
            prev_cell = cell[:, : positions.shape[1]]
            preacts = (
                embedded[positions] @ weights["input"]
                + prev_state @ weights["recurrent"]
                + weights["gate_bias"]
            )
            gates = sigmoid(preacts[..., : 3 * hidden_dim])
            candidate = np.tanh(preacts[..., 3 * hidden_dim :])
            cell = (
                gates[..., :hidden_dim] * candidate
                + gates[..., hidden_dim : 2 * hidden_dim] * prev_cell
            )
            cell_tanh = np.tanh(cell)
            states[_DIRECTIONS, positions] = state = (
                gates[..., 2 * hidden_dim :] * cell_tanh
            )
            if tape is not None:
                tape.append(
                    (positions, prev_state, prev_cell, gates, candidate, cell_tanh)
                )
        return np.hstack([*states, embedded])

    def _unwind(
        self, tape: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of each element's gate pre-activations and of the recurrent weights."""
        recurrent = self.weights["recurrent"]
        hidden_dim = recurrent.shape[1]
        d_preacts = np.zeros((*d_states.shape[:2], 4 * hidden_dim), d_states.dtype)
        d_recurrent = np.zeros_like(recurrent)
        d_state_next, d_cell_next = np.zeros((2, *tape[0][1].shape), d_states.dtype)
        for positions, prev_state, prev_cell, gates, candidate, cell_tanh in reversed(
            tape
        ):
            num_active = positions.shape[1]
            d_state = d_states[_DIRECTIONS, positions] + d_state_next[:, :num_active]
            d_cell = (
                d_state * gates[..., 2 * hidden_dim :] * (1 - cell_tanh**2)
                + d_cell_next[:, :num_active]
            )
            d_gates = (
                np.concatenate(
                    [d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh], -1
                )
                * gates
                * (1 - gates)
            )
            d_step = np.concatenate(
                [d_gates, d_cell * gates[..., :hidden_dim] * (1 - candidate**2)], -1
            )
            d_preacts[_DIRECTIONS, positions] = d_step
            d_recurrent += prev_state.mT @ d_step
            d_state_next[:, :num_active] = d_step @ recurrent.mT
            d_cell_next[:, :num_active] = (
                d_cell * gates[..., hidden_dim : 2 * hidden_dim]
            )
        return d_preacts, d_recurrent


def fit_lstm(
    sequences: Sequence[Sequences],
    labels: Sequence[np.ndarray],
    config: TrainingConfig = TrainingConfig(),
) -> BiLSTM:
    """Train on two or more complete, non-empty sequences with a 0/1 label per position.

    Return the model with the lowest validation loss.
    """
    if len(sequences) < 2:
        raise ValueError("one sequence is needed to learn from, and one to hold out")

    def collate(indices: np.ndarray) -> tuple[Sequences, np.ndarray]:
        return Sequences.joined([sequences[i] for i in indices]), np.concatenate(
            [labels[i] for i in indices]
        )

    rng = np.random.default_rng(config.seed)
    lengths = np.array(list(map(len, labels)))
    val_idx, train_idx = np.split(
        rng.permutation(len(labels)), [max(int(config.held_out * len(labels)), 1)]
    )
    features, counts = np.unique(
        np.concatenate([np.unique(sequences[i].spans[:, 0]) for i in train_idx]),
        return_counts=True,
    )
    model = BiLSTM.untrained(
        sequences[0].vectors.shape[1], features[counts >= config.min_sequences], config
    )
    optimizer = _Adam(config.weight_decay)
    val_batch = collate(val_idx)
    best_model = model
    best_loss = model.loss(*val_batch)
    stalls = 0
    while stalls < config.stalls:
        # Bucket by approximate length, since a batch takes as many time steps as its longest sequence.
        by_length = train_idx[
            np.argsort(lengths[train_idx] * rng.uniform(1, 2, len(train_idx)))
        ]
        batches = np.array_split(by_length, -(-len(train_idx) // config.batch))
        for batch_idx in rng.permutation(len(batches)):
            gradients = model.gradients(*collate(batches[batch_idx]))
            model = replace(
                model,
                weights=optimizer.step(
                    model.weights, gradients, config.learning_rate / 3**stalls
                ),
            )
        val_loss = model.loss(*val_batch)
        stalls += not best_loss - val_loss > max(
            config.min_gain * best_loss, config.tolerance
        )
        if val_loss < best_loss:
            best_model, best_loss = model, val_loss
    return best_model


class _Adam:
    def __init__(self, weight_decay: float):
        self._weight_decay = weight_decay
        self._means = {}
        self._squares = {}
        self._steps = 0

    def step(
        self, weights: dict, gradients: dict, learning_rate: float
    ) -> dict[str, np.ndarray]:
        self._steps += 1
        updated = {}
        for name, gradient in gradients.items():
            first_moment = self._means[name] = (
                0.9 * self._means.get(name, 0.0) + 0.1 * gradient
            )
            second_moment = self._squares[name] = (
                0.99 * self._squares.get(name, 0.0) + 0.01 * gradient**2
            )
            direction = (
                first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6)
            )
            updated[name] = weights[name] - learning_rate * (
                direction + self._weight_decay * weights[name]
            )
        return updated


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of `values` into a matrix of `size` rows, at the given row `indices`."""
    width = values.shape[1]
    flat_indices = indices[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), values.ravel(), size * width).reshape(
        size, width
    )


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward positions of the active sequences at each time step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    starts = np.stack([ends - lengths, ends - 1])
    strides = np.array([[1], [-1]])
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield starts[:, :num_active] + step * strides
