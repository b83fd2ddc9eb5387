"""A bidirectional LSTM in NumPy for binary sequence labelling."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hustings.llm.words import counts_to_offsets, expand_group_indices

UNLABELLED = -1


class Weights(NamedTuple):
    """Model parameters. The LSTM arrays have the two directions on the first axis and the four gates on the last."""

    projection: np.ndarray
    incoming: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, features: int, width: int, rng: np.random.Generator) -> "Weights":
        gate_dim = 4 * width
        shapes = [
            (features, width),
            (2, width, gate_dim),
            (2, width, gate_dim),
            (2, 1, gate_dim),
            (2, width, 1),
            (1,),
        ]
        scales = [0.05, width**-0.5, width**-0.5, 0, width**-0.5, 0]
        return cls(
            *(
                rng.normal(0, scale, shape).astype(np.float32)
                for shape, scale in zip(shapes, scales)
            )
        )


class ForwardPass:
    """A forward pass over a batch of sequences, stored as consecutive rows of ``features``.

    Sequences are packed longest first and drop out of the batch as they end, so no padding or truncation is needed.
    """

    def __init__(self, weights: Weights, features: np.ndarray, lengths: np.ndarray):
        self._weights, self._features = weights, features
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step, rank = expand_group_indices(batch_sizes)
        seq_offsets = counts_to_offsets(lengths)
        seq_idx = longest_first[rank]
        self._items = np.stack(
            [seq_offsets[seq_idx] + step, seq_offsets[seq_idx + 1] - 1 - step]
        )
        step_offsets = counts_to_offsets(batch_sizes).tolist()
        self._steps = [
            (slice(start, end), end - start)
            for start, end in zip(step_offsets, step_offsets[1:])
        ]

        width = weights.projection.shape[1]
        self._projected = np.tanh(features @ weights.projection)
        self._gates = (
            self._projected[self._items] @ weights.incoming + weights.gate_bias
        )
        self._hidden, self._squashed, self._hidden_before, self._cell_before = np.zeros(
            (4, 2, len(features), width), features.dtype
        )
        hidden = cell = np.zeros((2, len(lengths), width), features.dtype)
        for rows, n_active in self._steps:
            self._hidden_before[:, rows], self._cell_before[:, rows] = (
                hidden[:, :n_active],
                cell[:, :n_active],
            )
            self._gates[:, rows] = _sigmoid(
                self._gates[:, rows] + hidden[:, :n_active] @ weights.recurrent
            )
            in_gate, forget_gate, out_gate, cell_gate = _split_gates(
                self._gates[:, rows]
            )
            cell = forget_gate * cell[:, :n_active] + in_gate * (2 * cell_gate - 1)
            self._squashed[:, rows] = np.tanh(cell)
            self._hidden[:, rows] = hidden = out_gate * self._squashed[:, rows]
        self.logits = (
            self._by_item(self._hidden @ weights.output)[:, 0] + weights.output_bias
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute gradients of the logistic loss summed over labelled items, using backpropagation through time."""
        weights = self._weights
        d_logits = ((_sigmoid(self.logits) - labels) * (labels != UNLABELLED)).astype(
            self.logits.dtype
        )
        d_output = d_logits[self._items][..., None]
        dh_output = d_output * weights.output.mT
        d_gates = np.zeros_like(self._gates)
        dh_next, dc_next = np.zeros((2, *self._hidden.shape), self._hidden.dtype)
        for rows, n_active in reversed(self._steps):
            gates = self._gates[:, rows]
            cell_tanh = self._squashed[:, rows]
            in_gate, forget_gate, out_gate, cell_gate = _split_gates(gates)
            dh = dh_output[:, rows] + dh_next[:, :n_active]
            dc = dc_next[:, :n_active] + dh * out_gate * (1 - cell_tanh**2)
            parts = [
                dc * (2 * cell_gate - 1),
                dc * self._cell_before[:, rows],
                dh * cell_tanh,
                2 * dc * in_gate,
            ]
            d_gates[:, rows] = np.concatenate(parts, axis=2) * gates * (1 - gates)
            dh_next[:, :n_active] = d_gates[:, rows] @ weights.recurrent.mT
            dc_next[:, :n_active] = dc * forget_gate
        d_projection = self._by_item(d_gates @ weights.incoming.mT) * (
            1 - self._projected**2
        )
        return Weights(
            self._features.T @ d_projection,
            self._projected[self._items].mT @ d_gates,
            self._hidden_before.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            self._hidden.mT @ d_output,
            d_logits.sum(keepdims=True),
        )

    def _by_item(self, values: np.ndarray) -> np.ndarray:
        """Sum over both directions and restore the original item order."""
        total = np.zeros(values.shape[1:], values.dtype)
        for indices, direction_values in zip(self._items, values):
            total[indices] += direction_values
        return total


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    width: int = 32,
    epochs: int = 5,
    batch_size: int = 24,
    rate: float = 0.02,
    seed: int = 0,
) -> Weights:
    """Train on one ``(features, labels)`` pair per sequence, using Adam with linear learning-rate decay to zero."""
    rng = np.random.default_rng(seed)
    weights = Weights.random(examples[0][0].shape[1], width, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    batches = np.array_split(order, len(order) // batch_size + 1)
    for step, batch_indices in enumerate(batches, 1):
        features, labels = zip(*(examples[idx] for idx in batch_indices))
        forward = ForwardPass(
            weights,
            np.concatenate(features, dtype=np.float32),
            np.array([*map(len, labels)]),
        )
        step_size = (
            rate
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            weights,
            first_moments,
            second_moments,
            forward.gradients(np.concatenate(labels)),
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    width = gates.shape[2] // 4
    return [
        gates[..., offset : offset + width] for offset in range(0, 4 * width, width)
    ]
