"""A small neural network that predicts the class of a masked word from its left and right context."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hustings.llm.words import counts_to_offsets, run_start_mask

BATCH_WORDS = 1024


class NetworkShape(NamedTuple):
    """Network dimensions."""

    inputs: int | None = None
    """Number of embeddings, including one for padding. If unset, it is inferred from the vocabulary during training."""

    reach: int = 2
    """Number of context words on each side."""

    embedding: int = 12
    hidden: int = 32
    classes: int = 48

    def layers(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]


class WindowNetwork:
    """Embeddings, a ReLU hidden layer and a softmax output, with all parameters as views of a flat ``weights`` vector.

    A sequence consists of equal-length ``inputs`` and ``targets``, with ``reach`` padding positions (target -1) at
    both ends and between texts. The center word of a window is excluded from that window's input.
    """

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        params = np.split(
            weights,
            counts_to_offsets([math.prod(dims) for dims in shape.layers()])[1:-1],
        )
        self._embeddings, *self._dense = (
            param.reshape(dims) for param, dims in zip(params, shape.layers())
        )
        self._sides = [
            offset for offset in range(2 * shape.reach + 1) if offset != shape.reach
        ]
        self._squares = [
            np.full(param.shape, 1e-3, np.float32)
            for param in (self._embeddings, *self._dense)
        ]

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_priors: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize a network that predicts the corpus class priors regardless of context."""
        num_params = sum(math.prod(dims) for dims in shape.layers())
        network = cls(
            shape,
            np.random.default_rng(seed).normal(0, 0.1, num_params).astype(np.float32),
        )
        *_, output_weights, output_bias = network._dense
        output_weights[:], output_bias[:, 0] = 0, np.log(class_priors)
        return network

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target, excluding padding."""
        log_probs = np.zeros(len(targets), np.float32)
        for target_slice, context_slice in self._batches(len(inputs)):
            *_, logits = self._forward(inputs[context_slice])
            log_probs[target_slice] = logits[
                targets[target_slice], np.arange(logits.shape[1])
            ]
            log_probs[target_slice] -= np.log(np.exp(logits, out=logits).sum(axis=0))
        return log_probs[targets >= 0]

    def learn(self, inputs: np.ndarray, targets: np.ndarray, rate: float) -> None:
        """Train on the sequence for one epoch using Adagrad."""
        for target_slice, context_slice in self._batches(len(inputs)):
            embedding_rows, *grads = self.gradients(
                inputs[context_slice], targets[target_slice]
            )
            indices = [embedding_rows, *[slice(None)] * len(self._dense)]
            for param, accumulator, idx, grad in zip(
                (self._embeddings, *self._dense), self._squares, indices, grads
            ):
                accumulator[idx] = sum_squares = accumulator[idx] + grad * grad
                param[idx] -= rate * grad / np.sqrt(sum_squares)

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the batch's embedding row indices and the summed-loss gradients for those rows and the dense layers."""
        hidden_weights, _, output_weights, _ = self._dense
        windows, hidden, logits = self._forward(inputs)
        logit_grads = np.exp(logits, out=logits)
        is_word = targets >= 0
        logit_grads *= is_word / logit_grads.sum(axis=0)
        logit_grads[targets, np.arange(len(targets))] -= is_word
        hidden_grads = (output_weights.T @ logit_grads) * (hidden > 0)
        input_grads = np.zeros((self.shape.embedding, len(inputs)), np.float32)
        for offset, grad in zip(
            self._sides, np.split(hidden_weights.T @ hidden_grads, len(self._sides))
        ):
            input_grads[:, offset : offset + len(targets)] += grad
        word_order = np.argsort(inputs, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(inputs[word_order]))
        return [
            inputs[word_order[run_starts]],
            np.add.reduceat(input_grads.take(word_order, axis=1), run_starts, axis=1).T,
            hidden_grads @ windows.T,
            hidden_grads.sum(axis=1, keepdims=True),
            logit_grads @ hidden.T,
            logit_grads.sum(axis=1, keepdims=True),
        ]

    def _batches(self, length: int) -> Iterator[tuple[slice, slice]]:
        context_size = self.shape.reach
        for start in range(context_size, length - context_size, BATCH_WORDS):
            end = min(start + BATCH_WORDS, length - context_size)
            yield slice(start, end), slice(start - context_size, end + context_size)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedded context windows, hidden activations and logits, with one column per target position."""
        hidden_weights, hidden_bias, output_weights, output_bias = self._dense
        embedded = np.ascontiguousarray(self._embeddings.take(inputs, axis=0).T)
        num_targets = len(inputs) - 2 * self.shape.reach
        windows = np.concatenate(
            [embedded[:, offset : offset + num_targets] for offset in self._sides]
        )
        hidden = np.maximum(hidden_weights @ windows + hidden_bias, 0)
        logits = output_weights @ hidden + output_bias
        logits -= logits.max(axis=0)
        return windows, hidden, logits
