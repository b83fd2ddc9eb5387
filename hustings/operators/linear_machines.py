"""Train multiple linear SVMs on the same term counts, sharing each pass over the data.

``LinearSVC`` fits one model at a time and collects two dense gradients per iteration. Here each pass collects the
signed term counts of the documents that violate each model's margin. These are mostly small integers, so they
compress well. The objective and optimiser steps match ``LinearSVC`` without standardisation, giving the same models.
"""

from collections import deque
from collections.abc import Generator, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.scale.lineage import cached
from hustings.scale.sums import BLOCK_SCHEMA, vector_to_blocks, sum_blocks

_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_STEPS = 19


def fit_linear_svms(
    training_df: DataFrame,
    width: int,
    machines: Sequence[tuple[str, float]],
    tolerance: float,
) -> np.ndarray:
    """Fit a one-vs-rest SVM per (class, regularisation strength); return each one's term weights, then its intercept.

    ``training_df`` must have at least one row, with the ``actual`` class, ``influence`` (sample weight) and ``counts``.
    It is read once and cached on the executors as serialised Arrow batches to avoid row-wise conversion on each pass.
    """
    with cached(training_df.mapInArrow(_pack, "texts binary")) as packed_df:
        return _fit_packed(packed_df, width, machines, tolerance)


def _fit_packed(
    packed_df: DataFrame,
    width: int,
    machines: Sequence[tuple[str, float]],
    tolerance: float,
) -> np.ndarray:
    moments = sum_blocks(
        packed_df.mapInArrow(partial(_compute_moments, width=width), BLOCK_SCHEMA)
    )
    (weight_sum, weight_sq_sum), (means, mean_squares) = (
        moments[:2],
        moments[2:].reshape(2, width) / moments[0],
    )
    has_variance = mean_squares - means**2 > 1e-12 * mean_squares
    scales = np.sqrt(
        np.divide(
            1 - weight_sq_sum / weight_sum**2,
            mean_squares - means**2,
            out=np.zeros(width),
            where=has_variance,
        )
    )

    def to_original_scale(point: np.ndarray) -> np.ndarray:
        weights = point[:-1] * scales
        return np.append(weights, point[-1] - weights @ means)

    optimizers = [_minimize_owlqn(np.zeros(width + 1), tolerance) for _ in machines]
    coefficients = np.array(
        [to_original_scale(next(optimizer)) for optimizer in optimizers]
    )
    active_indices = list(range(len(machines)))
    while active_indices:
        models_bc = packed_df.sparkSession.sparkContext.broadcast(
            [(machines[i][0], coefficients[i]) for i in active_indices]
        )
        all_stats = (
            sum_blocks(
                packed_df.mapInArrow(
                    partial(_hinge_loss_and_gradient, machines=models_bc), BLOCK_SCHEMA
                )
            )
            / weight_sum
        )
        models_bc.destroy()
        for i, stats in zip(active_indices.copy(), all_stats.reshape(-1, width + 2)):
            (loss, intercept_grad), l2_grad = (
                stats[:2],
                machines[i][1] * coefficients[i, :-1],
            )
            gradient = np.append(
                (stats[2:] - intercept_grad * means + l2_grad) * scales, intercept_grad
            )
            try:
                coefficients[i] = to_original_scale(
                    optimizers[i].send(
                        (loss + l2_grad @ coefficients[i, :-1] / 2, gradient)
                    )
                )
            except StopIteration:
                active_indices.remove(i)
    return coefficients


def margins(spark: SparkSession, coefficients: np.ndarray) -> Column:
    """Return an array column with each model's margin for the row's ``counts``."""
    coefficients_bc = spark.sparkContext.broadcast(coefficients)

    @F.arrow_udf("array<double>")
    def compute_margins(counts: pa.Array) -> pa.Array:
        rows, cols, values = _to_coo_arrays(counts)
        scores = [
            np.bincount(rows, weights[cols] * values, len(counts)) + weights[-1]
            for weights in coefficients_bc.value
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(counts) + 1) * len(scores), np.column_stack(scores).ravel()
        )

    return compute_margins("counts")


def _minimize_owlqn(
    point: np.ndarray, tolerance: float
) -> Generator[np.ndarray, tuple[float, np.ndarray], None]:
    """Run OWL-QN (Andrew and Gao, 2007). Send each yielded point's loss and gradient; the last point is the result."""
    loss, gradient = yield point
    min_improvement = tolerance * loss
    losses = deque([np.inf], _LOSS_HISTORY_SIZE)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while max(losses) - loss > min_improvement and np.linalg.norm(gradient) > max(
        tolerance * loss, 1e-8
    ):
        direction = _search_direction(gradient, history)
        slope = direction @ gradient
        orthant = np.sign(np.where(point != 0, point, -gradient))
        step_size, shrink_factor = (
            (0.5 / np.linalg.norm(gradient), 0.1) if len(losses) == 1 else (1.0, 0.5)
        )
        factor = shrink_factor
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            step_size *= factor
            candidate = point + step_size * direction
            candidate[np.sign(candidate) != orthant] = 0
            new_loss, new_gradient = yield candidate
            new_slope = direction @ new_gradient
            if new_loss > loss + 1e-4 * step_size * slope or new_slope > -0.9 * slope:
                factor = shrink_factor
            elif new_slope < 0.9 * slope:
                factor = 2.1
            else:
                break
        history.appendleft((candidate - point, new_gradient - gradient))
        if np.dot(*history[0]) <= 0:
            history.clear()
        point = candidate
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in history:
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[0]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return np.where(direction * gradient < 0, direction, 0)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"texts": [sink.getvalue().to_pybytes()]})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["texts"]:
            yield from pa.ipc.open_stream(payload.as_py())


def _to_coo_arrays(counts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cols, values = counts.flatten().flatten()
    rows = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
    return rows, cols.to_numpy().astype(np.intp), values.to_numpy().astype(float)


def _compute_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Sum the sample weights and their squares, then each term's weighted counts and weighted squared counts."""
    sums = np.zeros(2 + 2 * width)
    for batch in _unpack(batches):
        (rows, cols, values), sample_weights = (
            _to_coo_arrays(batch["counts"]),
            batch["influence"].to_numpy(),
        )
        term_moments = [
            np.bincount(cols, sample_weights[rows] * values**power, width)
            for power in (1, 2)
        ]
        sums += np.concatenate(
            [[sample_weights.sum(), sample_weights @ sample_weights], *term_moments]
        )
    yield from vector_to_blocks(sums)


def _hinge_loss_and_gradient(
    batches: Iterator[pa.RecordBatch], machines: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum each model's hinge loss and its gradient with respect to the intercept and the term weights."""
    width = len(machines.value[0][1]) - 1
    sums = np.zeros((len(machines.value), 2 + width))
    for batch in _unpack(batches):
        (rows, cols, values), sample_weights = (
            _to_coo_arrays(batch["counts"]),
            batch["influence"].to_numpy(),
        )
        labels = batch["actual"].to_numpy(zero_copy_only=False)
        for (positive_class, weights), stats in zip(machines.value, sums):
            targets = np.where(labels == positive_class, 1.0, -1.0)
            slack = 1 - targets * (
                np.bincount(rows, weights[cols] * values, len(targets)) + weights[-1]
            )
            violation_weights = sample_weights * (slack > 0)
            stats[:2] += violation_weights @ slack, -violation_weights @ targets
            stats[2:] -= np.bincount(
                cols, (violation_weights * targets)[rows] * values, width
            )
    yield from vector_to_blocks(sums.ravel())
