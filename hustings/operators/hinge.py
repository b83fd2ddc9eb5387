"""Fit support vector machines on dense features that are cheaper to recompute than to store.

The hinge loss is smoothed so that Newton's method applies (Chapelle, "Training a Support Vector Machine in the
Primal", 2007). Training takes a few passes over the data, and each pass is shared by all classifiers.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hustings.scale.sums import BLOCK_SCHEMA, vector_to_blocks, sum_blocks

# The smoothed loss equals the hinge loss wherever the margin differs from 1 by more than this.
HINGE_SMOOTHING = 0.25
# A fit has converged once the expected relative loss reduction from its next step falls below this.
TOLERANCE = 1e-3

_ROW_BATCH_SIZE = 512
# Each pass also evaluates the loss at these step sizes, in case the full Newton step overshoots.
_LINE_SEARCH_STEPS = 0.85 ** np.arange(96)


def fit_pairwise_classifiers(
    df: DataFrame,
    features: Callable[[pa.RecordBatch], np.ndarray],
    projection: np.ndarray,
    class_pairs: Sequence[tuple[str, str]],
    l2_penalties: Sequence[float],
    start: np.ndarray,
) -> np.ndarray:
    """Fit an SVM per pair of ``actual`` classes, returning weights over ``features @ projection``, intercept last.

    Starting from the weights in ``start``, each fit minimises the ``influence``-weighted sum of row losses plus
    half its L2 penalty times the sum of squared weights.
    """
    basis = np.pad(projection, (0, 1))
    basis[-1, -1] = 1
    features_bc = df.sparkSession.sparkContext.broadcast(features)
    weights = start.copy()
    steps = np.zeros_like(start)
    losses = np.full(len(class_pairs), np.inf)
    unconverged = list(range(len(class_pairs)))
    while unconverged:
        models = [
            (class_pairs[i], basis @ weights[i], basis @ steps[i]) for i in unconverged
        ]
        sums = sum_blocks(
            df.mapInArrow(
                partial(_compute_loss_stats, features=features_bc, machines=models),
                BLOCK_SCHEMA,
            )
        )
        for i, stats in zip(unconverged.copy(), sums.reshape(len(models), -1)):
            trial_losses, loss_gradient, loss_hessian = _parts(stats, len(basis))
            trial_weights = weights[i] + np.outer(_LINE_SEARCH_STEPS, steps[i])
            trial_losses = trial_losses + l2_penalties[i] / 2 * (
                trial_weights[:, :-1] ** 2
            ).sum(axis=1)
            if trial_losses[0] < losses[i]:
                gradient = basis.T @ loss_gradient + l2_penalties[i] * np.append(
                    trial_weights[0, :-1], 0
                )
                hessian = basis.T @ loss_hessian @ basis + l2_penalties[i] * np.eye(
                    len(gradient)
                )
                weights[i], losses[i], steps[i] = (
                    trial_weights[0],
                    trial_losses[0],
                    -np.linalg.solve(hessian, gradient),
                )
                should_continue = -gradient @ steps[i] / 2 > TOLERANCE * losses[i]
            else:
                steps[i] *= _LINE_SEARCH_STEPS[trial_losses.argmin()]
                should_continue = trial_losses.min() < losses[i]
            if not should_continue:
                unconverged.remove(i)
    features_bc.destroy()
    return weights


def _parts(stats: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a classifier's stats into views of its line search losses and its gradient and Hessian at the full step."""
    trial_losses, gradient, hessian = np.split(
        stats, [len(_LINE_SEARCH_STEPS), len(_LINE_SEARCH_STEPS) + width]
    )
    return trial_losses, gradient, hessian.reshape(width, width)


def _compute_loss_stats(
    batches: Iterator[pa.RecordBatch], features: Broadcast, machines: list[tuple]
) -> Iterator[pa.RecordBatch]:
    width = len(machines[0][1])
    sums = np.zeros((len(machines), len(_LINE_SEARCH_STEPS) + width + width**2))
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            rows = batch.slice(start, _ROW_BATCH_SIZE)
            feature_matrix = np.column_stack(
                [features.value(rows), np.ones(rows.num_rows)]
            )
            labels = rows["actual"].to_numpy(zero_copy_only=False)
            for ((class_a, class_b), weights, step), stats in zip(machines, sums):
                targets = (labels == class_a).astype(float) - (labels == class_b)
                sample_weights = rows["influence"].to_numpy() * np.abs(targets)
                slack = (
                    1
                    + HINGE_SMOOTHING
                    - targets
                    * (
                        feature_matrix @ weights
                        + np.outer(_LINE_SEARCH_STEPS, feature_matrix @ step)
                    )
                )
                derivative = np.clip(slack / (2 * HINGE_SMOOTHING), 0, 1)
                is_quadratic = (derivative[0] > 0) & (derivative[0] < 1)
                hessian_factor = feature_matrix[is_quadratic] * np.sqrt(
                    sample_weights[is_quadratic, None] / (2 * HINGE_SMOOTHING)
                )
                trial_losses, gradient, hessian = _parts(stats, width)
                trial_losses += (
                    derivative * (slack - HINGE_SMOOTHING * derivative)
                ) @ sample_weights
                gradient -= (sample_weights * targets * derivative[0]) @ feature_matrix
                hessian += hessian_factor.T @ hessian_factor
    yield from vector_to_blocks(sums.ravel())
