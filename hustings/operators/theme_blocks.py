"""Latent Dirichlet allocation for large corpora, shuffling only topic-term counts while posts stay in their partitions.

The updates and the inference are those of MLlib's EM optimiser (Asuncion et al., "On Smoothing and Inference for Topic
Models", 2009). MLlib stores posts and terms as a graph, and shuffles a vector for every post in every iteration.
"""

from collections.abc import Iterator
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# A post's topic distribution has converged once the mean absolute change in its word count per topic is at most this.
_CONVERGENCE_TOLERANCE = 1e-3
_INFERENCE_BATCH_SIZE = 1024


class _Block(NamedTuple):
    """Sparse term counts for a batch of posts.

    ``sizes`` is the number of entries per post. Each entry has a count in ``n`` and, in ``places``, an index into ``terms``.
    """

    sizes: np.ndarray
    n: np.ndarray
    terms: np.ndarray
    places: np.ndarray
    by_post: np.ndarray | None = None
    by_term: np.ndarray | None = None

    def dealt(self, weights: np.ndarray) -> "_Block":
        """Return a copy with each entry's count allocated to topics by ``weights``, summed by post and by term."""
        weights *= self.n / weights.sum(axis=0)
        by_term = np.array(
            [np.bincount(self.places, topic_weights) for topic_weights in weights],
            np.float32,
        )
        return self._replace(
            by_post=_sum_per_post(weights, self.sizes), by_term=by_term
        )


def fit_topic_model(
    counts: DataFrame,
    width: int,
    themes: int,
    num_iterations: int,
    concentration: float,
) -> np.ndarray:
    """Return the topic-term count matrix after ``num_iterations`` EM iterations over ``counts``."""
    non_empty = counts.select("counts").filter(F.size("counts") > 0)
    packed = non_empty.mapInArrow(_pack, "sizes binary, indices binary, n binary").rdd
    blocks = packed.mapPartitionsWithIndex(partial(_init_blocks, themes=themes))
    previous_blocks = None
    for iteration in range(num_iterations + 1):
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        by_topic = blocks.mapPartitions(
            partial(_sum_topic_term_counts, themes=themes, width=width)
        ).reduceByKey(add, themes)
        topic_term_counts = np.array(
            [row for _, row in sorted(by_topic.collect())], float
        )
        if previous_blocks is not None:
            previous_blocks.unpersist()
        if iteration < num_iterations:
            smoothed = topic_term_counts + concentration - 1
            shares = packed.context.broadcast(
                (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)
            )
            blocks, previous_blocks = (
                blocks.map(
                    partial(_update_block, shares=shares, concentration=concentration)
                ),
                blocks,
            )
    blocks.unpersist()
    return topic_term_counts


def infer_topic_distribution(
    spark: SparkSession, term_counts: np.ndarray, concentration: float
) -> Column:
    """Estimate each post's topic distribution, including the prior, from its ``counts`` by variational inference."""
    term_weights = spark.sparkContext.broadcast(
        np.exp(_digamma(term_counts) - _digamma(term_counts.sum(axis=1, keepdims=True)))
    )

    @F.arrow_udf("array<double>")
    def infer_topics(counts: pa.Array) -> pa.Array:
        distributions = np.empty((len(counts), len(term_weights.value)))
        for start in range(0, len(counts), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            distributions[batch_slice] = _infer(
                counts[batch_slice], term_weights.value, concentration
            ).T
        return pa.ListArray.from_arrays(
            np.arange(len(counts) + 1) * distributions.shape[1], distributions.ravel()
        )

    return infer_topics("counts")


def _flatten_counts(counts: pa.Array) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in (counts.value_lengths(), *counts.flatten().flatten())
    ]


def _sum_per_post(entries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(entries, np.cumsum(sizes) - sizes, axis=1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.record_batch(
            [[column.tobytes()] for column in _flatten_counts(batch["counts"])],
            ["sizes", "indices", "n"],
        )


def _init_blocks(task: int, rows: Iterator[Row], themes: int) -> Iterator[_Block]:
    rng = np.random.default_rng(task)
    for row in rows:
        sizes, indices, n = (np.frombuffer(column, np.int32) for column in row)
        terms, local_indices = np.unique(indices, return_inverse=True)
        block = _Block(
            sizes,
            n.astype(np.float32),
            terms,
            local_indices.astype(np.min_scalar_type(len(terms))),
        )
        yield block.dealt(1 - rng.random((themes, len(n)), np.float32))


def _update_block(block: _Block, shares: Broadcast, concentration: float) -> _Block:
    weights = shares.value.take(block.terms, axis=1).take(block.places, axis=1)
    weights *= np.repeat(block.by_post + (concentration - 1), block.sizes, axis=1)
    return block.dealt(weights)


def _sum_topic_term_counts(
    blocks: Iterator[_Block], themes: int, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    topic_term_counts = np.zeros((themes, width))
    for block in blocks:
        topic_term_counts[:, block.terms] += block.by_term
    return enumerate(topic_term_counts.astype(np.float32))


def _infer(
    counts: pa.Array, term_weights: np.ndarray, concentration: float
) -> np.ndarray:
    sizes, indices, n = _flatten_counts(counts)
    gamma = np.ones((len(term_weights), len(sizes)))
    weights = term_weights.take(indices, axis=1)
    active_posts = np.flatnonzero(sizes)
    while len(active_posts):
        expected_counts = weights * np.repeat(
            np.exp(_digamma(gamma[:, active_posts])), sizes[active_posts], axis=1
        )
        expected_counts *= n / (expected_counts.sum(axis=0) + 1e-100)
        new_gamma = _sum_per_post(expected_counts, sizes[active_posts]) + concentration
        unconverged = (
            np.abs(new_gamma - gamma[:, active_posts]).mean(axis=0)
            > _CONVERGENCE_TOLERANCE
        )
        gamma[:, active_posts] = new_gamma
        if not unconverged.all():
            entry_mask = np.repeat(unconverged, sizes[active_posts])
            active_posts = active_posts[unconverged]
            weights = weights.compress(entry_mask, axis=1)
            n = n[entry_mask]
    return gamma / gamma.sum(axis=0)


def _digamma(values: np.ndarray) -> np.ndarray:
    """Approximate the digamma function with six recurrence steps followed by its asymptotic series."""
    values = np.maximum(values, 1e-30)
    inverse = 1 / (values + 6)
    square = inverse * inverse
    series = (
        -np.log(inverse)
        - inverse / 2
        - square * (1 / 12 - square * (1 / 120 - square / 252))
    )
    return series - sum(1 / (values + step) for step in range(6))
