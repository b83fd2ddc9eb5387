"""A one-vs-one RBF kernel support vector classifier for corpora too large for an exact kernel solver.

The kernel is approximated using a fixed number of landmark texts (the Nystroem method; Williams and Seeger, 2001).
Each text is mapped to its whitened similarities to the landmarks, and linear SVMs are trained on those features for
all texts. The cost is linear in the corpus size, and texts are only ever compared with landmarks.

The features are about 100 times the size of a short text, so they are stored only for a bounded sample. For larger
corpora, the models fitted on the sample warm-start a fit on all texts, which recomputes the features on each pass.
"""

from functools import cached_property, partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hustings.functions.evaluation import with_expensive_column
from hustings.functions.labels import CLASSES, argmax_class
from hustings.functions.text import terms
from hustings.operators.hinge import fit_pairwise_classifiers
from hustings.operators.sentiment import TrainingSet, fit_binary
from hustings.operators.vocabulary import TermTable
from hustings.scale.concurrency import run_concurrently
from hustings.scale.lineage import materialize_to_storage

LANDMARKS = 768
# Landmarks are broadcast, so they are limited to this many distinct terms. Larger texts are still used for training.
MAX_LANDMARK_TERMS = 2_000
# Approximate number of texts whose kernel features are stored, at 8 bytes per landmark each.
STORED_TEXTS = 20_000
CLASS_PAIRS = list(combinations(CLASSES, 2))

_TEXT_BATCH_SIZE = 256
# A term uses the dense representation if at least one in this many (text, landmark) pairs share it.
_INVERSE_DENSITY_THRESHOLD = 512
_VOCABULARY_SCHEMA = "term string, term_id bigint"
_LANDMARK_SCHEMA = "counts array<struct<index: int, n: int>>, weights array<double>"
_SETTINGS_SCHEMA = "gamma double, intercepts array<double>"


class KernelModel:
    """A kernel SVM with one weight per landmark and class pair. Predicts the class with the most one-vs-one votes."""

    def __init__(self, vocabulary: TermTable, landmarks: pa.Table, settings: Row):
        self._vocabulary = vocabulary
        self._landmarks = landmarks
        self._settings = settings

    @classmethod
    def train(
        cls,
        training_set: TrainingSet,
        landmarks: int = LANDMARKS,
        max_landmark_terms: int = MAX_LANDMARK_TERMS,
        cost: float = 1.0,
        stored_texts: int = STORED_TEXTS,
    ) -> "KernelModel":
        """Fit with the standard SVM defaults: a ``cost`` (C) of 1, and gamma scaled by the term count variance."""
        if not training_set.size:
            raise ValueError("there are no labelled texts to train on")
        counts = materialize_to_storage(training_set.counts)
        gamma = _scaled_gamma(counts, training_set.width)
        landmark_table = _sample_by_hash(
            counts.filter(F.size("counts") <= max_landmark_terms), landmarks
        )
        if not landmark_table.num_rows:
            raise ValueError(
                f"a landmark needs a text with at most {max_landmark_terms} distinct terms"
            )
        landmark_counts = _as_counts(landmark_table["counts"].combine_chunks())
        whitening = _inverse_matrix_sqrt(
            _rbf_kernel(landmark_counts, landmark_counts, gamma)
        )
        spark = counts.sparkSession
        features = array_to_vector(
            _projected(spark, landmark_table, gamma, whitening)
        ).alias("features")
        class_totals = counts.groupBy("actual").agg(
            F.count("*").alias("texts"), F.sum("influence").alias("influence")
        )
        class_stats = {row.actual: row for row in class_totals.collect()}
        is_sampled = training_set.size > stored_texts
        fractions = {
            label: min(1.0, stored_texts / len(class_stats) / row.texts)
            for label, row in class_stats.items()
        }
        sample = counts.sampleBy("actual", fractions, seed=0) if is_sampled else counts
        examples = training_set.for_fitting(
            sample.select("actual", "influence", features)
        )
        sample_sizes = dict(examples.groupBy("actual").count().collect())

        def fit_pair(class_a: str, class_b: str) -> np.ndarray:
            if not {class_a, class_b} <= sample_sizes.keys():
                return np.append(
                    np.zeros(whitening.shape[1]),
                    1.0 if class_a in class_stats else -1.0,
                )
            pair_examples = examples.filter(F.col("actual").isin(class_a, class_b))
            reg_param = 1 / (cost * (sample_sizes[class_a] + sample_sizes[class_b]))
            model = fit_binary(
                pair_examples, F.col("actual") == class_a, "margin", reg_param
            )
            return np.append(model.coefficients.toArray(), model.intercept)

        def compute_penalty(stats_a: Row, stats_b: Row) -> float:
            return (stats_a.influence + stats_b.influence) / (
                cost * (stats_a.texts + stats_b.texts)
            )

        weights = np.array(
            run_concurrently(spark, [partial(fit_pair, *pair) for pair in CLASS_PAIRS])
        )
        if is_sampled:
            pair_indices = [
                i
                for i, pair in enumerate(CLASS_PAIRS)
                if set(pair) <= class_stats.keys()
            ]
            pairs = [CLASS_PAIRS[i] for i in pair_indices]
            penalties = [
                compute_penalty(class_stats[class_a], class_stats[class_b])
                for class_a, class_b in pairs
            ]
            kernel_fn = partial(
                _rbf_kernel_from_rows, landmarks=landmark_counts, gamma=gamma
            )
            weights[pair_indices] = fit_pairwise_classifiers(
                counts, kernel_fn, whitening, pairs, penalties, weights[pair_indices]
            )
        weighted_landmarks = landmark_table.append_column(
            "weights", pa.array(list(whitening @ weights[:, :-1].T))
        )
        return cls(
            training_set.vocabulary,
            weighted_landmarks,
            Row(gamma=gamma, intercepts=weights[:, -1].tolist()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KernelModel":
        return cls(
            TermTable(
                spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
            ),
            spark.read.schema(_LANDMARK_SCHEMA).parquet(f"{path}/landmarks").toArrow(),
            spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{path}/settings").first(),
        )

    def save(self, path: str) -> None:
        spark = self._vocabulary.table.sparkSession
        self._vocabulary.table.select("term", "term_id").write.parquet(
            f"{path}/vocabulary"
        )
        settings = pa.Table.from_pylist([self._settings.asDict()])
        for name, table in {"landmarks": self._landmarks, "settings": settings}.items():
            spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/{name}")

    def prepare(self) -> "KernelModel":
        """Broadcast the landmarks up front so that every micro-batch of a stream reuses them."""
        _ = self._margins
        return self

    def classify(self, rows: DataFrame, text_col: str = "line") -> DataFrame:
        """Add the class with the most one-vs-one votes as ``sentiment``."""
        counts = self._vocabulary.add_counts(rows.withColumn("terms", terms(text_col)))
        votes = {label: F.lit(0) for label in CLASSES}
        for i, (class_a, class_b) in enumerate(CLASS_PAIRS):
            vote_for_a = (F.col("margins")[i] + self._settings.intercepts[i] > 0).cast(
                "int"
            )
            votes[class_a] += vote_for_a
            votes[class_b] += 1 - vote_for_a
        scored = with_expensive_column(counts, "margins", self._margins)
        return scored.withColumn("sentiment", argmax_class(votes)).drop(
            "terms", "counts", "margins"
        )

    @cached_property
    def _margins(self) -> Column:
        weights = np.array(self._landmarks["weights"].to_pylist())
        return _projected(
            self._vocabulary.table.sparkSession,
            self._landmarks,
            self._settings.gamma,
            weights,
        )


def _sample_by_hash(counts: DataFrame, sample_size: int) -> pa.Table:
    """Sample the distinct ``counts`` with the lowest hashes. For all other rows, only the hash is shuffled."""
    row_hash = F.xxhash64("counts")
    lowest_hashes = (
        counts.select(row_hash.alias("hash"))
        .distinct()
        .orderBy("hash")
        .limit(sample_size)
    )
    candidates = counts.filter(
        row_hash <= F.lit(lowest_hashes.agg(F.max("hash")).first()[0])
    )
    return (
        candidates.select("counts")
        .distinct()
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )


def _scaled_gamma(counts: DataFrame, width: int) -> float:
    """Compute gamma as ``1 / (n_features * variance)``, taking the variance over all counts, including zeros."""

    def mean_power_sum(power: int) -> Column:
        per_text = F.aggregate("counts.n", F.lit(0.0), lambda acc, n: acc + n**power)
        return F.sum(per_text * F.col("influence")) / F.sum("influence")

    scaled_variance = counts.agg(
        mean_power_sum(2) - mean_power_sum(1) ** 2 / width
    ).first()[0]
    return 1 / scaled_variance if scaled_variance > 0 else 1.0


class _Counts(NamedTuple):
    """A sparse document-term matrix in COO format, with row indices in ``owners`` and term indices in ``indices``."""

    texts: int
    owners: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.texts, len(columns)))
        mask = np.isin(self.indices, columns)
        matrix[self.owners[mask], np.searchsorted(columns, self.indices[mask])] = (
            self.values[mask]
        )
        return matrix

    def of_terms(self, indices: np.ndarray) -> "_Counts":
        mask = np.isin(self.indices, indices)
        return _Counts(
            self.texts, self.owners[mask], self.indices[mask], self.values[mask]
        )

    def squared_norms(self) -> np.ndarray:
        return np.bincount(self.owners, self.values**2, self.texts)


def _as_counts(term_counts: pa.Array) -> _Counts:
    indices, values = term_counts.flatten().flatten()
    row_indices = np.repeat(
        np.arange(len(term_counts)), term_counts.value_lengths().to_numpy()
    )
    return _Counts(
        len(term_counts),
        row_indices,
        indices.to_numpy(),
        values.to_numpy().astype(float),
    )


def _rbf_kernel(texts: _Counts, landmarks: _Counts, gamma: float) -> np.ndarray:
    """Compute the RBF kernel matrix, one row per text. Only frequently shared terms use dense multiplication."""
    text_terms = np.unique_counts(texts.indices)
    landmark_terms = np.unique_counts(landmarks.indices)
    shared, text_idx, landmark_idx = np.intersect1d(
        text_terms.values, landmark_terms.values, True, return_indices=True
    )
    is_dense = (
        _INVERSE_DENSITY_THRESHOLD
        * text_terms.counts[text_idx]
        * landmark_terms.counts[landmark_idx]
        >= texts.texts * landmarks.texts
    )
    products = texts.dense(shared[is_dense]) @ landmarks.dense(shared[is_dense]).T
    _add_sparse_products(
        products,
        texts.of_terms(shared[~is_dense]),
        landmarks.of_terms(shared[~is_dense]),
    )
    products -= texts.squared_norms()[:, None] / 2
    products -= landmarks.squared_norms() / 2
    products *= 2 * gamma
    return np.exp(products, out=products)


def _add_sparse_products(
    products: np.ndarray, texts: _Counts, landmarks: _Counts
) -> None:
    term_order = np.argsort(landmarks.indices, kind="stable")
    starts, ends = (
        np.searchsorted(landmarks.indices[term_order], texts.indices, side)
        for side in ("left", "right")
    )
    text_idx = np.repeat(np.arange(len(starts)), ends - starts)
    landmark_idx = term_order[
        np.arange(len(text_idx)) + (ends - np.cumsum(ends - starts))[text_idx]
    ]
    flat_idx = texts.owners[text_idx] * landmarks.texts + landmarks.owners[landmark_idx]
    np.add.at(
        products.ravel(),
        flat_idx,
        texts.values[text_idx] * landmarks.values[landmark_idx],
    )


def _rbf_kernel_from_rows(
    rows: pa.RecordBatch, landmarks: _Counts, gamma: float
) -> np.ndarray:
    return _rbf_kernel(_as_counts(rows["counts"]), landmarks, gamma)


def _inverse_matrix_sqrt(kernel_matrix: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix)
    is_stable = eigenvalues > 1e-10 * eigenvalues.max()
    return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])


def _projected(
    spark: SparkSession, landmarks: pa.Table, gamma: float, projection: np.ndarray
) -> Column:
    """Return a column of each row's RBF similarities to the landmarks, multiplied by ``projection``."""
    params_bc = spark.sparkContext.broadcast(
        (tuple(_as_counts(landmarks["counts"].combine_chunks())), projection)
    )

    @F.arrow_udf("array<double>")
    def project(term_counts: pa.Array) -> pa.Array:
        landmark_counts = _Counts(*params_bc.value[0])
        matrix = params_bc.value[1]
        result = np.empty((len(term_counts), matrix.shape[1]))
        for start in range(0, len(term_counts), _TEXT_BATCH_SIZE):
            batch_slice = slice(start, start + _TEXT_BATCH_SIZE)
            result[batch_slice] = (
                _rbf_kernel(
                    _as_counts(term_counts[batch_slice]), landmark_counts, gamma
                )
                @ matrix
            )
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1, dtype=np.int32) * matrix.shape[1], result.ravel()
        )

    return project("counts")
