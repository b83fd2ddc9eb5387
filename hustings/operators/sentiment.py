"""Three-class sentiment classification with one-vs-rest linear SVMs over raw term counts.

A model is a table with one row per term, trained with MLlib's algorithm and saved as Parquet. Training and scoring
share the same tokenisation expression, which prevents training-serving skew.
"""

import math
from collections.abc import Sequence
from functools import cached_property, partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.labels import CLASSES, argmax_class, sentiment_class
from hustings.functions.text import terms
from hustings.operators.linear_machines import fit_linear_svms, margins
from hustings.operators.vocabulary import TermTable, build_vocabulary, sparse_vector
from hustings.scale.concurrency import run_concurrently
from hustings.scale.lineage import materialize_to_storage, materialize
from hustings.scale.ordering import top_k

REG_PARAM = 0.001
REG_PARAM_GRID = ("0.001", "0.01", "0.1")
# Training stops when the total improvement over recent iterations is below this fraction of the initial loss.
TOLERANCE = 0.02
NUM_FOLDS = 3
HOLDOUT_MODULUS = 5
MIN_EXAMPLES_PER_TASK = 5_000
MIN_TUNING_TEXTS_PER_TASK = 50_000
# Threshold for batched fitting. From this size up, MLlib would shuffle its gradients and leave shuffle files on disk
# for every task and iteration.
SHARED_PASS_TEXTS = 25_000

# Texts longer than this multiple of the geometric mean length are down-weighted in training.
LONG_TEXT_FACTOR = 4
# Larger vocabularies are rejected. MLlib's solver keeps about 20 vectors of this length (32 MiB each) per class.
MAX_FEATURES = 2**22
# Weights are rounded to multiples of this step so that sums are exact and scores do not depend on word order.
WEIGHT_QUANTIZATION_STEP = 2.0**-24

# Sentinel term for the model table's intercept row. Tokenisation never produces an empty term.
_INTERCEPT_TERM = ""
_UNLIMITED = 2**31 - 1
_SCORE_COLUMNS = [f"score_{name}" for name in CLASSES]
_MODEL_SCHEMA = ", ".join(
    ["term string", "texts bigint", *[f"{name} double" for name in CLASSES]]
)


class Classifier(Protocol):
    """The sentiment model interface used by jobs."""

    def prepare(self) -> "Classifier":
        """Load the model eagerly so that an unreadable model fails before a stream starts."""

    def classify(self, df: DataFrame, text_col: str = "line") -> DataFrame:
        """Add a ``sentiment`` column with the predicted class of each row's text."""


class TrainingSet:
    """Training ``examples`` with an ``actual`` class and term counts, built from ``text`` and ``sentiment`` rows.

    With raw counts, a text's effect on the model grows with its length, so a few very long texts would dominate.
    Texts longer than ``long_text_factor`` times the geometric mean length therefore get a sample weight
    (``influence``) below 1, inversely proportional to their squared length. Without a factor, weights are uniform.
    """

    def __init__(
        self,
        labeled: DataFrame,
        long_text_factor: float | None = LONG_TEXT_FACTOR,
        max_features: int = MAX_FEATURES,
    ):
        # Parquet dictionary-encodes repeated terms; a checkpoint would be several times the size of the raw text.
        documents = materialize_to_storage(_documents(labeled))
        length = F.greatest(F.size("terms"), F.lit(1))
        geo_mean_length = F.coalesce(
            F.exp(F.avg(F.when(F.size("terms") > 0, F.log(length)))), F.lit(1.0)
        )
        stats = documents.agg(
            F.count("*").alias("texts"), geo_mean_length.alias("usual_length")
        ).first()
        sample_weight = (
            F.least(
                F.lit(1.0),
                (long_text_factor or math.inf) * stats["usual_length"] / length,
            )
            ** 2
        )
        self.size: int = stats["texts"]
        self.vocabulary = TermTable(build_vocabulary(documents).drop("occurrences"))
        self.width = self.vocabulary.width(max_features)
        self.counts = self.vocabulary.add_counts(
            documents.withColumn("influence", sample_weight)
        ).drop("terms")

    @cached_property
    def examples(self) -> DataFrame:
        """The training examples, with term counts encoded as sparse ``features`` vectors."""
        return self.for_fitting(
            self.counts.withColumn("features", sparse_vector(self.width)).drop("counts")
        )

    def as_counts(self, labeled: DataFrame) -> DataFrame:
        """Convert labelled test rows to term counts using the training vocabulary."""
        return self.vocabulary.add_counts(_documents(labeled)).drop("terms")

    def for_fitting(self, examples: DataFrame) -> DataFrame:
        """Materialise examples and coalesce small partitions, since each task sends a full gradient per iteration."""
        return materialize(examples).coalesce(1 + self.size // MIN_EXAMPLES_PER_TASK)


class SentimentModel:
    """A trained classifier that stores the document frequency (``texts``) and per-class weights of each ``term``."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def train(
        cls,
        train_set: TrainingSet,
        strength: float = REG_PARAM,
        tolerance: float = TOLERANCE,
    ) -> "SentimentModel":
        """Train a one-vs-rest model with the given regularisation ``strength``."""
        if not train_set.size:
            raise ValueError("there are no labelled texts to train on")
        spark = train_set.counts.sparkSession
        coefficients = _quantize_weights(
            _fit_one_vs_rest(train_set, strength, tolerance)
        )
        weights = dict(zip(CLASSES, coefficients[:, :-1]))
        weights_by_id = spark.createDataFrame(
            pa.table({"term_id": np.arange(train_set.width), **weights})
        )
        term_weights = train_set.vocabulary.table.join(weights_by_id, "term_id")
        intercepts = [F.lit(intercept) for intercept in coefficients[:, -1].tolist()]
        intercept_row = spark.range(0, 1, 1, 1).select(
            F.lit(_INTERCEPT_TERM), F.lit(train_set.size), *intercepts
        )
        return cls(term_weights.select("term", "texts", *CLASSES).union(intercept_row))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        return cls(spark.read.schema(_MODEL_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Write the vocabulary and weights as a single Parquet table."""
        self.table.write.parquet(path)

    def prepare(self) -> "SentimentModel":
        """Load the weights eagerly so that an unreadable model fails before a stream starts."""
        _ = self._scorer
        return self

    def classify(self, df: DataFrame, text_col: str = "line") -> DataFrame:
        """Add ``known_terms``, a ``score_`` column per class and the highest-scoring class as ``sentiment``."""
        weights, intercepts = self._scorer
        summed = weights.add_sums(
            df.withColumn("terms", terms(text_col)), *_SCORE_COLUMNS
        ).drop("terms")
        scored = summed.withColumns(
            {
                score: F.col(score) + intercepts[name]
                for name, score in zip(CLASSES, _SCORE_COLUMNS)
            }
        )
        return scored.withColumn(
            "sentiment",
            argmax_class(
                {name: F.col(score) for name, score in zip(CLASSES, _SCORE_COLUMNS)}
            ),
        )

    def strongest_terms(self, k: int = 20, min_doc_freq: int = 10) -> DataFrame:
        """Return the ``k`` highest-weighted terms per class among those in at least ``min_doc_freq`` training texts."""
        frequent_terms = self.table.filter(
            (F.col("term") != _INTERCEPT_TERM) & (F.col("texts") >= min_doc_freq)
        )
        weights = frequent_terms.unpivot("term", list(CLASSES), "sentiment", "weight")
        ranked = top_k(weights, ["sentiment"], [F.desc("weight"), "term"], k)
        return ranked.select("sentiment", "position", "term", "weight")

    @cached_property
    def _scorer(self) -> tuple[TermTable, dict[str, float]]:
        is_intercept = F.col("term") == _INTERCEPT_TERM
        weights = TermTable(
            self.table.filter(~is_intercept)
            .select("term", *CLASSES)
            .toDF("term", *_SCORE_COLUMNS)
        )
        return weights, self.table.filter(is_intercept).collect()[0].asDict()


def is_held_out() -> Column:
    """Return whether a labelled text is in the holdout set. The split uses ``text_id``, so it is deterministic."""
    return F.col("text_id") % HOLDOUT_MODULUS == 0


def predict_labeled(model: SentimentModel, labeled: DataFrame) -> DataFrame:
    """Classify labelled texts and return ``text_id`` with the ``actual`` and ``predicted`` classes."""
    texts = labeled.select(
        "text_id", sentiment_class("sentiment").alias("actual"), "text"
    )
    return model.classify(texts, "text").select(
        "text_id", "actual", F.col("sentiment").alias("predicted")
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return all nine confusion matrix cells, each with its count, its actual class's ``support`` and its ``rate``."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.count_if(
                (F.col("actual") == actual) & (F.col("predicted") == predicted)
            ).alias("n"),
            F.count_if(F.col("actual") == actual).alias("support"),
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    matrix = predictions.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    return matrix.withColumn("rate", F.try_divide("n", "support"))


def cross_validate(
    labeled: DataFrame,
    strengths: Sequence[str] = REG_PARAM_GRID,
    folds: int = NUM_FOLDS,
    long_text_factor: float | None = LONG_TEXT_FACTOR,
) -> DataFrame:
    """Run k-fold cross-validation and count the ``correct`` predictions per regularisation strength and fold.

    Folds are assigned by ``text_id``, and each training split has its own vocabulary and sample weights. The strength
    with the most correct predictions overall is marked ``chosen``; ties go to the stronger regularisation.
    """
    spark = labeled.sparkSession

    def evaluate_fold(fold: int) -> list[dict]:
        in_test_fold = F.pmod("text_id", F.lit(folds)) == fold
        train_set = TrainingSet(labeled.filter(~in_test_fold), long_text_factor)
        test_df = labeled.filter(in_test_fold)
        sizes = {"n_train": train_set.size, "n_test": test_df.count()}
        correct = (
            _count_correct(train_set, test_df, strengths)
            if all(sizes.values())
            else [0] * len(strengths)
        )
        return [
            {"strength": strength, "fold": fold, **sizes, "correct": n}
            for strength, n in zip(strengths, correct)
        ]

    results = sum(
        run_concurrently(
            spark, [partial(evaluate_fold, fold) for fold in range(folds)]
        ),
        [],
    )
    total_correct = {
        strength: sum(row["correct"] for row in results if row["strength"] == strength)
        for strength in strengths
    }
    best_strength = max(
        strengths, key=lambda strength: (total_correct[strength], float(strength))
    )
    results_df = spark.createDataFrame(pa.Table.from_pylist(results))
    return results_df.withColumns(
        {
            "fold": F.col("fold").cast("int"),
            "chosen": F.col("strength") == best_strength,
        }
    )


def fit_binary(
    examples: DataFrame,
    is_positive: Column,
    margin: str,
    strength: float,
    tolerance: float = TOLERANCE,
) -> LinearSVCModel:
    """Fit a binary SVM on ``features``. Its ``transform`` adds only the raw prediction column named by ``margin``."""
    svm = LinearSVC(regParam=strength, standardization=False, weightCol="influence")
    svm.setTol(tolerance).setMaxIter(_UNLIMITED)
    # Declare two classes in the label metadata; otherwise MLlib rejects training data that lacks one of them.
    label = is_positive.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    model = svm.fit(examples.select("features", "influence", label))
    return model.setRawPredictionCol(margin).setPredictionCol("")


def _documents(labeled: DataFrame) -> DataFrame:
    return labeled.select(
        sentiment_class("sentiment").alias("actual"), terms("text").alias("terms")
    )


def _fit_one_vs_rest(
    train_set: TrainingSet, strength: float, tolerance: float
) -> np.ndarray:
    """Return each class's term weights followed by its intercept. Both code paths take the same optimisation steps."""
    if train_set.size >= SHARED_PASS_TEXTS:
        return _fit_batched(
            train_set, [(name, strength) for name in CLASSES], tolerance
        )
    examples = train_set.examples
    fit_fns = [
        partial(
            fit_binary, examples, F.col("actual") == name, name, strength, tolerance
        )
        for name in CLASSES
    ]
    models = run_concurrently(examples.sparkSession, fit_fns)
    return np.array(
        [np.append(model.coefficients.toArray(), model.intercept) for model in models]
    )


def _fit_batched(
    train_set: TrainingSet, machines: Sequence[tuple[str, float]], tolerance: float
) -> np.ndarray:
    counts = train_set.counts.coalesce(1 + train_set.size // MIN_TUNING_TEXTS_PER_TASK)
    return fit_linear_svms(counts, train_set.width, machines, tolerance)


def _count_correct(
    train_set: TrainingSet, test_df: DataFrame, strengths: Sequence[str]
) -> Sequence[int]:
    svm_specs = [(name, float(strength)) for strength in strengths for name in CLASSES]
    coefficients = _fit_batched(train_set, svm_specs, TOLERANCE)
    scored = train_set.as_counts(test_df).withColumn(
        "margins", margins(test_df.sparkSession, coefficients)
    )

    def predict_class(strength: str) -> Column:
        return argmax_class(
            {
                name: F.col("margins")[svm_specs.index((name, float(strength)))]
                for name in CLASSES
            }
        )

    return scored.agg(
        *[
            F.count_if(predict_class(strength) == F.col("actual"))
            for strength in strengths
        ]
    ).first()


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights / WEIGHT_QUANTIZATION_STEP) * WEIGHT_QUANTIZATION_STEP
