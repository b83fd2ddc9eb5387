"""Jobs that train, evaluate, explain and apply the sentiment classifier."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hustings.job import DEFAULT_SETTINGS, Job, Settings
from hustings.operators import labeled_csv, mood, sentiment
from hustings.operators.kernel import KernelModel
from hustings.operators.posts import get_latest_deliveries, with_line
from hustings.operators.sentiment import Classifier, SentimentModel, TrainingSet
from hustings.scale.concurrency import run_concurrently
from hustings.sources import csv_files
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location
from hustings.sources.model_store import ModelStore
from hustings.sources.tables import Folders
from hustings.streaming import sentiment as stages

log = logging.getLogger(__name__)

_INVALID_FILE_SCHEMA = (
    "file_id bigint, file_name string, header array<string>, missing array<string>"
)
_SCORED_POST_SCHEMA = (
    "post_id bigint, known_terms bigint, sentiment string, "
    "score_negative double, score_neutral double, score_positive double"
)


def read_labeled_csv(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read text and label from each labelled CSV file using its own header, and report files missing either column."""
    return _read_csv_records(Job(spark, input_dir, settings))


def train_sentiment_model(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the classifier on the labelled CSV files, save it, and classify the labelled texts with the saved model."""
    job = Job(spark, input_dir, settings)
    model = _save_and_reload(
        job, SentimentModel.train(_build_training_set(job, _read_csv_records(job)))
    )
    return sentiment.predict_labeled(model, _read_labeled_texts(job))


def evaluate_sentiment_model(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on 80% of the labelled texts, and return the confusion matrix for the 20% holdout set."""
    job = Job(spark, input_dir, settings)
    labeled = _read_labeled_texts(job)
    model = SentimentModel.train(
        _build_training_set(job, labeled.filter(~sentiment.is_held_out()))
    )
    return sentiment.confusion_matrix(
        sentiment.predict_labeled(model, labeled.filter(sentiment.is_held_out()))
    )


def tune_sentiment_model(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tune the regularisation strength by cross-validation, then refit on all labelled texts and save the model."""
    job = Job(spark, input_dir, settings)
    labeled = _read_labeled_texts(job)
    cv_results = sentiment.cross_validate(
        labeled, long_text_factor=settings.long_text_factor
    )
    _save_and_reload(
        job,
        SentimentModel.train(
            _build_training_set(job, labeled),
            float(cv_results.filter("chosen").first().strength),
        ),
    )
    return cv_results


def sentiment_term_weights(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the twenty highest-weighted common terms for each class of the linear model."""
    model = _resolve_model(Job(spark, input_dir, settings))
    if not isinstance(model, SentimentModel):
        raise ValueError("only a linear model has term weights")
    return model.strongest_terms()


def kernel_sentiment_model(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the RBF kernel classifier on 80% of the labelled texts, save it, and classify all labelled texts."""
    job = Job(spark, input_dir, settings)
    labeled = _read_labeled_texts(job)
    model = KernelModel.train(
        _build_training_set(job, labeled.filter(~sentiment.is_held_out()))
    )
    path = ModelStore(job.output / "kernel_model").add(model.save)
    predictions = sentiment.predict_labeled(KernelModel.load(spark, path), labeled)
    return predictions.select(
        "text_id", sentiment.is_held_out().alias("held_out"), "actual", "predicted"
    )


def predict_post_sentiment(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify every stored post with the saved model and write the predictions, with class scores if it is linear."""
    job = Job(spark, input_dir, settings)
    posts = with_line(get_latest_deliveries(job.tables.read("submissions")))
    prediction_store = BatchFolder(job.output / "post_sentiment", _SCORED_POST_SCHEMA)
    prediction_store.append_next(
        _resolve_model(job).classify(posts.select("post_id", "line"))
    )
    return prediction_store.read_last()


def daily_sentiment_trend(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily sentiment per entity, both by post count and weighted by upvotes."""
    return mood.compute_daily_trend(
        _classify_mentions(Job(spark, input_dir, settings), "created_at", "score")
    )


def domain_sentiment_engagement(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate posts and upvotes by sentiment for each entity and linked domain."""
    return mood.aggregate_sentiment_by_domain(
        _classify_mentions(Job(spark, input_dir, settings), "url", "score")
    )


def sentiment_grid(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count negative, neutral and positive stored posts per tracked entity."""
    job = Job(spark, input_dir, settings)
    return mood.sentiment_board(
        mood.count_by_sentiment(_classify_mentions(job)), job.watchlist
    )


def sentiment_board_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify the tagged-line topic, and maintain negative, neutral and positive post counts per entity."""
    job = Job(spark, input_dir, settings)
    model = _resolve_model(job)
    envelopes = job.subscribe("line_envelopes", "sentiment_board")
    with job.streams() as streams:
        counts = stages.maintain_sentiment_board(
            streams, envelopes, job.watchlist, model, job.output / "sentiment_board"
        )
    return mood.sentiment_board(counts.read(), job.watchlist)


def live_feed_to_sentiment(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the sentiment pipeline: train a model unless one is saved, then tag, classify and store live posts."""
    job = Job(spark, input_dir, settings)
    model = _resolve_model(job)
    with job.streams() as streams:
        prediction_store = stages.score_posts(
            streams,
            job.live_feed(),
            job.watchlist,
            model,
            job.output / "live_sentiment",
        )
    return prediction_store.read()


def compare_models_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify the tagged-line topic with both the kernel and linear models to compare their predictions."""
    job = Job(spark, input_dir, settings)
    output_dir = job.output / "model_comparison"
    stores = {
        KernelModel: ModelStore(output_dir / "kernel_model"),
        SentimentModel: _get_model_store(job),
    }
    training = (
        _build_training_set(job, _read_labeled_texts(job))
        if any(store.is_empty() for store in stores.values())
        else None
    )
    kernel, linear = run_concurrently(
        spark,
        [partial(_load_or_train, job, *item, training) for item in stores.items()],
    )
    envelopes = job.subscribe("line_envelopes", "compare_models")
    with job.streams() as streams:
        prediction_store = stages.compare_models(
            streams,
            envelopes,
            job.watchlist,
            {"kernel": kernel, "linear": linear},
            output_dir,
        )
    return prediction_store.read()


def _build_training_set(job: Job, labeled: DataFrame) -> TrainingSet:
    return TrainingSet(labeled, job.settings.long_text_factor)


def _read_labeled_texts(job: Job) -> DataFrame:
    return job.tables.read_for_text_work("labeled_texts").withColumnRenamed(
        "clean_text", "text"
    )


def _read_csv_records(job: Job) -> DataFrame:
    if job.settings.csv:
        records, invalid_files = csv_files.read_labeled_csv(job.spark, job.settings.csv)
    else:
        files = job.tables.read_for_text_work("labeled_files")
        records = labeled_csv.parse_labeled_records(files)
        invalid_files = labeled_csv.unusable_files(files)
    report = BatchFolder(
        job.output / "unusable_files", _INVALID_FILE_SCHEMA, file_format="json"
    )
    report.append_next(invalid_files)
    if invalid_count := report.read_last().count():
        log.warning(
            "%d labelled files lack a needed column; see %s",
            invalid_count,
            report.location.path,
        )
    return records


def _get_model_store(job: Job) -> ModelStore:
    return ModelStore(job.output / "sentiment_model")


def _save_and_reload(job: Job, model: SentimentModel) -> SentimentModel:
    """Save the model as the latest version and return the reloaded copy."""
    return SentimentModel.load(job.spark, _get_model_store(job).add(model.save))


def _load_or_train(
    job: Job,
    kind: type[SentimentModel | KernelModel],
    store: ModelStore,
    training: TrainingSet | None = None,
) -> Classifier:
    """Load the store's latest model. If there is none, first train one on ``training`` (default: all labelled texts)."""

    def train_and_save(path: str) -> None:
        kind.train(training or _build_training_set(job, _read_labeled_texts(job))).save(
            path
        )

    return kind.load(job.spark, store.newest(or_save=train_and_save))


def _resolve_model(job: Job) -> Classifier:
    """Load the configured linear or kernel model, falling back to the linear model in the output directory."""
    if not (path := job.settings.model):
        return _load_or_train(job, SentimentModel, _get_model_store(job))
    model_cls = (
        KernelModel
        if (Location(job.spark, path) / "landmarks").exists()
        else SentimentModel
    )
    return model_cls.load(job.spark, path)


def _classify_mentions(job: Job, *columns: str) -> DataFrame:
    return mood.classify_mentions(
        job.posts().select("line", *columns), job.watchlist, _resolve_model(job)
    )
