"""Stages that classify a stream with a saved sentiment model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.labels import CLASSES
from hustings.functions.times import time_label
from hustings.operators import mood
from hustings.operators.messages import unpack_lines
from hustings.operators.sentiment import Classifier
from hustings.operators.tagging import Watchlist
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location
from hustings.sources.merge_table import MergeTable, sum_by_key
from hustings.streaming.runner import Batch, Streams

_COUNTS_SCHEMA = ", ".join(["entity string", *[f"{name} bigint" for name in CLASSES]])
_BOARD_SCHEMA = "time_label string, entity string, sentiment string, label string, position int, n bigint, entity_total bigint"
_SCORED_SCHEMA = "post_id bigint, received_at timestamp, entity string, line string, sentiment string"
_COUNTS_BY_MODEL_SCHEMA = "model string, entity string, sentiment string, n bigint"


def running_counts_table(location: Location) -> MergeTable:
    """Return the table of cumulative mention counts per entity and sentiment class."""
    return MergeTable(location, _COUNTS_SCHEMA, mood.add_sentiment_counts)


def maintain_sentiment_board(
    streams: Streams,
    envelopes: DataFrame,
    watchlist: Watchlist,
    model: Classifier,
    location: Location,
) -> MergeTable:
    """Classify lines tagged with a tracked entity and write a timestamped sentiment board snapshot after each batch."""
    counts_table = running_counts_table(location / "counts")
    board_sink = BatchFolder(
        location / "boards", _BOARD_SCHEMA, partition_by=["time_label"]
    )
    model.prepare()

    def process_batch(batch: Batch) -> None:
        counts_table.merge(
            mood.count_by_sentiment(model.classify(batch.rows)), batch.id
        )
        board = mood.sentiment_board(counts_table.read(), watchlist)
        board_sink.append(
            batch.name,
            board.withColumn("time_label", time_label(F.current_timestamp())),
        )

    lines = unpack_lines(envelopes).filter(watchlist.is_tracked(F.col("entity")))
    streams.each_batch("sentiment_board", lines.select("entity", "line"), process_batch)
    return counts_table


def score_posts(
    streams: Streams,
    posts: DataFrame,
    watchlist: Watchlist,
    model: Classifier,
    location: Location,
) -> BatchFolder:
    """Append each mention with its post's predicted sentiment, and maintain running counts in a separate table."""
    scored_sink = BatchFolder(location / "mentions", _SCORED_SCHEMA)
    counts_table = running_counts_table(location / "counts")
    model.prepare()

    def process_batch(batch: Batch) -> None:
        scored_sink.append(
            batch.name, mood.classify_mentions(batch.rows, watchlist, model)
        )
        counts_table.merge(
            mood.count_by_sentiment(scored_sink.read([batch.name])), batch.id
        )

    streams.each_batch(
        "score_posts", posts.select("post_id", "received_at", "line"), process_batch
    )
    return scored_sink


def compare_models(
    streams: Streams,
    envelopes: DataFrame,
    watchlist: Watchlist,
    models: Mapping[str, Classifier],
    location: Location,
) -> BatchFolder:
    """Append each model's prediction for every tracked line, and maintain running counts per model in a separate table."""
    prediction_fields = [f"{name}_sentiment string" for name in models]
    scored_sink = BatchFolder(
        location / "lines",
        ", ".join(["msg_id bigint, position int, entity string", *prediction_fields]),
    )
    counts_table = MergeTable(
        location / "counts",
        _COUNTS_BY_MODEL_SCHEMA,
        sum_by_key("model", "entity", "sentiment"),
    )
    prepared_models = {name: model.prepare() for name, model in models.items()}

    def process_batch(batch: Batch) -> None:
        df = batch.rows
        for name, model in prepared_models.items():
            df = model.classify(df).select(
                *df.columns, F.col("sentiment").alias(f"{name}_sentiment")
            )
        scored_sink.append(batch.name, df)
        prediction_cols = [F.col(f"{name}_sentiment").alias(name) for name in models]
        predictions = scored_sink.read([batch.name]).unpivot(
            "entity", prediction_cols, "model", "sentiment"
        )
        counts_table.merge(predictions.withColumn("n", F.lit(1)), batch.id)

    lines = unpack_lines(envelopes).filter(watchlist.is_tracked(F.col("entity")))
    streams.each_batch(
        "compare_models",
        lines.select("msg_id", "position", "entity", "line"),
        process_batch,
    )
    return scored_sink
