"""Stages that ingest posts into topics and tables."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.times import shift_time
from hustings.operators.digests import with_window_start
from hustings.operators.health import LISTING_HORIZON, match_listings, settle_matches
from hustings.operators.messages import decode_lines, serialize_hot_post
from hustings.operators.posts import first_deliveries
from hustings.operators.rankings import get_top_per_fetch
from hustings.scale.joins import Lookup, anti_join
from hustings.scale.lineage import cached, materialize, materialize_with_metrics
from hustings.scale.ordering import get_time_bounds
from hustings.sources.archive import TextArchive
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location
from hustings.sources.merge_table import MergeTable
from hustings.sources.topics import Topic
from hustings.streaming.runner import Batch, Streams

log = logging.getLogger(__name__)

RECEIVED_LINE_SCHEMA = (
    "reader string, msg_id bigint, published_at timestamp, line string"
)

_DELIVERY_SCHEMA = "post_id bigint, created_at timestamp, received_at timestamp, community string, line string, upvotes bigint"
_OBSERVATION_SCHEMA = (
    "post_id bigint, listed boolean, seen_at timestamp, upvotes bigint"
)
_MATCH_SCHEMA = (
    "post_id bigint, received_at timestamp, fetched_at timestamp, "
    "feed_upvotes bigint, listed_upvotes bigint, gain bigint"
)


def publish(streams: Streams, stage: str, messages: DataFrame, topic: Topic) -> None:
    """Publish a stream of messages to a topic."""
    streams.each_batch(
        stage, messages, lambda batch: topic.publish(batch.name, batch.rows)
    )


def to_line_messages(lines: DataFrame) -> DataFrame:
    """Convert posts to UTF-8 text messages, using the arrival time as ``published_at``."""
    return lines.select("post_id", "received_at", F.col("line").cast("binary")).toDF(
        "post_id", "published_at", "value"
    )


def publish_and_archive(
    streams: Streams, lines: DataFrame, topic: Topic, archive: TextArchive
) -> None:
    """Publish each line and archive it by arrival-time window."""

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows):
            topic.publish(batch.name, to_line_messages(batch.rows))
            archive.append(batch.name, batch.rows)

    streams.each_batch(
        "publish_relevant",
        TextArchive.columns_of(with_window_start(lines, "received_at")),
        process_batch,
    )


def publish_new_fetches(
    readings: DataFrame, community: str, topic: Topic, late_sink: BatchFolder
) -> None:
    """Publish the top posts of each fetch that has not been published yet.

    Ranking requires a complete fetch, so this runs after the fetch has landed rather than as its files arrive.
    Fetches are never republished: late readings that rank among the top posts are logged and written to ``late_sink``.
    """
    top_posts = materialize(get_top_per_fetch(readings, community))
    published = topic.read().select("fetched_at", "post_id")
    if not published.isEmpty():
        published_fetches = Lookup(
            published.select("fetched_at").distinct(), ["fetched_at"]
        )
        processed_keys = published.union(late_sink.read().select(*published.columns))
        late_readings = anti_join(
            published_fetches.attach(top_posts, "left_semi"), processed_keys
        )
        if late_count := late_readings.count():
            late_sink.append_next(late_readings)
            log.warning(
                "%d top readings came after their fetch was published; see %s",
                late_count,
                late_sink.location.path,
            )
        top_posts = published_fetches.attach(top_posts, "left_anti")
    messages = top_posts.select(
        F.col("fetched_at").alias("published_at"),
        serialize_hot_post().alias("value"),
        "fetched_at",
        "position",
        "post_id",
    )
    publish_single_batch(
        "top_posts", messages, topic, serial=F.unix_micros("published_at")
    )


def publish_single_batch(
    stage: str, messages: DataFrame, topic: Topic, serial: Column
) -> None:
    """Publish messages, if any, as one batch named after their maximum ``serial``, which must be unique per batch."""
    messages, metrics = materialize_with_metrics(messages, last=F.max(serial))
    if metrics["last"] is not None:
        topic.publish(f"{stage}-{metrics['last']}", messages)


def consume_lines(
    streams: Streams,
    consumer: str,
    topic: Topic,
    table: Location,
    since: datetime | None,
) -> None:
    """Decode and store the messages that ``consumer`` receives. Its starting position is fixed on the first run."""
    messages = topic.subscribe(streams.starting_point(f"read_{consumer}", since))
    lines = decode_lines(messages).withColumn("reader", F.lit(consumer))
    streams.to_table(
        f"read_{consumer}",
        lines.select("reader", "msg_id", "published_at", "line"),
        table,
    )


def maintain_first_deliveries(
    streams: Streams, lines: DataFrame, location: Location
) -> MergeTable:
    """Deduplicate posts, keeping the earliest delivery. Unlike ``dropDuplicates``, this is independent of read order."""
    table = MergeTable(location, _DELIVERY_SCHEMA, first_deliveries)
    return streams.merge_into(
        "first_deliveries", lines.withColumnRenamed("score", "upvotes"), table
    )


def join_feed_to_listings(
    streams: Streams, feed: DataFrame, readings: DataFrame, location: Location
) -> MergeTable:
    """Incrementally left join each delivery to its post's readings from the following twelve hours.

    A watermarked join would drop late rows and delay unmatched ones. Instead, both sides are persisted, and each
    batch is joined to the stored rows with the same ``post_id`` in the surrounding time range.
    """
    observations = MergeTable(
        location / "sightings", _OBSERVATION_SCHEMA, DataFrame.distinct
    )
    matches = MergeTable(location / "matches", _MATCH_SCHEMA, settle_matches)

    def to_observations(df: DataFrame, is_listed: bool, time_column: str) -> DataFrame:
        return df.select("post_id", F.lit(is_listed), time_column, "score").toDF(
            "post_id", "listed", "seen_at", "upvotes"
        )

    def read_join_candidates(incoming: DataFrame) -> DataFrame:
        min_time, max_time = get_time_bounds(incoming, "seen_at")
        in_range = F.col("seen_at").between(
            shift_time(min_time, -LISTING_HORIZON),
            shift_time(max_time, LISTING_HORIZON),
        )
        post_ids = Lookup(incoming.select("post_id").distinct(), ["post_id"])
        return materialize(
            observations.read(
                lambda df: post_ids.attach(df.filter(in_range), "left_semi")
            )
        )

    def process_batch(batch: Batch) -> None:
        incoming = materialize(batch.rows.distinct())
        observations.merge(incoming, batch.id)
        candidates = read_join_candidates(incoming) if batch.id else incoming
        deliveries = (
            candidates.filter(~F.col("listed"))
            .drop("listed")
            .toDF("post_id", "received_at", "feed_upvotes")
        )
        listings = (
            candidates.filter("listed")
            .drop("listed")
            .toDF("post_id", "fetched_at", "listed_upvotes")
        )
        matches.merge(
            match_listings(deliveries, listings).unionByName(
                deliveries, allowMissingColumns=True
            ),
            batch.id,
        )

    combined_stream = to_observations(feed, False, "received_at").union(
        to_observations(readings, True, "fetched_at")
    )
    streams.each_batch("join_listings", combined_stream, process_batch)
    return matches
