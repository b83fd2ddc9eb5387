"""Streaming stages that maintain running mention counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.payloads import TAGGED_LINE_SCHEMA
from hustings.functions.times import time_label
from hustings.operators import mentions
from hustings.operators.messages import parse_envelopes, unpack_lines
from hustings.operators.tagging import Watchlist
from hustings.scale.lineage import materialize_with_metrics
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location
from hustings.sources.merge_table import MergeTable, keep_latest_revision, sum_by_key
from hustings.streaming.runner import Batch, Streams

_COUNTS_SCHEMA = "time_label string, entity string, posts bigint, occurrences bigint"
_HOURLY_SCHEMA = "hour timestamp, entity string, posts bigint, occurrences bigint"
_WINDOW_SCHEMA = "entity string, window_start timestamp, posts bigint, upvotes bigint, revision bigint"
_BURST_SCHEMA = "entity string, community string, first_at timestamp, last_at timestamp, posts bigint, upvotes bigint"


def count_mentions(
    streams: Streams, envelopes: DataFrame, watchlist: Watchlist, location: Location
) -> BatchFolder:
    """Write cumulative counts for every entity after each micro-batch, labelled with the processing time."""
    sink = BatchFolder(
        location, f"{_COUNTS_SCHEMA}, payload_count bigint", partition_by=["time_label"]
    )

    def process_batch(batch: Batch) -> None:
        counts = watchlist.complete(batch.rows)
        sink.append(
            batch.name,
            counts.withColumn("time_label", time_label(F.current_timestamp())),
        )

    totals = mentions.count_envelope_mentions(
        parse_envelopes(envelopes, TAGGED_LINE_SCHEMA), watchlist
    )
    streams.aggregate(
        "count_mentions", totals, process_batch, "complete", small_state=True
    )
    return sink


def record_growth(
    streams: Streams, envelopes: DataFrame, watchlist: Watchlist, location: Location
) -> MergeTable:
    """Maintain cumulative end-of-hour totals per entity. Each batch upserts only from its earliest hour onward."""
    hourly_table = MergeTable(
        location / "hours", _HOURLY_SCHEMA, sum_by_key("hour", "entity")
    )
    growth_table = mention_growth_table(location)

    def process_batch(batch: Batch) -> None:
        counts, metrics = materialize_with_metrics(
            mentions.count_hourly_mentions(batch.rows),
            hour=F.min(F.unix_seconds("hour")),
        )
        if metrics["hour"] is not None:
            hourly_table.merge(counts, batch.id)
            is_changed = F.col("time_label") > time_label(
                F.timestamp_seconds(F.lit(metrics["hour"]))
            )
            updates = mentions.mention_growth(hourly_table.read(), watchlist).filter(
                is_changed
            )
            growth_table.merge(
                updates.withColumn("revision", F.lit(batch.id)), batch.id
            )

    lines = unpack_lines(envelopes).select(
        "entity", "line", F.col("source.published_at").alias("received_at")
    )
    streams.each_batch("mention_growth", lines, process_batch)
    return growth_table


def mention_growth_table(location: Location) -> MergeTable:
    """Return the table of cumulative totals per time label and entity that ``record_growth`` maintains."""
    return MergeTable(
        location / "totals",
        f"{_COUNTS_SCHEMA}, revision bigint",
        keep_latest_revision("time_label", "entity"),
    )


def maintain_sliding_windows(
    streams: Streams, tagged_posts: DataFrame, location: Location
) -> MergeTable:
    """Upsert the sliding windows updated by each micro-batch.

    There is no watermark, so late posts are never dropped. State grows by one small row per entity every ten minutes.
    """
    table = MergeTable(
        location, _WINDOW_SCHEMA, keep_latest_revision("entity", "window_start")
    )

    def process_batch(batch: Batch) -> None:
        table.merge(batch.rows.withColumn("revision", F.lit(batch.id)), batch.id)

    streams.aggregate(
        "sliding_mentions",
        mentions.sliding_mentions(tagged_posts),
        process_batch,
        "update",
        small_state=True,
    )
    return table


def maintain_bursts(
    streams: Streams, tagged_posts: DataFrame, location: Location
) -> MergeTable:
    """Sessionize mentions into bursts. Session windows need a watermark; here any late post can still merge two bursts."""
    table = MergeTable(location, _BURST_SCHEMA, mentions.merge_bursts)
    return streams.merge_into(
        "mention_bursts", mentions.init_bursts(tagged_posts), table
    )
