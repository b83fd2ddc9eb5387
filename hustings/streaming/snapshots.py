"""Streaming stages that publish and consume snapshots of running totals."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.payloads import TAGGED_METRICS_SCHEMA
from hustings.operators import snapshots
from hustings.operators.engagement import totals_after_each_fetch
from hustings.operators.links import domain_counts
from hustings.operators.messages import (
    parse_envelopes,
    unpack_posts,
    with_integer_figures,
)
from hustings.operators.tagging import Watchlist
from hustings.scale.lineage import cached, materialize
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location
from hustings.sources.merge_table import MergeTable, Transform, sum_by_key
from hustings.sources.topics import Topic
from hustings.streaming.feeds import publish_single_batch
from hustings.streaming.runner import Batch, Streams

_SNAPSHOT_ID_COLUMNS = "run_id bigint, published_at timestamp, msg_id bigint"
_POINT_SCHEMA = f"{_SNAPSHOT_ID_COLUMNS}, position bigint, entity string, upvotes bigint, comments bigint"
_DOMAIN_TOTAL_SCHEMA = f"{_SNAPSHOT_ID_COLUMNS}, domain string, n bigint"
_FETCH_SUM_SCHEMA = (
    "fetched_at timestamp, entity string, posts bigint, upvotes bigint, comments bigint"
)
_ENGAGEMENT_SCHEMA = "entity string, upvotes decimal(38, 0), comments decimal(38, 0)"
_DOMAIN_COUNT_SCHEMA = "entity string, domain string, n bigint"


class RunningTotalsSpec(NamedTuple):
    """A running aggregation over tagged posts: its table definition, increment transform and snapshot serializer."""

    name: str
    schema: str
    keys: tuple[str, ...]
    of_posts: Transform
    pack: Transform


def _pack_engagement_totals(totals: DataFrame) -> DataFrame:
    """Serialize totals. Message values can overflow a bigint sum, which is sent as null instead of failing the stream."""
    bigint_cols = {
        name: F.col(name).try_cast("bigint") for name in ("upvotes", "comments")
    }
    return snapshots.pack_engagement(totals.withColumns(bigint_cols))


ENGAGEMENT = RunningTotalsSpec(
    "engagement",
    _ENGAGEMENT_SCHEMA,
    ("entity",),
    with_integer_figures,
    _pack_engagement_totals,
)
DOMAINS = RunningTotalsSpec(
    "domains",
    _DOMAIN_COUNT_SCHEMA,
    ("entity", "domain"),
    domain_counts,
    snapshots.pack_domains,
)


class SnapshotStage:
    """Maintains running totals of tagged posts and publishes a full snapshot to each spec's topic after every batch.

    Envelopes are read and parsed once for all aggregations and the dead-letter sink. Totals are stored in tables
    rather than streaming state because domain cardinality is unbounded.
    """

    def __init__(
        self,
        name: str,
        streams: Streams,
        topics: Mapping[RunningTotalsSpec, Topic],
        location: Location,
    ):
        self._name = name
        self._streams = streams
        self._topics = topics
        self._run_id = streams.run_id(name)
        self._tables = {
            spec: MergeTable(location / spec.name, spec.schema, sum_by_key(*spec.keys))
            for spec in topics
        }

    def follow(self, envelopes: DataFrame, dead_letters: BatchFolder) -> None:
        is_malformed = F.col("elements").isNull()

        def process_batch(batch: Batch) -> None:
            id_cols = {"run_id": F.lit(self._run_id), "msg_id": F.lit(batch.id)}
            with cached(batch.rows):
                dead_letters.append(batch.name, batch.rows.filter(is_malformed))
                posts = batch.rows.select(F.inline("elements")).select(
                    F.col("ID").alias("entity"), "post_data.*"
                )
                for spec, table in self._tables.items():
                    table.merge(spec.of_posts(posts), batch.id)
                    self._topics[spec].publish(
                        batch.name, spec.pack(table.read()).withColumns(id_cols)
                    )

        parsed = parse_envelopes(envelopes, TAGGED_METRICS_SCHEMA).withColumn(
            "value", F.when(is_malformed, F.col("value"))
        )
        self._streams.each_batch(self._name, parsed, process_batch)

    def last_snapshot(self, spec: RunningTotalsSpec) -> DataFrame:
        """Return the latest snapshot messages for ``spec``. After a shutdown they may lag its table by one batch."""
        is_recent = (F.col("run_id") == self._run_id) & (
            F.col("msg_id") >= self._tables[spec].next_batch_id() - 2
        )
        return snapshots.get_latest_snapshots(
            self._topics[spec].read().filter(is_recent)
        )


def maintain_fetch_sums(
    streams: Streams, envelopes: DataFrame, location: Location
) -> MergeTable:
    """Maintain engagement sums per fetch and entity, so envelopes never need to be reparsed."""
    posts = unpack_posts(envelopes).withColumns(
        {"fetched_at": F.col("source.published_at"), "posts": F.lit(1)}
    )
    return streams.merge_into(
        "fetch_sums",
        posts,
        MergeTable(location, _FETCH_SUM_SCHEMA, sum_by_key("fetched_at", "entity")),
    )


def publish_fetch_snapshots(
    sums: DataFrame, fetches: DataFrame, watchlist: Watchlist, topic: Topic, run_id: int
) -> None:
    """Publish engagement totals, stamped with the fetch time, for every fetch whose snapshot is missing or stale.

    A late-arriving fetch changes all subsequent totals. Their snapshots are republished with the next ``msg_id``.
    """
    totals = totals_after_each_fetch(sums, fetches, watchlist).withColumnRenamed(
        "fetched_at", "published_at"
    )
    pending = totals.withColumn("msg_id", F.unix_micros("published_at"))
    run_messages = topic.read().filter(F.col("run_id") == run_id)
    if not run_messages.isEmpty():
        published = materialize(
            snapshots.unpack_engagement(snapshots.get_latest_revisions(run_messages))
        )
        changed = totals.subtract(published.select(*totals.columns)).select(
            "published_at"
        )
        next_ids = published.groupBy("published_at").agg(
            (F.max("msg_id") + 1).alias("next_id")
        )
        pending = pending.join(changed, "published_at", "left_semi").join(
            next_ids, "published_at", "left"
        )
        pending = pending.withColumn("msg_id", F.coalesce("next_id", "msg_id"))
    messages = snapshots.pack_engagement(
        pending, by=["published_at", "msg_id"]
    ).withColumn("run_id", F.lit(run_id))
    publish_single_batch(
        "engagement_per_fetch", messages, topic, serial=F.col("msg_id")
    )


def append_engagement_history(
    streams: Streams, stage: str, messages: DataFrame, location: Location
) -> BatchFolder:
    """Append the records of every engagement snapshot to a history table.

    Step numbers are not stored because a late snapshot shifts all later ones; ``build_engagement_history`` assigns them.
    """
    history = BatchFolder(location, _POINT_SCHEMA)
    records = snapshots.unpack_engagement(messages)
    streams.each_batch(
        stage, records, lambda batch: history.append(batch.name, batch.rows)
    )
    return history


def maintain_domain_totals(
    streams: Streams, messages: DataFrame, location: Location
) -> MergeTable:
    """Maintain link counts per run and domain, replacing them only when a newer snapshot of that run arrives."""
    table = MergeTable(location, _DOMAIN_TOTAL_SCHEMA, snapshots.latest_domain_totals)

    def process_batch(batch: Batch) -> None:
        table.merge(
            snapshots.unpack_domains(snapshots.get_latest_snapshots(batch.rows)),
            batch.id,
        )

    streams.each_batch(
        "domain_totals", snapshots.filter_valid_snapshots(messages), process_batch
    )
    return table
