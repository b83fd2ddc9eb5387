"""Stages that track post engagement across fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators import engagement, rankings, sketches
from hustings.scale.lineage import materialize, materialize_with_metrics
from hustings.sources.files import Location
from hustings.sources.merge_table import MergeTable
from hustings.sources.topics import Topic
from hustings.streaming.runner import Batch, Streams

_READING_SCHEMA = "post_id bigint, fetched_at timestamp, score bigint, num_comments bigint, tags array<string>"
_TOTALS_SCHEMA = "entity string, posts bigint, upvotes bigint, comments bigint"
_LEADERBOARD_SCHEMA = "entity string, position int, post_id bigint, title string, fetched_at timestamp, upvotes bigint"
_DOMAIN_COUNTER_SCHEMA = "entity string, domain string, estimate bigint"
_CURRENT_POST_SCHEMA = (
    "post_id bigint, community string, title string, text string, url string, upvotes bigint, comments bigint, "
    "first_fetched_at timestamp, last_fetched_at timestamp, peak_upvotes bigint"
)


def current_posts(location: Location) -> MergeTable:
    """Return the table of each post's latest text and metrics. Merging readings into it is idempotent."""
    return MergeTable(location, _CURRENT_POST_SCHEMA, engagement.merge_current_posts)


def merge_fetches(table: MergeTable, readings: DataFrame, num_batches: int = 3) -> None:
    """Merge readings into ``current_posts`` in batches covering equal fetch time ranges, oldest first."""
    fetched_micros = F.unix_micros("fetched_at")
    min_micros, max_micros = readings.agg(
        F.min(fetched_micros), F.max(fetched_micros)
    ).first()
    if min_micros is None:
        return
    span = (max_micros - min_micros) // num_batches + 1
    for start in range(min_micros, max_micros + 1, span):
        in_batch = F.col("fetched_at").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in (start, start + span - 1))
        )
        table.merge(engagement.as_current_posts(readings.filter(in_batch)))


def maintain_current_totals(
    streams: Streams, readings: DataFrame, location: Location
) -> MergeTable:
    """Maintain totals per entity from the tagged ``readings``, counting each post once with its latest metrics.

    Each batch retracts its posts' previous contributions and adds their current ones. Totals are committed
    before posts, so a replayed batch either skips the committed totals or still reads the previous post state.
    """
    latest_readings = MergeTable(
        location / "posts", _READING_SCHEMA, engagement.newest_readings
    )
    totals = MergeTable(
        location / "totals", _TOTALS_SCHEMA, engagement.add_contributions
    )

    def process_batch(batch: Batch) -> None:
        incoming = engagement.newest_readings(batch.rows)
        incoming, id_bounds = materialize_with_metrics(
            incoming, least=F.min("post_id"), greatest=F.max("post_id")
        )
        # Files are sorted by post_id, so Parquet predicate pushdown skips posts outside the batch's ID range.
        in_range = F.col("post_id").between(id_bounds["least"], id_bounds["greatest"])
        post_ids = incoming.select("post_id")
        previous = materialize(
            latest_readings.read(
                lambda df: df.filter(in_range).join(post_ids, "post_id", "left_semi")
            )
        )
        updated = engagement.newest_readings(incoming.unionByName(previous))
        totals.merge(
            engagement.signed_contributions(updated).union(
                engagement.signed_contributions(previous, sign=-1)
            ),
            batch.id,
        )
        latest_readings.merge(incoming, batch.id)

    streams.each_batch("current_engagement", readings, process_batch)
    return totals


def maintain_leaderboard(
    streams: Streams, mentions: DataFrame, location: Location, topic: Topic
) -> MergeTable:
    """Maintain the ten most upvoted posts per entity, and publish each leaderboard after every batch."""
    table = MergeTable(location, _LEADERBOARD_SCHEMA, rankings.leading_posts)

    def process_batch(batch: Batch) -> None:
        table.merge(batch.rows, batch.id)
        posts = F.sort_array(
            F.collect_list(
                F.struct("position", "post_id", "title", "fetched_at", "upvotes")
            )
        )
        leaderboards = (
            table.read().groupBy(F.col("entity").alias("ID")).agg(posts.alias("posts"))
        )
        topic.publish(
            batch.name,
            leaderboards.select(F.to_json(F.struct("ID", "posts")).alias("value")),
        )

    scored = mentions.filter(F.col("score").isNotNull()).withColumnRenamed(
        "score", "upvotes"
    )
    streams.each_batch("leading_posts", table.conform(scored), process_batch)
    return table


def maintain_domain_counters(
    streams: Streams, mentions: DataFrame, location: Location
) -> MergeTable:
    """Maintain a fixed number of domain counters per entity, regardless of domain cardinality."""
    table = MergeTable(location, _DOMAIN_COUNTER_SCHEMA, sketches.merge_domain_counters)
    return streams.merge_into(
        "heavy_domains", sketches.to_domain_counters(mentions), table
    )
