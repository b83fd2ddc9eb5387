"""Jobs that tag and count mentions of tracked entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.job import DEFAULT_SETTINGS, Job, Settings
from hustings.operators import mentions, sketches
from hustings.operators.posts import get_latest_deliveries
from hustings.plans.feeds import start_live_feed
from hustings.plans.messages import start_line_tagging
from hustings.scale.lineage import materialize
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.tables import Folders
from hustings.sources.tag_table import TagTable
from hustings.streaming import mentions as counters

_DAILY_SKETCH_SCHEMA = "entity string, post_date date, deliveries bigint, posts binary, communities binary, links binary"


def tag_posts(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tag stored posts with every entity they mention, flagging whole-word matches."""
    job = Job(spark, input_dir, settings)
    tags = mentions.get_tag_details(job.posts(), job.watchlist)
    return tags.select("post_id", "received_at", "entity", "n_tags", "whole_word")


def retag_backfill(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Migrate the tag table from name substring matches to whole-word matches on any keyword, and return the diff."""
    job = Job(spark, input_dir, settings)
    with_old_tags = job.watchlist.by_name_only().tag(job.posts(), name="old")
    with_both_tags = job.watchlist.tag(with_old_tags, whole_word=True, name="new")
    posts = materialize(
        get_latest_deliveries(with_both_tags).select("post_id", "old", "new")
    )
    table = TagTable(job.output / "post_tags")
    table.create(posts.select("post_id", F.explode("old").alias("entity")))
    return table.update_to(posts.select("post_id", F.explode("new").alias("entity")))


def mention_counts(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute post, occurrence and payload counts per tracked entity across all stored posts."""
    job = Job(spark, input_dir, settings)
    return mentions.mention_counts(job.posts(), job.watchlist)


def count_mentions_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain running mention counts from the tagged-line topic, and return the latest saved snapshot."""
    job = Job(spark, input_dir, settings)
    envelopes = job.subscribe("line_envelopes", "count_mentions")
    with job.streams() as streams:
        snapshots = counters.count_mentions(
            streams, envelopes, job.watchlist, job.output / "mention_counts"
        )
    return job.watchlist.complete(snapshots.read_last().drop("time_label"))


def live_feed_to_mentions(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the live pipeline: publish new posts, tag them, and record hourly cumulative counts per entity."""
    job = Job(spark, input_dir, settings)
    with job.streams() as streams:
        line_topic = start_live_feed(job, streams)
        streams.hand_over()
        envelope_topic = start_line_tagging(job, streams, line_topic.subscribe())
        streams.hand_over()
        growth = counters.record_growth(
            streams,
            envelope_topic.subscribe(),
            job.watchlist,
            job.output / "mention_growth",
        )
    return growth.read().drop("revision")


def sliding_mentions_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain post and upvote totals per entity over one-hour windows that slide every ten minutes."""
    job = Job(spark, input_dir, settings)
    tagged = job.watchlist.mentions(job.arriving_posts())
    with job.streams() as streams:
        table = counters.maintain_sliding_windows(
            streams, tagged, job.output / "sliding_mentions"
        )
    return table.read().drop("revision")


def mention_bursts_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sessionize mentions into bursts per entity and community, using a 30-minute inactivity gap."""
    job = Job(spark, input_dir, settings)
    tagged = job.watchlist.mentions(job.arriving_posts())
    with job.streams() as streams:
        table = counters.maintain_bursts(streams, tagged, job.output / "mention_bursts")
    return table.read()


def daily_share_of_voice(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each tracked entity's daily and rolling seven-day share of mentions."""
    job = Job(spark, input_dir, settings)
    return mentions.compute_share_of_voice(job.posts(), job.watchlist)


def co_mention_pairs(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the posts in which each pair of tracked entities co-occurs, and sum their upvotes."""
    job = Job(spark, input_dir, settings)
    return mentions.count_co_mentions(job.posts(), job.watchlist)


def mention_spikes(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect hourly mention spikes against each entity's baseline, with the top post of each spike."""
    job = Job(spark, input_dir, settings)
    return mentions.detect_mention_spikes(job.posts(), job.watchlist)


def entity_top_communities(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten communities by mention count for each entity."""
    job = Job(spark, input_dir, settings)
    return mentions.get_top_communities(job.posts(), job.watchlist)


def approx_entity_reach(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct post, community and link counts per entity, daily and overall, from stored sketches."""
    job = Job(spark, input_dir, settings)
    sketch_store = BatchFolder(job.output / "reach_sketches", _DAILY_SKETCH_SCHEMA)
    sketch_store.append_next(
        sketches.build_daily_reach_sketches(job.watchlist.mentions(job.posts()))
    )
    return sketches.estimate_reach(sketch_store.read_last())
