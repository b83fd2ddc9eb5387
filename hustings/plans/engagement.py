"""Jobs that compute upvote and comment totals and time series for posts about tracked people."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.job import DEFAULT_SETTINGS, Job, Settings
from hustings.operators import engagement, sketches, snapshots
from hustings.plans.feeds import publish_fetches
from hustings.plans.messages import start_post_tagging, start_snapshots
from hustings.sources.tables import Folders, Tables
from hustings.streaming import engagement as current
from hustings.streaming import snapshots as stages


def engagement_totals(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum the upvotes and comments of all stored posts about each tracked person."""
    job = Job(spark, input_dir, settings)
    return engagement.engagement_totals(job.posts(), job.watchlist)


def engagement_series(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each person's cumulative upvotes and comments over six-hour buckets of posting time."""
    job = Job(spark, input_dir, settings)
    return engagement.engagement_series(job.posts(), job.watchlist)


def engagement_rollup(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the dashboard table of engagement per person: by community, by day, by both and overall."""
    job = Job(spark, input_dir, settings)
    return engagement.engagement_rollup(job.posts(), job.watchlist)


def engagement_gain_per_fetch(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the upvote and comment deltas of each person's posts between consecutive fetches."""
    job = Job(spark, input_dir, settings)
    return engagement.deltas_per_fetch(job.posts("post_readings"), job.watchlist)


def approx_engagement_quantiles(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate upvote and comment quantiles for posts about each person."""
    job = Job(spark, input_dir, settings)
    return sketches.estimate_engagement_quantiles(job.watchlist.mentions(job.posts()))


def engagement_totals_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain running totals per person from the tagged-post topic, and return the latest published snapshot."""
    job = Job(spark, input_dir, settings)
    topics = {stages.ENGAGEMENT: job.output_topic("engagement_snapshots")}
    with job.streams() as streams:
        envelopes = job.subscribe("post_envelopes", "engagement_totals")
        stage = start_snapshots(job, streams, "engagement_totals", envelopes, topics)
    totals = snapshots.unpack_engagement(stage.last_snapshot(stages.ENGAGEMENT))
    return totals.select("entity", "upvotes", "comments", F.col("position").cast("int"))


def upvote_history_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each person's cumulative upvote time series from the engagement snapshot topic."""
    return _history(Job(spark, input_dir, settings), "upvotes")


def comment_history_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each person's cumulative comment time series from the engagement snapshot topic."""
    return _history(Job(spark, input_dir, settings), "comments")


def top_posts_to_engagement(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the engagement pipeline on all new fetches: tag top posts, snapshot each fetch and build the time series.

    A snapshot requires a complete fetch, so this pipeline never runs continuously; schedule it after each fetch.
    """
    job = Job(spark, input_dir, replace(settings, follow=False))
    topic = job.output_topic("engagement_snapshots")
    top_posts = publish_fetches(job)
    with job.streams() as streams:
        envelopes = start_post_tagging(job, streams, top_posts.subscribe())
        streams.hand_over()
        sums = stages.maintain_fetch_sums(
            streams, envelopes.subscribe(), job.output / "fetch_sums"
        )
        streams.hand_over()
        run_id = streams.run_id("engagement_per_fetch")
        stages.publish_fetch_snapshots(
            sums.read(), top_posts.read(), job.watchlist, topic, run_id
        )
        points = stages.append_engagement_history(
            streams,
            "top_post_history",
            topic.subscribe(),
            job.output / "top_post_history",
        )
    history = snapshots.build_engagement_history(
        snapshots.get_latest_revisions(points.read())
    )
    return history.select(
        "entity",
        "step",
        "hours",
        F.col("published_at").alias("fetched_at"),
        "upvotes",
        "comments",
    )


def hot_posts_from_latest(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the top-post pipeline from the latest offsets, tagging and aggregating only messages sent after subscribing."""
    job = Job(spark, input_dir, replace(settings, from_latest=True))
    topics = {
        stages.ENGAGEMENT: job.output_topic("engagement_snapshots"),
        stages.DOMAINS: job.output_topic("domain_snapshots"),
    }
    with job.streams() as streams:
        tagged_topic = start_post_tagging(
            job, streams, job.subscribe("hot_post_messages", "tag_hot_posts")
        )
        streams.hand_over()
        envelopes = tagged_topic.subscribe(
            streams.starting_point("latest_totals", settings.subscribe_at)
        ).drop("sources")
        # When file-backed, the tagged-post topic is split between other producers' messages in the input and this job's output.
        if not settings.brokers and Tables(spark, input_dir).has("post_envelopes"):
            envelopes = envelopes.unionByName(
                job.subscribe("post_envelopes", "latest_totals")
            )
        stage = start_snapshots(job, streams, "latest_totals", envelopes, topics)
    counts = snapshots.unpack_domains(stage.last_snapshot(stages.DOMAINS))
    return engagement.with_entity_totals(
        counts, snapshots.unpack_engagement(stage.last_snapshot(stages.ENGAGEMENT))
    )


def current_engagement_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain totals per person, counting each listed post once with its latest metrics."""
    job = Job(spark, input_dir, settings)
    tagged_snapshots = engagement.tag_snapshots(
        job.arriving_posts("post_readings"), job.watchlist
    )
    with job.streams() as streams:
        totals = current.maintain_current_totals(
            streams, tagged_snapshots, job.output / "current_engagement"
        )
    return job.watchlist.complete(totals.read())


def upsert_current_posts(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the fetches, batch by batch, into a table of each post's current text and metrics."""
    job = Job(spark, input_dir, settings)
    table = current.current_posts(job.output / "current_posts")
    current.merge_fetches(table, job.tables.read("post_readings"))
    return table.read()


def _history(job: Job, metric: str) -> DataFrame:
    messages = job.subscribe("engagement_snapshots", f"{metric}_history")
    with job.streams() as streams:
        points = stages.append_engagement_history(
            streams, f"{metric}_history", messages, job.output / f"{metric}_history"
        )
    history = snapshots.build_engagement_history(
        points.read().select(
            *snapshots.SNAPSHOT_KEY_COLUMNS, "position", "entity", metric
        )
    )
    return history.select("run_id", "step", "hours", "entity", metric)
