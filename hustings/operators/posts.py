"""Filters and projections for posts from the live feed and fetched listings."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import concat_post_text
from hustings.functions.times import MINUTE, seconds_between, shift_time, utc_date
from hustings.scale.ordering import first_per_group

FEED_START = datetime(2024, 3, 4, tzinfo=timezone.utc)
ALLOWED_DELAY = 10 * MINUTE


def with_line(posts: DataFrame, body: str = "selftext") -> DataFrame:
    """Add ``line``, the concatenated title and body used for tagging, scoring and summarisation."""
    return posts.withColumn("line", concat_post_text("title", body))


def filter_new_posts(submissions: DataFrame, since: datetime = FEED_START) -> DataFrame:
    """Keep posts created at or after ``since``, which defaults to the start of the feed."""
    return submissions.filter(F.col("created_at") >= F.lit(since))


def project_posts(submissions: DataFrame) -> DataFrame:
    """Map raw submissions to the post table schema."""
    return submissions.select(
        "post_id",
        "created_at",
        utc_date("created_at").alias("post_date"),
        "community",
        "title",
        F.col("selftext").alias("text"),
        "url",
        F.col("score").alias("upvotes"),
        F.col("num_comments").alias("comments"),
    )


def get_latest_deliveries(submissions: DataFrame) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the latest delivery."""
    return first_per_group(submissions, ["post_id"], [F.desc("received_at")])


def first_deliveries(submissions: DataFrame) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the earliest delivery."""
    return first_per_group(submissions, ["post_id"], ["received_at"])


def created_within(seconds: int, as_of: Column) -> Column:
    """Return whether ``created_at`` falls in the half-open interval ``(as_of - seconds, as_of]``."""
    return (F.col("created_at") > shift_time(as_of, -seconds)) & (
        F.col("created_at") <= as_of
    )


def filter_recent_posts(
    posts: DataFrame, community: str | None, seconds: int, as_of: Column
) -> DataFrame:
    """Keep posts created in the lookback window ending at ``as_of``, optionally limited to one community."""
    recent_posts = posts.filter(created_within(seconds, as_of))
    return (
        recent_posts
        if community is None
        else recent_posts.filter(F.col("community") == community)
    )


def delivery_delay() -> Column:
    """Return the delay in seconds between a post's creation and its delivery."""
    return seconds_between("created_at", "received_at")


def is_late(allowed_delay: int = ALLOWED_DELAY) -> Column:
    """Return whether a row's delivery delay exceeds ``allowed_delay``, independent of watermarks and read order."""
    return delivery_delay() > allowed_delay


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union feeds that share a schema, adding a ``feed`` column that identifies the source."""
    return reduce(
        DataFrame.unionByName,
        [df.withColumn("feed", F.lit(name)) for name, df in feeds.items()],
    )
