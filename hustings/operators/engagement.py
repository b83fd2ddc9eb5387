"""Engagement metrics (upvotes and comments) for posts that mention each tracked entity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.figures import total
from hustings.functions.times import HOUR, floor_time, shift_time, utc_date
from hustings.operators.tagging import Watchlist, explode_tags
from hustings.scale.joins import Lookup
from hustings.scale.ordering import first_per_group, running_max, add_running_aggregates

STEP_HOURS = 6


def engagement_totals(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return total posts, upvotes and comments per mentioned entity, ordered by name.

    A post that mentions several entities counts in full for each.
    """
    totals = (
        watchlist.mentions(posts)
        .groupBy("entity")
        .agg(
            F.count("*").alias("posts"),
            F.sum("score").alias("upvotes"),
            F.sum("num_comments").alias("comments"),
        )
    )
    # There is at most one row per tracked entity, so it is safe to number them in a single partition.
    sorted_totals = totals.coalesce(1).sortWithinPartitions("entity")
    return sorted_totals.withColumn(
        "position", (F.monotonically_increasing_id() + 1).cast("int")
    )


def with_entity_totals(domain_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Left-join entity ``totals`` onto ``domain_counts`` using a null-safe join key."""
    join_key = F.array("entity").alias("person")
    metrics = totals.select(join_key, "upvotes", "comments").toDF(
        "person", "entity_upvotes", "entity_comments"
    )
    return (
        Lookup(metrics, ["person"])
        .attach(domain_counts.select(join_key, "entity", "domain", "n"), "left")
        .drop("person")
    )


def engagement_series(
    posts: DataFrame, watchlist: Watchlist, bucket_seconds: int = STEP_HOURS * HOUR
) -> DataFrame:
    """Return cumulative upvotes and comments per entity at the end of every time bucket that has any mention.

    Each entity's series starts at its first mention and is forward-filled through buckets where it has none.
    """
    buckets = (
        watchlist.mentions(posts)
        .groupBy(
            shift_time(floor_time("created_at", bucket_seconds), bucket_seconds).alias(
                "bucket_end"
            ),
            "entity",
        )
        .agg(
            F.count("*").alias("posts"),
            total("score").alias("upvotes"),
            total("num_comments").alias("comments"),
        )
    )
    window = Window.partitionBy("entity").orderBy("bucket_end")
    running_totals = [
        F.sum(name).over(window).alias(name)
        for name in ("posts", "upvotes", "comments")
    ]
    grid = watchlist.complete(buckets, by=["bucket_end"])
    series = grid.select(
        "entity",
        "bucket_end",
        F.row_number().over(window).alias("step"),
        *running_totals
    )
    return series.filter(F.col("posts") > 0).drop("posts")


def totals_after_each_fetch(
    fetch_totals: DataFrame, fetches: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Return running totals for every entity mentioned so far, as of each ``fetched_at`` in ``fetches``.

    ``fetch_totals`` contains ``posts``, ``upvotes`` and ``comments`` per entity and fetch.
    """
    grid = (
        fetches.select("fetched_at")
        .distinct()
        .withColumn("entity", F.explode(watchlist.entity_array))
    )
    metrics = ("posts", "upvotes", "comments")
    per_fetch = fetch_totals.unionByName(grid, allowMissingColumns=True).groupBy(
        "entity", "fetched_at"
    )
    per_fetch = per_fetch.agg(*[F.sum(name).alias(name) for name in metrics])
    window = Window.partitionBy("entity").orderBy("fetched_at")
    running_totals = per_fetch.withColumns(
        {name: F.sum(name).over(window) for name in metrics}
    )
    return running_totals.filter(F.col("posts") > 0).drop("posts")


def engagement_rollup(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Aggregate each entity's engagement by community and day, by community, by day, and overall."""
    by_community = F.grouping("community") == 0
    by_day = F.grouping("post_date") == 0
    level = (
        F.when(by_community & by_day, "community_day")
        .when(by_community, "community")
        .when(by_day, "day")
    )
    grouping_sets = [
        ["entity", "community", "post_date"],
        ["entity", "community"],
        ["entity", "post_date"],
        ["entity"],
    ]
    return (
        watchlist.mentions(posts)
        .groupBy(
            "entity", "community", utc_date("created_at").alias("post_date"), "post_id"
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum("score").alias("score"),
            F.sum("num_comments").alias("num_comments"),
        )
        .groupingSets(grouping_sets, "entity", "community", "post_date")
        .agg(
            level.otherwise("total").alias("level"),
            F.sum("rows").alias("posts"),
            F.count_distinct("post_id").alias("distinct_posts"),
            total("score").alias("upvotes"),
            total("num_comments").alias("comments"),
        )
        .select(
            "entity",
            "level",
            "community",
            "post_date",
            "posts",
            "distinct_posts",
            "upvotes",
            "comments",
        )
    )


def tag_snapshots(readings: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Tag snapshots and keep only their keys, metrics and ``tags``, so no text is shuffled or stored downstream."""
    return watchlist.tag(readings).select(
        "post_id", "fetched_at", "score", "num_comments", "tags"
    )


def deltas_per_fetch(readings: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Sum the change in each post's metrics since their last non-null values, per entity and fetch."""
    metric_by_delta = {"upvote_gain": "score", "comment_gain": "num_comments"}
    last_known = {
        delta: running_max(
            F.when(
                F.col(metric).isNotNull(),
                F.struct("fetched_at", F.col(metric).alias("figure")),
            )
        )
        for delta, metric in metric_by_delta.items()
    }
    deduplicated = tag_snapshots(readings, watchlist).distinct()
    with_previous = add_running_aggregates(
        deduplicated, ["post_id"], ["fetched_at"], last_known, inclusive=False
    )
    deltas = [
        total(F.col(metric) - F.coalesce(F.col(delta)["figure"], F.lit(0))).alias(delta)
        for delta, metric in metric_by_delta.items()
    ]
    return (
        explode_tags(with_previous)
        .groupBy("entity", "fetched_at")
        .agg(F.count("*").alias("posts"), *deltas)
    )


def newest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest snapshot of each post."""
    return first_per_group(readings, ["post_id"], [F.desc("fetched_at")])


def signed_contributions(readings: DataFrame, sign: int = 1) -> DataFrame:
    """Return each tagged snapshot's contribution to the current entity totals. Use ``sign=-1`` to retract it."""
    return explode_tags(readings).select(
        "entity",
        F.lit(sign).alias("posts"),
        (sign * F.col("score")).alias("upvotes"),
        (sign * F.col("num_comments")).alias("comments"),
    )


def add_contributions(rows: DataFrame) -> DataFrame:
    """Sum ``signed_contributions`` rows, or partial sums of them, per entity."""
    return rows.groupBy("entity").agg(
        *[total(name).alias(name) for name in ("posts", "upvotes", "comments")]
    )


def as_current_posts(readings: DataFrame) -> DataFrame:
    """Map each snapshot to the schema ``merge_current_posts`` expects, treating it as the post's only snapshot."""
    return readings.select(
        "post_id",
        "community",
        "title",
        F.col("selftext").alias("text"),
        "url",
        F.col("score").alias("upvotes"),
        F.col("num_comments").alias("comments"),
        F.col("fetched_at").alias("first_fetched_at"),
        F.col("fetched_at").alias("last_fetched_at"),
        F.col("score").alias("peak_upvotes"),
    )


def merge_current_posts(posts: DataFrame) -> DataFrame:
    """Merge to one row per post: its latest values (including nulls), first and last fetch times, and peak upvotes."""
    value_cols = ("community", "title", "text", "url", "upvotes", "comments")
    merged = posts.groupBy("post_id").agg(
        F.max_by(F.struct(*value_cols), "last_fetched_at").alias("newest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.max("peak_upvotes").alias("peak_upvotes"),
    )
    return merged.select(
        "post_id", "newest.*", "first_fetched_at", "last_fetched_at", "peak_upvotes"
    )
