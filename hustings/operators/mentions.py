"""Aggregate mentions of tracked entities overall and by time, community and co-occurrence.

Unless stated otherwise, ``posts`` are submissions with a ``line`` column, and rows are not deduplicated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.figures import total
from hustings.functions.text import occurrences
from hustings.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    shift_time,
    time_label,
    utc_date,
)
from hustings.operators.tagging import Watchlist, explode_tags
from hustings.scale.joins import Lookup
from hustings.scale.lineage import materialize
from hustings.scale.ordering import top_k

BURST_GAP = 30 * MINUTE


def get_tag_details(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return one row per mention, with the post's tag count and a whole-word match flag."""
    tagged = watchlist.tag(posts).filter(F.size("tags") > 0)
    with_strict_tags = watchlist.tag(tagged, whole_word=True, name="strict_tags")
    detail_cols = {
        "n_tags": F.size("tags"),
        "whole_word": F.array_contains("strict_tags", F.col("entity")),
    }
    return (
        explode_tags(with_strict_tags)
        .withColumns(detail_cols)
        .drop("tags", "strict_tags")
    )


def diff_tags(stored_tags: DataFrame, desired_tags: DataFrame) -> DataFrame:
    """Compare two sets of (``post_id``, ``entity``) tags and label each pair ``added``, ``removed`` or ``kept``."""
    all_tags = stored_tags.select("post_id", "entity", F.lit(False).alias("wanted"))
    all_tags = all_tags.union(desired_tags.select("post_id", "entity", F.lit(True)))
    change_type = (
        F.when(F.min("wanted"), "added")
        .when(F.max("wanted"), "kept")
        .otherwise("removed")
    )
    return all_tags.groupBy("post_id", "entity").agg(change_type.alias("change"))


def mention_counts(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compute three mention metrics for every tracked entity.

    ``posts`` counts the posts that mention the entity, and ``occurrences`` counts exact name matches in those posts.
    ``payload_count`` counts the matches expected in the tagged envelopes, where every tag repeats its whole line.
    """
    mentions = watchlist.mentions(posts).withColumns(
        {"n_tags": F.size("tags"), "hits": occurrences("line", "entity")}
    )
    counts = mentions.groupBy("entity").agg(
        F.count("*").alias("posts"),
        F.sum("hits").alias("occurrences"),
        F.sum(1 + F.col("hits") * F.col("n_tags")).alias("payload_count"),
    )
    return watchlist.complete(counts)


def count_envelope_mentions(envelopes: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compute ``mention_counts`` metrics from parsed line envelopes. Malformed ones still add to ``payload_count``."""

    def build_metrics(entity):
        entity_elements = F.filter(
            F.coalesce("elements", F.array()), lambda element: element["ID"] == entity
        )
        hits = F.aggregate(
            entity_elements,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + occurrences(x["line"], entity),
        )
        raw_hits = occurrences("value", entity)
        return F.struct(
            entity.alias("entity"),
            F.size(entity_elements).alias("posts"),
            hits.alias("hits"),
            raw_hits.alias("raw"),
        )

    return (
        envelopes.select(F.inline(F.transform(watchlist.entity_array, build_metrics)))
        .groupBy("entity")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum("hits").alias("occurrences"),
            F.sum("raw").alias("payload_count"),
        )
    )


def count_hourly_mentions(mentions: DataFrame) -> DataFrame:
    """Count posts and name occurrences per entity and ``hour`` of arrival."""
    return mentions.groupBy(
        floor_time("received_at", HOUR).alias("hour"), "entity"
    ).agg(
        F.count("*").alias("posts"),
        F.sum(occurrences("line", "entity")).alias("occurrences"),
    )


def mention_growth(hourly_counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compute every entity's running totals at the end of each hour from ``count_hourly_mentions``."""
    cumulative_window = Window.partitionBy("entity").orderBy("hour")
    return watchlist.complete(hourly_counts, by=["hour"]).select(
        time_label(shift_time("hour", HOUR)).alias("time_label"),
        "entity",
        F.sum("posts").over(cumulative_window).alias("posts"),
        F.sum("occurrences").over(cumulative_window).alias("occurrences"),
    )


def compute_share_of_voice(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compute each entity's share of mentions per day and over the rolling seven days ending on that day."""
    daily_groups = watchlist.mentions(posts).groupBy(
        utc_date("created_at").alias("post_date"), "entity"
    )
    daily_counts = watchlist.complete(
        daily_groups.agg(F.count("*").alias("posts")), by=["post_date"]
    )
    window_7d = (
        Window.partitionBy("entity")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumn(
        "everyone", F.sum("posts").over(Window.partitionBy("post_date"))
    ).select(
        "post_date",
        "entity",
        "posts",
        (F.col("posts") / F.col("everyone")).alias("share"),
        (F.sum("posts").over(window_7d) / F.sum("everyone").over(window_7d)).alias(
            "share_7d"
        ),
    )


def count_co_mentions(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compute the post count, upvotes and Jaccard similarity of each pair of co-mentioned entities.

    Posts are pre-aggregated by tag set, so pairs are generated once per distinct set rather than once per post.
    """
    tag_sets = watchlist.tag(posts).filter(F.size("tags") > 0).groupBy("tags")
    tag_sets = tag_sets.agg(
        F.count("*").alias("posts"), total("score").alias("upvotes")
    )
    exploded = tag_sets.withColumn("entity_a", F.explode("tags")).withColumn(
        "entity_b", F.explode("tags")
    )
    pairs = exploded.filter(F.col("entity_a") <= F.col("entity_b")).groupBy(
        "entity_a", "entity_b"
    )
    pairs = pairs.agg(F.sum("posts").alias("posts"), F.sum("upvotes").alias("upvotes"))
    entity_posts = F.max(F.when(F.col("entity_a") == F.col("entity_b"), F.col("posts")))
    union_size = entity_posts.over(Window.partitionBy("entity_a")) + entity_posts.over(
        Window.partitionBy("entity_b")
    )
    jaccard = F.col("posts") / (union_size - F.col("posts"))
    return pairs.withColumn("overlap", jaccard).filter(
        F.col("entity_a") < F.col("entity_b")
    )


def detect_mention_spikes(
    posts: DataFrame,
    watchlist: Watchlist,
    baseline_hours: int = 24,
    factor: int = 3,
    min_posts: int = 3,
) -> DataFrame:
    """Find hours with at least ``min_posts`` mentions and over ``factor`` times the prior ``baseline_hours``' mean.

    The first ``baseline_hours`` of the data have an incomplete baseline and are never reported as spikes.
    """
    # The bitwise complement reverses the ID order, so ties on score resolve to the lowest ID.
    top_post = F.max(F.struct("score", F.bitwise_not("post_id").alias("reversed_id")))
    hourly_counts = (
        watchlist.mentions(posts)
        .groupBy("entity", floor_time("created_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("posts"),
            F.bitwise_not(top_post["reversed_id"]).alias("top_post_id"),
        )
    )
    baseline_window = (
        Window.partitionBy("entity")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-baseline_hours * HOUR, -1)
    )
    first_full_baseline = posts.agg(
        shift_time(F.min("created_at"), baseline_hours * HOUR)
    ).scalar()
    return (
        hourly_counts.withColumn(
            "before", F.coalesce(F.sum("posts").over(baseline_window), F.lit(0))
        )
        .filter(
            (F.col("posts") >= min_posts)
            & (F.col("posts") * baseline_hours > F.col("before") * factor)
        )
        .filter(F.col("hour_start") >= first_full_baseline)
        .select(
            "entity",
            "hour_start",
            "posts",
            (F.col("before") / baseline_hours).alias("baseline"),
            "top_post_id",
        )
    )


def count_tags_with_totals(tagged: DataFrame, key: str) -> DataFrame:
    """Count ``posts`` per ``key`` and ``entity``, along with each key's total (``all_posts``), in a single pass."""
    tags_with_sentinel = F.array_append("tags", F.lit(None).cast("string"))
    grouped = tagged.select(key, F.explode(tags_with_sentinel).alias("entity")).groupBy(
        key, "entity"
    )
    all_posts = F.max("posts").over(Window.partitionBy(key))
    return (
        grouped.agg(F.count("*").alias("posts"))
        .withColumn("all_posts", all_posts)
        .filter(F.col("entity").isNotNull())
    )


def get_top_communities(
    posts: DataFrame, watchlist: Watchlist, k: int = 10
) -> DataFrame:
    """Return each entity's top ``k`` communities by mentions, with the share of the community's and entity's posts."""
    counts = materialize(count_tags_with_totals(watchlist.tag(posts), "community"))
    entity_totals = Lookup(
        counts.groupBy("entity").agg(F.sum("posts").alias("entity_posts")), ["entity"]
    )
    return entity_totals.attach(
        top_k(counts, ["entity"], [F.desc("posts"), "community"], k)
    ).select(
        "entity",
        "position",
        "community",
        "posts",
        F.col("all_posts").alias("community_posts"),
        (F.col("posts") / F.col("all_posts")).alias("focus"),
        (F.col("posts") / F.col("entity_posts")).alias("entity_share"),
    )


def sliding_mentions(
    mentions: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "10 minutes",
) -> DataFrame:
    """Aggregate posts and upvotes per entity over sliding windows on ``created_at``."""
    return (
        mentions.groupBy(
            "entity", F.window("created_at", window_duration, slide_duration)
        )
        .agg(F.count("*").alias("posts"), total("score").alias("upvotes"))
        .select(
            "entity", F.col("window.start").alias("window_start"), "posts", "upvotes"
        )
    )


def init_bursts(mentions: DataFrame) -> DataFrame:
    """Convert each mention to a single-post burst for ``merge_bursts``."""
    return mentions.select(
        "entity",
        "community",
        F.col("created_at").alias("first_at"),
        F.col("created_at").alias("last_at"),
        F.lit(1).alias("posts"),
        F.col("score").alias("upvotes"),
    )


def merge_bursts(bursts: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Sessionise bursts per entity and community, merging those at most ``gap`` seconds apart.

    Bursts that start in the same ``gap``-second bucket always merge. Pre-aggregating them leaves one row per bucket
    even for skewed keys, so each window partition is bounded by the time range rather than the number of posts.
    """
    keys = ["entity", "community"]
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("posts").alias("posts"),
        total("upvotes").alias("upvotes"),
    ]
    buckets = bursts.groupBy(*keys, floor_time("first_at", gap).alias("slot")).agg(
        *agg_exprs
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    previous_end = F.max(F.unix_micros("last_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "after_silence",
        F.unix_micros("first_at") - previous_end > gap * MICROS_PER_SECOND,
    )
    with_burst_ids = flagged.withColumn(
        "burst", F.count_if("after_silence").over(window)
    )
    return with_burst_ids.groupBy(*keys, "burst").agg(*agg_exprs).drop("burst")
