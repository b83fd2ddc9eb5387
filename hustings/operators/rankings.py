"""Top-k post rankings, ordered by descending score with nulls last and ties broken by ascending post id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.times import DAY, HOUR, utc_date
from hustings.operators.posts import (
    created_within,
    get_latest_deliveries,
    filter_recent_posts,
)
from hustings.scale.joins import Lookup
from hustings.scale.lineage import materialize_with_metrics
from hustings.scale.ordering import first_per_group, top_k

TOP_LIST_SIZE = 10
MAIN_COMMUNITY = "politics"
PERIODS = {"hour": HOUR, "day": DAY, "week": 7 * DAY}


def ranking_order(score_col: str = "score") -> list[Column]:
    """Return the sort order for rankings: score descending with nulls last, then post id ascending."""
    return [F.desc_nulls_last(score_col), F.asc("post_id")]


def build_top_lists(
    fetched_posts: DataFrame, community: str | None = None, k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the past day's top ``k`` post ids per fetch, for one community or each. Duplicate rows count once."""
    candidates = filter_recent_posts(fetched_posts, community, DAY, F.col("fetched_at"))
    candidates = candidates.select(
        "community", "fetched_at", "post_id", "score"
    ).distinct()
    return top_k(candidates, ["community", "fetched_at"], ranking_order(), k).drop(
        "score"
    )


def get_top_per_fetch(
    fetched_posts: DataFrame, community: str = MAIN_COMMUNITY, k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the full rows for a community's ``build_top_lists`` result. Only the top posts' text is shuffled."""
    top_posts_lookup = Lookup(
        build_top_lists(fetched_posts, community, k).drop("community"),
        ["fetched_at", "post_id"],
    )
    return top_posts_lookup.attach(
        fetched_posts.filter(F.col("community") == community)
    ).distinct()


def compute_top_list_tenure(
    fetched_posts: DataFrame, k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Aggregate each post's appearances in its community's top list: count, best rank, and first, last and peak times."""
    return (
        build_top_lists(fetched_posts, k=k)
        .groupBy("community", "post_id")
        .agg(
            F.count("*").cast("int").alias("times_listed"),
            F.min("position").alias("best_position"),
            F.min("fetched_at").alias("first_listed_at"),
            F.max("fetched_at").alias("last_listed_at"),
            F.min(F.struct("position", "fetched_at"))["fetched_at"].alias("peak_at"),
        )
    )


def get_top_per_community_day(
    submissions: DataFrame, k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top ``k`` posts per community and day, using the metrics from each post's latest delivery."""
    posts = get_latest_deliveries(submissions).withColumn(
        "post_date", utc_date("created_at")
    )
    return top_k(posts, ["community", "post_date"], ranking_order(), k).select(
        "community",
        "post_date",
        "position",
        "post_id",
        "title",
        F.col("score").alias("upvotes"),
        F.col("num_comments").alias("comments"),
    )


def get_top_by_period(
    submissions: DataFrame, community: str = MAIN_COMMUNITY, k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top ``k`` posts of the hour, day and week ending at the latest post, in ``community`` and overall."""
    posts = get_latest_deliveries(submissions).select(
        "post_id", "created_at", "community", "title", "score"
    )
    posts, metrics = materialize_with_metrics(
        posts, at=F.max(F.unix_micros("created_at"))
    )
    as_of = F.timestamp_micros(F.lit(metrics["at"]).cast("bigint"))
    periods = [
        F.when(created_within(seconds, as_of), name)
        for name, seconds in PERIODS.items()
    ]
    scopes = [F.when(F.col("community") == community, community), F.lit("all")]
    candidates = (
        posts.withColumn("period", F.explode(F.array(*periods)))
        .filter(F.col("period").isNotNull())
        .withColumn("scope", F.explode(F.array(*scopes)))
        .filter(F.col("scope").isNotNull())
    )
    return top_k(candidates, ["scope", "period"], ranking_order(), k).select(
        "scope",
        "period",
        "position",
        "post_id",
        "community",
        "title",
        F.col("score").alias("upvotes"),
    )


def leading_posts(candidates: DataFrame, k: int = TOP_LIST_SIZE) -> DataFrame:
    """Return each entity's ``k`` most upvoted posts, keeping the earliest row with each post's peak upvotes.

    A post that drops out of the top ``k`` can only re-enter with a higher score, so incremental updates can use a
    previous result in place of the rows it was computed from.
    """
    peak_per_post = first_per_group(
        candidates, ["entity", "post_id"], [F.desc("upvotes"), "fetched_at"]
    )
    return top_k(peak_per_post, ["entity"], ranking_order("upvotes"), k)
