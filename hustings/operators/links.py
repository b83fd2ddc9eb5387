"""Analyse linked domains and how links and stories spread across the forum."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.evaluation import with_expensive_column
from hustings.functions.figures import total
from hustings.functions.links import link_domain
from hustings.functions.times import seconds_between
from hustings.scale.graphs import (
    ITERATIONS_PER_CHECKPOINT,
    Propagation,
    connected_components,
    find_roots,
)
from hustings.scale.joins import Lookup
from hustings.scale.lineage import materialize, materialize_with_metrics
from hustings.scale.ordering import order_statistics
from hustings.session import SORT_AGGREGATE_CONF, configured

AUTHORITY_ITERATIONS = 20


def with_domain(df: DataFrame) -> DataFrame:
    """Add the ``domain`` of each row's ``url``."""
    return with_expensive_column(df, "domain", link_domain("url"))


def domain_counts(mentions: DataFrame) -> DataFrame:
    """Count posts per entity and linked domain. Posts without a domain form their own group."""
    return mentions.groupBy("entity", link_domain("url").alias("domain")).agg(
        F.count("*").alias("n")
    )


def domain_order() -> list[Column]:
    """Return the sort order used to publish ``domain_counts``."""
    return [F.desc_nulls_last("entity"), F.desc("n"), F.asc_nulls_last("domain")]


def domain_totals(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``domain_counts`` across all entities."""
    return counts.groupBy(*group_cols, "domain").agg(F.sum("n").alias("n"))


def with_domain_totals(counts: DataFrame) -> DataFrame:
    """Add ``domain_total`` to the counts, which have one row per domain and entity."""
    return counts.withColumn(
        "domain_total", F.sum("n").over(Window.partitionBy("domain"))
    )


def compute_domain_lift(mentions: DataFrame, min_posts: int = 3) -> DataFrame:
    """Compute the lift over the overall link rate and the exact median post score per entity and domain."""
    keys = ["entity", "domain"]
    link_mentions = with_domain(mentions).filter(F.col("domain").isNotNull())
    score_counts = link_mentions.groupBy(*keys, "score").agg(
        F.count("*").alias("posts")
    )
    score_counts, metrics = materialize_with_metrics(score_counts, posts=F.sum("posts"))
    median_ranks = {
        "lower": lambda n: F.ceil(n / 2),
        "upper": lambda n: F.floor(n / 2) + 1,
    }
    median_bounds = order_statistics(score_counts, keys, "score", "posts", median_ranks)
    entity_totals = Lookup(
        score_counts.groupBy("entity").agg(F.sum("posts").alias("entity_posts")),
        ["entity"],
    )
    pair_counts = score_counts.groupBy(*keys).agg(F.sum("posts").alias("posts"))
    pair_counts = pair_counts.withColumn(
        "domain_posts", F.sum("posts").over(Window.partitionBy("domain"))
    )
    lift = (F.col("posts") / F.col("entity_posts")) / (
        F.col("domain_posts") / F.lit(metrics["posts"])
    )
    median = (F.col("lower").cast("double") + F.col("upper")) / 2
    return (
        entity_totals.attach(pair_counts.filter(F.col("posts") >= min_posts))
        .join(median_bounds, keys, "left")
        .select(*keys, "posts", lift.alias("lift"), median.alias("median_upvotes"))
    )


def compute_link_spread(posts: DataFrame) -> DataFrame:
    """Return the first post, reach and time span of each URL posted more than once.

    Communities are counted with ``collect_set`` because a distinct count would shuffle every URL twice. Each task
    pre-aggregates its posts and holds one set at a time, with one entry per community regardless of its post count.
    """
    link_posts = posts.filter(
        F.col("url").contains("http://") | F.col("url").contains("https://")
    )
    url_stats = link_posts.groupBy("url").agg(
        F.count("*").alias("posts"),
        F.size(F.collect_set("community")).cast("bigint").alias("communities"),
        F.min(F.struct("created_at", "post_id", "community")).alias("first"),
        F.max("created_at").alias("last_at"),
        total("score").alias("upvotes"),
    )
    with configured(posts.sparkSession, SORT_AGGREGATE_CONF):
        repeated_urls = materialize(url_stats.filter(F.col("posts") >= 2))
    return repeated_urls.select(
        "url",
        "posts",
        "communities",
        F.col("first.post_id").alias("first_post_id"),
        F.col("first.community").alias("first_community"),
        F.col("first.created_at").alias("first_at"),
        F.floor(seconds_between("first.created_at", "last_at")).alias("span_seconds"),
        "upvotes",
    )


def resolve_crossposts(posts: DataFrame) -> DataFrame:
    """Resolve each cross-post to the root post of its chain and the domain that the root links to."""
    posts = materialize(
        posts.select("post_id", "parent_id", link_domain("url").alias("domain"))
    )
    chains = find_roots(
        posts.select(F.col("post_id").alias("node"), F.col("parent_id").alias("parent"))
    )
    root_posts = posts.filter(F.col("parent_id").isNull()).select(
        F.col("post_id").alias("root"), "domain"
    )
    resolved = Lookup(root_posts, ["root"]).attach(chains, "left")
    resolved = resolved.withColumnsRenamed({"node": "post_id", "root": "root_id"})
    return resolved.select(
        "post_id", "status", "root_id", F.col("depth").cast("int"), "domain"
    )


def cluster_stories(posts: DataFrame) -> DataFrame:
    """Compute the reach of each story: two or more posts connected by a shared URL, shared title or cross-post.

    Posts that share a URL or title are each connected to the lowest ``post_id``, so n posts need only n edges.
    """
    posts = materialize(posts.drop("selftext", "received_at"))
    match_keys = posts.unpivot("post_id", ["url", "title"], "trait", "text").filter(
        F.col("text") != ""
    )
    groups = match_keys.groupBy("trait", "text").agg(
        F.min("post_id").alias("neighbour"), F.count("*").alias("posts")
    )
    shared_keys = Lookup(
        groups.filter(F.col("posts") > 1).drop("posts"), ["trait", "text"]
    )
    parent_edges = posts.filter(F.col("parent_id").isNotNull()).select(
        "post_id", F.col("parent_id").alias("neighbour")
    )
    existing_ids = Lookup(
        posts.select(F.col("post_id").alias("neighbour")), ["neighbour"]
    )
    edges = (
        shared_keys.attach(match_keys)
        .select("post_id", "neighbour")
        .unionByName(existing_ids.attach(parent_edges))
    )
    components = connected_components(edges.withColumnRenamed("post_id", "node")).toDF(
        "post_id", "story_id"
    )
    return (
        posts.join(components, "post_id")
        .groupBy("story_id")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("community").alias("communities"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            total("score").alias("upvotes"),
            total("num_comments").alias("comments"),
        )
    )


def compute_domain_authority(
    posts: DataFrame, iterations: int = AUTHORITY_ITERATIONS
) -> DataFrame:
    """Compute HITS (Kleinberg, 1999) hub scores for communities and authority scores for domains, each summing to 1.

    The update is linear, so normalising only at checkpoints gives the same result as normalising every iteration.
    """
    links = (
        with_domain(posts)
        .filter(F.col("domain").isNotNull())
        .select("community", "domain")
        .distinct()
    )
    links = materialize(links).withColumn("weight", F.lit(1.0))

    def build_propagation(source: str, target: str) -> Propagation:
        return Propagation(
            links.select(source, target, "weight").toDF("source", "target", "weight")
        )

    def normalize(scores: DataFrame) -> DataFrame:
        scores, metrics = materialize_with_metrics(scores, score=F.sum("score"))
        return scores.withColumn("score", F.col("score") / F.lit(metrics["score"]))

    def build_report(kind: str, scores: DataFrame) -> DataFrame:
        degrees = links.groupBy(F.col(kind).alias("node")).agg(
            F.count("*").alias("edges")
        )
        return degrees.join(scores, "node").select(
            F.lit(kind).alias("kind"), F.col("node").alias("name"), "edges", "score"
        )

    hub_scores = links.select(
        F.col("community").alias("node"), F.lit(1.0).alias("score")
    ).distinct()
    with build_propagation("community", "domain") as forward, build_propagation(
        "domain", "community"
    ) as backward:
        for iteration in range(1, iterations):
            hub_scores = backward.push(forward.push(hub_scores))
            if iteration % ITERATIONS_PER_CHECKPOINT == 0:
                hub_scores = normalize(hub_scores)
        authority_scores = normalize(forward.push(hub_scores))
        hub_scores = normalize(backward.push(authority_scores))
    return build_report("domain", authority_scores).union(
        build_report("community", hub_scores)
    )
