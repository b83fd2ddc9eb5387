"""Jobs that analyse the domains that posts link to, and how links and stories spread."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.links import register_sql_functions
from hustings.job import DEFAULT_SETTINGS, Job, Settings
from hustings.operators import links, sketches, snapshots
from hustings.operators.posts import get_latest_deliveries
from hustings.plans.feeds import publish_fetches
from hustings.plans.messages import start_post_tagging, start_snapshots
from hustings.scale.ordering import number_rows
from hustings.sources.tables import Folders
from hustings.streaming import snapshots as stages
from hustings.streaming.engagement import maintain_domain_counters


def extract_link_domains(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Register the SQL function extract_domain, and apply it to every distinct posted URL."""
    register_sql_functions(spark)
    query = """
        SELECT url, extract_domain(url) AS domain, posts
        FROM (SELECT url, count(*) AS posts FROM {submissions} GROUP BY url)"""
    return spark.sql(
        query, submissions=Job(spark, input_dir, settings).tables.read("submissions")
    )


def domain_counts(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the links in all stored posts by person and domain, with each domain's total across all people."""
    job = Job(spark, input_dir, settings)
    counts = links.with_domain_totals(
        links.domain_counts(job.watchlist.mentions(job.posts()))
    )
    return number_rows(counts, links.domain_order(), "position")


def domain_counts_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain running domain counts per person from the tagged-post topic, and return the latest snapshot."""
    job = Job(spark, input_dir, settings)
    counts = _count_domains(job, job.subscribe("post_envelopes", "domain_counts"))
    return counts.select("entity", "domain", "n", "position")


def top_posts_to_domains(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the link pipeline on all new fetches: tag top posts and count their domains per person and overall.

    Ranking top posts requires a complete fetch, so this pipeline never runs continuously; schedule it after each fetch.
    """
    job = Job(spark, input_dir, replace(settings, follow=False))
    with job.streams() as streams:
        envelopes = start_post_tagging(job, streams, publish_fetches(job).subscribe())
    return links.with_domain_totals(
        _count_domains(job, envelopes.subscribe()).select("entity", "domain", "n")
    )


def domain_totals_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain link counts per run and domain, across all people, from the topic of cumulative domain snapshots."""
    job = Job(spark, input_dir, settings)
    messages = job.subscribe("domain_snapshots", "domain_totals")
    with job.streams() as streams:
        table = stages.maintain_domain_totals(
            streams, messages, job.output / "domain_totals"
        )
    return table.read().filter(F.col("n").isNotNull()).select("run_id", "domain", "n")


def domain_snapshot_changes(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Diff consecutive cumulative domain snapshots to produce a change log."""
    return snapshots.diff_domain_snapshots(
        Job(spark, input_dir, settings).messages("domain_snapshots")
    )


def approx_heavy_domains_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track each person's most linked domains (heavy hitters) with a fixed number of counters."""
    job = Job(spark, input_dir, settings)
    mentions = job.watchlist.mentions(job.arriving_posts())
    with job.streams() as streams:
        counters = maintain_domain_counters(
            streams, mentions, job.output / "domain_counters"
        )
    return sketches.heavy_domains(counters.read())


def domain_lean(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each domain's lift (over-representation) in posts about each person, and the engagement of those posts."""
    job = Job(spark, input_dir, settings)
    return links.compute_domain_lift(job.watchlist.mentions(job.posts()))


def domain_authority(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the domains linked in relevant posts as authorities, and the communities that link to them as hubs."""
    return links.compute_domain_authority(
        Job(spark, input_dir, settings).relevant_posts()
    )


def link_spread(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find where each repeated link was first posted, and the reach and duration of its spread."""
    return links.compute_link_spread(
        _read_latest_posts(Job(spark, input_dir, settings))
    )


def resolve_crosspost_domains(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each cross-post to its original post, and attribute it to the original's domain."""
    return links.resolve_crossposts(_read_latest_posts(Job(spark, input_dir, settings)))


def story_threads(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster posts into stories by shared links, titles or cross-posts, and aggregate each story's reach."""
    return links.cluster_stories(_read_latest_posts(Job(spark, input_dir, settings)))


def _read_latest_posts(job: Job) -> DataFrame:
    return get_latest_deliveries(job.tables.read("submissions"))


def _count_domains(job: Job, envelopes: DataFrame) -> DataFrame:
    topics = {stages.DOMAINS: job.output_topic("domain_snapshots")}
    with job.streams() as streams:
        stage = start_snapshots(job, streams, "domain_counts", envelopes, topics)
    return snapshots.unpack_domains(stage.last_snapshot(stages.DOMAINS))
