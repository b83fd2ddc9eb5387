"""Jobs that rank top posts."""

from pyspark.sql import DataFrame, SparkSession

from hustings.job import DEFAULT_SETTINGS, Job, Settings
from hustings.operators import rankings
from hustings.sources.tables import Folders
from hustings.streaming.engagement import maintain_leaderboard


def top_posts_per_community_day(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten posts per community and day."""
    return rankings.get_top_per_community_day(
        Job(spark, input_dir, settings).tables.read("submissions")
    )


def top_posts_by_period(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten posts of the last hour, day and week, for one community and across all communities."""
    return rankings.get_top_by_period(
        Job(spark, input_dir, settings).tables.read("submissions"), settings.community
    )


def top_list_tenure(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each post's tenure and best rank in its community's daily top ten."""
    return rankings.compute_top_list_tenure(
        Job(spark, input_dir, settings).tables.read("post_readings")
    )


def leading_posts_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain and publish a live leaderboard of the ten most upvoted posts per entity."""
    job = Job(spark, input_dir, settings)
    mentions = job.watchlist.mentions(job.arriving_posts("post_readings"))
    with job.streams() as streams:
        table = maintain_leaderboard(
            streams,
            mentions,
            job.output / "leading_posts",
            job.output_topic("leaderboards"),
        )
    return table.read()
