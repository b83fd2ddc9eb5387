"""Jobs that parse, tag, repair and validate topic messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.payloads import POST_FIELDS, to_json_record
from hustings.job import DEFAULT_SETTINGS, Job, Settings
from hustings.operators import dict_text, health, messages
from hustings.scale.lineage import materialize_with_metrics
from hustings.sources.tables import Folders
from hustings.sources.topics import Topic
from hustings.streaming import tagging
from hustings.streaming.runner import Streams
from hustings.streaming.snapshots import SnapshotStage, RunningTotalsSpec


def tag_line_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tag line messages with the entities they mention, publish envelopes, and return the unpacked records."""
    job = Job(spark, input_dir, settings)
    with job.streams() as streams:
        envelope_topic = start_line_tagging(
            job, streams, job.subscribe("line_messages", "tag_lines")
        )
    return messages.unpack_lines(envelope_topic.read()).select(
        "source.msg_id", "entity", "line"
    )


def tag_hot_post_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tag top-post messages with the entities they mention, publish envelopes, and return the unpacked records."""
    job = Job(spark, input_dir, settings)
    with job.streams() as streams:
        envelope_topic = start_post_tagging(
            job, streams, job.subscribe("hot_post_messages", "tag_hot_posts")
        )
    return messages.unpack_post_strings(envelope_topic.read()).select(
        "source.msg_id", "entity", *POST_FIELDS
    )


def parse_hot_post_messages(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse every top-post message into five fields, keeping the raw text of corrupt records."""
    parsed = messages.parse_hot_posts(
        Job(spark, input_dir, settings).messages("hot_post_messages")
    )
    return parsed.select("msg_id", "readable", *POST_FIELDS, "corrupt")


def recover_dict_messages(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Republish top-post messages, including Python dict literals, as valid JSON and return the recovered posts."""
    job = Job(spark, input_dir, settings)
    topic = job.output_topic("recovered_post_messages")
    quarantine = job.quarantine("hot_post_messages", "recover_posts")
    processed_ids = (
        topic.read().select("msg_id").union(quarantine.read().select("msg_id"))
    )
    pending = job.messages("hot_post_messages").join(
        processed_ids, "msg_id", "left_anti"
    )
    results, metrics = materialize_with_metrics(
        dict_text.recover_posts(pending), last=F.max("msg_id"), new=F.count("*")
    )
    if metrics["new"]:
        batch_id = f"recover_posts-{metrics['last']}-{metrics['new']}"
        topic.publish(
            batch_id,
            results.filter("recovered").withColumn(
                "value", to_json_record(*POST_FIELDS)
            ),
        )
        quarantine.append(batch_id, results.filter(~F.col("recovered")))
    return messages.with_integer_figures(messages.parse_hot_posts(topic.read())).select(
        "msg_id", *POST_FIELDS
    )


def unpack_post_envelopes(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten tagged-post envelopes into a typed table of posts."""
    posts = messages.unpack_posts(
        Job(spark, input_dir, settings).messages("post_envelopes")
    )
    return posts.select("msg_id", "position", "entity", *POST_FIELDS)


def unpack_line_envelopes(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten tagged-line envelopes, flagging tags that match a tracked entity."""
    job = Job(spark, input_dir, settings)
    is_tracked = job.watchlist.is_tracked(F.col("entity")).alias("tracked")
    return messages.unpack_lines(job.messages("line_envelopes")).select(
        "msg_id", "position", "entity", "line", is_tracked
    )


def topic_health(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report message sizes and counts of null, malformed and empty messages per topic and day."""
    job = Job(spark, input_dir, settings)
    return health.topic_health({name: job.messages(name) for name in health.TOPICS})


def start_line_tagging(job: Job, streams: Streams, lines: DataFrame) -> Topic:
    """Start the stage that tags a stream of line messages, and return the tagged-line topic."""
    envelope_topic = job.output_topic("line_envelopes", tagging.SOURCES_COLUMN)
    quarantine = job.quarantine("line_messages", "tag_lines")
    tagging.tag_lines(streams, lines, job.watchlist, envelope_topic, quarantine)
    return envelope_topic


def start_post_tagging(job: Job, streams: Streams, top_posts: DataFrame) -> Topic:
    """Start the stage that tags a stream of top-post messages, and return the tagged-post topic."""
    envelope_topic = job.output_topic("post_envelopes", tagging.SOURCES_COLUMN)
    quarantine = job.quarantine("hot_post_messages", "tag_hot_posts")
    tagging.tag_posts(streams, top_posts, job.watchlist, envelope_topic, quarantine)
    return envelope_topic


def start_snapshots(
    job: Job,
    streams: Streams,
    name: str,
    envelopes: DataFrame,
    topics: Mapping[RunningTotalsSpec, Topic],
) -> SnapshotStage:
    """Start the stage that consumes tagged-post envelopes and publishes snapshots to ``topics``."""
    stage = SnapshotStage(name, streams, topics, job.output / name)
    stage.follow(envelopes, job.quarantine("post_envelopes", name))
    return stage
