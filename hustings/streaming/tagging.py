"""Streaming stages that tag a topic's messages and publish them downstream in envelopes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.messages import (
    decode_lines,
    pack_lines,
    pack_posts,
    parse_hot_posts,
)
from hustings.operators.posts import with_line
from hustings.operators.tagging import Watchlist, explode_tags
from hustings.scale.lineage import cached
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.topics import Topic
from hustings.streaming.runner import Batch, Handler, Streams

# Each envelope has a metadata column identifying the source message of every element.
SOURCE_FIELDS = ("msg_id", "published_at")
SOURCES_COLUMN = "sources array<struct<msg_id: bigint, published_at: timestamp>>"


def tag_lines(
    streams: Streams,
    messages: DataFrame,
    watchlist: Watchlist,
    topic: Topic,
    dead_letters: BatchFolder,
) -> None:
    """Publish each line once per mentioned entity. Messages that cannot be decoded go to the dead-letter sink."""
    lines = decode_lines(messages).withColumn("readable", F.col("line").isNotNull())
    streams.each_batch(
        "tag_lines",
        _select_tagged_or_malformed(lines, watchlist),
        _make_routing_handler(pack_lines, topic, dead_letters),
    )


def tag_posts(
    streams: Streams,
    messages: DataFrame,
    watchlist: Watchlist,
    topic: Topic,
    dead_letters: BatchFolder,
) -> None:
    """Publish each hot post once per mentioned entity. Malformed messages go to the dead-letter sink unchanged."""
    posts = _select_tagged_or_malformed(
        with_line(parse_hot_posts(messages), body="text"), watchlist
    )
    streams.each_batch(
        "tag_hot_posts",
        posts.drop("line", "corrupt"),
        _make_routing_handler(pack_posts, topic, dead_letters),
    )


def _select_tagged_or_malformed(df: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Keep tagged or malformed rows, retaining the raw payload only for the latter so cached batches stay small."""
    filtered = watchlist.tag(df).filter((F.size("tags") > 0) | ~F.col("readable"))
    return filtered.withColumn("value", F.when(~F.col("readable"), F.col("value")))


def _make_routing_handler(
    pack: Callable[[DataFrame, Sequence[str]], DataFrame],
    topic: Topic,
    dead_letters: BatchFolder,
) -> Handler:
    def process_batch(batch: Batch) -> None:
        with cached(batch.rows):
            is_valid = F.col("readable")
            tagged_count, malformed_count = batch.rows.agg(
                F.count_if(is_valid), F.count_if(~is_valid)
            ).first()
            if tagged_count:
                topic.publish(
                    batch.name,
                    pack(explode_tags(batch.rows.filter(is_valid)), SOURCE_FIELDS),
                )
            if malformed_count:
                dead_letters.append(batch.name, batch.rows.filter(~is_valid))

    return process_batch
