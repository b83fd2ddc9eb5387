"""Check that stateful jobs produce the same result regardless of input order, batching and restarts."""

import random

import pytest

from hustings.job import Settings
from hustings.plans import engagement, links, mentions, messages, sentiment, summaries
from hustings.session import configured
from hustings.streaming.runner import SMALL_STATE_PARTITIONS
from tests import awkward
from tests.support import assert_same_rows, at, keywords, make_post, sql, write_tables

# These jobs cannot be expressed in SQL, so they are compared against a single-batch run.
BATCH_INVARIANT_JOBS = [
    messages.tag_hot_post_stream,
    links.approx_heavy_domains_stream,
    summaries.summarize_intervals,
    sentiment.sentiment_board_stream,
    sentiment.live_feed_to_sentiment,
    sentiment.compare_models_stream,
]
STATIC_TABLES = {
    name: awkward.TABLES[name]
    for name in ("tracked_keywords", "prompt_templates", "labeled_texts")
}


def make_reading(post_id, hours, score):
    return make_post(post_id, "Arden", fetched_at=at(hours=hours), score=score)


def test_late_arriving_reading_corrects_subsequent_totals(spark, tmp_path):
    write_tables(tmp_path / "input", tracked_keywords=keywords(Arden=["arden"]))
    for readings in (
        [make_reading(1, 6, 10), make_reading(3, 18, 1)],
        [make_reading(2, 12, 100)],
        [],
    ):
        input_dir = write_tables(tmp_path / "input", post_readings=readings)
        curve = engagement.top_posts_to_engagement(
            spark, input_dir, Settings(output=str(tmp_path / "output"))
        )
    assert_same_rows(curve.select("step", "upvotes"), [(1, 10), (2, 110), (3, 111)])
    assert spark.read.parquet(f"{tmp_path}/output/engagement_snapshots").count() == 4


def test_small_state_uses_few_partitions_and_preserves_session_config(
    spark, awkward_dir, tmp_path
):
    with configured(spark, {"spark.sql.shuffle.partitions": "50"}):
        mentions.count_mentions_stream(
            spark, awkward_dir, Settings(output=str(tmp_path))
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    assert (
        len(list(tmp_path.glob("checkpoints/count_mentions/state/0/[0-9]*")))
        == SMALL_STATE_PARTITIONS
    )
