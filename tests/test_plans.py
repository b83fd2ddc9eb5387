"""Check that physical plans retain the optimisations needed to run efficiently on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from hustings.functions.times import DAY
from hustings.operators.messages import pack_lines
from hustings.operators.pieces import renumber_chunks, split_into_chunks
from hustings.operators.rankings import build_top_lists
from hustings.operators.summaries import rank_sentences
from hustings.plans import engagement, links, mentions, messages, rankings
from hustings.scale.joins import HOT_KEY_ROWS_SETTING
from hustings.session import configured
from hustings.sources.tables import Tables


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Execute ``df`` and return the key columns of each hash-partitioned shuffle, last shuffle first."""
    df.collect()
    final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", final_plan)
    ]


def test_engagement_totals_prunes_columns_and_aggregates_before_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(engagement.engagement_totals(spark, awkward_dir))
    assert (
        "ReadSchema: struct<title:string,selftext:string,score:bigint,num_comments:bigint>"
        in plan
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )


@pytest.mark.parametrize(
    "job",
    [engagement.engagement_totals, mentions.mention_counts, mentions.co_mention_pairs],
)
def test_tagging_lowercases_once_without_python_udfs_or_joins(spark, awkward_dir, job):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert plan.count("lower(") == 1 and "Python" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "job", [messages.parse_hot_post_messages, messages.unpack_post_envelopes]
)
def test_messages_are_parsed_once_without_shuffle(spark, awkward_dir, job):
    plan = get_physical_plan(job(spark, awkward_dir).filter("title IS NOT NULL"))
    assert plan.count("from_json(StructField(values") == 1 and "Exchange" not in plan


def test_top_lists_apply_window_group_limit_before_each_shuffle(spark, awkward_dir):
    plan = get_physical_plan(rankings.top_posts_per_community_day(spark, awkward_dir))
    assert (
        len(re.findall(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan))
        == plan.count("Exchange")
        == 2
    )


def test_community_ranking_pushes_down_filter_and_prunes_selftext(spark, awkward_dir):
    plan = get_physical_plan(
        build_top_lists(Tables(spark, awkward_dir).read("post_readings"), "politics")
    )
    assert (
        re.search(r"PushedFilters: .*EqualTo\(community,", plan)
        and "selftext" not in plan
    )


def test_envelopes_are_packed_without_shuffle(spark):
    lines = spark.range(0, 100, 1, 4).selectExpr(
        "id AS msg_id", "'Arden' AS entity", "string(id) AS line"
    )
    assert "Exchange" not in get_physical_plan(pack_lines(lines, ["msg_id"]))


def test_rank_sentences_shuffles_lines_and_candidates_but_not_words(spark):
    lines = spark.range(0, 400, 1, 4).selectExpr(
        "id % 40 AS key", "concat('Harbour vote ', id) AS line"
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        assert get_shuffle_keys(rank_sentences(lines, by=["key"])) == [
            ["key"],
            ["key", "shard"],
        ]


def test_hot_key_shards_exchange_only_word_counts(spark):
    lines = spark.range(0, 400, 1, 4).selectExpr(
        "id % 2 AS key", "concat('Harbour vote ', id) AS line"
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        ranked = rank_sentences(lines, by=["key"])
        assert [
            keys for keys in get_shuffle_keys(ranked) if keys != ["key", "shard"]
        ] == [["key"], ["word", "key"]]
    assert re.search(
        r"Exchange hashpartitioning\(word.*\n.*HashAggregate", get_physical_plan(ranked)
    )


def test_renumber_chunks_does_not_shuffle_text_by_block_or_day(spark, capsys):
    lines = spark.range(0, 400, 1, 4).selectExpr(
        "timestamp_seconds(id % 2 * 3600) window_start", "id", "'Arden' line"
    )
    renumber_chunks(
        split_into_chunks(lines, ["id"], limit=40, pieces_per_block=3), DAY
    ).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    # "buf" is the aggregation buffer that collects lines into a chunk.
    assert re.findall(r"\b(lines|buf|text)#", " ".join(shuffle_inputs)) == ["buf"]


def test_links_are_partially_aggregated_and_shuffled_once_by_url(
    spark, awkward_dir, monkeypatch
):
    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return df

    plans = []
    monkeypatch.setattr("hustings.operators.links.materialize", capture_plan)
    capture_plan(links.link_spread(spark, awkward_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plans[0]) == [
        "url",
        "post_id",
    ]
    assert re.search(
        r"Exchange hashpartitioning\(url.*\n.*SortAggregate.*partial_count", plans[0]
    )
    assert spark.conf.get("spark.sql.execution.useObjectHashAggregateExec") == "true"
