"""Compare message parsing with Python reference parsers and verify lossless pack/unpack round trips."""

import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hustings.functions.payloads import POST_FIELDS
from hustings.job import SECOND_WEEK, Settings
from hustings.operators import snapshots
from hustings.operators.messages import pack_lines, unpack_lines
from hustings.plans import engagement, messages
from tests.plain_readers import (
    content_size,
    parse_dict_post,
    figure,
    extract_post_fields,
    lenient_post,
    parse_strict_json,
)
from tests.support import (
    assert_same_rows,
    at,
    records,
    collect_sorted_tuples,
    write_tables,
)


def test_hot_post_messages_are_parsed_or_marked_corrupt(spark, any_dir):
    expected = []
    for message in records(any_dir, "hot_post_messages"):
        fields = lenient_post(message["value"])
        parse_result = (
            (True, *fields, None) if fields else (False, *[None] * 5, message["value"])
        )
        expected.append((message["msg_id"], *parse_result))
    assert_same_rows(messages.parse_hot_post_messages(spark, any_dir), expected)


def test_tags_hot_posts_and_quarantines_malformed_messages(spark, any_dir, tmp_path):
    keywords = records(any_dir, "tracked_keywords")
    tagged, malformed = [], []
    for message in records(any_dir, "hot_post_messages"):
        if fields := lenient_post(message["value"]):
            line = f"{fields[0] or ''} {fields[1] or ''}".lower()
            entities = {
                row["entity"] for row in keywords if row["keyword"].lower() in line
            }
            tagged += [(message["msg_id"], entity, *fields) for entity in entities]
        else:
            malformed.append((message["msg_id"], message["value"]))
    assert_same_rows(
        messages.tag_hot_post_stream(spark, any_dir, Settings(output=str(tmp_path))),
        tagged,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/tag_hot_posts").select(
            "msg_id", "value"
        ),
        malformed,
    )


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_dict_literal_recovery_is_idempotent_and_does_not_evaluate_code(
    spark, any_dir, tmp_path
):
    recovered, malformed = [], []
    for message in records(any_dir, "hot_post_messages"):
        if fields := extract_post_fields(
            parse_strict_json(message["value"])
        ) or parse_dict_post(message["value"]):
            recovered.append((message["msg_id"], *fields[:3], *map(figure, fields[3:])))
        else:
            malformed.append((message["msg_id"], message["value"]))
    for _ in range(2):
        assert_same_rows(
            messages.recover_dict_messages(
                spark, any_dir, Settings(output=str(tmp_path))
            ),
            recovered,
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/recover_posts").select(
            "msg_id", "value"
        ),
        malformed,
    )
    published = spark.read.parquet(f"{tmp_path}/recovered_post_messages").collect()
    assert collect_sorted_tuples(
        [(row.msg_id, *json.loads(row.value).values()) for row in published]
    ) == collect_sorted_tuples(recovered)


def test_envelopes_are_split_by_size_without_data_loss(spark):
    lines = [(msg_id, "Arden", 'é"\n' * (msg_id * 7 % 90)) for msg_id in range(200)] * 2
    mentions_df = spark.createDataFrame(
        lines, "msg_id bigint, entity string, line string"
    )
    envelopes_df = pack_lines(mentions_df, ["msg_id"], max_bytes=500)
    values = [row.value for row in envelopes_df.collect()]
    assert all(
        len(value.encode()) <= 500 or len(json.loads(value)) == 1 for value in values
    )
    assert any(len(json.loads(value)) > 1 for value in values)
    assert_same_rows(
        unpack_lines(envelopes_df).select("source.msg_id", "entity", "line"), lines
    )
    assert pack_lines(mentions_df.limit(0), ["msg_id"]).count() == 0


def test_multipart_snapshot_is_reassembled(spark, either_scale):
    counts = [("Arden", f"{n}.example" if n else None, n) for n in range(60)]
    counts_df = spark.createDataFrame(counts, "entity string, domain string, n bigint")
    parts_df = snapshots.pack_domains(counts_df, max_bytes=400)
    sizes = [len(row.value) for row in parts_df.collect()]
    assert len(sizes) > 5 and max(sizes) <= 400
    messages_df = parts_df.withColumns(
        {"run_id": F.lit(1), "published_at": F.lit(at())}
    )
    duplicated_df = messages_df.withColumn("msg_id", F.explode(F.lit([1, 2])))
    unpacked_df = snapshots.unpack_domains(duplicated_df)
    expected = [(step, 60 - n, domain) for _, domain, n in counts for step in (1, 2)]
    assert_same_rows(
        snapshots.with_steps(unpacked_df).select("step", "position", "domain"), expected
    )
    assert_same_rows(
        snapshots.latest_domain_totals(unpacked_df).select("domain", "n"),
        [row[1:] for row in counts],
    )


def test_engagement_pipeline_publishes_expected_schemas(spark, awkward_dir, tmp_path):
    engagement.top_posts_to_engagement(
        spark, awkward_dir, Settings(output=str(tmp_path))
    )

    def read_payloads(topic):
        return [
            json.loads(row.value)
            for row in spark.read.parquet(f"{tmp_path}/{topic}").collect()
        ]

    assert {tuple(post) for post in read_payloads("hot_post_messages")} == {POST_FIELDS}
    elements = [
        element for envelope in read_payloads("post_envelopes") for element in envelope
    ]
    assert {(*element, *element["post_data"]) for element in elements} == {
        ("ID", "post_data", *POST_FIELDS)
    }
    fields = {
        tuple(json.loads(record))
        for snapshot in read_payloads("engagement_snapshots")
        for record in snapshot
    }
    assert fields == {("ID", "sum(upvotes)", "sum(comments)")}


def test_total_is_null_on_bigint_overflow(spark, tmp_path):
    for batch in [("over", 2**63 - 1), ("back", 2**63 - 1), ("back", 1)], [
        ("over", 1),
        ("back", -2),
    ]:
        value = json.dumps(
            [{"ID": entity, "post_data": {"upvotes": str(n)}} for entity, n in batch]
        )
        input_dir = write_tables(
            tmp_path / "input",
            post_envelopes=[{"msg_id": 1, "published_at": at(), "value": value}],
        )
        totals_df = engagement.engagement_totals_stream(
            spark, input_dir, Settings(output=str(tmp_path / "output"))
        )
    assert_same_rows(
        totals_df.select("entity", "upvotes"), [("over", None), ("back", 2**63 - 2)]
    )


def test_pipeline_starting_from_latest_skips_earlier_messages(
    spark, sample_dir, tmp_path
):
    topics = {
        name: records(sample_dir, name)
        for name in ("hot_post_messages", "post_envelopes")
    }
    new_payloads = {
        key: [row["value"] for row in rows if row["published_at"] >= SECOND_WEEK]
        for key, rows in topics.items()
    }
    keywords = records(sample_dir, "tracked_keywords")
    posts = defaultdict(list)
    for fields in filter(None, map(lenient_post, new_payloads["hot_post_messages"])):
        line = f"{fields[0] or ''} {fields[1] or ''}".lower()
        for entity in {
            row["entity"] for row in keywords if row["keyword"].lower() in line
        }:
            posts[entity].append(dict(zip(POST_FIELDS, fields)))
    for value in new_payloads["post_envelopes"]:
        for element in (
            parse_strict_json(value)
            if value and content_size("post_envelopes", value)
            else []
        ):
            posts[element.get("ID")].append(element.get("post_data") or {})

    def sum_metric(entity, metric):
        valid_values = [
            n for post in posts[entity] if (n := figure(post.get(metric))) is not None
        ]
        return sum(valid_values) if valid_values else None

    def extract_domain(post):
        return (
            match := re.search(r"https?://(?:www\.)?([^/]+)", post.get("url") or "")
        ) and match[1]

    counts = Counter(
        (entity, extract_domain(post)) for entity in posts for post in posts[entity]
    )
    expected = [
        (*key, n, sum_metric(key[0], "upvotes"), sum_metric(key[0], "comments"))
        for key, n in counts.items()
    ]
    write_tables(tmp_path / "input", tracked_keywords=keywords)
    for run_index, subscribe_at in enumerate([SECOND_WEEK, at(days=99)]):
        input_dir = write_tables(
            tmp_path / "input",
            **{name: rows[run_index::2] for name, rows in topics.items()},
        )
        settings = Settings(output=str(tmp_path / "output"), subscribe_at=subscribe_at)
        result_df = engagement.hot_posts_from_latest(spark, input_dir, settings)
    assert_same_rows(result_df, expected)
