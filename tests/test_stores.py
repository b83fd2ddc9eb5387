"""Check that stores are idempotent on replay, recover from failed writes and avoid unnecessary reads."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hustings.job import Settings
from hustings.plans import mentions
from hustings.session import configured
from hustings.sources.archive import TextArchive
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location
from hustings.sources.merge_table import (
    BATCHES_PER_DIRECTORY,
    SMALL_SEGMENT_SETTING,
    MergeTable,
    sum_by_key,
)
from hustings.sources.summary_store import SummaryStore
from hustings.sources.tables import Tables
from hustings.sources.tag_table import TagTable
from hustings.sources.topics import KafkaTopic
from tests.support import (
    assert_same_rows,
    at,
    keywords,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, str(tmp_path / "store"))


def summing_table(location):
    return MergeTable(location, "key bigint, n bigint", sum_by_key("key"))


def test_batch_append_is_idempotent(spark, location):
    folder = BatchFolder(location, "id bigint")
    assert folder.read().count() == 0
    assert folder.append("first", spark.range(2))
    assert not folder.append("first", spark.range(9))
    assert_same_rows(folder.read(), [(0,), (1,)])


def test_merge_is_atomic_and_idempotent(spark, location):
    table = summing_table(location)
    updates = spark.range(2).select(F.col("id").alias("key"), F.lit(1).alias("n"))
    table.merge(updates, 0)
    with pytest.raises(Exception, match="simulated failure"):
        table.merge(
            updates.withColumn("n", F.raise_error("simulated failure").cast("bigint")),
            1,
        )
    assert_same_rows(table.read(), [(0, 1), (1, 1)])
    for batch_id in (1, 1, 0):
        table.merge(updates, batch_id)
    assert_same_rows(summing_table(location).read(), [(0, 2), (1, 2)])


def test_merge_compacts_small_segments_without_rewriting_large_segment(spark, location):
    with configured(spark, {SMALL_SEGMENT_SETTING: "0"}):
        table = summing_table(location)
    table.merge(
        spark.range(20_000).select(F.xxhash64("id").alias("key"), F.lit(1).alias("n"))
    )
    for _ in range(9):
        table.merge(spark.range(1).select(F.lit(7).alias("key"), F.lit(1).alias("n")))
    active_segments = {
        str(path) for path in Path(location.path).glob("batch=*/*")
    } - set(table.superseded_paths())
    assert len(active_segments) <= 4 and min(active_segments).endswith(
        "000000000000_000000000000"
    )
    assert_same_rows(table.read().filter("n > 1"), [(7, 9)])
    assert table.read().count() == 20_001


def test_table_read_does_not_list_older_batch_directories(spark, location, monkeypatch):
    table = summing_table(location)
    for i in range(3):
        table.merge(
            spark.range(1).select(F.lit(7).alias("key"), F.lit(1).alias("n")),
            i * BATCHES_PER_DIRECTORY,
        )
    assert len(table.superseded_paths()) == 2
    listed_dirs, list_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda loc: listed_dirs.append(Path(loc.path).name) or list_names(loc),
    )
    assert_same_rows(table.read(), [(7, 3)])
    assert listed_dirs == ["store", f"batch={2 * BATCHES_PER_DIRECTORY:012d}"]


def test_backfill_writes_new_tags_and_is_idempotent(
    spark, awkward_dir, tmp_path, either_scale
):
    settings = Settings(output=str(tmp_path))
    expected = collect_sorted_tuples(
        mentions.retag_backfill(spark, awkward_dir, settings)
        .filter("change <> 'removed'")
        .drop("change")
    )
    files = sorted(tmp_path.rglob("*"))
    assert collect_sorted_tuples(
        mentions.retag_backfill(spark, awkward_dir, settings)
    ) == [(*pair, "kept") for pair in expected]
    assert (
        collect_sorted_tuples(TagTable(Location(spark, f"{tmp_path}/post_tags")).read())
        == expected
    )
    assert sorted(tmp_path.rglob("*")) == files


def test_read_intervals_prunes_day_partitions(spark, location):
    rows = [(at(days=day), day, at(), at(), "é \n") for day in range(3)]
    lines = spark.createDataFrame(rows * 2, TextArchive.COLUMNS)
    archive = TextArchive(location)
    for _ in range(2):
        archive.backfill(lines)
    assert collect_sorted_tuples(archive.read()) == collect_sorted_tuples(lines)
    other_day_files = list(Path(location.path).glob("day=2024-03-0[46]/*/*.parquet"))
    assert other_day_files
    for file in other_day_files:
        file.write_text("corrupted on purpose, so that opening this file fails")
    assert collect_sorted_tuples(
        archive.read_intervals(lines.filter("post_id = 1"))
    ) == collect_sorted_tuples(lines.filter("post_id = 1"))


def test_read_intervals_scans_only_overlapping_batches(spark, location):
    archive = TextArchive(location)
    for batch in range(4):
        rows = [
            (at(minutes=2 * interval), batch, at(), at(), "")
            for interval in (batch, batch + 1)
        ]
        archive.append(
            f"feed-{batch}", spark.createDataFrame(rows, TextArchive.COLUMNS)
        )
    lines = archive.read_intervals(
        spark.createDataFrame([(at(minutes=4),)], ["window_start"])
    )
    assert_same_rows(lines.select("post_id"), [(1,), (2,)])
    assert {Path(file).parent.name.split("_")[-1] for file in lines.inputFiles()} == {
        "feed-1",
        "feed-2",
    }


def test_summary_store_is_append_only_and_writes_unescaped_utf8(spark, location):
    def make_summaries(text, *minutes):
        rows = [(at(minutes=minute), text, text) for minute in minutes]
        return spark.createDataFrame(rows, ["window_start", "text", "summary"])

    assert SummaryStore(location).append(make_summaries("é 🙂\n", 4, 2)) == 2
    assert SummaryStore(location).append(make_summaries("later", 0, 2)) == 1
    assert SummaryStore(location).append(make_summaries("again", 0)) == 0
    raw_json = "".join(
        file.read_text("utf-8") for file in Path(location.path).rglob("*.json")
    )
    assert "é 🙂" in raw_json
    actual = sorted(
        (record["serial"], record["text"])
        for record in map(json.loads, raw_json.splitlines())
    )
    assert actual == [(1, "é 🙂\n"), (2, "é 🙂\n"), (3, "later")]


def test_summary_store_reads_large_text_without_truncation(spark, location):
    store = SummaryStore(location)
    store.append(
        spark.range(1).select(
            F.lit(at()).alias("window_start"), F.repeat("id", 21_000_000).alias("text")
        )
    )
    assert_same_rows(store.read().select("serial", F.length("text")), [(1, 21_000_000)])


def test_table_lookup_searches_all_input_directories(spark, tmp_path):
    tables = Tables(
        spark,
        [
            tmp_path / "nothing",
            write_tables(tmp_path, tracked_keywords=keywords(Arden=["arden"])),
        ],
    )
    assert_same_rows(tables.read("tracked_keywords"), [("Arden", "arden")])
    with pytest.raises(FileNotFoundError, match="submissions"):
        tables.read("submissions")


def test_messages_round_trip_through_kafka_records(spark):
    schema = "msg_id bigint, published_at timestamp, value string, sources array<struct<at: timestamp>>"
    topic = KafkaTopic(spark, "broker.example:9092", "lines", schema)
    messages = spark.createDataFrame(
        [(5, at(microseconds=1), "é", [(at(microseconds=2),)])], schema
    )
    broker_metadata = {
        "partition": F.lit(1),
        "offset": F.lit(9),
        "timestamp": F.lit(at(days=1)),
    }
    records = topic.to_records("batch", messages).withColumns(broker_metadata)
    assert topic.from_records(records).collect() == messages.collect()
    headerless_records = records.withColumn(
        "headers", F.lit(None).cast(records.schema["headers"].dataType)
    )
    assert_same_rows(
        topic.from_records(headerless_records), [(2**48 + 9, at(days=1), "é", None)]
    )
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert topic.read_options(since=at())["startingTimestamp"] == "1709510400000"
