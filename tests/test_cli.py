"""Tests for the CLI and long-running streaming jobs."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from hustings import cli
from hustings.plans import engagement_sql, links_sql, summaries
from hustings.sources.files import Location
from hustings.sources.summary_store import SummaryStore
from hustings.streaming.mentions import mention_growth_table
from tests import awkward
from tests.support import (
    FailureInjector,
    assert_same_rows,
    at,
    keywords,
    make_post,
    sql,
    collect_sorted_tuples,
    write_tables,
)


def result(spark, output_dir, job):
    return spark.read.parquet(f"{output_dir}/results/{job}").drop("batch")


@contextmanager
def following(spark, *arguments):
    """Run the CLI in the background until the context exits, yielding a function that polls for a condition."""

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.3)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(cli.main, [*arguments, "--trigger", "1 second"])
        try:
            yield wait_until
        finally:
            for query in spark.streams.active:
                query.stop()
            future.result()


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__.splitlines()[0] in help_text
        for name, job in cli.JOBS.items()
    )


def test_drain_mode_passes_output_to_downstream_job(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input", post_envelopes=awkward.TABLES["post_envelopes"]
    )
    cli.main(
        [
            "domain_counts_stream",
            "domain_totals_stream",
            "--input",
            input_dir,
            "--output",
            str(tmp_path),
            "--drain",
        ]
    )
    counts, totals = (
        result(spark, tmp_path, job)
        for job in ("domain_counts_stream", "domain_totals_stream")
    )
    assert_same_rows(counts, sql(input_dir, links_sql.REPORTED_DOMAIN_COUNTS))
    assert collect_sorted_tuples(totals.drop("run_id")) == collect_sorted_tuples(
        counts.groupBy("domain").sum("n")
    )


def test_two_streaming_jobs_share_one_application(spark, awkward_dir, tmp_path):
    jobs = {
        "engagement_totals_stream": engagement_sql.REPORTED_TOTALS,
        "domain_counts_stream": links_sql.REPORTED_DOMAIN_COUNTS,
    }
    with following(
        spark, *jobs, "--input", awkward_dir, "--output", str(tmp_path)
    ) as wait_until:
        wait_until(
            lambda: sum(bool(query.lastProgress) for query in spark.streams.active) == 2
        )
        assert len(spark.streams.active) == 2
    for job, statement in jobs.items():
        assert_same_rows(result(spark, tmp_path, job), sql(awkward_dir, statement))


def test_streaming_pipeline_processes_new_posts_through_all_stages(spark, tmp_path):
    def read_totals():
        growth = mention_growth_table(Location(spark, f"{tmp_path}/mention_growth"))
        return [row.posts for row in growth.read().collect()]

    keyword_rows = keywords(Arden=["arden"])
    input_dir = write_tables(
        tmp_path / "input",
        submissions=[make_post(1, "Arden")],
        tracked_keywords=keyword_rows,
    )
    with following(
        spark, "live_feed_to_mentions", "--input", input_dir, "--output", str(tmp_path)
    ) as wait_until:
        wait_until(lambda: read_totals() == [1])
        write_tables(
            tmp_path / "input",
            submissions=[make_post(2, "arden"), make_post(3, "nobody")],
        )
        wait_until(lambda: read_totals() == [2])
        assert len(spark.streams.active) == 3


def test_streaming_summaries_of_out_of_order_files_match_drain_mode_after_failure(
    spark, tmp_path, monkeypatch
):
    def write_posts(*minutes):
        posts = [
            make_post(
                int(minute * 60), f"Arden at {minute}", created_at=at(minutes=minute)
            )
            for minute in minutes
        ]
        return write_tables(tmp_path / "input", submissions=posts)

    def count_runs_with_records():
        return len(
            list(tmp_path.glob("output/interval_summaries/records/run-*/records"))
        )

    write_tables(
        tmp_path / "input", tracked_keywords=awkward.KEYWORDS, prompt_templates=[]
    )
    input_dir = write_posts(0, 10, 60)
    _ = write_posts(1, 4)
    output_dir = str(tmp_path / "output")
    command = [
        "summarize_intervals",
        "--input",
        input_dir,
        "--output",
        output_dir,
        "--files-per-batch",
        "1",
    ]
    FailureInjector(monkeypatch).pending.add(f"{output_dir}/interval_summaries/archive")
    with pytest.raises(Exception, match="simulated outage"):
        cli.main(command)
    store = SummaryStore(Location(spark, f"{output_dir}/interval_summaries/records"))
    with following(spark, *command) as wait_until:
        wait_until(lambda: count_runs_with_records() == 1)
        assert_same_rows(
            store.read().select("serial", "n_posts"), [(1, 2), (2, 1), (3, 1)]
        )
        write_posts(4.5)
        wait_until(lambda: count_runs_with_records() == 2)
    expected_df = summaries.summarize_intervals(spark, input_dir)
    assert (
        collect_sorted_tuples(store.read().select(*expected_df.columns))
        == collect_sorted_tuples(expected_df)[:-1]
    )


def test_subscription_start_position_persists_across_restarts(spark, tmp_path):
    def publish_and_run(hours, *options):
        lines = [
            {"msg_id": hour, "published_at": at(hours=hour), "value": b"Arden"}
            for hour in hours
        ]
        input_dir = write_tables(tmp_path / "input", line_messages=lines)
        cli.main(
            [
                "tag_line_stream",
                "--input",
                input_dir,
                "--output",
                str(tmp_path),
                "--drain",
                *options,
            ]
        )

    write_tables(tmp_path / "input", tracked_keywords=keywords(Arden=["arden"]))
    publish_and_run([0, 2], "--subscribe-at", at(hours=2).isoformat())
    publish_and_run([1, 3])
    assert_same_rows(
        result(spark, tmp_path, "tag_line_stream").select("msg_id").distinct(),
        [(2,), (3,)],
    )
