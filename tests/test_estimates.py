"""Check that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from hustings.job import Settings
from hustings.operators.sketches import HEAVY_HITTER_COUNTERS, QUANTILES
from hustings.plans import (
    engagement,
    engagement_sql,
    links,
    links_sql,
    mentions,
    mentions_sql,
)
from tests.support import keywords, make_post, sql, collect_sorted_tuples, write_tables


def assert_reach_within_bounds(spark, input_dir):
    approx_rows = collect_sorted_tuples(mentions.approx_entity_reach(spark, input_dir))
    exact_rows = collect_sorted_tuples(sql(input_dir, mentions_sql.EXACT_REACH))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip(approx_row[3:], exact_row[3:])
        )


def assert_quantiles_within_bounds(spark, input_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            sql(input_dir, engagement_sql.SORTED_METRIC_VALUES)
        )
    }
    for row in engagement.approx_engagement_quantiles(spark, input_dir).collect():
        sorted_values = exact.pop((row.entity, row.metric))
        assert (row.n, row.lowest, row.highest) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for name, quantile in QUANTILES.items():
            assert row[name] in sorted_values
            assert bisect_left(sorted_values, row[name]) <= (quantile + 0.005) * row.n
            assert bisect_right(sorted_values, row[name]) >= (quantile - 0.005) * row.n
    assert not exact


def assert_heavy_domains_within_bounds(spark, input_dir, settings):
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            links.approx_heavy_domains_stream(spark, input_dir, settings)
        )
    }
    assert reported
    for entity, domain, n, total in collect_sorted_tuples(
        sql(input_dir, links_sql.EXACT_DOMAIN_SHARES)
    ):
        if (entity, domain) in reported:
            estimate, reported_total = reported.pop((entity, domain))
            assert (
                reported_total == total
                and n >= 0.01 * total
                and abs(estimate - n) <= 0.01 * total
            )
        else:
            assert n <= 0.02 * total
    assert not reported


def test_reach_within_error_bounds(spark, any_dir):
    assert_reach_within_bounds(spark, any_dir)


def test_quantiles_within_error_bounds(spark, any_dir):
    assert_quantiles_within_bounds(spark, any_dir)


def test_heavy_hitter_domains_within_error_bounds(spark, any_dir):
    assert_heavy_domains_within_bounds(spark, any_dir, Settings())


def test_error_bounds_hold_when_sketches_reach_capacity(spark, tmp_path):
    def make_domain(post_id):
        heavy_hitters = {
            0: "steady",
            1: "late" if post_id > 20_000 else None,
            2: "early" if post_id < 25_000 else None,
        }
        return heavy_hitters.get(post_id % 30) or f"passing-{post_id // 20}"

    for start in range(0, 30_000, 6_000):
        ids = range(start, start + 6_000)
        posts = [
            make_post(
                i, "Arden", url=f"http://{make_domain(i)}/{i}", score=i * i % 9_973
            )
            for i in ids
        ]
        write_tables(tmp_path / "input", submissions=posts)
    input_dir = write_tables(
        tmp_path / "input", tracked_keywords=keywords(Arden=["arden"])
    )
    assert_reach_within_bounds(spark, input_dir)
    assert_quantiles_within_bounds(spark, input_dir)
    assert_heavy_domains_within_bounds(
        spark, input_dir, Settings(output=str(tmp_path / "output"), files_per_batch=1)
    )
    states = [
        spark.read.parquet(str(path))
        for path in tmp_path.glob("output/domain_counters/batch=*/[0-9]*")
    ]
    assert len(states) == 5 and all(
        state.count() <= HEAVY_HITTER_COUNTERS + 1 for state in states
    )
