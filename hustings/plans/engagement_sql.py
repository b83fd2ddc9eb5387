"""DuckDB reference queries for the engagement jobs."""

from hustings.plans.common_sql import (
    ENTITIES,
    MENTIONS,
    READINGS,
    TAGGED_POSTS,
    TOP_POSTS,
    day,
    integer_field,
    interval_start,
    mentions_in,
    records_in,
    total,
    utc,
)

ENGAGEMENT_TOTALS = f"""
SELECT entity, count(*) AS posts, sum(score)::BIGINT AS upvotes, sum(num_comments)::BIGINT AS comments,
       row_number() OVER (ORDER BY entity)::INT AS position
FROM {MENTIONS} GROUP BY entity"""

ENGAGEMENT_SERIES = f"""
WITH mentions AS (SELECT *, {interval_start("created_at", 21600)} + INTERVAL 6 HOURS AS own_end FROM {MENTIONS}),
buckets AS (SELECT own_end AS bucket_end, row_number() OVER (ORDER BY own_end)::INT AS step FROM mentions GROUP BY 1)
SELECT entity, bucket_end, step, {total("score")} AS upvotes, {total("num_comments")} AS comments
FROM mentions JOIN buckets ON own_end <= bucket_end GROUP BY ALL"""

ENGAGEMENT_ROLLUP = f"""
SELECT entity, ['community_day', 'community', 'day', 'total'][grouping(community, post_date) + 1] AS level,
       community, post_date, count(*) AS posts, count(DISTINCT post_id) AS distinct_posts,
       {total("score")} AS upvotes, {total("num_comments")} AS comments
FROM (SELECT *, {day("created_at")} AS post_date FROM {MENTIONS}) GROUP BY entity, CUBE (community, post_date)"""

_GAINS = f"""(
    SELECT *, score - coalesce(lag(score IGNORE NULLS) OVER in_time, 0) AS upvotes,
           num_comments - coalesce(lag(num_comments IGNORE NULLS) OVER in_time, 0) AS comments
    FROM {READINGS} WINDOW in_time AS (PARTITION BY post_id ORDER BY fetched_at))"""

GAINS_PER_FETCH = f"""
SELECT entity, {utc("fetched_at")} AS fetched_at, count(*) AS posts, {total("upvotes")} AS upvote_gain,
       {total("comments")} AS comment_gain
FROM {mentions_in(_GAINS)} GROUP BY ALL"""

SORTED_METRIC_VALUES = f"""
SELECT entity, metric, list(figure ORDER BY figure) AS figures
FROM (SELECT entity, unnest(['upvotes', 'comments']) AS metric, unnest([score, num_comments]) AS figure FROM {MENTIONS})
WHERE figure IS NOT NULL GROUP BY ALL"""

REPORTED_TOTALS = f"""
SELECT entity, sum(upvotes)::BIGINT AS upvotes, sum(comments)::BIGINT AS comments,
       row_number() OVER (ORDER BY entity NULLS FIRST)::INT AS position
FROM {TAGGED_POSTS} GROUP BY entity"""


def _history(metric: str) -> str:
    return f"""
    SELECT run_id, step, 6 * step AS hours, record->>'ID' AS entity, {integer_field(f"sum({metric})")} AS {metric}
    FROM {records_in("engagement_snapshots")} WHERE entity IS NOT NULL"""


UPVOTE_HISTORY = _history("upvotes")

COMMENT_HISTORY = _history("comments")

TOP_POST_CURVES = f"""
SELECT entity, dense_rank() OVER (ORDER BY f.fetched_at)::INT AS step, 6 * step AS hours,
       {utc("f.fetched_at")} AS fetched_at, sum(score)::BIGINT AS upvotes, sum(num_comments)::BIGINT AS comments
FROM (SELECT DISTINCT fetched_at FROM {TOP_POSTS}) f JOIN {mentions_in(TOP_POSTS)} m ON m.fetched_at <= f.fetched_at
GROUP BY entity, f.fetched_at"""

_LATEST_READINGS = f"(SELECT * FROM {READINGS} QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY post_id))"

CURRENT_ENGAGEMENT = f"""
SELECT entity, count(post_id) AS posts, {total("score")} AS upvotes, {total("num_comments")} AS comments
FROM {ENTITIES} LEFT JOIN {mentions_in(_LATEST_READINGS)} USING (entity) GROUP BY entity"""

CURRENT_POSTS = f"""
SELECT post_id, community, title, selftext AS text, url, score AS upvotes, num_comments AS comments,
       {utc("min(fetched_at) OVER post")} AS first_fetched_at, {utc("fetched_at")} AS last_fetched_at,
       max(score) OVER post AS peak_upvotes
FROM {READINGS} WINDOW post AS (PARTITION BY post_id) QUALIFY fetched_at = max(fetched_at) OVER post"""
