"""DuckDB reference queries for the expected output of the ranking jobs."""

from hustings.plans.common_sql import (
    RANKING_ORDER,
    LATEST_POSTS,
    READINGS,
    TOP_LISTS,
    day,
    mentions_in,
    utc,
)

TOP_PER_COMMUNITY_DAY = f"""
SELECT community, {day("created_at")} AS post_date,
       row_number() OVER (PARTITION BY community, post_date ORDER BY {RANKING_ORDER})::INT AS position,
       post_id, title, score AS upvotes, num_comments AS comments
FROM {LATEST_POSTS} QUALIFY position <= 10"""

TOP_BY_PERIOD = f"""
SELECT scope, period, row_number() OVER (PARTITION BY scope, period ORDER BY {RANKING_ORDER})::INT AS position,
       post_id, community, title, score AS upvotes
FROM (SELECT *, max(epoch_us(created_at)) OVER () - epoch_us(created_at) AS age FROM {LATEST_POSTS})
JOIN (VALUES ('hour', 1), ('day', 24), ('week', 168)) periods(period, hours) ON age < hours * 3600000000
JOIN (VALUES ('politics'), ('all')) scopes(scope) ON scope = 'all' OR scope = community
QUALIFY position <= 10"""

TOP_LIST_TENURE = f"""
SELECT community, post_id, count(*)::INT AS times_listed, min(position) AS best_position,
       {utc("min(fetched_at)")} AS first_listed_at, {utc("max(fetched_at)")} AS last_listed_at,
       {utc("first(fetched_at ORDER BY position, fetched_at)")} AS peak_at
FROM {TOP_LISTS} GROUP BY ALL"""

LEADING_POSTS = f"""
WITH best AS (
    SELECT * FROM {mentions_in(READINGS)} WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, post_id ORDER BY score DESC, fetched_at) = 1)
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY {RANKING_ORDER})::INT AS position, post_id, title,
       {utc("fetched_at")} AS fetched_at, score AS upvotes
FROM best QUALIFY position <= 10"""
