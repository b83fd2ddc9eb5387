"""DuckDB reference queries for the feed jobs."""

from hustings.plans.common_sql import (
    IS_LIVE,
    MESSAGE_LINES,
    MIDPOINT_TIMESTAMP,
    POSTS,
    READINGS,
    RELEVANT_POSTS,
    TOP_POSTS,
    day,
    interval_start,
    utc,
)

LIVE_FEED = f"SELECT post_id, line AS value FROM {POSTS} WHERE {IS_LIVE}"

RELEVANT_FEED = f"""
SELECT {interval_start("received_at", 120)} AS window_start, post_id, line FROM {RELEVANT_POSTS} WHERE {IS_LIVE}"""

PUBLISHED_TOP_POSTS = f"""
SELECT {utc("fetched_at")} AS fetched_at, position, post_id, title, selftext AS text, url,
       score AS upvotes, num_comments AS comments
FROM {TOP_POSTS}"""

MERGED_FEEDS = f"""
SELECT 'all' AS feed, msg_id AS source_id, {utc("published_at")} AS sent_at, line
FROM {MESSAGE_LINES} WHERE line IS NOT NULL
UNION ALL
SELECT 'relevant', post_id, {utc("received_at")}, line FROM {RELEVANT_POSTS}"""

LINES_PER_READER = f"""
SELECT 'earliest' AS reader, msg_id, {utc("published_at")} AS published_at, line FROM {MESSAGE_LINES}
UNION ALL
SELECT 'latest', msg_id, {utc("published_at")}, line FROM {MESSAGE_LINES} WHERE published_at >= {MIDPOINT_TIMESTAMP}"""

POST_TABLE = f"""
SELECT post_id, {utc("created_at")} AS created_at, {day("created_at")} AS post_date, community, title,
       selftext AS text, url, score AS upvotes, num_comments AS comments
FROM submissions"""

FIRST_DELIVERIES = f"""
SELECT post_id, {utc("created_at")} AS created_at, {utc("received_at")} AS received_at, community, line,
       score AS upvotes
FROM {POSTS} QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1"""

DELIVERIES_WITH_LISTINGS = f"""
SELECT s.post_id, {utc("received_at")} AS received_at, {utc("fetched_at")} AS fetched_at,
       s.score AS feed_upvotes, r.score AS listed_upvotes, r.score - s.score AS gain
FROM (SELECT DISTINCT * FROM {RELEVANT_POSTS}) s
LEFT JOIN {READINGS} r
  ON r.post_id = s.post_id AND epoch_us(fetched_at) - epoch_us(received_at) BETWEEN 0 AND 43200000000"""

FEED_LATENESS = f"""
WITH delays AS (
    SELECT {day("created_at")} AS post_date, post_id, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS delay,
           count(*) OVER (PARTITION BY post_date ORDER BY delay) AS up_to, count(*) OVER (PARTITION BY post_date) AS n
    FROM submissions),
delivered AS (
    SELECT post_date, count(*) AS deliveries, count(DISTINCT post_id) AS posts,
           count(*) FILTER (delay > 600) AS late, min(delay) FILTER (up_to * 2 >= n) AS p50_delay,
           min(delay) FILTER (up_to * 100 >= n * 99) AS p99_delay
    FROM delays GROUP BY ALL),
listed AS (
    SELECT {day("created_at")} AS post_date,
           count(DISTINCT post_id) FILTER (post_id NOT IN (SELECT post_id FROM submissions)) AS missed_posts
    FROM post_readings GROUP BY ALL)
SELECT post_date, coalesce(deliveries, 0) AS deliveries, coalesce(posts, 0) AS posts, coalesce(late, 0) AS late,
       p50_delay, p99_delay, coalesce(missed_posts, 0) AS missed_posts
FROM delivered FULL JOIN listed USING (post_date)"""
