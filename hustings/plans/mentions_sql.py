"""DuckDB reference queries for the expected output of the mention jobs."""

from hustings.plans.common_sql import (
    ENTITIES,
    LATEST_POSTS,
    IS_LIVE,
    MENTIONS,
    TAGGED_LINES,
    WORD_CHARS,
    day,
    hits,
    interval_start,
    total,
    utc,
)

_WHOLE_WORD_MATCH = f"""CASE WHEN contains(lower(line), lower(keyword))
    THEN regexp_matches(lower(line), '(^|[^{WORD_CHARS}])' || regexp_escape(lower(keyword)) || '($|[^{WORD_CHARS}])') END"""

POST_TAGS = f"""
SELECT post_id, {utc("received_at")} AS received_at, entity, len(tags)::INT AS n_tags,
       EXISTS (FROM tracked_keywords k WHERE k.entity = m.entity AND {_WHOLE_WORD_MATCH}) AS whole_word
FROM {MENTIONS} m"""

TAG_CHANGES = f"""
WITH by_name AS (
    SELECT post_id, entity, true AS was FROM {LATEST_POSTS} JOIN {ENTITIES} ON contains(lower(line), lower(entity))),
by_word AS (
    SELECT DISTINCT post_id, entity, true AS stays FROM {LATEST_POSTS} JOIN tracked_keywords ON {_WHOLE_WORD_MATCH})
SELECT post_id, entity, CASE WHEN was AND stays THEN 'kept' WHEN was THEN 'removed' ELSE 'added' END AS change
FROM by_name FULL JOIN by_word USING (post_id, entity)"""

MENTION_COUNTS = f"""
SELECT entity, count(line) AS posts, {total(hits("line"))} AS occurrences,
       count(line) + {total(hits("line") + " * len(tags)")} AS payload_count
FROM {ENTITIES} LEFT JOIN {MENTIONS} USING (entity) GROUP BY entity"""

ENVELOPE_MENTION_COUNTS = f"""
SELECT entity, count(msg_id) AS posts, {total(hits("line"))} AS occurrences,
       (SELECT {total("found")} FROM (SELECT {hits("value")} AS found FROM line_envelopes)) AS payload_count
FROM {ENTITIES} LEFT JOIN {TAGGED_LINES} USING (entity) GROUP BY entity"""

MENTION_GROWTH = f"""
WITH hourly AS (
    SELECT entity, {interval_start("received_at", 3600)} + INTERVAL 1 HOUR AS hour_end, count(*) AS n,
           sum({hits("line")}) AS found
    FROM {MENTIONS} WHERE {IS_LIVE} GROUP BY ALL),
grid AS (SELECT DISTINCT hour_end, unnest((SELECT list(entity) FROM {ENTITIES})) AS entity FROM hourly)
SELECT strftime(g.hour_end, '%Y-%m-%d_%H-%M-%S') AS time_label, g.entity, {total("n")} AS posts,
       {total("found")} AS occurrences
FROM grid g LEFT JOIN hourly h ON h.entity = g.entity AND h.hour_end <= g.hour_end GROUP BY ALL"""

SLIDING_MENTIONS = f"""
SELECT entity, {interval_start("created_at", 600)} - to_minutes(10 * back) AS window_start, count(*) AS posts,
       {total("score")} AS upvotes
FROM (SELECT *, unnest(range(6)) AS back FROM {MENTIONS}) GROUP BY ALL"""

MENTION_BURSTS = f"""
WITH gaps AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER talk AS gap
    FROM {MENTIONS} WINDOW talk AS (PARTITION BY entity, community ORDER BY created_at)),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY entity, community ORDER BY created_at) AS burst
    FROM gaps)
SELECT entity, community, {utc("min(created_at)")} AS first_at, {utc("max(created_at)")} AS last_at,
       count(*) AS posts, {total("score")} AS upvotes
FROM numbered GROUP BY entity, community, burst"""

SHARE_OF_VOICE = f"""
WITH daily AS (SELECT {day("created_at")} AS post_date, entity, count(*) AS n FROM {MENTIONS} GROUP BY ALL),
grid AS (SELECT DISTINCT post_date, unnest((SELECT list(entity) FROM {ENTITIES})) AS entity FROM daily)
SELECT g.post_date, g.entity,
       coalesce(sum(n) FILTER (d.entity = g.entity AND d.post_date = g.post_date), 0)::BIGINT AS posts,
       posts / sum(n) FILTER (d.post_date = g.post_date) AS share,
       coalesce(sum(n) FILTER (d.entity = g.entity), 0) / sum(n) AS share_7d
FROM grid g JOIN daily d ON d.post_date BETWEEN g.post_date - 6 AND g.post_date GROUP BY g.post_date, g.entity"""

CO_MENTIONS = f"""
WITH mentions AS {MENTIONS},
alone AS (SELECT entity, count(*) AS n FROM mentions GROUP BY ALL),
pairs AS (
    SELECT entity AS entity_a, entity_b, count(*) AS posts, {total("score")} AS upvotes
    FROM (SELECT *, unnest(tags) AS entity_b FROM mentions) WHERE entity < entity_b GROUP BY ALL)
SELECT pairs.*, posts / (a.n + b.n - posts) AS overlap
FROM pairs JOIN alone a ON a.entity = entity_a JOIN alone b ON b.entity = entity_b"""

MENTION_SPIKES = f"""
WITH hourly AS (
    SELECT entity, {interval_start("created_at", 3600)} AS hour_start, count(*) AS posts,
           first(post_id ORDER BY score DESC NULLS LAST, post_id) AS top_post_id
    FROM {MENTIONS} GROUP BY ALL),
compared AS (
    SELECT *, (SELECT {total("posts")} FROM hourly b WHERE b.entity = h.entity AND b.hour_start < h.hour_start
               AND b.hour_start >= h.hour_start - INTERVAL 24 HOURS) AS earlier
    FROM hourly h)
SELECT entity, hour_start, posts, earlier / 24 AS baseline, top_post_id FROM compared
WHERE posts >= 3 AND posts * 24 > earlier * 3
  AND hour_start >= (SELECT {utc("min(created_at)")} + INTERVAL 24 HOURS FROM submissions)"""

TOP_COMMUNITIES = f"""
WITH own AS (SELECT entity, community, count(*) AS posts FROM {MENTIONS} GROUP BY ALL),
everything AS (SELECT community, count(*) AS community_posts FROM submissions GROUP BY ALL)
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY posts DESC, community)::INT AS position, community,
       posts, community_posts, posts / community_posts AS focus,
       posts / sum(posts) OVER (PARTITION BY entity) AS entity_share
FROM own JOIN everything USING (community) QUALIFY position <= 10"""

EXACT_REACH = f"""
SELECT entity, {day("created_at")} AS post_date, count(*) AS deliveries, count(DISTINCT post_id) AS posts,
       count(DISTINCT community) AS communities, count(DISTINCT url) AS links
FROM {MENTIONS} GROUP BY GROUPING SETS ((entity, post_date), (entity))"""
