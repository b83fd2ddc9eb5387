"""DuckDB reference queries for the expected output of the summary jobs."""

from hustings.plans.common_sql import (
    IS_LIVE,
    MIDPOINT_TIMESTAMP,
    RELEVANT_POSTS,
    interval_start,
    extract_lowercase_matches,
)

_BY_ARRIVAL = f"(SELECT *, {interval_start('received_at', 120)} AS window_start FROM {RELEVANT_POSTS})"
_BY_POSTING = f"(SELECT *, {interval_start('created_at', 120)} AS window_start FROM {RELEVANT_POSTS})"
_TEXT_BY_ARRIVAL = "string_agg(line || chr(10), '' ORDER BY received_at, post_id)"
_POSTING_ORDER = "ORDER BY created_at, post_id, received_at"
_WORDS = extract_lowercase_matches("sentence", r"[\pL\pN]{4,}")

NUMBERED_INTERVAL_TEXTS = f"""
SELECT window_start, row_number() OVER (ORDER BY window_start) AS serial, count(*) AS n_posts,
       {_TEXT_BY_ARRIVAL} AS text
FROM {_BY_ARRIVAL} WHERE {IS_LIVE} GROUP BY window_start"""

INTERVAL_DIGESTS = f"""
SELECT window_start, count(*) FILTER (NOT late) AS n_posts, count(*) FILTER (late) AS n_late,
       coalesce(string_agg(line || chr(10), '' {_POSTING_ORDER}) FILTER (NOT late), '') AS text
FROM (SELECT *, epoch_us(received_at) - epoch_us(created_at) > 600000000 AS late FROM {_BY_POSTING}) GROUP BY ALL"""

INTERVAL_PROMPTS = f"""
WITH openings AS (
    SELECT list((template_id, split_part(template, 'Paragraphs to summarise', 1))) AS listed FROM prompt_templates
    WHERE contains(template, 'Paragraphs to summarise')),
digests AS (SELECT window_start, {_TEXT_BY_ARRIVAL} AS text FROM {_BY_ARRIVAL} GROUP BY ALL)
SELECT opening[1] AS template_id, window_start, opening[2] || 'Paragraphs to summarise' || chr(10) || text AS prompt
FROM (SELECT *, unnest((SELECT listed FROM openings)) AS opening FROM digests)"""

PROMPT_CHUNKS = f"""
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT {interval_start("received_at", 3600)} AS window_start, line || chr(10) AS text, length(line) + 1 AS size,
           row_number() OVER (PARTITION BY window_start ORDER BY received_at, post_id) AS place
    FROM {RELEVANT_POSTS}),
filled(window_start, place, piece_no, fill) AS (
    SELECT window_start, place, 1, size FROM lines WHERE place = 1
    UNION ALL
    SELECT l.window_start, l.place, piece_no + (fill + size > 4000)::INT, if(fill + size > 4000, size, fill + size)
    FROM filled f JOIN lines l ON l.window_start = f.window_start AND l.place = f.place + 1)
SELECT window_start, piece_no, count(*) AS n_posts, string_agg(text, '' ORDER BY place) AS text
FROM filled JOIN lines USING (window_start, place) GROUP BY ALL"""

RANKED_SENTENCES = rf"""
WITH broken AS (SELECT window_start, regexp_replace(line, '([.!?]) ', '\1' || chr(10), 'g') AS text FROM {_BY_ARRIVAL}),
sentences AS (SELECT window_start, trim(unnest(regexp_split_to_array(text, '[\r\n]')), ' ') AS sentence FROM broken),
uses AS (SELECT *, unnest({_WORDS}) AS word FROM sentences),
weights AS (SELECT window_start, word, count(*) AS weight FROM uses GROUP BY ALL),
scores AS (
    SELECT window_start, sentence, sum(weight)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM uses) JOIN weights USING (window_start, word) GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, sentence)::INT AS position,
       sentence, score
FROM scores QUALIFY position <= 3"""

BUSIEST_INTERVALS = f"""
WITH lines AS {_BY_POSTING},
busiest AS (
    SELECT window_start FROM lines GROUP BY window_start
    QUALIFY row_number() OVER (PARTITION BY window_start::DATE ORDER BY count(*) DESC, window_start) = 1)
SELECT window_start, row_number() OVER (PARTITION BY window_start {_POSTING_ORDER})::INT AS position, post_id, line
FROM lines JOIN busiest USING (window_start)"""

SUMMARY_RECORDS = f"""
WITH seen AS (
    SELECT *, if(received_at < {MIDPOINT_TIMESTAMP}, 1, 2) AS run_no FROM {_BY_POSTING}
    QUALIFY run_no = min(run_no) OVER (PARTITION BY window_start))
SELECT row_number() OVER (ORDER BY run_no, window_start) AS serial, window_start, run_no,
       string_agg(line || chr(10), '' {_POSTING_ORDER}) AS text, first(line {_POSTING_ORDER}) AS summary
FROM seen GROUP BY window_start, run_no"""
