"""Reference implementations of the text jobs in DuckDB SQL."""

from hustings.plans.common_sql import (
    LATEST_POSTS,
    MENTIONS,
    MESSAGE_LINES,
    POLARITY,
    POSTS,
    WORD_CHARS,
    day,
    extract_lowercase_matches,
    terms,
    total,
    utc,
    strip_urls,
)

_PUNCTUATION = r"[!-/:-@\[\]-`{-~]"
_TAG = f"[#@][{WORD_CHARS}]+"
_TAGS = extract_lowercase_matches(strip_urls("line"), _TAG)

CLEAN_POSTS = f"""
SELECT post_id, {utc("received_at")} AS received_at, regexp_replace(bare, '{_PUNCTUATION}', ' ', 'g') AS clean,
       regexp_replace(regexp_replace(bare, '{_TAG}', ' ', 'g'), '{_PUNCTUATION}', ' ', 'g') AS clean_no_tags
FROM (SELECT *, {strip_urls("line")} AS bare FROM {POSTS})"""

LABELED_TOKENS = rf"""
SELECT text_id, {POLARITY} AS polarity, len(found)::INT AS n_tokens, coalesce(array_to_string(found, ' '), '') AS tokens
FROM (SELECT *, regexp_extract_all({strip_urls("clean_text")}, '[\pL\pN]+') AS found FROM labeled_texts)"""

VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, count(*) AS occurrences, count(DISTINCT text_id) AS texts
FROM (SELECT text_id, unnest({terms("clean_text")}) AS term FROM labeled_texts) GROUP BY term"""

POST_TERM_COUNTS = f"""
SELECT post_id, term_id, term, count(*)::INT AS n
FROM (SELECT post_id, unnest({terms("line")}) AS term FROM {LATEST_POSTS}) JOIN ({VOCABULARY}) USING (term)
GROUP BY ALL"""

VOCABULARY_COVERAGE = f"""
WITH posts AS MATERIALIZED (SELECT row_number() OVER () AS delivery, community, {terms("line")} AS used FROM {POSTS}),
known AS (
    SELECT delivery, count(*) AS n FROM (SELECT delivery, unnest(used) AS term FROM posts)
    JOIN ({VOCABULARY}) USING (term) GROUP BY ALL)
SELECT community, count(*) AS posts, {total("len(used)")} AS terms, terms - {total("n")} AS unknown_terms,
       unknown_terms / nullif(terms, 0) AS unknown_share, count(*) - count(n) AS blind_posts
FROM posts LEFT JOIN known USING (delivery) GROUP BY community"""

# Also match all other words, then filter them out, so that a phrase cannot start mid-word.
_PHRASES = r"""[lower(run) FOR run IN regexp_extract_all(line, '\p{Lu}\pL+(?: \p{Lu}\pL+)*|\pL+')
                IF regexp_matches(run, '^\p{Lu}\pL')]"""

NAME_PHRASES = f"""
SELECT msg_id, generate_subscripts(phrases, 1)::INT AS position, unnest(phrases) AS phrase
FROM (SELECT msg_id, {_PHRASES} AS phrases FROM {MESSAGE_LINES})"""

TRENDING_UNTRACKED_NAMES = f"""
WITH daily AS (
    SELECT {day("published_at")} AS msg_date, phrase, count(DISTINCT msg_id) AS messages
    FROM ({NAME_PHRASES}) JOIN line_messages USING (msg_id)
    WHERE contains(phrase, ' ') AND NOT EXISTS (FROM tracked_keywords WHERE contains(phrase, lower(keyword)))
    GROUP BY ALL),
compared AS (
    SELECT d.*, coalesce(b.messages, 0) AS previous, d.messages - previous AS rise
    FROM daily d LEFT JOIN daily b ON b.phrase = d.phrase AND b.msg_date = d.msg_date - 1)
SELECT msg_date, row_number() OVER (PARTITION BY msg_date ORDER BY rise DESC, phrase)::INT AS position, phrase,
       messages, previous, rise
FROM compared WHERE rise > 0 QUALIFY position <= 10"""

TOP_HASHTAGS = f"""
WITH counts AS (
    SELECT entity, if(tag[1] = '#', 'hashtag', 'handle') AS kind, tag, count(*) AS posts
    FROM (SELECT entity, unnest(list_distinct({_TAGS})) AS tag FROM {MENTIONS}) GROUP BY ALL)
SELECT entity, kind, row_number() OVER (PARTITION BY entity, kind ORDER BY posts DESC, tag)::INT AS position, tag, posts
FROM counts QUALIFY position <= 10"""

DISTINCTIVE_TERMS = f"""
WITH own AS (
    SELECT entity, term, count(*) AS with_entity
    FROM (SELECT entity, unnest(list_distinct({terms("line")})) AS term FROM {MENTIONS}) GROUP BY ALL),
everywhere AS (
    SELECT term, count(*) AS posts
    FROM (SELECT unnest(list_distinct({terms("line")})) AS term FROM {POSTS}) GROUP BY ALL),
rated AS (
    SELECT entity, term, with_entity, posts - with_entity AS without_entity,
           (with_entity + 1) / (without_entity + 1) AS ratio
    FROM own JOIN everywhere USING (term) WHERE with_entity >= 3)
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY ratio DESC, term)::INT AS position, term, with_entity,
       without_entity, ratio
FROM rated QUALIFY position <= 20"""

SUBSTRING_MATCHES = f"""
WITH words AS (
    SELECT word, count(*) AS posts, {total("score")} AS upvotes
    FROM (SELECT score, unnest(list_distinct(regexp_extract_all(lower(line), '[{WORD_CHARS}]+'))) AS word FROM {POSTS})
    GROUP BY ALL)
SELECT entity, word, posts, upvotes FROM words JOIN tracked_keywords ON contains(word, lower(keyword))
GROUP BY ALL HAVING NOT bool_or(word = lower(keyword))"""
