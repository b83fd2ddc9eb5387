"""DuckDB SQL reference implementations of the exact corpus queries. Input tables must have unique ids."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_WORDS_WITHOUT_PUNCTUATION = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_WITHOUT_PUNCTUATION} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_WITHOUT_PUNCTUATION} AS words, least(len(words), 10) AS width
    FROM benchmark),
item_windows AS (
    SELECT item, width, unnest(range(1, len(words) - width + 2)) AS item_start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS said
    FROM items WHERE width > 0),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS said
    FROM docs, (SELECT DISTINCT width FROM item_windows)),
found AS (
    SELECT doc_id, item, width, start, start - item_start AS diagonal,
           start - row_number() OVER (PARTITION BY doc_id, item, start - item_start ORDER BY start) AS run
    FROM doc_windows JOIN item_windows USING (said)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           array_to_string(list_sort(list(DISTINCT item)), ',') AS listed
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM found) GROUP BY doc_id),
longest AS (
    SELECT doc_id, max(words) AS longest_match
    FROM (SELECT doc_id, count(*) + width - 1 AS words FROM found GROUP BY doc_id, item, width, diagonal, run)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
       coalesce(longest_match, 0) AS longest_match
FROM docs LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes"""

SHARED_LINE_COUNTS_SQL = rf"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS text
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
