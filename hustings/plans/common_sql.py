"""SQL fragments and helpers shared by the reference queries of all jobs."""

LINE = "coalesce(title, '') || ' ' || coalesce(selftext, '')"
IS_LIVE = "created_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'"
MIDPOINT_TIMESTAMP = "TIMESTAMPTZ '2024-03-11 00:00:00+00'"
RANKING_ORDER = "score DESC NULLS LAST, post_id"
DOMAIN = r"nullif(regexp_extract(url, 'https?://(?:www\.)?([^/]+)', 1), '')"
POLARITY = (
    "(CASE sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 ELSE -1 END)::DOUBLE"
)
WORD_CHARS = r"\pL\pN_"
URL_REGEX = rf"(https?|ftp)://[{WORD_CHARS}-]+(\.[{WORD_CHARS}-]+)+([{WORD_CHARS}.,@?^=%&:/+#-]*[{WORD_CHARS}@?^=%&/+#-])?"

ENTITIES = "(SELECT DISTINCT entity FROM tracked_keywords)"
POSTS = f"(SELECT *, {LINE} AS line FROM submissions)"
READINGS = f"(SELECT DISTINCT *, {LINE} AS line FROM post_readings)"
LATEST_POSTS = f"(SELECT * FROM {POSTS} QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC) = 1)"
MESSAGE_LINES = (
    "(SELECT msg_id, published_at, try(decode(value)) AS line FROM line_messages)"
)
TOP_LISTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY community, fetched_at ORDER BY {RANKING_ORDER})::INT AS position
    FROM {READINGS}
    WHERE epoch_us(fetched_at) - epoch_us(created_at) BETWEEN 0 AND 86400000000 - 1
    QUALIFY position <= 10)"""
TOP_POSTS = f"(SELECT * FROM {TOP_LISTS} WHERE community = 'politics')"


def mentions_in(relation: str) -> str:
    """Build a subquery that expands each row of ``relation`` to one row per person mentioned in its line."""
    return f"""(
        SELECT *, unnest(tags) AS entity FROM (
            SELECT *, (SELECT list(DISTINCT entity) FROM tracked_keywords
                       WHERE contains(lower(line), lower(keyword))) AS tags
            FROM {relation}))"""


MENTIONS = mentions_in(POSTS)
RELEVANT_POSTS = f"(SELECT * FROM {POSTS} WHERE EXISTS (FROM tracked_keywords WHERE contains(lower(line), lower(keyword))))"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def day(timestamp: str) -> str:
    return f"{utc(timestamp)}::DATE"


def interval_start(timestamp: str, seconds: int) -> str:
    return f"time_bucket(INTERVAL {seconds} SECONDS, {utc(timestamp)}, TIMESTAMP '1970-01-01')"


def total(metric: str) -> str:
    return f"coalesce(sum({metric}), 0)::BIGINT"


def hits(text: str) -> str:
    """Build an expression that counts the occurrences of ``entity`` in ``text``."""
    return f"coalesce(len(string_split({text}, entity)) - 1, 0)"


def figure(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS BIGINT) END"


def strip_urls(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '{URL_REGEX}', ' ', 'g')"


def extract_lowercase_matches(text: str, pattern: str) -> str:
    return f"[lower(found) FOR found IN regexp_extract_all({text}, '{pattern}')]"


def terms(text: str) -> str:
    return extract_lowercase_matches(strip_urls(text), r"[\pL\pN]{2,}")


def parse_json_array(element_type: str) -> str:
    """Build an expression for the elements of ``value`` if it is a JSON array of only ``element_type``, else null."""
    elements = "json_extract(value, '$[*]')"
    type_check = f"json_type(value) = 'ARRAY' AND len([1 FOR item IN {elements} IF json_type(item) <> '{element_type}']) = 0"
    # DuckDB accepts a trailing comma before the closing bracket, which is invalid JSON.
    no_trailing_comma = r"NOT regexp_matches(value, ',\s*\]\s*$')"
    return f"try(CASE WHEN {type_check} AND {no_trailing_comma} THEN {elements} END)"


def _elements(topic: str) -> str:
    return f"""(
        SELECT msg_id, generate_subscripts(items, 1)::INT AS position, unnest(items) AS element
        FROM (SELECT msg_id, {parse_json_array("OBJECT")} AS items FROM {topic}))"""


TAGGED_LINES = f"""(
    SELECT msg_id, position, element->>'ID' AS entity, element->>'line' AS line FROM {_elements("line_envelopes")})"""
TAGGED_POSTS = f"""(
    SELECT msg_id, position, element->>'ID' AS entity, element->>'$.post_data.title' AS title,
           element->>'$.post_data.text' AS text, element->>'$.post_data.url' AS url,
           {figure("(element->>'$.post_data.upvotes')")} AS upvotes,
           {figure("(element->>'$.post_data.comments')")} AS comments
    FROM {_elements("post_envelopes")})"""


def snapshots_in(topic: str) -> str:
    """Build a subquery for a topic's snapshots, each with its step number and the last step of its run."""
    return f"""(
        SELECT run_id, items, count(*) OVER (PARTITION BY run_id) AS last_step,
               row_number() OVER (PARTITION BY run_id ORDER BY published_at, msg_id)::INT AS step
        FROM (SELECT *, {parse_json_array("VARCHAR")} AS items FROM {topic}) WHERE len(items) > 0)"""


def records_in(topic: str) -> str:
    """Build a subquery that parses the JSON records in a topic's snapshots. Malformed records become null."""
    return f"""(
        SELECT run_id, step, last_step, try_cast(item->>'$' AS JSON) AS record
        FROM (SELECT *, unnest(items) AS item FROM {snapshots_in(topic)}))"""


def integer_field(name: str) -> str:
    field = f"""(record->'$."{name}"')"""
    return f"CASE WHEN json_type({field}) IN ('BIGINT', 'UBIGINT') THEN try_cast({field} AS BIGINT) END"
