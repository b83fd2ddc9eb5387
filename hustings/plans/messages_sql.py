"""DuckDB reference queries for the expected output of the message jobs."""

from hustings.plans.common_sql import (
    ENTITIES,
    MESSAGE_LINES,
    TAGGED_LINES,
    TAGGED_POSTS,
    mentions_in,
)

TAGGED_MESSAGE_LINES = f"SELECT msg_id, entity, line FROM {mentions_in(MESSAGE_LINES)}"

UNPACKED_POSTS = f"SELECT * FROM {TAGGED_POSTS}"

UNPACKED_LINES = (
    f"SELECT *, coalesce(entity IN {ENTITIES}, false) AS tracked FROM {TAGGED_LINES}"
)
