"""Aggregate posts into one text digest per time window and build prompts from the digests."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.times import MINUTE, floor_time, utc_date
from hustings.scale.ordering import first_per_group

log = logging.getLogger(__name__)

WINDOW_SECONDS = 2 * MINUTE
ARRIVAL_ORDER = ("received_at", "post_id")
POSTING_ORDER = ("created_at", "post_id", "received_at")

# A template's instructions end with this phrase; the posts follow it.
PROMPT_MARKER = "Paragraphs to summarise"
MAX_TEMPLATE_BYTES = 4 * 1024 * 1024


def with_window_start(
    lines: DataFrame, time_col: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add ``window_start``, the start of the tumbling window that contains ``time_col``."""
    return lines.withColumn("window_start", floor_time(time_col, window_seconds))


def aggregate_digests(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Aggregate each window into ``n_posts``, ``first_line`` and ``text`` (its sorted, newline-terminated lines).

    Null lines are skipped and counted in ``n_skipped``. Lines are pre-aggregated per second of the first
    ``order_by`` column, which spreads bursts across tasks and leaves only a few strings for the final concatenation.
    A window's text is still a single value, which Spark limits to 2 GiB; ``split_into_chunks`` has no such limit.
    """
    has_line = F.col("line").isNotNull()
    sorted_lines = F.sort_array(
        F.collect_list(F.when(has_line, F.struct(*order_by, "line")))
    )["line"]
    per_second = lines.groupBy(
        "window_start", F.unix_seconds(order_by[0]).alias("second")
    ).agg(
        F.count("line").alias("n_posts"),
        F.count_if(~has_line).alias("n_skipped"),
        F.get(sorted_lines, 0).alias("first_line"),
        join_terminated_lines(sorted_lines).alias("text"),
    )
    return per_second.groupBy("window_start").agg(
        F.sum("n_posts").alias("n_posts"),
        F.sum("n_skipped").alias("n_skipped"),
        F.min_by("first_line", F.when(F.col("n_posts") > 0, F.col("second"))).alias(
            "first_line"
        ),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("second", "text")))["text"], ""
        ).alias("text"),
    )


def find_busiest_windows(lines: DataFrame) -> DataFrame:
    """Return the ``window_start`` with the most lines for each day, choosing the earliest on a tie."""
    counts = (
        lines.groupBy("window_start")
        .count()
        .withColumn("day", utc_date("window_start"))
    )
    return first_per_group(counts, ["day"], [F.desc("count"), "window_start"]).select(
        "window_start"
    )


def load_prompt_prefixes(
    templates: DataFrame, marker: str = PROMPT_MARKER
) -> dict[int, str]:
    """Map each valid template's ID to its prefix: the text up to and including the first marker, plus a newline.

    Templates are configuration, and are collected to the driver only after a size check. Templates without the
    marker are logged and skipped.
    """
    total_bytes = (
        templates.agg(
            F.sum(F.coalesce(F.octet_length("template"), F.lit(0)) + 64)
        ).first()[0]
        or 0
    )
    if total_bytes > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the prompt templates take {total_bytes} bytes; at most {MAX_TEMPLATE_BYTES} are supported"
        )
    prefixes = {}
    for template_id, template in sorted(
        templates.select("template_id", "template").collect()
    ):
        instructions, found, _suffix = (template or "").partition(marker)
        if found:
            prefixes[template_id] = f"{instructions}{marker}\n"
        else:
            log.warning(
                "prompt template %s is rejected: it lacks the marker %r",
                template_id,
                marker,
            )
    return prefixes


def get_first_prefix(prefixes: dict[int, str]) -> str:
    """Return the prefix of the valid template with the lowest ID."""
    if not prefixes:
        raise ValueError(f"no prompt template contains the marker {PROMPT_MARKER!r}")
    return prefixes[min(prefixes)]


def build_prompts(digests: DataFrame, prefixes: dict[int, str]) -> DataFrame:
    """Build a ``prompt`` for every combination of digest and template."""
    template_ids = F.array(*map(F.lit, prefixes)).cast("array<bigint>")
    prefix_texts = F.array(*map(F.lit, prefixes.values())).cast("array<string>")
    exploded = digests.select(
        "*",
        F.explode(F.map_from_arrays(template_ids, prefix_texts)).alias(
            "template_id", "opening"
        ),
    )
    return exploded.select(
        "template_id", "window_start", F.concat("opening", "text").alias("prompt")
    )


def join_terminated_lines(lines: Column) -> Column:
    """Concatenate an array of lines, terminating each with a newline."""
    return F.array_join(F.array_append(lines, ""), "\n")
