"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and licence lines.

Only hashes and positions are sorted. The result is a run-length encoded bitmap for each document with lines to drop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.evaluation import evaluate_once, with_expensive_column
from hustings.functions.text import null_to_empty
from hustings.llm.corpus import (
    KEY_COLUMNS,
    InputTable,
    ascii_lower,
    select_keyed_texts,
    stored,
    with_key,
)
from hustings.llm.occurrences import POSITION_COLUMNS, with_occurrence_stats
from hustings.scale.joins import Lookup

MIN_DOCUMENTS = 10
_WHITE_SPACE = " \t\n\v\f\r"


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Return ``KEY_COLUMNS`` and ``keep_runs`` for each document with at least one line to drop.

    Texts are split on line feeds. Each line is normalized into a key by trimming whitespace and lowercasing ASCII
    letters. If a non-empty key appears in at least ``min_documents`` documents, all its occurrences are dropped,
    except the first in the corpus when ``keep_first`` is set. ``keep_runs`` holds the lengths of alternating runs of
    kept and dropped lines, starting with a kept run; lines after the last run are also kept.
    """
    lines = select_keyed_texts(docs).select(
        *KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    keyed_lines = with_expensive_column(
        lines, "key", evaluate_once(F.btrim("line", F.lit(_WHITE_SPACE)), ascii_lower)
    )
    # Use two hashes, since a single 64-bit hash would have collisions across a trillion lines.
    hashes = [
        F.xxhash64("key").alias("hash"),
        F.xxhash64(F.lit(1), "key").alias("check"),
    ]
    occurrences = stored(
        keyed_lines.filter(F.col("key") != "").select(*hashes, *POSITION_COLUMNS)
    )
    duplicates = with_occurrence_stats(occurrences, ["hash", "check"]).filter(
        F.col("n_documents") >= min_documents
    )
    if keep_first:
        duplicates = duplicates.filter(F.col("first") != F.struct(*POSITION_COLUMNS))
    positions = F.sort_array(F.collect_set("position"))
    return duplicates.groupBy(*KEY_COLUMNS).agg(
        evaluate_once(positions, _run_length_encode).alias("keep_runs")
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Remove repeated lines from ``text``, keeping all rows and adding ``n_lines``, ``n_dropped`` and ``keep_runs``.

    Null or empty text counts as one empty line and is left unchanged. Blank lines are always kept, and text becomes
    empty if all its lines are dropped. Duplicate rows count as one document, but every copy is returned. Null IDs,
    empty tables and extra columns follow the package conventions.
    """
    input_table = InputTable(docs, "doc_id", "text")
    bitmap_lookup = Lookup(
        stored(build_keep_bitmaps(docs, min_documents, keep_first)), KEY_COLUMNS
    )
    joined_docs = bitmap_lookup.attach(with_key(input_table.rows), "left")
    runs = F.coalesce("keep_runs", F.array().cast("array<int>"))
    lines = F.split(null_to_empty("text"), "\n")
    dropped_runs = F.filter(runs, lambda _, i: i % 2 == 1)
    output_columns = {
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.aggregate(
            dropped_runs, F.lit(0).cast("bigint"), lambda acc, length: acc + length
        ),
        "text": F.when(F.col("keep_runs").isNull(), F.col("text")).otherwise(
            _apply_keep_bitmap(lines, runs)
        ),
        "keep_runs": runs,
    }
    return input_table.restore(
        joined_docs.withColumns(output_columns), "n_lines", "n_dropped", "keep_runs"
    )


def _run_length_encode(dropped: Column) -> Column:
    run_starts = F.filter(
        dropped, lambda position, i: ~F.get(dropped, i - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        dropped, lambda position, i: ~F.get(dropped, i + 1).eqNullSafe(position + 1)
    )
    bounds = F.flatten(
        F.zip_with(run_starts, run_ends, lambda start, end: F.array(start, end + 1))
    )
    return evaluate_once(
        bounds,
        lambda arr: F.transform(
            arr, lambda bound, i: bound - F.zeroifnull(F.get(arr, i - 1))
        ),
    )


def _apply_keep_bitmap(lines: Column, runs: Column) -> Column:
    bitmap = F.flatten(
        F.transform(runs, lambda length, i: F.array_repeat(i % 2 == 0, length))
    )
    kept_lines = evaluate_once(
        bitmap,
        lambda mask: F.filter(
            lines, lambda _, i: F.coalesce(F.get(mask, i), F.lit(True))
        ),
    )
    return F.array_join(kept_lines, "\n")
