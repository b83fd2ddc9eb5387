"""Merge word spans and remove them from texts. Spans are zero-based, half-open intervals ``[start, end)``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.text import null_to_empty
from hustings.llm.corpus import KEY_COLUMNS, InputTable, stored, with_key
from hustings.llm.words import TokenizedTexts, pieces
from hustings.scale.joins import Lookup

SPANS_SCHEMA = "array<struct<start int, end int>>"


def merge_spans(spans_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans within each group.

    Spans with the same start are aggregated before repartitioning, so a document never has more spans than words.
    """
    longest_df = (
        spans_df.groupBy(*group_cols, "start")
        .agg(F.max("end").alias("end"))
        .repartition(*KEY_COLUMNS)
    )
    window_spec = Window.partitionBy(*group_cols).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        longest_df.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("opens").over(window_spec))
        .groupBy(*group_cols, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def remove_duplicate_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return every row of ``docs_df`` with the spans marked ``is_copy`` removed from its text.

    ``spans_df`` has ``KEY_COLUMNS``, ``start``, ``end`` and ``is_copy``. Adds ``n_words`` (word count before removal),
    ``repeated`` (all merged spans, including originals), ``removed`` (merged duplicate spans), and their word counts
    ``n_repeated`` and ``n_removed``. Words are removed along with their trailing whitespace.
    """

    def collect_spans(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct("start", "end"))))

    def count_span_words(col_name: str) -> Column:
        return F.aggregate(
            col_name,
            F.lit(0).cast("bigint"),
            lambda total, span: total + span["end"] - span["start"],
        )

    exploded_df = spans_df.withColumn(
        "is_copy", F.explode(F.array_distinct(F.array("is_copy", F.lit(False))))
    )
    by_document = merge_spans(exploded_df, [*KEY_COLUMNS, "is_copy"]).groupBy(
        *KEY_COLUMNS
    )
    doc_spans_df = by_document.agg(
        collect_spans(~F.col("is_copy")).alias("repeated"),
        collect_spans(F.col("is_copy")).alias("removed"),
    )

    input_table = InputTable(docs_df, "doc_id", "text")
    remove_spans_udf = F.arrow_udf(_remove_spans_batch, "n_words bigint, text string")
    result_df = (
        Lookup(stored(doc_spans_df), KEY_COLUMNS)
        .attach(with_key(input_table.rows), "left")
        .withColumns(
            {
                name: F.coalesce(name, F.array().cast(SPANS_SCHEMA))
                for name in ("repeated", "removed")
            }
        )
        .withColumn("cut", remove_spans_udf(null_to_empty("text"), "removed"))
        .withColumns(
            {"text": F.coalesce("cut.text", "text"), "n_words": F.col("cut.n_words")}
        )
        .withColumns(
            {
                "n_repeated": count_span_words("repeated"),
                "n_removed": count_span_words("removed"),
            }
        )
    )
    return input_table.restore(
        result_df, "n_words", "n_repeated", "n_removed", "repeated", "removed"
    )


def _remove_spans_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Return each text's original word count and remaining text. The text is null if nothing is removed."""
    word_counts, cleaned = [], []
    for chunk in pieces([pa.record_batch({"text": texts, "removed": removed})]):
        words = TokenizedTexts(chunk["text"])
        word_counts += words.counts.tolist()
        for row_idx, spans in enumerate(chunk["removed"].to_pylist()):
            cleaned.append(
                _remove_spans_from_text(words, row_idx, spans) if spans else None
            )
    return pa.StructArray.from_arrays(
        [pa.array(word_counts, pa.int64()), pa.array(cleaned, pa.string())],
        ["n_words", "text"],
    )


def _remove_spans_from_text(
    words: TokenizedTexts, row_idx: int, spans: list[dict[str, int]]
) -> str:
    text = words.texts[row_idx]
    byte_offsets = words.byte_starts(row_idx)
    bounds = [
        0,
        *(byte_offsets[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).decode(errors="replace")
