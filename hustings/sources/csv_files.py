"""Distributed reader for labelled CSV files of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.labeled_csv import (
    LABEL_COLUMN,
    TEXT_COLUMN,
    has_unclosed_quote,
    parse_labeled_records,
    unusable_files,
)
from hustings.scale.joins import Lookup
from hustings.scale.lineage import materialize
from hustings.scale.ordering import running_max, running_sum, add_running_aggregates

CHUNK_BYTES = 1024 * 1024

_FILE_KEY = ["file_id"]
_LINE_ORDER = ["split", "row"]
_BYTE_ORDER_MARK = "\ufeff".encode()


def read_labeled_csv(
    spark: SparkSession,
    path: str,
    text_column: str = TEXT_COLUMN,
    label_column: str = LABEL_COLUMN,
    piece_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled records from the CSV files at ``path``, and the files missing a required column.

    Each file is read as lines, with one task per split. The lines are regrouped into chunks of complete records,
    and each chunk is parsed as a standalone CSV with its file's header, so parsing rules do not depend on file size.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_size"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            F.concat("value", F.lit("\n")).alias("line"),
        )
    )
    chunk_id = F.when(
        F.col("record_start") > F.col("header_start"),
        F.floor(F.col("record_start") / piece_bytes),
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*_LINE_ORDER, "line")))["line"], ""
    )
    chunks = materialize(
        _with_record_offsets(lines)
        .groupBy("file_id", "file_name", chunk_id.alias("piece"))
        .agg(text.alias("text"))
    )
    headers = chunks.filter(F.col("piece").isNull()).select(
        "file_id", "file_name", F.col("text").alias("content")
    )
    bodies = Lookup(headers.drop("file_name"), _FILE_KEY).attach(
        chunks.filter(F.col("piece").isNotNull())
    )
    bodies = bodies.select("file_id", F.concat("content", "text").alias("content"))
    return parse_labeled_records(bodies, text_column, label_column), unusable_files(
        headers, text_column, label_column
    )


def _with_record_offsets(lines: DataFrame) -> DataFrame:
    """Add ``record_start`` and ``header_start`` to each line, and restore each file's original final line ending."""
    with_offsets = lines.join(_compute_record_offsets(lines), "row")
    file_offsets = with_offsets.groupBy(*_FILE_KEY).agg(
        F.min(F.when(~F.col("line").isin("\n", "\r\n"), F.col("record_start"))).alias(
            "header_start"
        ),
        F.max("end").alias("last_end"),
    )
    # The text reader strips the byte order mark and does not report whether the file ended with a newline.
    remaining_bytes = F.col("file_size") - (F.col("end") - 1)
    lacks_final_newline = (F.col("end") == F.col("last_end")) & remaining_bytes.isin(
        0, len(_BYTE_ORDER_MARK)
    )
    line = F.when(lacks_final_newline, F.rtrim("line", F.lit("\n"))).otherwise(
        F.col("line")
    )
    return Lookup(file_offsets, _FILE_KEY).attach(with_offsets).withColumn("line", line)


def _compute_record_offsets(lines: DataFrame) -> DataFrame:
    """Return the byte offsets of the line's ``end`` and its ``record_start`` for each ``row``.

    Each line either resets the quote state to a known value, preserves it, or toggles it. The state after a line
    is therefore the state at the last reset, combined with the parity of the toggles since then.
    """
    opens_quote = has_unclosed_quote(F.col("line"))
    stays_open = has_unclosed_quote(F.concat(F.lit('"'), "line"))
    transitions = lines.select(
        *_FILE_KEY, *_LINE_ORDER, F.octet_length("line"), opens_quote, stays_open
    )
    transitions = transitions.toDF(
        *_FILE_KEY, *_LINE_ORDER, "size", "opens", "stays_open"
    )
    toggles = (F.col("opens") & ~F.col("stays_open")).cast("int")
    running_totals = add_running_aggregates(
        transitions,
        _FILE_KEY,
        _LINE_ORDER,
        {"end": running_sum("size"), "flips": running_sum(toggles)},
    )
    reset_state = F.struct(
        "end", (F.col("opens").cast("int") + F.col("flips")).alias("parity")
    )
    last_reset = running_max(F.when(F.col("opens") == F.col("stays_open"), reset_state))
    quote_states = add_running_aggregates(
        running_totals, _FILE_KEY, _LINE_ORDER, {"settled": last_reset}
    )
    ends_record = (F.zeroifnull("settled.parity") + F.col("flips")) % 2 == 0
    last_record_end = running_max(F.when(ends_record, F.col("end")))
    offsets = add_running_aggregates(
        quote_states,
        _FILE_KEY,
        _LINE_ORDER,
        {"record_start": last_record_end},
        inclusive=False,
    )
    return offsets.select(
        "row", "end", F.zeroifnull("record_start").alias("record_start")
    )
