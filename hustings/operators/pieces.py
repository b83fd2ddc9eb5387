"""Split each interval's text into prompt-sized chunks, in parallel regardless of the interval's size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.times import floor_time
from hustings.operators.digests import join_terminated_lines
from hustings.scale.joins import Lookup
from hustings.scale.lineage import materialize_with_metrics
from hustings.scale.ordering import number_rows, running_sum, add_running_aggregates

MAX_CHUNK_LENGTH = 4_000
# Approximate number of chunks in a block, which is the unit of parallel work.
CHUNKS_PER_BLOCK = 250


def split_into_chunks(
    lines: DataFrame,
    order_cols: Sequence[str],
    limit: int = MAX_CHUNK_LENGTH,
    pieces_per_block: int = CHUNKS_PER_BLOCK,
) -> DataFrame:
    """Greedily pack each interval's lines into consecutive chunks of at most ``limit`` characters.

    Lines are never split, so an oversized line gets its own chunk. Greedy packing is sequential, but a block of lines
    depends on earlier blocks only through the length of the open chunk. Blocks therefore precompute the outcome of
    each possible first split in parallel. A sequential scan of these small tables resolves each block's start state,
    and the blocks then number their chunks in parallel. No task sees more than one block of an interval's text.
    """
    with_lengths = lines.select(
        "window_start", *order_cols, "line", (F.char_length("line") + 1).alias("length")
    )
    with_offsets = add_running_aggregates(
        with_lengths, ["window_start"], order_cols, {"end": running_sum("length")}
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("end", "length", "line"))
    ).alias("lines")
    block_id = F.floor(
        (F.col("end") - F.col("length")) / (limit * pieces_per_block)
    ).alias("block")
    blocks, metrics = materialize_with_metrics(
        with_offsets.groupBy("window_start", block_id).agg(sorted_lines),
        last=F.max("block"),
    )
    # Start each interval as if the open chunk were full, so that its first line starts a new chunk.
    initial_state = {"fill": limit, "pieces_before": 0}
    if metrics["last"]:
        long_interval_blocks = blocks.where(
            F.element_at("lines.end", -1) >= limit * pieces_per_block
        )
        start_states = Lookup(
            _compute_block_start_states(long_interval_blocks, limit),
            ["window_start", "block"],
        )
        blocks = start_states.attach(blocks, "left").fillna(initial_state)
    else:
        blocks = blocks.withColumns(
            {name: F.lit(value) for name, value in initial_state.items()}
        )

    @F.pandas_udf("array<int>")
    def count_chunks_udf(lengths: pd.Series, fills: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _count_chunks_started(line_lengths, fill, limit)
                for line_lengths, fill in zip(lengths, fills)
            ],
            dtype=object,
        )

    numbered = blocks.withColumn("begun", count_chunks_udf("lines.length", "fill"))
    numbered = numbered.select(
        "window_start", "pieces_before", F.inline(F.arrays_zip("lines", "begun"))
    )
    chunk_number = (
        (F.col("pieces_before") + F.col("begun")).cast("int").alias("piece_no")
    )
    return numbered.groupBy("window_start", chunk_number).agg(
        F.count("*").alias("n_posts"),
        join_terminated_lines(F.sort_array(F.collect_list("lines"))["line"]).alias(
            "text"
        ),
    )


def renumber_chunks(chunks: DataFrame, interval_seconds: int) -> DataFrame:
    """Reassign chunks to longer intervals of ``interval_seconds`` and renumber them, preserving their order.

    ``chunks`` is read twice: the keys are numbered separately and joined back. ``split_into_chunks`` leaves the text
    partitioned by those keys, so it is neither reshuffled nor collected into one task per longer interval.
    """
    join_keys = ["window_start", "piece_no"]
    chunk_keys = chunks.select(
        *join_keys, floor_time("window_start", interval_seconds).alias("longer")
    )
    numbered = chunks.join(
        number_rows(chunk_keys, join_keys, "place", by=["longer"]), join_keys, "left"
    )
    # Chunks with a null timestamp have no join match and keep their original numbers.
    return numbered.select(
        "longer", F.coalesce("place", "piece_no"), "n_posts", "text"
    ).toDF(*join_keys, "n_posts", "text")


def _compute_block_start_states(blocks: DataFrame, limit: int) -> DataFrame:
    """Compute each block's start state: the open chunk's length (``fill``) and the chunk count (``pieces_before``)."""

    @F.pandas_udf("array<bigint>")
    def compute_outcomes_udf(lengths: pd.Series) -> pd.Series:
        return lengths.map(
            lambda line_lengths: _compute_split_outcomes(line_lengths, limit).ravel()
        )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill, n_chunks = limit, 0
        for batch in batches:
            start_states = np.empty((2, len(batch)), dtype=np.int64)
            for i, (block_id, outcomes) in enumerate(
                zip(batch["block"].to_numpy(), batch["outcomes"])
            ):
                fill, n_chunks = start_states[:, i] = (
                    (fill, n_chunks) if block_id else (limit, 0)
                )
                end_offsets, final_fills, chunks_started = (
                    outcomes.values.to_numpy().reshape(3, -1)
                )
                split = np.searchsorted(end_offsets, limit - fill, side="right")
                fill, n_chunks = (
                    (final_fills[split], n_chunks + chunks_started[split])
                    if split < len(end_offsets)
                    else (fill + end_offsets[-1], n_chunks)
                )
            yield pa.record_batch(
                [*batch.columns[:2], *start_states],
                ["window_start", "block", "fill", "pieces_before"],
            )

    return (
        blocks.select(
            "window_start",
            "block",
            compute_outcomes_udf("lines.length").alias("outcomes"),
        )
        .repartition("window_start")
        .sortWithinPartitions("window_start", "block")
        .mapInArrow(
            scan_blocks,
            "window_start timestamp, block bigint, fill bigint, pieces_before bigint",
        )
    )


def _find_next_splits(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's end offset and the index of the next split, assuming that the line starts a chunk."""
    end_offsets = np.cumsum(lengths, dtype=np.int64)
    overflow_indices = np.searchsorted(
        end_offsets, end_offsets - lengths + limit, side="right"
    )
    return end_offsets, np.maximum(overflow_indices, np.arange(1, len(end_offsets) + 1))


def _compute_split_outcomes(lengths: np.ndarray, limit: int) -> np.ndarray:
    """Return the line end offset, last chunk length and chunks started for each candidate first split in a block."""
    end_offsets, next_splits = _find_next_splits(lengths, limit)
    last_splits = np.flatnonzero(end_offsets - lengths <= limit)
    chunks_started = np.ones(len(last_splits), dtype=np.int64)
    while (has_next := next_splits[last_splits] < len(end_offsets)).any():
        last_splits = np.where(has_next, next_splits[last_splits], last_splits)
        chunks_started += has_next
    return np.stack(
        [
            end_offsets[: len(chunks_started)],
            end_offsets[-1] - (end_offsets - lengths)[last_splits],
            chunks_started,
        ]
    )


def _count_chunks_started(lengths: np.ndarray, fill: int, limit: int) -> np.ndarray:
    """Return the cumulative number of chunks started in a block, up to and including each line."""
    end_offsets, next_splits = _find_next_splits(lengths, limit)
    is_chunk_start = np.zeros(len(end_offsets), dtype=np.int32)
    split = np.searchsorted(end_offsets, limit - fill, side="right")
    while split < len(end_offsets):
        is_chunk_start[split] = 1
        split = next_splits[split]
    return np.cumsum(is_chunk_start, dtype=np.int32)
