"""Deduplicate long passages using a sparse suffix array.

For each window of ``min_words`` words, only the suffix at its minimiser is retained (about one word in thirteen).
Identical windows select the same suffix, so sorting the retained suffixes groups them together. Adjacent suffixes are
compared to extend a match to the right, and the resulting run is then extended to the left.

The result is exact: it is equivalent to comparing all pairs of windows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, select_keyed_texts, stored
from hustings.llm.occurrences import POSITION_COLUMNS, with_occurrence_stats
from hustings.llm.spans import remove_duplicate_spans
from hustings.llm.words import (
    Minimisers,
    TokenizedTexts,
    to_binary_array,
    beside,
    mix,
    pieces,
    run_start_mask,
    expand_group_indices,
)
from hustings.scale.joins import Lookup
from hustings.scale.ordering import running_max, add_running_aggregates

MIN_WORDS = 50
# Maximum number of adjacent suffixes compared per block.
BLOCK_SUFFIXES = 10_000

_OCCURRENCE_SCHEMA = f"{KEY_SCHEMA}, head bigint, position int"
_SUFFIX_SCHEMA = f"{_OCCURRENCE_SCHEMA}, after binary, before binary"
_MATCH_SCHEMA = f"{KEY_SCHEMA}, start int, end int, is_copy boolean, window bigint"


def drop_repeated_passages(
    docs_df: DataFrame, min_words: int = MIN_WORDS, block: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Return every row of ``docs_df``, removing any sequence of ``min_words`` words that occurred earlier.

    Text is tokenized on whitespace, with ASCII letters lowercased. The earlier occurrence can be in an earlier
    document or the same one. See ``remove_duplicate_spans`` for the added columns. Null, empty and short texts are
    unchanged. Duplicate rows count as one document, not as copies of each other. Null IDs, ties, long texts, empty
    tables and extra columns follow the package conventions.
    """
    return remove_duplicate_spans(
        docs_df, find_repeated_spans(docs_df, min_words, block)
    )


def find_repeated_spans(
    docs_df: DataFrame, min_words: int = MIN_WORDS, block: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Return overlapping spans (``KEY_COLUMNS``, ``start``, ``end``, ``is_copy``) that exactly cover repeated windows.

    Suffixes are first sorted by ``head`` alone, a hash of their first half window. Only suffixes with a non-unique
    head are joined to their context words and sorted further. Range partitioning spreads a frequent head evenly over
    many tasks. Duplicates are found within each group of ``block`` adjacent suffixes. For its two boundary runs, each
    block also emits the first occurrence of every window for cross-block matching.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    texts_df = select_keyed_texts(docs_df)
    heads_df = stored(
        texts_df.mapInArrow(
            partial(_extract_heads, min_words=min_words), _OCCURRENCE_SCHEMA
        )
    )
    repeated_df = with_occurrence_stats(heads_df, ["head"]).filter(
        F.col("n_occurrences") > 1
    )
    positions_lookup = Lookup(
        stored(
            repeated_df.groupBy(*KEY_COLUMNS).agg(
                F.collect_set("position").alias("positions")
            )
        ),
        KEY_COLUMNS,
    )
    # Include the source partition ID in the range key to avoid skew from heavily duplicated rows.
    matches_df = stored(
        positions_lookup.attach(texts_df)
        .mapInArrow(partial(_extract_suffixes, min_words=min_words), _SUFFIX_SCHEMA)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange("head", "after", *POSITION_COLUMNS, "origin")
        .sortWithinPartitions("head", "after", *POSITION_COLUMNS)
        .mapInArrow(
            partial(_match_neighbours, min_words=min_words, block=block), _MATCH_SCHEMA
        )
    )
    within_block_df = matches_df.filter(F.col("window").isNull()).drop("window")
    return within_block_df.unionByName(
        _find_cross_block_spans(matches_df.filter(F.col("window").isNotNull()))
    )


def _find_cross_block_spans(windows_df: DataFrame) -> DataFrame:
    """Return the spans of windows emitted by multiple blocks, marking each as a copy of the previous occurrence."""
    span_cols = (*KEY_COLUMNS, "start", "end")
    distinct_df = windows_df.select("window", *span_cols).distinct()
    paired_df = add_running_aggregates(
        distinct_df,
        ["window"],
        span_cols,
        {"previous": running_max(F.struct(*span_cols))},
        inclusive=False,
    )
    duplicate = F.struct(*span_cols, F.lit(True).alias("is_copy"))
    source = F.col("previous").withField("is_copy", F.lit(False))
    return paired_df.filter(F.col("previous").isNotNull()).select(
        F.inline(F.array(duplicate, source))
    )


def _head_length(min_words: int) -> int:
    return (min_words + 1) // 2


def _extract_heads(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        words = TokenizedTexts(chunk["text"])
        minimisers = words.minimisers(_head_length(min_words), min_words)
        yield _occurrences(chunk, words, minimisers.positions, minimisers.hashes)


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the selected suffixes with the context words ``after`` and ``before`` their heads.

    Context is ordered outwards from the head and extends to the bounds of the suffix's windows.
    """
    head_length = _head_length(min_words)
    for chunk in pieces(batches):
        words = TokenizedTexts(chunk["text"])
        starts, hashes, first_window, last_window = _select_minimisers(
            chunk, words, min_words
        )
        word_hashes = words.hashes.astype(np.uint32)
        n_after = last_window + min_words - starts - head_length
        n_before = starts - first_window
        suffix_idx, offsets = expand_group_indices(n_after)
        after = to_binary_array(
            word_hashes[starts[suffix_idx] + head_length + offsets], n_after
        )
        suffix_idx, offsets = expand_group_indices(n_before)
        before = to_binary_array(
            word_hashes[starts[suffix_idx] - 1 - offsets], n_before
        )
        yield _occurrences(chunk, words, starts, hashes, after=after, before=before)


def _select_minimisers(
    chunk: pa.RecordBatch, words: TokenizedTexts, min_words: int
) -> Minimisers:
    """Return the minimisers listed in the chunk's ``positions`` column."""
    is_selected = np.zeros(len(words), bool)
    text_offsets = np.repeat(
        words.offsets[:-1], chunk["positions"].value_lengths().to_numpy()
    )
    is_selected[text_offsets + chunk["positions"].flatten().to_numpy()] = True
    minimisers = words.minimisers(_head_length(min_words), min_words)
    return Minimisers(
        *(values[is_selected[minimisers.positions]] for values in minimisers)
    )


def _occurrences(
    chunk: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    heads: np.ndarray,
    **context: pa.Array,
) -> pa.RecordBatch:
    rows = words.owners[starts]
    positions = (starts - words.offsets[rows]).astype(np.int32)
    return beside(
        chunk.select([*KEY_COLUMNS, "text"]),
        rows,
        head=heads,
        position=positions,
        **context,
    )


def _match_neighbours(
    batches: Iterator[pa.RecordBatch], min_words: int, block: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, block):
            yield from _extend_matches(batch.slice(start, block), min_words)


def _extend_matches(
    suffixes: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in a block of sorted suffixes, and each window's first occurrence in its boundary runs.

    A window consists of the head plus left and right context. Identical windows are found by grouping adjacent
    suffixes with enough matching right context, then comparing the left context within each group.
    """
    max_context = min_words - _head_length(min_words)
    doc, version, position, head = (
        suffixes[name].to_numpy() for name in (*POSITION_COLUMNS, "head")
    )
    (after, n_after), (before, n_before) = _to_padded_matrix(
        suffixes["after"], max_context
    ), _to_padded_matrix(suffixes["before"], max_context)
    n_equal = np.logical_and.accumulate(after == np.roll(after, 1, axis=0), axis=1).sum(
        axis=1
    )
    lcp_lengths = np.where(
        run_start_mask(head),
        -1,
        np.minimum(n_equal, np.minimum(n_after, np.roll(n_after, 1))),
    )
    order = np.lexsort((position, version, doc))
    order = order[
        run_start_mask(doc[order])
        | run_start_mask(version[order])
        | run_start_mask(position[order])
    ]

    first_mask, original_mask, copy_mask = np.zeros(
        (3, len(head), max_context + 1), bool
    )
    left_hashes = _prefix_hashes(np.zeros(len(head), np.uint64), before)
    for n_left in range(max_context + 1):
        run_ids = np.cumsum(lcp_lengths < max_context - n_left, dtype=np.uint64)
        rows = order[((n_left <= n_before) & (max_context - n_left <= n_after))[order]]
        window_hashes = left_hashes[n_left, rows] + run_ids[rows]
        hash_order = np.argsort(window_hashes, kind="stable")
        is_run_start = run_start_mask(window_hashes[hash_order])
        first_mask[rows[hash_order], n_left] = is_run_start
        copy_mask[rows[hash_order], n_left] = ~is_run_start
        original_mask[rows[hash_order], n_left] = is_run_start & ~np.roll(
            is_run_start, -1
        )

    def build_spans(
        rows: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        is_copy: bool,
        window: pa.Array,
    ) -> pa.RecordBatch:
        columns = [
            start.astype(np.int32),
            end.astype(np.int32),
            np.full(len(rows), is_copy),
            window,
        ]
        return pa.record_batch(
            [doc[rows], version[rows], *columns],
            [*KEY_COLUMNS, "start", "end", "is_copy", "window"],
        )

    for is_copy, mask in [(False, original_mask), (True, copy_mask)]:
        rows = np.flatnonzero(mask.any(axis=1))
        start = position[rows] - max_context + mask[rows, ::-1].argmax(axis=1)
        end = position[rows] + min_words - mask[rows].argmax(axis=1)
        yield build_spans(rows, start, end, is_copy, pa.nulls(len(rows), pa.int64()))

    boundary_rows = np.flatnonzero((head == head[0]) | (head == head[-1]))
    right_hashes = _prefix_hashes(
        head[boundary_rows].view(np.uint64), after[boundary_rows]
    )
    suffix_idx, n_left = np.nonzero(first_mask[boundary_rows])
    rows = boundary_rows[suffix_idx]
    window_hashes = (
        mix(right_hashes[max_context - n_left, suffix_idx]) + left_hashes[n_left, rows]
    ).view(np.int64)
    yield build_spans(
        rows,
        position[rows] - n_left,
        position[rows] - n_left + min_words,
        False,
        pa.array(window_hashes),
    )


def _prefix_hashes(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of every prefix of each matrix row, indexed by prefix length starting at 0."""
    return np.stack(
        list(accumulate(words.T, lambda acc, word: mix(acc + word), initial=seeds))
    )


def _to_padded_matrix(
    word_hashes: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column of word hashes into a zero-padded matrix, and return it with each row's word count."""
    packed = word_hashes.to_pylist()
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    matrix = np.zeros((len(packed), width), np.uint32)
    matrix[np.arange(width) < lengths[:, None]] = np.frombuffer(
        b"".join(packed), np.uint32
    )
    return matrix, lengths
