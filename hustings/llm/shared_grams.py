"""Find regions where documents share word n-grams densely enough to contain a duplicate passage.

An n-gram starts at every word, so one row per n-gram would be too expensive. N-grams are shuffled as packed records
instead: first bucketed by hash, and then, for those that occur in another document, bucketed by document.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.chaining import X_DROP
from hustings.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, stored
from hustings.llm.words import (
    HashIndex,
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    mix,
    counts_to_offsets,
    pieces,
    run_start_mask,
)

# Shuffle the hashes in multiple passes to limit peak disk usage.
NUM_PASSES = 3
# Each bucket emits a row for every other bucket, so use only as many as the data size or core count requires.
BUCKET_TEXT_BYTES = 1 << 22
BUCKETS_PER_CORE = 8
# N-grams that occur more often than this in a task's buffered batch are salted across the buckets.
FREQUENT_NGRAM_THRESHOLD = 256

_NGRAM_BATCH_SIZE = 1 << 19
_POSITION_FIELDS = [("doc", "i8"), ("version", "i8"), ("position", "i4")]
_NGRAM_DTYPE = np.dtype([("hash", "u8"), *_POSITION_FIELDS])
_SHARED_NGRAM_DTYPE = np.dtype([("rivals", "i4"), *_POSITION_FIELDS])
_PACKED_SCHEMA = "bucket bigint, records binary"


class MatchCriteria(NamedTuple):
    """Require at least ``min_words``, at most ``edit_rate`` edits per word, and ``gram`` matching words at each end."""

    gram: int
    min_words: int
    edit_rate: float

    def allows(self, positions: np.ndarray, lost: np.ndarray | int = 0) -> np.ndarray:
        """Return a mask of one text's sorted n-gram positions that could fall in a matching passage.

        Assumes no other n-grams match. An edit breaks at most ``gram`` n-grams, so the missing ones give a lower
        bound on a span's edit count. So does ``lost``, the number of words known to be lost between adjacent n-grams.
        """
        if (
            not len(positions)
            or positions[-1] + self.gram - positions[0] < self.min_words
        ):
            return np.zeros(len(positions), bool)
        min_edits = np.maximum(
            (np.diff(positions).astype(np.int64) + self.gram - 2) // self.gram, lost
        )
        edit_budget = self.edit_rate * positions - counts_to_offsets(min_edits)
        suffix_max = np.maximum.accumulate(edit_budget[::-1])[::-1]
        last_idx = (
            np.searchsorted(
                -suffix_max, self.edit_rate * self.gram + 1e-6 - edit_budget, "right"
            )
            - 1
        )
        segment_ids = counts_to_offsets(min_edits > X_DROP)
        last_idx = np.minimum(
            last_idx, np.searchsorted(segment_ids, segment_ids, "right") - 1
        )
        last_idx[positions[last_idx] + self.gram - positions < self.min_words] = -1
        return np.maximum.accumulate(last_idx) >= np.arange(len(positions))

    def allows_each(
        self, positions: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Apply ``allows`` to a batch of texts, where ``is_text_start`` marks the first n-gram of each."""
        global_positions = np.cumsum(
            np.where(is_text_start, 1, np.diff(positions, prepend=0)), dtype=np.int64
        )
        # Penalize each text boundary by more edits than the text's words can offset, so matches cannot cross it.
        penalties = np.zeros(len(positions), np.int64)
        penalties[is_text_start] = (
            np.diff(global_positions[is_text_start], append=global_positions[-1:] + 1)
            + X_DROP
        )
        return self.allows(global_positions, penalties[1:])


def find_shared_ngrams(texts: DataFrame, density: MatchCriteria) -> DataFrame:
    """Return the candidate n-gram ``positions`` for each document that could contain a duplicate passage or its source.

    An n-gram's ``rivals`` is 0 if and only if no earlier document contains it; otherwise it estimates its frequency.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(
        BUCKETS_PER_CORE * num_cores, total_bytes // (NUM_PASSES * BUCKET_TEXT_BYTES)
    )

    def compare_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _compare(
                    _unpack_records(bucket, _NGRAM_DTYPE),
                    bucket["bucket"][0].as_py(),
                    buckets,
                )
            ]
        )

    def collect_positions(bucket: pa.Table) -> pa.Table:
        return _collect_positions_by_document(
            _unpack_records(bucket, _SHARED_NGRAM_DTYPE), density
        )

    shared_dfs = []
    for pass_idx in range(NUM_PASSES):
        ngrams_df = texts.mapInArrow(
            partial(
                _emit_ngram_buckets, gram=density.gram, turn=pass_idx, buckets=buckets
            ),
            _PACKED_SCHEMA,
        )
        shared_dfs.append(
            stored(
                ngrams_df.groupBy("bucket").applyInArrow(compare_bucket, _PACKED_SCHEMA)
            )
        )
    by_document = reduce(DataFrame.union, shared_dfs).groupBy("bucket")
    return stored(
        by_document.applyInArrow(
            collect_positions, f"{KEY_SCHEMA}, positions array<int>, rivals array<int>"
        )
    )


def _emit_ngram_buckets(
    batches: Iterator[pa.RecordBatch], gram: int, turn: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for chunk in pieces(batches):
        words = TokenizedTexts(chunk["text"])
        starts = words.window_starts(gram)
        hashes = words.window_hashes(gram)
        starts = starts[hashes[starts].astype(np.uint16) % NUM_PASSES == turn]
        rows = words.owners[starts]
        keys = (chunk[name].to_numpy()[rows] for name in KEY_COLUMNS)
        buffer.append(
            _build_records(
                _NGRAM_DTYPE, hashes[starts], *keys, starts - words.offsets[rows]
            )
        )
        if sum(map(len, buffer)) >= _NGRAM_BATCH_SIZE:
            yield from _by_hash(np.concatenate(buffer), buckets)
            buffer = []
    if buffer:
        yield from _by_hash(np.concatenate(buffer), buckets)


def _by_hash(ngrams: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Bucket n-grams by hash, salting frequent ones by the earliest document in the batch that contains them.

    Only that document's occurrences are also sent to the unsalted bucket.
    """
    hashes = ngrams["hash"].copy()
    bucket_ids = _assign_buckets(hashes, buckets)
    frequent_idx = _find_frequent_hashes(FREQUENT_NGRAM_THRESHOLD, hashes)
    group_ids, _, is_first = _group_ngrams_by_hash(ngrams.take(frequent_idx))
    first_idx = frequent_idx[is_first]
    yield _pack_records(ngrams.take(first_idx), bucket_ids[first_idx])
    salts = np.zeros(len(frequent_idx), np.uint64)
    salts[group_ids[is_first]] = _document_hashes(ngrams.take(first_idx))
    bucket_ids[frequent_idx] = mix(hashes[frequent_idx] + salts[group_ids]) % buckets
    yield _pack_records(ngrams, bucket_ids)


def _compare(ngrams: np.ndarray, bucket: int, buckets: int) -> pa.RecordBatch:
    ngrams = ngrams.take(_find_frequent_hashes(1, ngrams["hash"].copy()))
    group_ids, sizes, is_first = _group_ngrams_by_hash(ngrams)
    shared_idx = np.flatnonzero(
        np.bincount(group_ids[~is_first], minlength=len(sizes))[group_ids]
    )
    # Scale up counts of salted n-grams: this bucket sees one batch, and there are about as many batches as buckets.
    scale = np.where(
        _assign_buckets(ngrams["hash"][shared_idx], buckets) == bucket, 1, buckets
    )
    counts = np.where(
        is_first[shared_idx],
        0,
        np.minimum(sizes[group_ids[shared_idx]] * scale, np.iinfo(np.int32).max),
    )
    shared = _build_records(
        _SHARED_NGRAM_DTYPE,
        counts,
        *(ngrams[name][shared_idx] for name, _ in _POSITION_FIELDS),
    )
    return _pack_records(shared, _document_hashes(shared) % buckets)


def _collect_positions_by_document(
    ngrams: np.ndarray, density: MatchCriteria
) -> pa.Table:
    text_ids = pa.array(_document_hashes(ngrams)).dictionary_encode().indices.to_numpy()
    sort_keys = text_ids.astype(np.int64) << 32 | ngrams["position"]
    order = np.argsort(sort_keys)
    distinct_idx = np.flatnonzero(run_start_mask(sort_keys[order]))
    counts = np.maximum.reduceat(ngrams["rivals"][order], distinct_idx)
    order = order[distinct_idx]
    is_candidate = density.allows_each(
        ngrams["position"][order], run_start_mask(text_ids[order])
    )
    ngrams = ngrams.take(order[is_candidate])
    ngrams["rivals"] = counts[is_candidate]
    starts = np.flatnonzero(
        run_start_mask(ngrams["doc"]) | run_start_mask(ngrams["version"])
    )
    lists = (
        to_list_array(ngrams[name].copy(), np.diff(starts, append=len(ngrams)))
        for name in ("position", "rivals")
    )
    return pa.table(
        [ngrams["doc"][starts], ngrams["version"][starts], *lists],
        [*KEY_COLUMNS, "positions", "rivals"],
    )


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> 16) % buckets


def _find_frequent_hashes(threshold: int, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that occur more than ``threshold`` times."""
    sorted_hashes = np.sort(hashes)
    frequent = sorted_hashes[threshold:][
        sorted_hashes[threshold:] == sorted_hashes[:-threshold]
    ]
    return np.flatnonzero(
        HashIndex(frequent[run_start_mask(frequent)]).find(hashes) >= 0
    )


def _group_ngrams_by_hash(
    ngrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's hash group ID, the group sizes, and a mask of n-grams in their group's earliest document."""
    _, group_ids, sizes = np.unique(
        ngrams["hash"], return_inverse=True, return_counts=True
    )
    is_first = np.ones(len(ngrams), bool)
    for name in ("doc", "version"):
        group_min = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids[is_first], ngrams[name][is_first])
        is_first &= ngrams[name] == group_min[group_ids]
    return group_ids, sizes, is_first


def _document_hashes(records: np.ndarray) -> np.ndarray:
    return mix((records["doc"] ^ records["version"]).view(np.uint64))


def _build_records(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), kind)
    for name, column in zip(kind.names, columns):
        records[name] = column
    return records


def _pack_records(records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    counts = np.bincount(bucket.view(np.int64))
    bucket_ids = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "records": to_binary_array(records.take(order), counts[bucket_ids]),
        }
    )


def _unpack_records(bucket: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["records"].to_pylist()), kind)
