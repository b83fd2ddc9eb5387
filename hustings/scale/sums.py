"""Distributed summation of the per-task vectors computed in a training iteration."""

import threading
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hustings.session import SHUFFLE_CLEANUP_CONF, configured

BLOCK_SCHEMA = "block bigint, values array<double>"
_BLOCK_LENGTH = 1 << 16
_CODEC = "zstd"
# Models are fitted concurrently, and each fit must restore the session's original config value.
_planning_lock = threading.Lock()


def vector_to_blocks(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a task's vector into rows matching ``BLOCK_SCHEMA``."""
    for block_id, start in enumerate(range(0, len(vector), _BLOCK_LENGTH)):
        yield pa.record_batch(
            {"block": [block_id], "values": [vector[start : start + _BLOCK_LENGTH]]}
        )


def sum_blocks(blocks: DataFrame) -> np.ndarray:
    """Sum the per-task vectors block by block on the executors, compressing the results for collection.

    Shuffle files are cleaned up immediately; otherwise they would accumulate across training iterations.
    """
    with _planning_lock, configured(blocks.sparkSession, SHUFFLE_CLEANUP_CONF):
        sums_df = blocks.repartition("block").mapInArrow(
            _sum_partition_blocks, "block bigint, size bigint, packed binary"
        )
    totals = sums_df.collect()
    return np.concatenate(
        [
            np.frombuffer(pa.decompress(compressed, size, _CODEC))
            for _, size, compressed in sorted(totals)
        ]
    )


def _sum_partition_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block_id, values in zip(batch["block"].to_pylist(), batch["values"]):
            totals[block_id] = totals.get(block_id, 0) + values.values.to_numpy()
    for block_id, total in totals.items():
        compressed = pa.compress(total, _CODEC, asbytes=True)
        yield pa.record_batch(
            {"block": [block_id], "size": [total.nbytes], "packed": [compressed]}
        )
