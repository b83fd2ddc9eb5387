"""Signature trees and dual-tree traversal for similarity search over a bounded collection of sets."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

FAN_OUT = 4
# Maximum number of 64-bit signature words compared per batch.
WORD_BATCH_SIZE = 1 << 20


class Level(NamedTuple):
    """One tree level. Each node stores the OR of the token bitmaps and the min and max set size in its subtree."""

    bits: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        offsets = np.arange(0, len(self.bits), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return Level(
            *(
                reducer.reduceat(values, offsets)
                for reducer, values in zip(reducers, self)
            )
        )


def build_bitmaps(sets: pa.ListArray) -> np.ndarray:
    """Build one bitmap per set. Every token shared by two or more sets gets its own bit, so overlaps are exact."""
    _, token_ids, token_counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_mask = is_shared[token_ids]
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids[shared_mask]]
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    word_idx = sets.value_parent_indices().to_numpy()[shared_mask] * width + (
        bit_idx >> 6
    )
    np.add.at(bitmaps, word_idx, np.uint64(1) << (bit_idx & 63).astype(np.uint64))
    return bitmaps.reshape(len(sets), width)


def similar_pairs(
    left: Level, right: Level, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf pairs whose Jaccard similarity is at least ``threshold``.

    Both trees are traversed together. A node pair is pruned when the upper bound on its overlap is too low even for
    its smallest sets; at the leaves, this bound is exact. For a self-join (``left is right``), each pair of distinct
    leaves is yielded once.
    """
    levels = [(left, right)]
    while max(len(side.bits) for side in levels[-1]) > 1:
        levels.append(tuple(side.parents() for side in levels[-1]))
    child_offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, 1, -1)
    batch_size = max(1, WORD_BATCH_SIZE // (FAN_OUT**2 * left.bits.shape[1]))
    numerator, denominator = threshold.as_integer_ratio()

    stack = [(len(levels) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, parents = stack.pop()
        level_a, level_b = levels[max(height - 1, 0)]
        a, b = (parents[:, :, None] * FAN_OUT + child_offsets).reshape(2, -1)
        is_valid = (a < len(level_a.bits)) & (b < len(level_b.bits))
        if left is right:
            is_valid &= a <= b if height > 1 else a < b
        a, b = a[is_valid], b[is_valid]
        common_bits = np.bitwise_count(level_a.bits[a] & level_b.bits[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            common_bits, np.minimum(level_a.largest[a], level_b.largest[b])
        )
        can_match = max_overlap * (numerator + denominator) >= numerator * (
            level_a.smallest[a] + level_b.smallest[b]
        )
        pairs = np.stack([a[can_match], b[can_match]])
        if height <= 1:
            yield pairs[0], pairs[1]
        else:
            stack += [
                (height - 1, pairs[:, i : i + batch_size])
                for i in range(0, pairs.shape[1], batch_size)
            ]
