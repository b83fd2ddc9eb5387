"""Suffix array over a single text shard, with vectorized multi-pattern search."""

import numpy as np

from hustings.llm.words import run_start_mask, expand_group_indices

# Number of occurrences processed per batch. Limits memory usage on highly repetitive text.
OCCURRENCE_BATCH_SIZE = 1 << 20


class SuffixArray:
    """Sorted suffixes of ``symbols``. The sentinel 0 ends a suffix and never matches; the last symbol must be 0."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def ranges(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes prefixed by each query ``patterns[start : start + length]``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = patterns[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def maximal_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return maximal matches as three rows (text offset, offset in ``patterns``, length), sorted by text offset.

        Occurrences of consecutive pattern suffixes lie on the same diagonal. Only the first and last of each run are
        kept, and sorting both by diagonal pairs them up.
        """
        low, high = self.ranges(patterns, starts, lengths)
        match_starts, match_ends = [], []
        batch_starts = np.flatnonzero(
            run_start_mask(np.cumsum(high - low) // OCCURRENCE_BATCH_SIZE)
        )
        for batch in np.split(np.arange(len(starts)), batch_starts[1:]):
            group_idx, offsets = expand_group_indices((high - low)[batch])
            query_idx = batch[group_idx]
            hits = np.stack([self.order[low[query_idx] + offsets], starts[query_idx]])
            match_starts.append(hits[:, self._differ(patterns, hits - 1)])
            ends = hits + lengths[query_idx]
            match_ends.append(ends[:, self._differ(patterns, ends)])
        start, end = (
            _sort_by_diagonal(np.concatenate(arrays, axis=1))
            for arrays in (match_starts, match_ends)
        )
        return np.stack([*start, end[0] - start[0]])[
            :, np.argsort(start[0], kind="stable")
        ]

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``depth`` is at least the target."""
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low

    def _differ(self, patterns: np.ndarray, positions: np.ndarray) -> np.ndarray:
        text_symbols = self.symbols[positions[0]]
        pattern_symbols = patterns[positions[1]]
        return (text_symbols != pattern_symbols) | (text_symbols == 0)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    order = np.flatnonzero(symbols)
    sentinel_idx = np.flatnonzero(symbols == 0)
    lengths = np.repeat(sentinel_idx, np.diff(sentinel_idx, prepend=-1)) - np.arange(
        len(symbols)
    )
    ranks = np.zeros(len(symbols), np.int64)
    unsorted_idx = np.arange(len(order))
    keys = symbols[order]
    prefix_length = 1
    while len(unsorted_idx):
        key_order = np.argsort(keys)
        order[unsorted_idx] = starts = order[unsorted_idx][key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[starts] = np.maximum.accumulate(unsorted_idx * is_run_start) + 1
        is_tied = ~(is_run_start & np.roll(is_run_start, -1)) & (
            lengths[starts] >= prefix_length
        )
        unsorted_idx = unsorted_idx[is_tied]
        starts = starts[is_tied]
        keys = ranks[starts] << 32 | ranks[starts + prefix_length]
        prefix_length = 2 * prefix_length
    return order


def _sort_by_diagonal(positions: np.ndarray) -> np.ndarray:
    return positions[:, np.lexsort((positions[0], positions[0] - positions[1]))]
