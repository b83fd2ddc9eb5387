"""NumPy hashing of words, n-grams and minimisers for operators that process Arrow batches of text."""

import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hustings.llm.corpus import SPACE

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def build_fold_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and replaces separators with spaces.

    ``separators`` is the body of an ASCII regex character class.
    """
    return re.sub(f"[{separators}]".encode(), b" ", bytes(range(256)).lower())


WHITESPACE_FOLD_TABLE = build_fold_table(SPACE)


class Minimisers(NamedTuple):
    """Word positions selected by content alone, so identical passages yield the same minimisers."""

    positions: np.ndarray
    hashes: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray
    """Start indices of the first and last windows that selected each position; all windows between select it too."""


class TokenizedTexts:
    """A batch of non-null texts split into words, which are indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array, fold: bytes = WHITESPACE_FOLD_TABLE):
        self.texts: list[bytes] = texts.cast(pa.large_binary()).to_pylist()
        self._data = b" ".join([b"", *self.texts, b" " * 8]).translate(fold)
        in_word = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2] + 1
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._text_starts = (
            counts_to_offsets([len(text) + 1 for text in self.texts]) + 1
        )
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            return mix(
                (blocks[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * np.uint64(_GOLDEN)
            )

        hashes = hash_blocks(self._starts, self._lengths)
        long_words = np.flatnonzero(self._lengths > 8)
        group_idx, block_idx = expand_group_indices(
            (self._lengths[long_words] - 1) // 8
        )
        word_idx = long_words[group_idx]
        offset = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            mix(
                hash_blocks(
                    self._starts[word_idx] + offset, self._lengths[word_idx] - offset
                )
            ),
        )
        return hashes

    def byte_starts(self, text: int) -> np.ndarray:
        """Return the byte offset of each word in the given text, followed by the text's length."""
        starts = (
            self._starts[self.offsets[text] : self.offsets[text + 1]]
            - self._text_starts[text]
        )
        return np.append(starts, len(self.texts[text]))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return np.flatnonzero(
            np.repeat(self.offsets[1:] - width, self.counts) >= np.arange(len(self))
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word window starting at each word. Only the hashes at ``window_starts`` are valid."""
        return window_hashes(self.hashes, width)

    def minimisers(self, gram: int, window: int) -> Minimisers:
        """Select the ``gram``-word n-gram with the lowest hash in every ``window`` words; the leftmost on a tie."""
        hashes = self.window_hashes(gram)
        minima = hashes >> 32 << 32 | np.arange(len(self), dtype=np.uint64)
        span = 1
        while step := min(span, window - gram + 1 - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        starts = self.window_starts(window)
        selected = (minima[starts] & 0xFFFFFFFF).view(np.int64)
        is_first = run_start_mask(selected)
        positions = selected[is_first]
        return Minimisers(
            positions,
            hashes[positions].view(np.int64),
            starts[is_first],
            starts[np.roll(is_first, -1)],
        )


class HashIndex:
    """A lookup index over a sorted array of distinct hashes, bucketed by their leading bits."""

    def __init__(self, known: np.ndarray):
        self._shift = 62 - len(known).bit_length()
        self._known = np.append(known, np.uint64(2**64 - 1))
        bucket_sizes = np.bincount(
            (known >> self._shift).view(np.int64), minlength=1 << (64 - self._shift)
        )
        self._directory = counts_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash, or -1 if it is not found."""
        indices = self._directory[(hashes >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._known[indices] < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._known[indices[pending]] < hashes[pending]]
        return np.where(self._known[indices] == hashes, indices, -1)


def pieces(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES, text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``size`` bytes of ``text`` to bound task memory. Rows are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch[text]).to_numpy())
        starts = np.flatnonzero(run_start_mask(cumulative_bytes // size)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` word hashes starting at each position, zero-padding the end."""
    return mix(_rolling_hash(np.append(hashes, np.zeros(width, np.uint64)), width)[:-1])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into an Arrow list array with list lengths ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack the raw bytes of consecutive groups of ``values`` into an Arrow binary array."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def beside(
    rows: pa.RecordBatch,
    at: np.ndarray | None = None,
    /,
    **columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    """Drop ``text`` from ``rows``, select the row indices ``at`` if given, and append ``columns``."""
    batch = rows.drop_columns("text")
    batch = batch if at is None else batch.take(at)
    return pa.record_batch({**dict(zip(batch.column_names, batch.columns)), **columns})


def _rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every ``width`` consecutive values by combining half-width windows."""
    if width == 1:
        return hashes
    half = width // 2
    half_hashes = _rolling_hash(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_GOLDEN, half, 2**64)) + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(_GOLDEN) + hashes[width - 1 :]
        if width % 2
        else combined
    )
