"""Compare the NumPy tokenization and hashing primitives with pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm.words import HashIndex, TokenizedTexts, pieces
from tests.llm.corpora import tokenize

TEXTS = st.lists(st.text("aAb \n\x00é", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_long_words_are_hashed_without_truncation():
    stem = "abcdefgh" * 40
    variants = [
        stem,
        stem + "x",
        "x" + stem,
        stem[:100] + "X" + stem[101:],
        "12345678" + stem,
        stem + "12345678",
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes)) == len(variants)


@given(
    st.lists(st.text("ab ", max_size=80), max_size=4),
    st.integers(1, 4),
    st.integers(0, 6),
)
@settings(deadline=None)
def test_window_minimiser_is_leftmost_lowest_ranked_ngram(
    texts, ngram_size, max_offset
):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    ranks = (words.window_hashes(ngram_size) >> 32).tolist()
    starts = words.window_starts(ngram_size + max_offset).tolist()
    expected = {
        start: min(range(start, start + max_offset + 1), key=ranks.__getitem__)
        for start in starts
    }
    minimisers = zip(*words.minimisers(ngram_size, ngram_size + max_offset))
    assert {
        start: position
        for position, _, first, last in minimisers
        for start in range(first, last + 1)
    } == expected


@given(st.sets(st.integers(0, 2**64 - 2)), st.lists(st.integers(0, 2**64 - 2)))
@settings(deadline=None)
def test_hash_index_finds_exactly_the_indexed_keys(keys, other_keys):
    keys = sorted(keys)
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + other_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + other_keys
    ]


def test_batch_splitting_preserves_rows_and_order():
    texts = ["a" * length for length in (0, 3, 50, 1, 1, 0, 9, 200, 2)]
    batches = list(pieces([pa.record_batch({"text": texts})], size=10))
    assert (
        len(batches) > 2
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )
