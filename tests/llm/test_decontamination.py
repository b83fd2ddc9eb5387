"""Test suffix-array decontamination against a brute-force reference implementation."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm.decontamination import BLOCK_BYTES, Contamination
from hustings.llm.suffix_array import SuffixArray
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    collect_rows,
    tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def maximal_matches(text, items):
    doc_tokens = tokenize(text, WORD_PATTERN)
    for item_id, item_text in set(items):
        item_tokens = tokenize(item_text, WORD_PATTERN)
        for item_start, item_token in enumerate(item_tokens):
            for doc_start in (
                i for i, doc_token in enumerate(doc_tokens) if doc_token == item_token
            ):
                if not (
                    doc_start
                    and item_start
                    and doc_tokens[doc_start - 1] == item_tokens[item_start - 1]
                ):
                    pairs = zip(
                        doc_tokens[doc_start : doc_start + len(item_tokens)],
                        item_tokens[item_start:],
                    )
                    length = [*(a == b for a, b in pairs), False].index(False)
                    if length >= min(10, len(item_tokens)):
                        yield (
                            "" if item_id is None else str(item_id)
                        ), doc_start, item_start, length


def make_corpus():
    generator = TextGenerator()
    long_words = generator.words(40)
    null_id_text = generator.text(12)
    items = [
        (2, " ".join(long_words)),
        (10, " ".join(long_words[20:])),
        (3, "Short item, É!"),
    ]
    items += [(4, None), (5, "?!"), (6, "ho " * 12)]
    items += [(None, null_id_text), (3, "the same id"), (3, "the same id")]
    texts = [
        f"{generator.text(7)} {', '.join(long_words).replace('a', 'A')}. {generator.text(5)}",
        " ".join(long_words[:9] + ["break"] + long_words[9:18]),
        " ".join(long_words[5:15] + long_words[5:16]),
        " ".join(long_words[:5]),
        " ".join(long_words[5:12]),
        "short ITEM É and the same id",
        "short item é",
        "ho " * 30,
        f"{generator.text(30_000)} {null_id_text}",
        *EDGE_CASE_TEXTS,
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (0, "shares only an id"),
        (None, null_id_text),
    ], items


@given(st.lists(st.integers(0, 3), max_size=80))
@settings(deadline=None)
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    suffixes = {
        i: symbols[i : symbols.index(0, i)]
        for i, symbol in enumerate(symbols)
        if symbol
    }
    order = SuffixArray(np.array(symbols)).order.tolist()
    assert sorted(order) == list(suffixes) and [suffixes[i] for i in order] == sorted(
        suffixes.values()
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 200])
def test_decontamination_matches_brute_force(spark, block_bytes):
    rows, items = make_corpus()
    docs = corpora.with_clashing_columns(documents(spark, rows))
    contamination = Contamination(
        docs,
        corpora.with_clashing_columns(benchmark(spark, items)),
        block_bytes=block_bytes,
    )
    expected = {row: set(maximal_matches(row[1], items)) for row in rows}
    assert Counter(map(tuple, contamination.matches().collect())) == Counter(
        (doc_id, *match)
        for (doc_id, _), matches in expected.items()
        for match in matches
    )

    def build_expected_report_row(row):
        hit_positions = {
            start + offset
            for _, start, _, length in expected[row]
            for offset in range(length)
        }
        return (
            row[0],
            len(tokenize(row[1], WORD_PATTERN)),
            len(hit_positions),
            *sorted({match[0] for match in expected[row]}),
        )

    report = [
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids)
        for row in contamination.report().collect()
    ]
    assert Counter(report) == Counter(map(build_expected_report_row, rows))
    assert tuple(contamination.longest_per_item().filter("item_id = '2'").first()) == (
        0,
        "2",
        7,
        0,
        40,
    )
    clean_rows = collect_rows(contamination.clean_documents())
    assert Counter((row["doc_id"], row["text"]) for row in clean_rows) == Counter(
        row for row in rows if not expected[row]
    )
    corpora.assert_clashing_columns_kept(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        Contamination(documents(spark, []), benchmark(spark, [(1, "a b")]))
        .report()
        .collect()
        == []
    )
    report = Contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).report()
    assert [tuple(row) for row in report.collect()] == [(1, 2, 0, [], [], 0)]
