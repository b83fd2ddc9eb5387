"""Test chaining and alignment against quadratic reference implementations, and the full search on injected passages."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm import chaining, fuzzy_passages, shared_grams
from hustings.llm.chaining import Match, find_collinear_chains, merge_seeds
from hustings.llm.corpus import select_keyed_texts, stored
from hustings.llm.fuzzy_passages import FuzzyPassages
from hustings.session import configured
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    collect_rows,
    tokenize,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def gaps(before, after):
    return (
        after.start - before.start - before.length,
        after.source_start - before.source_start - before.length,
    )


@given(
    st.sets(
        st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        min_size=1,
        max_size=25,
    )
)
@settings(deadline=None)
def test_first_chain_is_optimal_and_chains_partition_matches(matches):
    matches, scores = sorted(matches), {}
    for match in matches:
        gains = [
            scores[prev] - 0.25 * sum(gaps(prev, match))
            for prev in scores
            if min(gaps(prev, match)) >= 0
        ]
        scores[match] = match.length + max([0, *gains])
    chains = list(find_collinear_chains(matches, gap_cost=0.25))
    total_gap = sum(sum(gaps(*pair)) for pair in zip(chains[0], chains[0][1:]))
    assert sum(match.length for match in chains[0]) - 0.25 * total_gap == max(
        scores.values()
    )
    assert sorted(match for chain in chains for match in chain) == matches
    assert all(
        min(gaps(*pair)) >= 0 for chain in chains for pair in zip(chain, chain[1:])
    )


def test_seeds_merge_only_along_a_diagonal():
    assert merge_seeds([(0, 5, 6), (2, 0, 6), (6, 11, 6), (13, 18, 6)]) == [
        (0, 5, 12),
        (2, 0, 6),
        (13, 18, 6),
    ]


def test_finds_injected_passages_without_false_positives(spark, either_scale):
    generator = TextGenerator()
    texts = []
    injected_lengths = {}
    for length, edits in [(50, 0), (51, 0), (80, 2), (120, 6), (400, 25)] * 8:
        passage = generator.text(length)
        injected_lengths[len(texts) + 1] = length
        texts += [
            f"{generator.text(31)} {variant} {generator.text(20)}"
            for variant in (passage, generator.edited(passage, edits))
        ]
    too_short = generator.text(49)
    texts += [
        *(f"{generator.text(31)} {too_short} {generator.text(30)}" for _ in range(5)),
        *map(generator.text, [300] * 20),
    ]

    passages = collect_rows(
        FuzzyPassages(documents(spark, enumerate(texts))).passages()
    )
    assert sorted((row["doc_id"], row["source_id"]) for row in passages) == [
        (doc_id, doc_id - 1) for doc_id in injected_lengths
    ]
    for row in passages:
        doc_words = tokenize(texts[row["doc_id"]])[row["start"] : row["end"]]
        source_words = tokenize(texts[row["source_id"]])[
            row["source_start"] : row["source_end"]
        ]
        assert len(doc_words) == pytest.approx(
            injected_lengths[row["doc_id"]], rel=0.12
        )
        assert edit_distance(doc_words, source_words) == row["edits"]


def test_shared_passage_is_kept_only_in_first_document(spark):
    generator = TextGenerator()
    passage = generator.text(70)
    unshared_text = generator.text(100)
    prefixes = {
        doc_id: f"{generator.text(30_000 if doc_id == 5 else 10)} no{doc_id}"
        for doc_id in [*range(300), None]
    }
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, unshared_text),
        (2000, unshared_text),
        (1, "shares only an id"),
    ]
    rows = [
        *((doc_id, f"{text} {passage}") for doc_id, text in prefixes.items()),
        *unchanged_rows,
    ]
    deduplicator = FuzzyPassages(corpora.with_clashing_columns(documents(spark, rows)))
    assert deduplicator.passages().count() == 300
    deduplicated = collect_rows(deduplicator.cut())
    expected = [
        rows[0],
        *((doc_id, f"{text} ") for doc_id, text in prefixes.items() if doc_id != 0),
        *unchanged_rows,
    ]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in deduplicated), key=repr
    ) == sorted(expected, key=repr)
    assert sorted(row["n_repeated"] for row in deduplicated) == [0] * len(
        unchanged_rows
    ) + [70] * len(prefixes)
    corpora.assert_clashing_columns_kept(deduplicated)


def removed_words(spark, texts):
    deduplicated_df = (
        FuzzyPassages(documents(spark, enumerate(" ".join(words) for words in texts)))
        .cut()
        .orderBy("doc_id")
    )
    return [
        {i for span in row["removed"] for i in range(span["start"], span["end"])}
        for row in collect_rows(deduplicated_df)
    ]


def make_unique_words(count, counter=itertools.count()):
    """Return `count` words that are unique across calls."""
    return [f"w{next(counter)}" for _ in range(count)]


def replace_words(words, positions):
    return [
        make_unique_words(1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def test_earlier_partial_matches_do_not_mask_duplicate_passage(spark, either_scale):
    texts, expected = [], []
    for spans, edit_positions in itertools.product(
        [[(0, 45)], [(0, 45), (10, 55)]] * 5, [[], [9, 18, 27, 36, 45]]
    ):
        passage = make_unique_words(55)
        variants = [
            *(passage[start:end] for start, end in spans),
            passage,
            *(replace_words(passage, edit_positions) for _ in range(3)),
        ]
        texts += [
            make_unique_words(20) + words + make_unique_words(20) for words in variants
        ]
        expected += [set()] * (len(spans) + 1) + [set(range(20, 75))] * 3
    assert removed_words(spark, texts) == expected


def test_removes_all_exact_duplicate_windows_from_repetitive_texts(spark):
    # The repeated-word runs are synthetic test data.
    rng = random.Random(0)
    vocabulary = make_unique_words(6)
    seen = set()
    texts = [
        [word for word in rng.choices(vocabulary, k=5) for _ in range(run_length)]
        for run_length in [12, 30, 55, 170] * 6
    ]
    for words, removed in zip(texts, removed_words(spark, texts)):
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        assert removed >= {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        seen.update(windows)


def test_removes_all_passages_with_ten_percent_edit_rate(spark):
    rng, texts, expected = random.Random(0), [], []
    for length in [50, 60, 100] * 20:
        edits, passage = length // 10, make_unique_words(length)
        evenly_spaced = [length * (i + 1) // (edits + 1) for i in range(edits)]
        positions = rng.choice(
            [
                evenly_spaced,
                rng.sample(range(4, length - 4), edits),
                range(4, 4 + edits),
            ]
        )
        texts += [
            make_unique_words(20) + words + make_unique_words(20)
            for words in (passage, replace_words(passage, positions))
        ]
        expected += [set(), set(range(20, 20 + length))]
    assert removed_words(spark, texts) == expected


def capture_materialized_tables(module, monkeypatch):
    tables = []
    monkeypatch.setattr(
        module, "stored", lambda df: tables.append(stored(df)) or tables[-1]
    )
    return tables


def test_removes_edited_word_runs_without_pairing_all_repetitive_texts(
    spark, monkeypatch
):
    # The repeated-word runs are synthetic test data.
    (common_a, common_b, rare), tables = make_unique_words(
        3
    ), capture_materialized_tables(fuzzy_passages, monkeypatch)
    distractors = [
        text
        for word in make_unique_words(100)
        for text in ([word] * 30 + [common_a] * 30, [common_b] * 30 + [word] * 30)
    ]
    boilerplate = make_unique_words(25)
    distractors += [
        text
        for word in make_unique_words(100)
        for text in ([word] * 30 + boilerplate, boilerplate + [word] * 30)
    ]
    sources = [
        [common_a] * 26 + make_unique_words(1) + [common_b] * 26,
        [rare] * 30 + [common_a] * 30,
        [rare] * 50,
    ]
    copies = [
        [common_a] * 26 + make_unique_words(2) + [common_b] * 26,
        [rare] * 24 + make_unique_words(2) + [rare] * 24,
    ]
    sources.append(boilerplate + make_unique_words(1) + [rare] * 28)
    copies.append(boilerplate + make_unique_words(2) + [rare] * 28)
    expected = [set()] * len(distractors + sources) + [
        set(range(len(copy))) for copy in copies
    ]
    assert removed_words(spark, distractors + sources + copies) == expected
    assert sum(
        table.count() for table in tables if "chain" in table.columns
    ) < 10 * len(distractors)


def capture_candidate_pair_counts(monkeypatch):
    counts = []
    original_join = fuzzy_passages._with_all_holders

    def join_and_count(probes, postings):
        pairs = stored(original_join(probes, postings))
        counts.append(pairs.filter("holder._doc < _doc").count())
        return pairs

    monkeypatch.setattr(fuzzy_passages, "_with_all_holders", join_and_count)
    return counts


def test_common_word_runs_below_passage_length_do_not_create_candidate_pairs(
    spark, monkeypatch
):
    # The repeated-word runs are synthetic test data.
    (word_a, word_b, word_c), rare_words, pair_counts = (
        make_unique_words(3),
        make_unique_words(200),
        capture_candidate_pair_counts(monkeypatch),
    )
    distractors = [[word] * 28 + [word_c] * 28 for word in rare_words]
    distractors += [[word] * 28 + [word_a] * 13 + [word_b] * 13 for word in rare_words]
    sources = [
        [word_a] * 13 + [word_b] * 13 + [rare_words[0]] * 28,
        [word_c] * 24 + make_unique_words(1) + [word_c] * 25,
    ]
    copies = [
        [word_a] * 13 + [word_b] * 13 + make_unique_words(2) + [rare_words[0]] * 28,
        [word_c] * 24 + make_unique_words(2) + [word_c] * 25,
    ]
    expected = [set()] * len(distractors + sources) + [
        set(range(len(copy))) for copy in copies
    ]
    assert removed_words(spark, distractors + sources + copies) == expected
    assert 0 < sum(pair_counts) < 5 * len(distractors)


@given(
    st.lists(
        st.lists(st.sampled_from([1, 1, 1, 1, 2, 5, 9, 70]), min_size=1, max_size=40),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None)
def test_batched_ngram_filter_matches_per_document_filter(deltas_by_doc):
    criteria = shared_grams.MatchCriteria(4, 15, 0.2)
    positions_by_doc = [np.cumsum(deltas) for deltas in deltas_by_doc]
    batch_mask = criteria.allows_each(
        np.concatenate(positions_by_doc),
        np.concatenate([positions == positions[0] for positions in positions_by_doc]),
    )
    assert batch_mask.tolist() == [
        allowed
        for positions in positions_by_doc
        for allowed in criteria.allows(positions)
    ]


def test_alignment_prunes_positions_that_cannot_end_a_passage(monkeypatch):
    visited = []
    original_wavefront = chaining._wavefront
    monkeypatch.setattr(
        chaining,
        "_wavefront",
        lambda *args: (
            visited.append(point) or point for point in original_wavefront(*args)
        ),
    )
    doc_words, source_words = (
        [*range(base, base + 80), *range(60), *range(base + 80, base + 160)]
        for base in (1000, 2000)
    )
    assert list(
        chaining.align_chain([Match(90, 90, 6)], doc_words, source_words, 0.2)
    ) == [(80, 140, 80, 140, 0)]
    assert len(visited) < 10


def test_shared_ngram_row_count_is_independent_of_shuffle_partitions(
    spark, monkeypatch
):
    generator, row_counts = TextGenerator(), []
    texts = select_keyed_texts(
        documents(spark, enumerate([generator.text(100) for _ in range(100)] * 2))
    )
    for partitions in ("2", "32"):
        tables = capture_materialized_tables(shared_grams, monkeypatch)
        with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
            assert (
                shared_grams.find_shared_ngrams(
                    texts, shared_grams.MatchCriteria(4, 50, 0.2)
                ).count()
                == 200
            )
        row_counts.append(tables[0].count())
    assert row_counts[0] == row_counts[1]


def test_handles_empty_input(spark):
    assert FuzzyPassages(documents(spark, [])).cut().collect() == []
