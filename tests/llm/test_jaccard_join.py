"""Test the signature-tree Jaccard join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm import jaccard_join
from hustings.llm.jaccard_join import SimilarDocuments
from hustings.llm.signature_tree import Level, build_bitmaps, similar_pairs
from hustings.session import configured
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    collect_rows,
    tokenize,
)
from tests.support import CLUSTER_LIKE_CONF


def brute_force_jaccard_join(rows, threshold):
    """Return a Counter of each row's (document ID, shingle count, component ID, link count)."""
    shingles = {}
    for row in rows:
        words = tokenize(row[1])
        shingles[row] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    link_counts = Counter()
    components = {row: {row} for row in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update([a, b])
            if components[a] is not components[b]:
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    component_ids = {
        row: min((doc_id for doc_id, _ in members if doc_id is not None), default=None)
        for row, members in components.items()
    }
    return Counter(
        (row[0], len(shingles[row]), component_ids[row], link_counts[row])
        for row in rows
    )


def make_corpus():
    generator = TextGenerator()
    boilerplate = generator.text(25)
    template = generator.text(150)
    words = generator.words(104)
    texts = [
        generator.edited(base, i % 4)
        for base in map(generator.text, [40, 90, 200, 300])
        for i in range(14)
    ]
    texts += [f"{template} {number}" for number in range(30)] + [
        generator.edited(template, 3) for _ in range(12)
    ]
    texts += [f"{boilerplate} {generator.text(i % 8)}" for i in range(30)]
    chain_words = generator.words(400)
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [" ".join(words[:length]) for length in (104, 84, 83, 67)]
    texts += [
        "a b",
        "A\tb ",
        "b a",
        "a b c d",
        "a b c d e",
        "a a a a a",
        "a " * 50,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    long_text = generator.text(40_000)
    texts += [long_text, generator.edited(long_text, 200)]
    generator.random.shuffle(texts)
    return [
        *enumerate(texts, -5),
        (None, template),
        (None, "alone"),
        (1000, boilerplate),
        (1000, boilerplate),
        (1000, template),
    ]


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.integers(1, 10),
)
@settings(deadline=None)
def test_traversal_does_not_prune_similar_pairs(sets, threshold_tenths):
    sizes = np.array([len(items) for items in sets])
    threshold = Fraction(threshold_tenths, 10)
    leaves = Level(
        build_bitmaps(pa.array([list(items) for items in sets])), sizes, sizes
    )
    actual = [
        pair
        for block in similar_pairs(leaves, leaves, threshold)
        for pair in zip(*block)
    ]
    pairs = combinations(range(len(sets)), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize(
    "threshold, tile_sets, conf",
    [(0.8, 256, {}), (0.8, 4, CLUSTER_LIKE_CONF), (0.5, 9, {})],
)
def test_components_and_links_match_brute_force(spark, threshold, tile_sets, conf):
    rows = make_corpus()
    with configured(spark, conf):
        actual = (
            SimilarDocuments(documents(spark, rows), threshold, tile_sets=tile_sets)
            .components()
            .collect()
        )
    assert Counter(map(tuple, actual)) == brute_force_jaccard_join(rows, threshold)


def test_links_large_template_group_without_pairwise_comparisons(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "similar_pairs", None)
    template = TextGenerator().text(120)
    docs = documents(
        spark, [(doc_id, f"{template} page {doc_id}") for doc_id in range(3000)]
    )
    components = SimilarDocuments(docs).components()
    assert [
        tuple(row)
        for row in components.groupBy("component_id", "n_links").count().collect()
    ] == [(0, 2999, 3000)]


def test_keeps_one_row_per_component(spark):
    generator = TextGenerator()
    text = generator.text(200)
    other_text = generator.text(50)
    rows = [
        (None, text),
        (7, generator.edited(text, 1)),
        (3, text),
        (3, text),
        (3, other_text),
        (8, None),
        (9, None),
    ]
    deduplicated = collect_rows(
        SimilarDocuments(
            corpora.with_clashing_columns(documents(spark, rows))
        ).one_of_each()
    )
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        rows[3:]
    )
    corpora.assert_clashing_columns_kept(deduplicated)


def test_handles_empty_input(spark):
    similar_docs = SimilarDocuments(documents(spark, []))
    assert (
        similar_docs.components().collect()
        == similar_docs.one_of_each().collect()
        == []
    )
