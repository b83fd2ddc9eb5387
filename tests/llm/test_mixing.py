"""Test source mixing against target sizes computed with exact arithmetic."""

from collections import Counter
from fractions import Fraction

import pytest

from hustings.llm.mixing import mix_sources, plan_mix
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    collect_rows,
    tokenize,
)


def make_corpus():
    generator = TextGenerator()
    doc_counts = {
        "Zed": 40,
        "alpha": 9000,
        "beta": 3,
        "é": 700,
        "\uffff": 2,
        "😀": 900,
        "": 25,
        None: 1500,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * generator.random.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1 - i, text, "alpha") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (None, "no id", "é"),
        (-50, None, "wordless"),
        (-51, "twice", "beta"),
        (-51, "twice", "beta"),
    ]


def compute_target_sizes(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = Fraction(
            remaining_budget, sum(weights[source] for source in sizes.keys() - capped)
        )
        if not (
            over_cap := {
                source
                for source in sizes.keys() - capped
                if scale * weights[source] > 3 * sizes[source]
            }
        ):
            return {
                source: (
                    3 * sizes[source] if source in capped else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_target_size(spark, either_scale):
    rows = make_corpus()
    sizes = dict.fromkeys(
        sorted({row[2] for row in rows}, key=lambda source: (source is None, source)), 0
    )
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    expected = compute_target_sizes(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sizes)}
    )

    plan = plan_mix(documents(spark, rows))
    actual = collect_rows(plan)
    sampled_words = Counter()
    assert Counter((row["doc_id"], row["size"]) for row in actual) == Counter(
        (d, len(tokenize(t))) for d, t, _ in rows
    )
    for row in actual:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(float(expected[row["source"]]), rel=1e-12)
        assert row["copies"] in range(4) and row["taken"] == row["copies"] * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 15 for source, target in expected.items()
    )
    corpora.assert_native_plan(plan)


def test_larger_budget_yields_superset_regardless_of_partitioning(spark):
    docs = documents(spark, make_corpus())
    weights = {"alpha": 1, None: 2.5}
    small_plan, large_plan = (
        {row["doc_id"]: row for row in collect_rows(plan_mix(df, weights, budget))}
        for df, budget in [(docs, 0.2), (docs.repartition(5), 0.3)]
    )
    assert all(
        row["copies"] <= large_plan[doc_id]["copies"]
        for doc_id, row in small_plan.items()
    )
    assert {row["source"] for row in large_plan.values() if row["copies"]} == set(
        weights
    )
    total_words, sampled_words = (
        sum(row[column] for row in small_plan.values()) for column in ("size", "taken")
    )
    assert sampled_words == pytest.approx(0.2 * total_words, abs=30)


def test_mix_matches_planned_copy_counts(spark):
    docs = documents(spark, [*make_corpus()[::20], (-99, "long " * 200_000, "alpha")])
    mixed = collect_rows(mix_sources(corpora.with_clashing_columns(docs)))
    planned = [
        (row["doc_id"], epoch + 1)
        for row in collect_rows(plan_mix(docs))
        for epoch in range(row["copies"])
    ]
    assert Counter((row["doc_id"], row["epoch"]) for row in mixed) == Counter(planned)
    corpora.assert_clashing_columns_kept(mixed)


def test_handles_empty_input_and_null_text(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    assert [
        tuple(row)[:5]
        for row in plan_mix(documents(spark, [(1, None, None)])).collect()
    ] == [(1, 0, 0, 0.0, 0)]
