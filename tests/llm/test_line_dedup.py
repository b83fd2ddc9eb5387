"""Test line deduplication against a dictionary-based reference implementation."""

from collections import Counter, defaultdict

import pytest

from hustings.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    ascii_lower,
    collect_rows,
)


def reference_line_dedup(rows, min_documents, keep_first):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    occurrences = defaultdict(list)
    for doc in sorted(set(rows), key=lambda doc: (doc[0] is None, doc[0] or 0)):
        for position, line in enumerate((doc[1] or "").split("\n")):
            occurrences[normalize(line)].append((doc, position))
    shared_lines = {
        line
        for line, locations in occurrences.items()
        if line and len({doc for doc, _ in locations}) >= min_documents
    }
    for doc in rows:
        lines = (doc[1] or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if normalize(line) not in shared_lines
            or (keep_first and occurrences[normalize(line)][0] == (doc, position))
        ]
        yield doc[0], doc[1] and "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


def make_corpus():
    generator = TextGenerator()
    common_lines = [
        "Sign in",
        " SIGN in\t\r",
        "Été",
        "ÉTÉ",
        "éTé",
        "\u00a0sign in",
        "",
        " ",
        *map(generator.text, [3] * 12),
    ]

    def generate_line():
        return (
            generator.random.choice(common_lines)
            if generator.random.random() < 0.6
            else generator.text(4)
        )

    rows = [
        (
            doc_id,
            "\n".join(generate_line() for _ in range(generator.random.randint(1, 9))),
        )
        for doc_id in range(60)
    ]
    rows += [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "sign in\nno id"),
        (59, "shares only an id\nSign in"),
        (200, "sign in"),
    ]
    rows += [(300, "a repeated row\nsign in")] * 12 + [
        (301, "within one document\n" * 30)
    ]
    return [
        *rows,
        (400, "\n".join("sign in" if i % 3 else f"line {i}" for i in range(30_000))),
    ]


@pytest.mark.parametrize("min_documents, keep_first", [(10, False), (1, True)])
def test_line_dedup_matches_reference(spark, either_scale, min_documents, keep_first):
    rows = make_corpus()
    result = drop_repeated_lines(documents(spark, rows), min_documents, keep_first)
    actual = result.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_line_dedup(rows, min_documents, keep_first)
    )
    corpora.assert_native_plan(result)


def test_default_threshold_is_ten_documents(spark):
    rows = [
        (doc_id, f"own {doc_id}\nten\nten" + "\nnine" * (doc_id > 0))
        for doc_id in range(10)
    ]
    actual = collect_rows(
        drop_repeated_lines(corpora.with_clashing_columns(documents(spark, rows)))
    )
    assert {row["text"] for row in actual} == {
        f"own {doc_id}" + "\nnine" * (doc_id > 0) for doc_id in range(10)
    }
    assert all(row["keep_runs"] == [1, 2] for row in actual)
    corpora.assert_clashing_columns_kept(actual)


def test_hashes_are_sorted_in_one_range_shuffle_without_text(spark):
    plan = (
        build_keep_bitmaps(documents(spark, [(1, "a\nb")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("rangepartitioning")
        == plan.count("hashpartitioning")
        == plan.count("Sort ")
        == 1
    )
    assert "text" not in plan


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
