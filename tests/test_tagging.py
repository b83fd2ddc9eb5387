"""Test tagging with short and long watchlists against a plain Python reference implementation."""

import re

import pytest

from hustings.operators import tagging
from hustings.operators.tagging import Watchlist
from tests import awkward
from tests.support import collect_sorted_tuples


@pytest.fixture(params=[0, 500], ids=["short", "long"])
def people(request):
    keywords_by_entity = {f"Extra {i}": [f"extra{i}x"] for i in range(request.param)}
    for row in awkward.KEYWORDS:
        keywords_by_entity.setdefault(row["entity"], []).append(row["keyword"])
    return keywords_by_entity


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        [(line,) for line in [*awkward.TITLES, "extra7x, extra70xy"]], "line string"
    )


def find_mentioned_entities(keywords_by_entity, line, word_char=""):
    def matches(keyword):
        return re.search(
            (
                f"(?<!{word_char}){re.escape(keyword)}(?!{word_char})"
                if word_char
                else re.escape(keyword)
            ),
            (line or "").lower(),
        )

    return sorted(
        entity
        for entity, keywords in keywords_by_entity.items()
        if any(matches(keyword.lower()) for keyword in keywords)
    )


@pytest.mark.parametrize("whole_word", [False, True])
def test_tags_match_reference_implementation(people, lines, whole_word):
    for line, tags in Watchlist(people).tag(lines, whole_word=whole_word).collect():
        assert tags == find_mentioned_entities(
            people, line, r"\w" if whole_word else ""
        )


def test_relevant_returns_each_matching_line_once(people, lines):
    assert collect_sorted_tuples(Watchlist(people).relevant(lines)) == [
        row
        for row in collect_sorted_tuples(lines)
        if find_mentioned_entities(people, row[0])
    ]


@pytest.mark.parametrize("whole_word", [False, True])
def test_crossing_search_threshold_preserves_tags_and_avoids_python_udfs(
    spark, whole_word
):
    keywords_by_entity = {
        "All": [""],
        "A": ["ar", "de"],
        "B": ["arden", "c++ (x)"],
        "C": ["arden's way", "é🙂"],
        "D": ["ar", "𝐚"],
    }
    texts = [
        None,
        "",
        " ",
        "Garden",
        "ARDEN'S WAY",
        "arden's ways",
        "x c++ (x)",
        "É🙂",
        "𝐚ar 𝐚",
        "𝐛",
        "ar-de",
        "no",
    ]
    lines_df = spark.createDataFrame([(text,) for text in texts], "line string")
    n_remaining = tagging.MAX_SEPARATE_SEARCHES - sum(
        map(len, keywords_by_entity.values())
    )
    for n_extra in (n_remaining, n_remaining + 1):
        watchlist = Watchlist(
            {**keywords_by_entity, "Z": [f"extra{i}" for i in range(n_extra)]}
        )
        tagged_df = watchlist.tag(lines_df, whole_word=whole_word)
        expected = [
            (
                []
                if text is None
                else find_mentioned_entities(
                    keywords_by_entity, text, r"\w" if whole_word else ""
                )
            )
            for text in texts
        ]
        assert [row.tags for row in tagged_df.collect()] == expected
        assert "Python" not in tagged_df._jdf.queryExecution().executedPlan().toString()


def test_empty_watchlist_matches_nothing(lines):
    assert (
        Watchlist({}).mentions(lines).count()
        == Watchlist({}).relevant(lines).count()
        == 0
    )


def test_oversized_keyword_table_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(tagging, "MAX_KEYWORDS", 3)
    with pytest.raises(ValueError, match="at most 3 keywords"):
        Watchlist.from_table(spark.createDataFrame(awkward.KEYWORDS))
