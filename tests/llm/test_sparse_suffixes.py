"""Test sparse suffix array deduplication against a brute-force index of all word windows."""

from collections import Counter, defaultdict

import pytest

from hustings.llm.sparse_suffixes import BLOCK_SUFFIXES, drop_repeated_passages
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


def brute_force_window_dedup(rows, width):
    """Yield each row's document ID, word count and repeated word count, followed by its retained words."""
    occurrences = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words = tokenize(row[1])
        for start in range(len(words) - width + 1):
            occurrences[tuple(words[start : start + width])].append((row, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for locations in occurrences.values():
        for rank, (row, start) in enumerate(locations if len(locations) > 1 else []):
            repeated[row].update(range(start, start + width))
            removed[row].update(range(start, start + width) if rank else ())
    for row in rows:
        words = tokenize(row[1])
        yield row[0], len(words), len(repeated[row]), *(
            word for i, word in enumerate(words) if i not in removed[row]
        )


def make_corpus(width):
    generator = TextGenerator(width)
    passage = generator.words(4 * width)

    def sample_excerpt():
        start = generator.random.randrange(3 * width)
        return " ".join(
            passage[
                start : start + generator.random.randint(width - 2, width + width // 2)
            ]
        )

    texts = [
        f"{generator.text(i % 9)} {sample_excerpt()}\n{generator.text(i % 5)}"
        for i in range(60)
    ]
    texts += [
        " ".join(generator.random.choices("aB", [9, 1], k=3 * width)) for _ in range(20)
    ]
    repeated_text = generator.text(width)
    long_text = generator.text(30_000)
    texts += [
        f"{repeated_text} and {repeated_text}",
        "ho " * 5 * width,
        long_text,
        long_text[-3000:],
        *EDGE_CASE_TEXTS,
    ]
    unshared_text = generator.text(2 * width)
    return [
        *enumerate(texts),
        (None, repeated_text),
        (500, unshared_text),
        (500, unshared_text),
        (3, texts[3]),
        (3, "shares only an id"),
    ]


@pytest.mark.parametrize(
    "width, block, conf",
    [(50, BLOCK_SUFFIXES, {}), (50, 8, CLUSTER_LIKE_CONF), (7, 40, {})],
)
def test_dedup_matches_brute_force_and_keeps_first_occurrence(
    spark, width, block, conf
):
    rows = make_corpus(width)
    with configured(
        spark, {**conf, "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        deduplicated = drop_repeated_passages(
            documents(spark, rows), width, block
        ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_repeated, *tokenize(row.text))
        for row in deduplicated
    ]
    assert Counter(actual) == Counter(brute_force_window_dedup(rows, width))


def test_preserves_whitespace_in_text_around_removed_span(spark):
    rows = [(1, "one two three"), (2, " É  ONE two\tthree\n\nrest  stays\n"), (3, None)]
    actual = collect_rows(
        drop_repeated_passages(
            corpora.with_clashing_columns(documents(spark, rows)), 3
        ).orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == [
        "one two three",
        " É  rest  stays\n",
        None,
    ]
    assert [row["removed"] for row in actual] == [[], [{"start": 1, "end": 4}], []]
    corpora.assert_clashing_columns_kept(actual)


def test_handles_empty_input(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
