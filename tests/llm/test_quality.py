"""Test quality metrics against a pure Python reference, and the label model against synthetic ground truth."""

import random
import re
from collections import Counter
from itertools import chain

import pytest
from pyspark.sql import functions as F

from hustings.llm.corpus import read_table
from hustings.llm.label_model import fit_label_model
from hustings.llm.quality import assess_quality, find_abusive_words, keep_good_documents
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, collect_rows

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_reference(spark):
    generator = TextGenerator()
    texts = [
        "".join(
            generator.random.choices(["a ", "A ", "b\t", "é ", "#\n", "\n", " \n"], k=k)
        )
        for k in range(120)
    ]
    repeated_text = generator.text(15)
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generator.text(49),
        generator.text(50),
        f"{repeated_text} {generator.text(30)} {repeated_text}",
    ]
    texts += [generator.text(150_000), "again " * 100_000]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7]), (7, "shares only an id")]
    quality_df = assess_quality(documents(spark, rows)).rows
    assert Counter(map(tuple, quality_df.select(METRIC_COLUMNS).collect())) == Counter(
        reference_metrics(*row) for row in rows
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
    corpora.assert_native_plan(quality_df)


def test_drops_low_quality_and_abusive_documents_but_tolerates_one_failed_rule(
    spark, either_scale
):
    generator = TextGenerator()
    good_texts = [
        *(generator.prose() for _ in range(80)),
        generator.prose().replace(".", ""),
        generator.prose() + " One idiot.",
    ]
    # Synthetic test data that is deliberately corrupted or abusive.
    bad_texts = [
        separator.join(generator.words(90)) for separator in ("### ", "$$$ ", "&&& ")
    ] + ["!! ".join(generator.words(90)).upper()]
    bad_texts += [
        " | ".join(generator.word() for _ in range(60)),
        generator.prose() + " You idiot, you moron.",
        None,
        "Short.",
    ]
    docs = corpora.with_clashing_columns(
        documents(
            spark,
            [
                *enumerate(good_texts + bad_texts),
                (0, good_texts[0]),
                (None, good_texts[1]),
            ],
        )
    )
    retained_rows = collect_rows(keep_good_documents(docs, assess_quality(docs)))
    assert Counter(row["text"] for row in retained_rows) == Counter(
        good_texts + good_texts[:2]
    )
    corpora.assert_clashing_columns_kept(retained_rows)


def test_keeps_all_documents_in_clean_corpus(spark):
    generator = TextGenerator()
    assert (
        assess_quality(documents(spark, enumerate(map(generator.prose, [5] * 50))))
        .rows.filter("kept")
        .count()
        == 50
    )


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(0)
    accuracies = [
        (0.95, 0.95),
        (0.85, 0.85),
        (0.75, 0.75),
        (0.6, 0.6),
        (0.9, 0.9),
        (0.98, 0.3),
    ]
    true_labels = rng.choices([1, -1], [0.7, 0.3], k=80_000)
    vote_counts = Counter(
        tuple(
            (rng.random() < 0.6)
            * (label if rng.random() < accuracy[label < 0] else -label)
            for accuracy in accuracies
        )
        for label in true_labels
    )
    model = fit_label_model(vote_counts, [None] * len(accuracies))
    assert [model.good_share, *chain(*model.accuracies)] == pytest.approx(
        [0.7, *chain(*accuracies)], abs=0.02
    )


@pytest.mark.parametrize("abusive", [0, 5_000, 8_000, 20_000])
def test_well_written_abuse_does_not_penalize_clean_documents(abusive):
    clean_votes = (1, 1, 1, 1, 0)
    abusive_votes = (1, 1, 1, 1, -1)
    low_quality_votes = [(-1, -1, 1, 1, 0), (-1, -1, -1, 1, 0)]
    vote_counts = {
        clean_votes: 40_000 - abusive,
        abusive_votes: abusive,
        **dict.fromkeys(low_quality_votes, 2_000),
    }
    model = fit_label_model(vote_counts, [None] * 4 + [1 - 1e-15])
    assert model.probability(clean_votes) > 0.99
    assert max(map(model.probability, [abusive_votes, *low_quality_votes])) < 0.01


def test_predictions_match_held_out_quality_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions = assess_quality(docs).rows.filter(
        "NOT base_failed AND votes.abuse = 0"
    )
    retention_rates = dict(
        predictions.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05


def test_abusive_words_are_found_from_labels(spark):
    generator = TextGenerator()
    # "Grumbok" is a made-up placeholder for an abusive word.
    docs = documents(
        spark,
        [
            (doc_id, generator.prose(3) + " Grumbok!" * (doc_id < 8))
            for doc_id in range(100)
        ],
    )
    labels = [(doc_id, int(doc_id < 8)) for doc_id in range(90)] + [
        (None, 1),
        (95, None),
        (3, 1),
    ]
    assert find_abusive_words(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    ) == {"grumbok"}


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        keep_good_documents(docs, assess_quality(docs, abusive_words=())).collect()
        == []
    )
