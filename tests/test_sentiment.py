"""Test classifier accuracy on held-out data, and downstream jobs against a reference scoring implementation."""

import json
import random
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F

from hustings.functions.labels import CLASSES
from hustings.job import Settings
from hustings.operators.kernel import KernelModel
from hustings.operators.linear_machines import fit_linear_svms
from hustings.operators.sentiment import (
    TOLERANCE,
    SentimentModel,
    TrainingSet,
    cross_validate,
    fit_binary,
)
from hustings.plans import sentiment
from hustings.plans.common_sql import (
    DOMAIN,
    LATEST_POSTS,
    IS_LIVE,
    MENTIONS,
    TAGGED_LINES,
    terms,
)
from hustings.scale.lineage import materialize_to_storage
from hustings.sources.files import Location
from hustings.streaming.sentiment import running_counts_table
from tests import awkward
from tests.support import assert_same_rows, at, keywords, records, write_tables

LABELED_SCHEMA = "text string, sentiment string"


def normalize_label(label):
    return label if label in CLASSES else "negative"


def assert_beats_majority_baseline(label_pairs):
    majority_count = Counter(actual for actual, _ in label_pairs).most_common(1)[0][1]
    assert sum(
        actual == predicted for actual, predicted in label_pairs
    ) >= majority_count + 0.2 * len(label_pairs)


@pytest.fixture(scope="module")
def saved_model(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("model")
    sentiment.sentiment_term_weights(
        spark, awkward_dir, Settings(output=str(output_dir))
    )
    return f"{output_dir}/sentiment_model/version-1"


@pytest.fixture(scope="module")
def classified(spark, awkward_dir, saved_model):
    """Return a reference classifier that scores each line of a subquery in Python using the saved weights."""
    weights = {row.term: row for row in spark.read.parquet(saved_model).collect()}

    def classify(source):
        for row in records(
            awkward_dir, f"(SELECT *, {terms('line')} AS used FROM {source})"
        ):
            known_terms = [term for term in row["used"] if term in weights]
            scores = [
                sum(weights[term][label] for term in ["", *known_terms])
                for label in CLASSES
            ]
            yield {
                **row,
                "known": len(known_terms),
                "scores": scores,
                "sentiment": CLASSES[scores.index(max(scores))],
            }

    return classify


def group_rows(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[row["entity"], key_fn(row)].append(row)
    return groups.items()


def sum_per_class(rows, value_fn=lambda row: 1):
    return [
        sum(value_fn(row) for row in rows if row["sentiment"] == label)
        for label in CLASSES
    ]


def reference_board(mentions):
    bars = []
    for entity in sorted({row["entity"] for row in awkward.KEYWORDS}):
        counts = sum_per_class(
            [mention for mention in mentions if mention["entity"] == entity]
        )
        for label, n in zip(CLASSES, counts):
            bars.append(
                (entity, label, f"{entity}_{label}", len(bars) + 1, n, sum(counts))
            )
    return bars


def test_model_trained_on_csv_classifies_unseen_texts(spark, sample_dir):
    result = sentiment.train_sentiment_model(spark, sample_dir).collect()
    labels = {
        row["text_id"]: normalize_label(row["sentiment"])
        for row in records(sample_dir, "labeled_texts")
    }
    assert (
        len(result) == len(labels)
        and {row.text_id: row.actual for row in result} == labels
    )
    assert_beats_majority_baseline([(row.actual, row.predicted) for row in result])


def test_confusion_matrix_covers_held_out_texts(spark, sample_dir):
    cells = sentiment.evaluate_sentiment_model(spark, sample_dir).collect()
    support = Counter(
        normalize_label(row["sentiment"])
        for row in records(sample_dir, "labeled_texts WHERE text_id % 5 = 0")
    )
    label_pairs = [
        (cell.actual, cell.predicted) for cell in cells for _ in range(cell.n)
    ]
    assert len(cells) == 9 and Counter(actual for actual, _ in label_pairs) == support
    assert all(
        cell.support == support[cell.actual] and cell.rate == cell.n / cell.support
        for cell in cells
    )
    assert_beats_majority_baseline(label_pairs)


def test_training_is_robust_to_text_length_outliers(spark, sample_dir, tmp_path):
    texts = records(sample_dir, "labeled_texts")
    long_text = " ".join(row["clean_text"] or "" for row in texts) * 2
    outliers = [
        dict(text_id=-1 - i, clean_text=long_text, sentiment=label)
        for i, label in enumerate(CLASSES)
    ]
    cells = sentiment.evaluate_sentiment_model(
        spark, write_tables(tmp_path, labeled_texts=texts + outliers)
    ).collect()
    assert_beats_majority_baseline(
        [(cell.actual, cell.predicted) for cell in cells for _ in range(cell.n)]
    )


def test_tuning_selects_best_reg_param_and_saves_model(spark, sample_dir, tmp_path):
    trials = sentiment.tune_sentiment_model(
        spark, sample_dir, Settings(output=str(tmp_path))
    ).collect()
    texts = records(sample_dir, "labeled_texts")
    folds = Counter(row["text_id"] % 3 for row in texts)
    assert all(
        (trial.n_test, trial.n_train)
        == (folds[trial.fold], len(texts) - folds[trial.fold])
        for trial in trials
    )
    reg_params_desc = ("0.1", "0.01", "0.001")
    correct = {
        param: sum(trial.correct for trial in trials if trial.strength == param)
        for param in reg_params_desc
    }
    best_reg_param = max(correct, key=correct.get)
    assert (
        len(trials) == 9
        and [trial.strength for trial in trials if trial.chosen] == [best_reg_param] * 3
    )
    assert correct[best_reg_param] >= max(
        Counter(normalize_label(row["sentiment"]) for row in texts).values()
    ) + 0.2 * len(texts)
    assert (
        SentimentModel.load(spark, f"{tmp_path}/sentiment_model/version-1")
        .strongest_terms()
        .count()
        == 60
    )


def test_cross_validation_has_no_data_leakage(spark):
    unique_texts = [
        (text_id, f"only{text_id}", "negative" if text_id % 4 else "positive")
        for text_id in range(120)
    ]
    labeled = spark.createDataFrame(unique_texts, f"text_id bigint, {LABELED_SCHEMA}")
    assert_same_rows(
        cross_validate(labeled, ["0.001"]).select("n_test", "correct"), [(40, 30)] * 3
    )


def noisy_texts(spark):
    rng = random.Random(0)
    labels = rng.choices(CLASSES, k=600)
    lengths = [400, *(rng.randrange(12) for _ in labels[1:])]
    texts = [
        " ".join(
            f"{rng.choice([label, *CLASSES])}{int(rng.paretovariate(0.5))}"
            for _ in range(length)
        )
        for label, length in zip(labels, lengths)
    ]
    return spark.createDataFrame(
        list(zip(range(600), texts, labels)), f"text_id bigint, {LABELED_SCHEMA}"
    ).coalesce(2)


def test_jointly_fitted_svms_match_individual_fits(spark):
    training = TrainingSet(noisy_texts(spark))
    svm_params = list(zip(CLASSES, [0.001, 0.01, 0.1]))
    joint_weights = fit_linear_svms(
        materialize_to_storage(training.counts), training.width, svm_params, TOLERANCE
    )
    for (label, reg_param), weights in zip(svm_params, joint_weights):
        reference_model = fit_binary(
            training.examples, F.col("actual") == label, label, reg_param
        )
        assert list(weights) == pytest.approx(
            [*reference_model.coefficients, reference_model.intercept], abs=1e-6
        )


def test_tuning_avoids_separate_fit_per_reg_param_and_class(spark, monkeypatch):
    monkeypatch.setattr(
        LinearSVC, "fit", lambda *_: pytest.fail("a machine was fitted on its own")
    )
    assert all(
        trial.correct > trial.n_test / 2
        for trial in cross_validate(noisy_texts(spark), folds=2).collect()
    )


def test_large_corpus_yields_same_model_without_gradient_shuffle_files(
    spark, monkeypatch
):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_ids():
        return {
            file.name.split("_")[1]
            for path in local_dirs
            for file in Path(path).glob("*/shuffle_*.data")
        }

    training = TrainingSet(noisy_texts(spark))
    expected = sorted(SentimentModel.train(training).table.collect())
    monkeypatch.setattr(
        "hustings.operators.sentiment.SHARED_PASS_TEXTS", training.size, raising=False
    )
    monkeypatch.setattr(
        LinearSVC, "fit", lambda *_: pytest.fail("a machine was fitted on its own")
    )
    initial_shuffle_ids = get_shuffle_ids()
    model = SentimentModel.train(training)
    assert len(get_shuffle_ids() - initial_shuffle_ids) <= 1
    assert sorted(model.table.collect()) == [
        pytest.approx(tuple(row), abs=1e-6) for row in expected
    ]


def test_top_weighted_terms_are_representative_of_their_class(spark, sample_dir):
    texts = records(
        sample_dir,
        f"(SELECT sentiment, {terms('clean_text')} AS used FROM labeled_texts)",
    )
    top_terms = (
        sentiment.sentiment_term_weights(spark, sample_dir)
        .orderBy("position")
        .collect()
    )
    for label in CLASSES:
        class_terms = [row for row in top_terms if row.sentiment == label]
        class_docs = [
            text["used"]
            for text in texts
            if normalize_label(text["sentiment"]) == label
        ]
        other_docs = [
            text["used"]
            for text in texts
            if normalize_label(text["sentiment"]) != label
        ]
        doc_freqs = [
            [sum(row.term in doc for doc in docs) for docs in (class_docs, other_docs)]
            for row in class_terms
        ]
        assert [row.position for row in class_terms] == list(range(1, 21))
        assert class_terms == sorted(
            class_terms, key=lambda row: (-row.weight, row.term)
        )
        assert min(map(sum, doc_freqs)) >= 10
        assert (
            sum(
                n_class / len(class_docs) > n_other / len(other_docs)
                for n_class, n_other in doc_freqs
            )
            >= 14
        )


def test_scores_equal_exact_sums_of_saved_weights(
    spark, awkward_dir, saved_model, classified, either_scale
):
    expected = [
        (row["post_id"], row["known"], row["sentiment"], *row["scores"])
        for row in classified(LATEST_POSTS)
    ]
    scored = sentiment.predict_post_sentiment(
        spark, awkward_dir, Settings(model=saved_model)
    )
    assert sorted(map(tuple, scored.collect())) == sorted(expected)
    assert {row[2] for row in expected} == set(CLASSES)


def test_scores_are_independent_of_word_order(spark, saved_model, either_scale):
    words = "good bad plain arden fine poor usual garden unknown".split() * 5
    permutations = [random.Random(seed).sample(words, len(words)) for seed in range(20)]
    lines = spark.createDataFrame(
        [(" ".join(tokens),) for tokens in permutations], ["line"]
    )
    assert (
        SentimentModel.load(spark, saved_model)
        .classify(lines)
        .drop("line")
        .distinct()
        .count()
        == 1
    )


def test_daily_trend(spark, awkward_dir, saved_model, classified):
    expected = []
    for key, rows in group_rows(
        classified(MENTIONS), lambda row: row["created_at"].date()
    ):
        counts = sum_per_class(rows)
        weights = sum_per_class(rows, lambda row: max(row["score"] or 0, 0))
        weighted_score = (
            (weights[2] - weights[0]) / sum(weights) if sum(weights) else None
        )
        expected.append(
            (
                *key,
                len(rows),
                *counts,
                (counts[2] - counts[0]) / len(rows),
                sum(weights),
                weighted_score,
            )
        )
    assert_same_rows(
        sentiment.daily_sentiment_trend(
            spark, awkward_dir, Settings(model=saved_model)
        ),
        expected,
    )


def test_sentiment_by_domain(spark, awkward_dir, saved_model, classified):
    expected = []
    for key, rows in group_rows(
        classified(f"(SELECT *, {DOMAIN} AS domain FROM {MENTIONS})"),
        lambda row: row["domain"],
    ):
        upvotes = sum_per_class(rows, lambda row: row["score"] or 0)
        expected.append((*key, len(rows), sum(upvotes), *sum_per_class(rows), *upvotes))
    assert_same_rows(
        sentiment.domain_sentiment_engagement(
            spark, awkward_dir, Settings(model=saved_model)
        ),
        expected,
    )


def test_sentiment_grid_matches_reference(spark, awkward_dir, saved_model, classified):
    grid = sentiment.sentiment_grid(spark, awkward_dir, Settings(model=saved_model))
    assert_same_rows(grid, reference_board(list(classified(MENTIONS))))


def test_board_counts_all_tracked_mentions_across_restart(
    spark, saved_model, classified, tmp_path
):
    write_tables(tmp_path / "input", tracked_keywords=awkward.KEYWORDS)
    for batch in range(2):
        input_dir = write_tables(
            tmp_path / "input",
            line_envelopes=awkward.TABLES["line_envelopes"][batch::2],
        )
        settings = Settings(output=f"{tmp_path}/output", model=saved_model)
        board = sentiment.sentiment_board_stream(spark, input_dir, settings)
    assert_same_rows(board, reference_board(list(classified(TAGGED_LINES))))
    assert (
        len(
            list(
                tmp_path.glob(
                    "output/sentiment_board/boards/*/time_label=????-??-??_??-??-??"
                )
            )
        )
        == 2
    )


def test_live_pipeline_reuses_model_across_restart(spark, classified, tmp_path):
    write_tables(
        tmp_path / "input",
        tracked_keywords=awkward.KEYWORDS,
        labeled_texts=awkward.TABLES["labeled_texts"],
    )
    for batch in range(2):
        input_dir = write_tables(
            tmp_path / "input", submissions=awkward.SUBMISSIONS[batch::2]
        )
        result = sentiment.live_feed_to_sentiment(
            spark, input_dir, Settings(output=f"{tmp_path}/output")
        )
    expected = list(classified(f"{MENTIONS} WHERE {IS_LIVE}"))
    assert_same_rows(
        result, [tuple(row[column] for column in result.columns) for row in expected]
    )
    assert [
        path.name for path in tmp_path.glob("output/sentiment_model/version-*")
    ] == ["version-1"]
    counts = running_counts_table(
        Location(spark, f"{tmp_path}/output/live_sentiment/counts")
    ).read()
    assert_same_rows(
        counts,
        [
            (entity, *sum_per_class(rows))
            for (entity, _), rows in group_rows(expected, lambda row: None)
        ],
    )


def test_training_keeps_full_vocabulary_or_raises_above_max_features(
    spark, either_scale
):
    texts = [(f"{label}{i}", label) for i in range(100) for label in CLASSES]
    labeled = spark.createDataFrame(texts, LABELED_SCHEMA)
    model = SentimentModel.train(TrainingSet(labeled, max_features=300))
    assert_same_rows(
        model.classify(labeled.select("text"), "text").select("text", "sentiment"),
        texts,
    )
    with pytest.raises(ValueError, match="300 terms exceeds max_features=299"):
        TrainingSet(labeled, max_features=299)


def test_long_text_downweighting_can_be_disabled(spark):
    labeled = spark.createDataFrame(
        [("aa", "neutral")] * 20 + [("bb " * 500, "positive")], LABELED_SCHEMA
    )
    assert TrainingSet(labeled).counts.filter("influence < 1").count() == 1
    assert (
        TrainingSet(labeled, long_text_factor=None)
        .counts.filter("influence = 1")
        .count()
        == 21
    )


@pytest.mark.parametrize(
    "texts", [["aa", "bb"], [None, "?"]], ids=["one class", "no terms"]
)
def test_models_trained_on_single_class_predict_that_class(spark, texts):
    training = TrainingSet(
        spark.createDataFrame([(text, "neutral") for text in texts], LABELED_SCHEMA)
    )
    test_df = spark.range(1).withColumn("text", F.lit("aa"))
    assert (
        SentimentModel.train(training).classify(test_df, "text").first().sentiment
        == "neutral"
    )
    assert (
        KernelModel.train(training).classify(test_df, "text").first().sentiment
        == "neutral"
    )


def test_empty_training_set_raises(spark):
    with pytest.raises(ValueError, match="no labelled texts"):
        SentimentModel.train(TrainingSet(spark.createDataFrame([], LABELED_SCHEMA)))


def test_kernel_model_classifies_held_out_texts(spark, sample_dir):
    result = sentiment.kernel_sentiment_model(spark, sample_dir).collect()
    texts = records(sample_dir, "labeled_texts")
    assert sorted(row.text_id for row in result) == sorted(
        row["text_id"] for row in texts
    )
    assert_beats_majority_baseline(
        [(row.actual, row.predicted) for row in result if row.held_out]
    )


def test_kernel_model_learns_nonlinear_negation(spark):
    examples = [("good", "positive"), ("bad", "negative"), ("so so", "neutral")]
    examples += [("not good", "negative"), ("not bad", "positive")]
    model = KernelModel.train(
        TrainingSet(spark.createDataFrame(examples * 40, LABELED_SCHEMA))
    )
    assert_same_rows(
        model.classify(
            spark.createDataFrame(examples, LABELED_SCHEMA).select("text"), "text"
        ),
        examples,
    )


def test_kernel_model_trains_on_all_texts_but_materializes_similarities_for_subset(
    spark, monkeypatch
):
    common = [("good", "positive"), ("bad", "negative"), ("so so", "neutral")]
    rare = [(f"rare{label}{i}", label) for i in range(8) for label in CLASSES]
    labeled = spark.createDataFrame(common * 1_000 + rare * 3, LABELED_SCHEMA)
    captured = []
    for_fitting = TrainingSet.for_fitting
    monkeypatch.setattr(
        TrainingSet,
        "for_fitting",
        lambda *args: captured.append(for_fitting(*args)) or captured[-1],
    )
    model = KernelModel.train(TrainingSet(labeled), stored_texts=100)
    assert sum(examples.count() for examples in captured) < 150
    assert_same_rows(
        model.classify(labeled.select("text").distinct(), "text"), common + rare
    )


def test_streaming_predictions_match_batch_with_saved_kernel_model(
    spark, awkward_dir, classified, tmp_path
):
    result = sentiment.compare_models_stream(
        spark, awkward_dir, Settings(output=str(tmp_path))
    )
    kernel_model_path = f"{tmp_path}/model_comparison/kernel_model/version-1"
    tracked = [
        row
        for row in classified(TAGGED_LINES)
        if row["entity"] in {row["entity"] for row in awkward.KEYWORDS}
    ]
    lines = spark.createDataFrame([(row["line"],) for row in tracked], "line string")
    kernel_labels = dict(
        KernelModel.load(spark, kernel_model_path).classify(lines).collect()
    )
    keys = ("msg_id", "position", "entity")
    assert_same_rows(
        result,
        [
            (*map(row.get, keys), kernel_labels[row["line"]], row["sentiment"])
            for row in tracked
        ],
    )
    counts = (
        spark.read.parquet(f"{tmp_path}/model_comparison/counts/*/*")
        .groupBy("model")
        .sum("n")
    )
    assert_same_rows(counts, [("kernel", len(tracked)), ("linear", len(tracked))])

    board = sentiment.sentiment_board_stream(
        spark, awkward_dir, Settings(model=kernel_model_path)
    )
    assert_same_rows(
        board,
        reference_board(
            [{**row, "sentiment": kernel_labels[row["line"]]} for row in tracked]
        ),
    )


def test_compare_models_stream_supports_partially_materialized_similarities(
    spark, tmp_path, monkeypatch
):
    texts = [
        dict(text_id=i, clean_text=label, sentiment=label)
        for i, label in enumerate(list(CLASSES) * 100)
    ]
    payload = json.dumps([{"ID": "Arden", "line": label} for label in CLASSES])
    envelopes = [dict(msg_id=1, published_at=at(), value=payload)]
    watchlist = keywords(Arden=["arden"])
    input_dir = write_tables(
        tmp_path,
        labeled_texts=texts,
        line_envelopes=envelopes,
        tracked_keywords=watchlist,
    )
    monkeypatch.setattr(
        KernelModel, "train", partial(KernelModel.train, stored_texts=30)
    )
    expected = [
        (1, position, "Arden", label, label)
        for position, label in enumerate(CLASSES, 1)
    ]
    assert_same_rows(sentiment.compare_models_stream(spark, input_dir), expected)


def test_compared_models_share_one_training_set(spark, tmp_path, monkeypatch):
    texts = [
        row.asDict()
        for row in noisy_texts(spark).withColumnRenamed("text", "clean_text").collect()
    ]
    envelopes = [
        dict(
            msg_id=1,
            published_at=at(),
            value=json.dumps([{"ID": "Arden", "line": "neutral1 " * 4}]),
        )
    ]
    tables = dict(
        labeled_texts=texts,
        line_envelopes=envelopes,
        tracked_keywords=keywords(Arden=["arden"]),
    )
    input_dir = write_tables(tmp_path, **tables)
    instances = []
    monkeypatch.setattr(
        sentiment,
        "TrainingSet",
        lambda *args: instances.append(TrainingSet(*args)) or instances[-1],
    )
    for _ in range(2):
        result = sentiment.compare_models_stream(
            spark, input_dir, Settings(output=str(tmp_path / "output"))
        )
        assert_same_rows(result, [(1, 1, "Arden", "neutral", "neutral")])
    assert len(instances) == 1
