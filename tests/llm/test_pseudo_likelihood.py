"""Test the masked language model using finite differences, exact probabilities and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.llm import pseudo_likelihood
from hustings.llm.pseudo_likelihood import train_masked_model
from hustings.llm.window_network import NetworkShape, WindowNetwork
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_rows, tokenize

TINY_SHAPE = NetworkShape(inputs=6, reach=2, embedding=3, hidden=5, classes=4)
INPUTS = np.array([0, 0, 2, 3, 2, 5, 0, 0, 4, 1, 0, 0])
TARGETS = np.array([-1, -1, 0, 1, 0, 3, -1, -1, 2, 3, -1, -1])


def tiny_weights():
    return np.random.default_rng(0).normal(
        0, 0.7, sum(map(math.prod, TINY_SHAPE.layers()))
    )


def generate_random_walks(count, seed):
    """Generate texts over a cyclic 20-word vocabulary, where each word is followed by one of the next two."""
    rng = random.Random(seed)
    walks = (
        np.cumsum([rng.randrange(20), *rng.choices([1, 2], k=99)]) for _ in range(count)
    )
    return [" ".join(f"w{position % 20}" for position in walk) for walk in walks]


def test_gradients_match_finite_differences():
    weights = tiny_weights()
    row_indices, row_grads, *dense_grads = WindowNetwork(TINY_SHAPE, weights).gradients(
        INPUTS, TARGETS[2:-2]
    )
    embedding_grads = np.zeros(TINY_SHAPE.layers()[0])
    embedding_grads[row_indices] = row_grads

    def compute_loss(perturbed_weights):
        return (
            -WindowNetwork(TINY_SHAPE, perturbed_weights)
            .log_probabilities(INPUTS, TARGETS)
            .sum(dtype=float)
        )

    numerical_grads = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-3
        for step in 1e-3 * np.eye(len(weights))
    ]
    assert np.concatenate(
        [grad.ravel() for grad in (embedding_grads, *dense_grads)]
    ) == pytest.approx(numerical_grads, abs=5e-3)


def test_prediction_uses_bidirectional_context_and_masks_target_word():
    network = WindowNetwork(TINY_SHAPE, tiny_weights())
    perturbed_inputs = np.where(np.arange(len(INPUTS)) == 3, 5, INPUTS)
    score_changed = network.log_probabilities(
        perturbed_inputs, TARGETS
    ) != network.log_probabilities(INPUTS, TARGETS)
    assert score_changed.tolist() == [True, False, True, True, False, False]


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark):
    model = train_masked_model(
        documents(spark, enumerate(generate_random_walks(2000, seed=1)))
    )
    held_out = generate_random_walks(20, seed=2)
    shuffled = [
        " ".join(random.Random(0).sample(text.split(), 100)) for text in held_out
    ]
    scores = collect_rows(
        model.score(documents(spark, enumerate(held_out + shuffled))).orderBy("doc_id")
    )
    perplexities = [row["pseudo_perplexity"] for row in scores]
    # A model with context from only one side cannot reach a perplexity below 2.
    assert max(perplexities[:20]) < 1.9 and min(perplexities[20:]) > 20


def test_common_and_rare_word_probabilities_sum_to_one(spark, either_scale):
    vocabulary = [f"w{rank}" for rank in range(60)]
    train_df = documents(
        spark,
        [(rank, f"{word} " * (60 - rank)) for rank, word in enumerate(vocabulary)],
    )
    model = train_masked_model(
        train_df, NetworkShape(inputs=10, classes=8), common_words=25
    )
    scores = collect_rows(
        model.score(documents(spark, enumerate([*vocabulary, "unseen"])))
    )
    assert model.rare_counts.count() == 35
    assert sum(math.exp(row["log_likelihood"]) for row in scores) == pytest.approx(
        1, abs=1e-5
    )


@pytest.mark.parametrize("common_words", [20_001, 1], ids=["own embeddings", "hashed"])
def test_embeddings_distinguish_context_words_in_large_vocabulary(spark, common_words):
    docs = documents(spark, [(rank, f"w{rank} follows") for rank in range(20_000)])
    model = train_masked_model(docs, NetworkShape(classes=3), common_words=common_words)
    # Use random weights: the trained network saturates on these texts, so their scores round to the same few values.
    model = model._replace(
        weights=np.random.default_rng(0)
        .normal(0, 0.3, len(model.weights))
        .astype(np.float32)
    )
    score_counts = Counter(
        row["log_likelihood"] for row in collect_rows(model.score(docs))
    )
    # All first words have the same frequency and class, so only their embeddings can distinguish the texts.
    assert max(score_counts.values()) < 1000


def test_tasks_send_only_updated_weights(spark, monkeypatch):
    sent_weight_counts = []
    original_average = pseudo_likelihood._averaged

    def count_and_average(updates_df, initial_weights):
        sent_weight_counts.append(updates_df.agg(F.sum(F.size("weights"))).first()[0])
        return original_average(updates_df, initial_weights)

    monkeypatch.setattr(pseudo_likelihood, "_averaged", count_and_average)
    model = train_masked_model(
        documents(spark, enumerate(generate_random_walks(60, seed=1))),
        NetworkShape(inputs=100_000),
    )
    assert 0 < sum(sent_weight_counts) < len(model.weights) / 10


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "said twice"),
        (50, "said twice"),
        (60, "long one " * 150_000),
    ]
    docs = corpora.with_clashing_columns(documents(spark, rows))
    scores = collect_rows(train_masked_model(docs).score(docs))
    assert len(scores) == len(rows)
    for row in scores:
        assert row["n_tokens"] == len(tokenize(dict(rows)[row["doc_id"]]))
        if row["n_tokens"]:
            assert row["pseudo_perplexity"] == pytest.approx(
                math.exp(-row["log_likelihood"] / row["n_tokens"])
            )
        else:
            assert (row["log_likelihood"], row["pseudo_perplexity"]) == (0, None)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert train_masked_model(docs).score(docs).collect() == []
