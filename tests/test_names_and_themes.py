"""Named entity recognition and topic modelling tests on synthetic posts with known, fictional entities and topics."""

import random

import pytest
from pyspark.ml.clustering import LDA
from hustings.operators.tagging import Watchlist
from hustings.operators.themes import compute_topic_shares
from tests.support import at, keywords

NAMES = {
    "person": ["Mira Arden", "Tolan Quist", "Bex O'Bree", "Ila Stone-Reyes", "Varo"],
    "place": ["Port Selm", "Drevia", "North Kell", "Ostrand"],
    "organisation": ["Harbour Institute", "Quill Bank", "Lantern Party"],
}
SENTENCE_TEMPLATES = [
    "{person} announces the plan in {place}",
    "Why {person} praises the {organisation}",
    "The {organisation} opens an office near {place}",
    "Voters ask why the voters trust Dr. {person}",
    "Rain is likely, and the rain will last",
    "{place} welcomes {person}",
    "We had the {thing} with {person}'s Friend",
    "A {thing} is for sale in {place}, see #Drevia or https://Varo.example",
]
# Capitalised common words that are not named entities.
THINGS = ["Café", "Tambourine", "Straße", "Выборы", "REPORT", "None"]


def messages(lines):
    return [
        dict(msg_id=msg_id, published_at=at(), value=line and line.encode())
        for msg_id, line in enumerate(lines)
    ]


def generate_sentences(templates, count):
    """Yield random sentences, each with its (name, entity type) pairs in order of appearance."""
    rng = random.Random(count)
    for template in rng.choices(templates, k=count):
        entities = {
            kind: rng.choice(names)
            for kind, names in NAMES.items()
            if f"{{{kind}}}" in template
        }
        ordered_kinds = sorted(entities, key=lambda kind: template.index(f"{{{kind}}}"))
        yield template.format(**entities, thing=rng.choice(THINGS)), [
            (entities[kind], kind) for kind in ordered_kinds
        ]


def test_topic_model_uses_all_posts_and_terms(spark, monkeypatch):
    term_counts = [800 - rank for rank in range(8)]
    lines = [
        (at(), f"arden term{rank}")
        for rank, count in enumerate(term_counts)
        for _ in range(count)
    ]
    posts = spark.createDataFrame(lines, ["created_at", "line"])
    watchlist = Watchlist({"Arden": ["arden"]})
    models, original_fit = [], LDA.fit
    monkeypatch.setattr(
        LDA, "fit", lambda *args: models.append(original_fit(*args)) or models[0]
    )
    compute_topic_shares(posts, watchlist, themes=2, updates=1)
    assert list(models[0].topicsMatrix().toArray().sum(axis=1)) == pytest.approx(
        term_counts
    )
    with pytest.raises(ValueError, match="8 terms exceeds max_features=7"):
        compute_topic_shares(posts, watchlist, max_features=7)


def test_large_corpus_yields_same_topics_without_graph_shuffle(spark, monkeypatch):
    rng = random.Random(0)
    topic_terms = [
        [f"{topic}{rank}" for rank in range(8) for _ in range(2**rank)]
        for topic in ("tax", "goal")
    ]
    lines = [
        " ".join(["arden", *rng.choices(topic_terms[i % 3 == 0], k=12)])
        for i in range(600)
    ]
    records = [(at(days=i % 6), line) for i, line in enumerate([*lines, "arden"])]
    posts = spark.createDataFrame(records, ["created_at", "line"]).coalesce(2)
    watchlist = Watchlist({"Arden": ["arden"]})

    def collect_shares(**options):
        rows = compute_topic_shares(posts, watchlist, themes=2, **options).collect()
        return {(row.post_date, row.top_terms, row.posts): row.share for row in rows}

    expected = collect_shares()
    monkeypatch.setattr(
        LDA, "fit", lambda *_: pytest.fail("the posts were shuffled as a graph")
    )
    assert collect_shares(max_shuffled_posts=100) == pytest.approx(expected, abs=1e-3)
