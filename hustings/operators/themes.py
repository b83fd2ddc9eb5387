"""Topic modelling of posts about tracked people, using latent Dirichlet allocation (LDA)."""

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import terms
from hustings.functions.times import utc_date
from hustings.operators.tagging import Watchlist, explode_tags
from hustings.operators.theme_blocks import infer_topic_distribution, fit_topic_model
from hustings.operators.vocabulary import TermTable, build_vocabulary, sparse_vector
from hustings.scale.joins import Lookup
from hustings.scale.lineage import (
    materialize_to_storage,
    materialize,
    materialize_with_metrics,
)

NUM_TOPICS = 8
# Each iteration is a full pass over the posts.
NUM_ITERATIONS = 20
# The Dirichlet prior on the document-topic and topic-term distributions. Expectation-maximisation needs it above 1.
CONCENTRATION = 1.05
TERMS_PER_LABEL = 8
# A larger vocabulary is rejected because MLlib broadcasts a matrix with a row per term and a column per topic.
MAX_FEATURES = 2**22
# MLlib shuffles every post in every iteration. Above this count, the same updates run in blocks without shuffling posts.
MAX_SHUFFLED_POSTS = 50_000

_SCHEMA = "entity string, post_date date, topic int, top_terms string, posts bigint, share double"


def compute_topic_shares(
    posts: DataFrame,
    watchlist: Watchlist,
    themes: int = NUM_TOPICS,
    updates: int = NUM_ITERATIONS,
    max_features: int = MAX_FEATURES,
    max_shuffled_posts: int = MAX_SHUFFLED_POSTS,
) -> DataFrame:
    """Return the ``top_terms`` of each ``topic`` and its mean ``share`` of the ``posts`` per person and day.

    Stop words, tracked keywords and terms found in only one post are uninformative and are excluded. A post with no
    remaining terms counts equally towards every topic, so a person's daily shares always sum to 1.
    """
    spark = posts.sparkSession
    relevant = watchlist.tag(posts).filter(F.size("tags") > 0)
    documents = relevant.select(
        utc_date("created_at").alias("post_date"), "tags", terms("line").alias("terms")
    )
    documents, metrics = materialize_with_metrics(documents, posts=F.count("*"))
    vocabulary = TermTable(build_vocabulary(documents, keep=_is_informative(watchlist)))
    if not vocabulary.size:
        return spark.createDataFrame([], _SCHEMA)

    length = F.aggregate("counts.n", F.lit(0), lambda total, n: total + n).alias(
        "length"
    )
    counts = vocabulary.add_counts(documents).select(
        "post_date", "tags", "counts", length
    )
    fit_lda = (
        _fit_graph_lda if metrics["posts"] <= max_shuffled_posts else _fit_block_lda
    )
    mixtures, topics = fit_lda(counts, vocabulary.width(max_features), themes, updates)

    post_topics = explode_tags(
        mixtures.select(
            "post_date",
            "tags",
            "length",
            F.posexplode("mix").alias("topic", "smoothed"),
        )
    )
    # Subtract the prior's pseudo-counts from the inferred mixture, as they would dominate in a short post.
    observed_count = (
        F.col("smoothed") * (F.col("length") + themes * CONCENTRATION) - CONCENTRATION
    )
    share = F.coalesce(
        F.try_divide(F.greatest(observed_count, F.lit(0.0)), "length"),
        F.lit(1 / themes),
    )
    daily = post_topics.groupBy("entity", "post_date", "topic").agg(
        F.count("*").alias("posts"), F.avg(share).alias("share")
    )
    labels = Lookup(_build_topic_labels(topics, vocabulary.table), ["topic"])
    return labels.attach(daily).select(
        "entity", "post_date", "topic", "top_terms", "posts", "share"
    )


def _fit_graph_lda(
    counts: DataFrame, width: int, themes: int, updates: int
) -> tuple[DataFrame, DataFrame]:
    """Fit MLlib's LDA. Return the posts with their topic mixture (``mix``), and the top ``termIndices`` per ``topic``."""
    vectors = materialize(
        counts.withColumn("features", sparse_vector(width)).drop("counts")
    )
    priors = {"docConcentration": [CONCENTRATION], "topicConcentration": CONCENTRATION}
    model = (
        LDA(k=themes, maxIter=updates, optimizer="em", seed=1, **priors)
        .fit(vectors)
        .toLocal()
    )
    mixtures = model.transform(vectors).withColumn(
        "mix", vector_to_array("topicDistribution")
    )
    return mixtures, model.describeTopics(TERMS_PER_LABEL)


def _fit_block_lda(
    counts: DataFrame, width: int, themes: int, updates: int
) -> tuple[DataFrame, DataFrame]:
    spark = counts.sparkSession
    counts = materialize_to_storage(counts)
    term_counts = fit_topic_model(counts, width, themes, updates, CONCENTRATION)
    top_term_ids = np.argsort(-term_counts, kind="stable")[:, :TERMS_PER_LABEL]
    topics = pa.table(
        {"topic": np.arange(themes, dtype=np.int32), "termIndices": list(top_term_ids)}
    )
    return counts.withColumn(
        "mix", infer_topic_distribution(spark, term_counts, CONCENTRATION)
    ), spark.createDataFrame(topics)


def _is_informative(watchlist: Watchlist) -> Column:
    keywords = [word for words in watchlist.keywords.values() for word in words]
    words = " ".join([*StopWordsRemover.loadDefaultStopWords("english"), *keywords])
    return (F.col("texts") > 1) & ~F.col("term").isin(
        sorted(set(re.findall(r"[^\W_]+", words)))
    )


def _build_topic_labels(topics: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Label each topic with its highest-weighted terms."""
    topic_terms = vocabulary.join(
        topics.select("topic", F.posexplode("termIndices").alias("place", "term_id")),
        "term_id",
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return topic_terms.groupBy("topic").agg(
        F.array_join(ranked_terms, " ").alias("top_terms")
    )
