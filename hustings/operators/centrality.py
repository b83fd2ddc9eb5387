"""Daily headline centrality, computed with PageRank on a bipartite graph of titles and words.

The bipartite graph needs one edge per word in a title, whereas comparing titles directly would need one per pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.evaluation import with_expensive_column
from hustings.functions.text import extract_content_words
from hustings.functions.times import utc_date
from hustings.scale.graphs import ITERATIONS_PER_CHECKPOINT, Propagation
from hustings.scale.joins import Lookup
from hustings.scale.lineage import materialize

ITERATIONS = 10
DAMPING = 0.85


def headline_centrality(posts: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute a centrality ``score`` for each distinct ``title`` per ``post_date``. Each day's scores sum to 1.

    All days are processed as a single graph, so high-volume days are distributed across the cluster too.
    """
    titles = posts.select(utc_date("created_at").alias("post_date"), "title").distinct()
    titles = with_expensive_column(
        titles, "words", F.array_distinct(extract_content_words("title"))
    ).filter(F.size("words") > 0)
    titles = materialize(titles.withColumn("node", F.monotonically_increasing_id()))
    daily_counts = Lookup(
        titles.groupBy("post_date").agg(F.count("*").alias("day_titles")), ["post_date"]
    )
    scored = daily_counts.attach(titles.drop("words")).join(
        _run_pagerank(titles, iterations), "node"
    )
    return scored.select(
        "post_date", "title", (F.col("score") / F.col("day_titles")).alias("score")
    )


def _run_pagerank(titles: DataFrame, iterations: int) -> DataFrame:
    """Return each title's ``node`` and unnormalised PageRank ``score``, starting from a score of 1 per title."""
    title_words = titles.select(
        "post_date",
        "node",
        F.size("words").alias("n_words"),
        F.explode("words").alias("word"),
    )
    words = title_words.groupBy("post_date", "word").agg(F.count("*").alias("n_titles"))
    edges = Lookup(
        words.withColumn("word_id", F.monotonically_increasing_id()),
        ["post_date", "word"],
    ).attach(title_words)

    def build_propagation(source: str, target: str, degree_col: str) -> Propagation:
        return Propagation(
            edges.select(source, target, 1 / F.col(degree_col)).toDF(
                "source", "target", "weight"
            )
        )

    scores = titles.select("node", F.lit(1.0).alias("score"))
    with build_propagation("node", "word_id", "n_words") as to_words, build_propagation(
        "word_id", "node", "n_titles"
    ) as to_titles:
        for iteration in range(1, iterations + 1):
            scores = to_titles.push(to_words.push(scores)).withColumn(
                "score", 1 - DAMPING + DAMPING * F.col("score")
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores
