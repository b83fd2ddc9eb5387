"""The words, hashtags and handles associated with each tracked person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.figures import total
from hustings.functions.text import hashtags_and_handles, terms, extract_whole_words
from hustings.operators.mentions import count_tags_with_totals
from hustings.operators.tagging import Watchlist, explode_tags
from hustings.scale.ordering import top_k


def get_top_hashtags(posts: DataFrame, watchlist: Watchlist, k: int = 10) -> DataFrame:
    """Return each person's top ``k`` hashtags and top ``k`` handles by post count."""
    candidates = posts.filter(F.col("line").contains("#") | F.col("line").contains("@"))
    tagged = watchlist.tag(candidates).filter(F.size("tags") > 0)
    post_tags = tagged.select(
        "tags", F.explode(F.array_distinct(hashtags_and_handles("line"))).alias("tag")
    )
    counts = (
        explode_tags(post_tags)
        .groupBy("entity", "tag")
        .agg(F.count("*").alias("posts"))
    )
    counts = counts.withColumn(
        "kind", F.when(F.col("tag").startswith("#"), "hashtag").otherwise("handle")
    )
    ranked = top_k(counts, ["entity", "kind"], [F.desc("posts"), "tag"], k)
    return ranked.select("entity", "kind", "position", "tag", "posts")


def find_distinctive_terms(
    posts: DataFrame, watchlist: Watchlist, k: int = 20, min_posts: int = 3
) -> DataFrame:
    """Return each person's top ``k`` terms by the ratio of posts with and without the person, using add-one smoothing."""
    post_terms = watchlist.tag(posts).select(
        "tags", F.explode(F.array_distinct(terms("line"))).alias("term")
    )
    counts = count_tags_with_totals(post_terms, "term").filter(
        F.col("posts") >= min_posts
    )
    counts = counts.withColumns(
        {
            "with_entity": F.col("posts"),
            "without_entity": F.col("all_posts") - F.col("posts"),
        }
    )
    scored = counts.withColumn(
        "ratio", (F.col("with_entity") + 1) / (F.col("without_entity") + 1)
    )
    ranked = top_k(scored, ["entity"], [F.desc("ratio"), "term"], k)
    return ranked.select(
        "entity", "position", "term", "with_entity", "without_entity", "ratio"
    )


def find_substring_matches(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Find longer words that contain a person's keyword as a substring, with their post counts and total upvotes."""
    post_words = watchlist.relevant(posts).select(
        "score", F.explode(F.array_distinct(extract_whole_words("line"))).alias("word")
    )
    words = post_words.groupBy("word").agg(
        F.count("*").alias("posts"), total("score").alias("upvotes")
    )
    # On a single word, a whole-word match is an exact match.
    matches = watchlist.tag(
        watchlist.mentions(words, "word"), "word", whole_word=True, name="exact"
    )
    return matches.filter(~F.array_contains("exact", F.col("entity"))).select(
        "entity", "word", "posts", "upvotes"
    )
