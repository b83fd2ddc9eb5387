"""Aggregate sentiment per tracked entity. Sentiment is classified per post and applies to every entity it mentions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.figures import total
from hustings.functions.labels import CLASSES, polarity
from hustings.functions.links import link_domain
from hustings.functions.times import utc_date
from hustings.operators.sentiment import Classifier
from hustings.operators.tagging import Watchlist, explode_tags


def classify_mentions(
    posts: DataFrame, watchlist: Watchlist, model: Classifier
) -> DataFrame:
    """Return one row per mention with its post's ``sentiment``. Only tagged posts are classified, once each."""
    return explode_tags(model.classify(watchlist.tag(posts).filter(F.size("tags") > 0)))


def count_by_sentiment(mentions: DataFrame) -> DataFrame:
    """Count mentions per entity, with one column per sentiment class."""
    return mentions.groupBy("entity").agg(*_class_counts())


def add_sentiment_counts(counts: DataFrame) -> DataFrame:
    """Sum multiple ``count_by_sentiment`` results per entity."""
    return counts.groupBy("entity").agg(*[F.sum(name).alias(name) for name in CLASSES])


def sentiment_board(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return one bar chart row per tracked entity and class, positioned in that order, with 0 for missing counts."""
    entity_counts = watchlist.complete(counts).withColumn(
        "entity_total", sum(F.col(name) for name in CLASSES)
    )
    unpivoted = entity_counts.unpivot(
        ["entity", "entity_total"], list(CLASSES), "sentiment", "n"
    )
    entity_index = F.array_position(watchlist.entity_array, F.col("entity")) - 1
    position = entity_index * len(CLASSES) + F.array_position(
        F.lit(list(CLASSES)), F.col("sentiment")
    )
    label = F.concat_ws("_", "entity", "sentiment").alias("label")
    return unpivoted.select(
        "entity",
        "sentiment",
        label,
        position.cast("int").alias("position"),
        "n",
        "entity_total",
    )


def compute_daily_trend(mentions: DataFrame) -> DataFrame:
    """Compute each entity's daily net sentiment (positive minus negative), unweighted and weighted by upvotes."""
    weight = F.greatest("score", F.lit(0))
    sign = polarity("sentiment").cast("int")
    return mentions.groupBy("entity", utc_date("created_at").alias("post_date")).agg(
        F.count("*").alias("posts"),
        *_class_counts(),
        (F.sum(sign) / F.count("*")).alias("net"),
        F.sum(weight).alias("total_weight"),
        F.try_divide(F.sum(sign * weight), F.sum(weight)).alias("weighted_net"),
    )


def aggregate_sentiment_by_domain(mentions: DataFrame) -> DataFrame:
    """Aggregate posts and upvotes per entity and linked domain, in total and by sentiment class."""
    class_upvotes = [
        total(F.when(F.col("sentiment") == name, F.col("score"))).alias(
            f"{name}_upvotes"
        )
        for name in CLASSES
    ]
    return mentions.groupBy("entity", link_domain("url").alias("domain")).agg(
        F.count("*").alias("posts"),
        total("score").alias("upvotes"),
        *_class_counts(),
        *class_upvotes,
    )


def _class_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment") == name).alias(name) for name in CLASSES]
