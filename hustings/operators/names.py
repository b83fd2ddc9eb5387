"""Extract names from posts with a capitalisation heuristic or a user-supplied NER model, and track daily trends."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.text import name_phrases
from hustings.functions.times import utc_date
from hustings.operators.tagging import Watchlist
from hustings.scale.ordering import top_k

Recogniser = Callable[[str], Sequence[str]]


def extract_names(
    lines: DataFrame, load_recogniser: Callable[[], Recogniser] | None = None
) -> DataFrame:
    """Extract each message's lower-cased name phrases with their ``position``, keeping duplicates.

    By default a name is a sequence of capitalised words. ``load_recogniser`` replaces that heuristic with a
    user-supplied model and is called once per task.
    """
    if load_recogniser is None:
        phrases = name_phrases("line")
    else:

        @F.pandas_udf("array<string>")
        def recognise_names(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            recogniser = load_recogniser()
            for texts in batches:
                yield texts.map(
                    lambda text: [name.lower() for name in recogniser(text)],
                    na_action="ignore",
                )

        phrases = recognise_names("line")
    exploded = lines.select("msg_id", F.posexplode(phrases).alias("index", "phrase"))
    return exploded.select("msg_id", (F.col("index") + 1).alias("position"), "phrase")


def find_trending_untracked_names(
    lines: DataFrame, watchlist: Watchlist, k: int = 10
) -> DataFrame:
    """Return each day's top ``k`` untracked multi-word names by day-over-day increase in message count."""
    phrase = F.explode(F.array_distinct(name_phrases("line"))).alias("phrase")
    phrases = lines.select(utc_date("published_at").alias("msg_date"), phrase)
    daily_counts = (
        phrases.where(F.col("phrase").contains(" "))
        .groupBy("msg_date", "phrase")
        .agg(F.count("*").alias("messages"))
    )
    untracked = watchlist.tag(daily_counts, "phrase").where(F.size("tags") == 0)
    previous_day_window = (
        Window.partitionBy("phrase")
        .orderBy(F.unix_date("msg_date"))
        .rangeBetween(-1, -1)
    )
    with_previous = untracked.withColumn(
        "previous", F.coalesce(F.sum("messages").over(previous_day_window), F.lit(0))
    )
    trending = with_previous.withColumn(
        "rise", F.col("messages") - F.col("previous")
    ).where(F.col("rise") > 0)
    ranked = top_k(trending, ["msg_date"], [F.desc("rise"), "phrase"], k)
    return ranked.select(
        "msg_date", "position", "phrase", "messages", "previous", "rise"
    )
