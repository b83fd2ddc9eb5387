"""Offline extractive summarisation of post text."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.figures import total
from hustings.functions.text import extract_content_words, sentences
from hustings.operators.digests import ARRIVAL_ORDER, aggregate_digests
from hustings.scale.joins import Lookup, hot_key_limit, shuffle_partitions
from hustings.scale.lineage import materialize, materialize_with_metrics
from hustings.scale.ordering import top_k

SUMMARY_SENTENCES = 3

_INTERVAL_KEYS = ("window_start",)
_CHUNK_KEYS = ("window_start", "piece_no")
# Minimum word length plus one separator, used to convert a limit on word rows into a limit on characters.
_CHARACTERS_PER_WORD = 5
# Exploding text to one row per word multiplies its size, so it may need more tasks than a normal shuffle.
_TASKS_PER_PARTITION = 4


def rank_sentences(
    lines: DataFrame, k: int = SUMMARY_SENTENCES, by: Sequence[str] = _INTERVAL_KEYS
) -> DataFrame:
    """Return the top ``k`` distinct sentences per interval, scored by word frequency following Luhn (1958).

    A word's weight is its frequency in the interval (or other ``by`` group), and a sentence's score is the sum of the
    weights of its distinct words. Lines are shuffled before being exploded, so words are counted within a partition.
    A group too large for one task is split into shards, whose word counts and top sentences are then merged.
    """
    lines, num_partitions = _assign_shards(lines, by)
    shard_keys = [*by, "shard"]
    other_shard_counts = _count_words_in_other_shards(
        _explode_words(lines.filter(F.col("shards") > 1), by, num_partitions), by
    )
    # Both sides are co-partitioned, so the union keeps each shard in a single partition.
    word_counts = _explode_words(lines, by, num_partitions).unionByName(
        other_shard_counts.repartition(num_partitions, *shard_keys),
        allowMissingColumns=True,
    )
    candidates = _top_k_distinct(
        _score_sentences(word_counts, shard_keys), shard_keys, k
    )
    return _top_k_distinct(candidates, by, k)


def extractive_summaries(lines: DataFrame, k: int = SUMMARY_SENTENCES) -> DataFrame:
    """Return each interval's digest with a ``summary`` of its top ``k`` sentences, separated by newlines."""
    return _with_summary(
        aggregate_digests(lines, ARRIVAL_ORDER),
        rank_sentences(lines, k),
        _INTERVAL_KEYS,
    )


def summarise_pieces(pieces: DataFrame, k: int = SUMMARY_SENTENCES) -> DataFrame:
    """Replace each chunk's ``text`` with a ``summary`` of its top sentences, excluding those with no content words."""
    pieces = materialize(pieces)
    ranked = rank_sentences(pieces.withColumnRenamed("text", "line"), k, _CHUNK_KEYS)
    return _with_summary(
        pieces.drop("text"), ranked.filter(F.col("score") > 0), _CHUNK_KEYS
    )


def _with_summary(df: DataFrame, ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    sorted_sentences = F.sort_array(F.collect_list(F.struct("position", "sentence")))[
        "sentence"
    ]
    summaries = ranked.groupBy(*by).agg(
        F.array_join(sorted_sentences, "\n").alias("summary")
    )
    return df.join(summaries, list(by), "left").fillna("", ["summary"])


def _assign_shards(lines: DataFrame, by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the lines with a ``shard`` id and their group's ``shards`` count, plus the number of partitions to use."""
    chars_per_shard = _CHARACTERS_PER_WORD * hot_key_limit(lines.sparkSession)
    total_chars = total(F.char_length("line"))
    keyed = lines.select(
        *by,
        "line",
        F.xxhash64(*by).alias("_group"),
        F.monotonically_increasing_id().alias("_row")
    )
    keyed, metrics = materialize_with_metrics(keyed, length=total_chars)
    shard_counts = keyed.groupBy("_group").agg(
        F.least(F.ceil(total_chars / chars_per_shard), F.count("line")).alias("shards")
    )
    with_shard_counts = (
        Lookup(shard_counts.filter(F.col("shards") > 1), ["_group"])
        .attach(keyed, "left")
        .fillna(1, ["shards"])
    )
    sharded = with_shard_counts.select(
        *by, "line", "shards", F.pmod(F.xxhash64("_row"), "shards").alias("shard")
    )
    num_partitions = min(
        math.ceil(metrics["length"] / chars_per_shard),
        _TASKS_PER_PARTITION * shuffle_partitions(lines.sparkSession),
    )
    return sharded, max(num_partitions, 1)


def _explode_words(
    lines: DataFrame, by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Explode lines into one row per ``word`` occurrence with its sentence ``id``, partitioned by shard.

    Only a sentence's first row holds its text, which avoids sorting a copy of a long sentence for every word. A
    sentence with no content words still produces one row. Rows with a null word or group key have ``uses`` set to 0.
    """
    sentences_df = lines.repartition(num_partitions, *by, "shard").select(
        *by, "shard", F.explode(sentences("line")).alias("sentence")
    )
    sentences_df = sentences_df.withColumns(
        {
            "id": F.monotonically_increasing_id(),
            "words": extract_content_words("sentence"),
        }
    )
    exploded_words = F.inline(F.arrays_zip("words", F.array("sentence"))).alias(
        "word", "sentence"
    )
    is_occurrence = reduce(
        operator.and_, [F.col(name).isNotNull() for name in (*by, "word")]
    )
    return sentences_df.select(*by, "shard", "id", exploded_words).withColumn(
        "uses", is_occurrence.cast("bigint")
    )


def _count_words_in_other_shards(
    word_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """For each word in a shard, count its occurrences (``uses``) in the group's other shards."""
    local_counts = word_counts.groupBy(*by, "shard", "word").agg(
        F.sum("uses").alias("uses")
    )
    group_total = F.sum("uses").over(Window.partitionBy("word", *by))
    return local_counts.withColumn("uses", group_total - F.col("uses")).filter(
        F.col("uses") > 0
    )


def _score_sentences(word_counts: DataFrame, shard_keys: Sequence[str]) -> DataFrame:
    """Compute the ``score`` of each ``sentence``. Rows with a null sentence ``id`` only contribute to word weights."""
    word_window = Window.partitionBy("word", *shard_keys).orderBy("id")
    weight = F.sum("uses").over(
        word_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_duplicate = F.lag("id").over(word_window) == F.col("id")
    weighted = word_counts.withColumn(
        "weight", F.when(is_duplicate, 0).otherwise(weight)
    ).filter(F.col("id").isNotNull())
    score = F.sum("weight").over(Window.partitionBy("id", *shard_keys))
    return weighted.select(*shard_keys, "sentence", score.alias("score")).filter(
        F.col("sentence").isNotNull()
    )


def _top_k_distinct(scored: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` distinct sentences. Duplicates sort adjacently, so one sort both deduplicates and ranks."""
    sort_order = [F.desc("score"), "sentence"]
    with_previous = scored.withColumn(
        "previous", F.lag("sentence").over(Window.partitionBy(*by).orderBy(*sort_order))
    )
    deduplicated = with_previous.filter(
        ~F.col("sentence").eqNullSafe(F.col("previous"))
    )
    return top_k(deduplicated, by, sort_order, k).select(
        *by, "position", "sentence", "score"
    )
