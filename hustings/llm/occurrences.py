"""Sort occurrences of lines, seeds or suffixes to annotate each with corpus-wide statistics for its content."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.corpus import KEY_COLUMNS, stored
from hustings.scale.joins import shuffle_partitions

# A content key is hot if its occurrences exceed 1 / SPLITS_PER_TASK of an average task's rows.
SPLITS_PER_TASK = 4
POSITION_COLUMNS = (*KEY_COLUMNS, "position")


def with_occurrence_stats(
    occurrences: DataFrame, content_columns: Sequence[str]
) -> DataFrame:
    """Add the ``first`` corpus position, ``n_documents`` and ``n_occurrences`` of each occurrence's content.

    ``occurrences`` must be materialized and contain non-null hashes in ``content_columns``, plus ``POSITION_COLUMNS``.
    It is range-partitioned by content with a secondary sort by document and position, so rows with the same content
    are contiguous and start with the first occurrence.

    Hot keys are salted by document and spread over many partitions to avoid skew. Their totals are pre-aggregated and
    broadcast, which is safe because there are at most ``SPLITS_PER_TASK`` hot keys per task.
    """
    skew_threshold = occurrences.count() // (
        SPLITS_PER_TASK * shuffle_partitions(occurrences.sparkSession)
    )
    hot_keys = stored(
        occurrences.groupBy(*content_columns)
        .count()
        .filter(F.col("count") > skew_threshold)
        .select(*content_columns)
    )
    hot_key_stats = stored(
        occurrences.join(F.broadcast(hot_keys), list(content_columns))
        .groupBy(*content_columns)
        .agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("_first"),
            F.count_distinct(*KEY_COLUMNS).alias("_documents"),
            F.count("*").alias("_occurrences"),
        )
    )
    # Include the input partition id in the salt so that copies of a heavily duplicated row are also spread out.
    salt = F.when(
        F.col("_occurrences").isNotNull(), F.xxhash64(*KEY_COLUMNS, "_origin")
    )
    partitioned = (
        occurrences.withColumn("_origin", F.spark_partition_id())
        .join(F.broadcast(hot_key_stats), list(content_columns), "left")
        .withColumn("_piece", salt)
        .repartitionByRange(*content_columns, "_piece")
        .sortWithinPartitions(*content_columns, "_piece", *POSITION_COLUMNS)
    )
    content_window = Window.partitionBy(*content_columns, "_piece")
    running_window = content_window.orderBy(*POSITION_COLUMNS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.withColumn(
        "_rank", F.dense_rank().over(content_window.orderBy(*KEY_COLUMNS))
    ).select(
        *occurrences.columns,
        F.coalesce(
            "_first", F.first(F.struct(*POSITION_COLUMNS)).over(running_window)
        ).alias("first"),
        F.coalesce("_documents", F.max("_rank").over(content_window)).alias(
            "n_documents"
        ),
        F.coalesce("_occurrences", F.count("*").over(content_window)).alias(
            "n_occurrences"
        ),
    )
