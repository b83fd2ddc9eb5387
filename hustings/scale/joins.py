"""Many-to-one joins that broadcast when the measured table size allows, and otherwise salt hot keys."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from hustings.scale.lineage import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.hustings.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS_SETTING = "spark.hustings.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 2_000
# Shards are hash-partitioned, so several per task are needed to balance the load.
SHARDS_PER_TASK = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast table, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def hot_key_limit(spark: SparkSession) -> int:
    """Return the row count above which a key is considered too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


class HotKeys:
    """Detects and salts skewed join keys on the many side of a many-to-one join.

    Each hot key is sharded in proportion to its row count, and its matching lookup row is replicated to every shard.
    Other keys join as usual; each is within the hot key limit or has at most ``1 / MAX_HOT_KEYS`` of the rows.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        # Cast before hashing: the hash depends on the data type, which may differ between the two sides.
        self._key = F.xxhash64(
            *[F.col(name).try_cast(rows.schema[name].dataType) for name in on]
        )
        limit = hot_key_limit(rows.sparkSession)
        partitions = shuffle_partitions(rows.sparkSession)
        counts = (
            rows.groupBy(self._key.alias("key"))
            .agg(F.count("*").alias("rows"))
            .filter(F.col("rows") > limit)
        )
        hot_keys = counts.orderBy(F.desc("rows"), "key").limit(MAX_HOT_KEYS).collect()
        self._shards_of = {
            row.key: SHARDS_PER_TASK * min(partitions, math.ceil(row.rows / limit))
            for row in hot_keys
        }
        self.join_columns = [*on, "_salt"] if self else list(on)

    def __bool__(self) -> bool:
        return bool(self._shards_of)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt the many side by source partition id, which also distributes exact duplicates."""
        return (
            rows.withColumn("_salt", F.spark_partition_id() % self._shards)
            if self
            else rows
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row of the lookup side once per salt value of its key."""
        return (
            table.withColumn("_salt", F.explode(F.sequence(F.lit(0), self._shards - 1)))
            if self
            else table
        )

    @cached_property
    def _shards(self) -> Column:
        keys = list(self._shards_of)
        shard_counts = F.map_from_arrays(
            F.lit(keys), F.lit(list(self._shards_of.values()))
        )
        return F.when(self._key.isin(keys), shard_counts[self._key]).otherwise(1)


class Lookup:
    """A materialized lookup table with one row per key, whose measured size determines the join strategy."""

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.on = list(on)
        self.table, metrics = materialize_with_metrics(
            table, rows=F.count("*"), bytes=F.sum(_estimate_row_bytes(table))
        )
        self.row_count: int = metrics["rows"]
        self.fits_broadcast: bool = (metrics["bytes"] or 0) <= broadcast_limit(
            table.sparkSession
        )

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``rows``, which may be arbitrarily skewed."""
        if self.fits_broadcast:
            return rows.join(F.broadcast(self.table), self.on, how)
        return salted_join(rows, self.table, self.on, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join ``rows`` to a large ``table`` with one row per key, salting hot keys. Scans ``rows`` twice."""
    hot_keys = HotKeys(rows, on)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(table).hint("merge"), hot_keys.join_columns, how)
        .drop("_salt")
    )


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, joining on all columns of ``keys``."""
    return (
        rows
        if keys.isEmpty()
        else Lookup(keys.distinct(), keys.columns).attach(rows, "left_anti")
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    row_bytes = F.lit(8 * (len(table.columns) + 1)).cast("bigint")
    for field in table.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += F.coalesce(
                F.octet_length(table[field.name].cast("string")), F.lit(0)
            )
    return row_bytes
