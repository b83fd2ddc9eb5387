"""Ranks, running totals and exact quantiles that avoid processing a skewed group in a single task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hustings.functions.evaluation import as_column
from hustings.scale.joins import HotKeys, hot_key_limit
from hustings.scale.lineage import materialize_with_metrics

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows of a skewed group.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_group(df: DataFrame, by: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, by, order_by, 1).drop("position")


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the min and max of ``time_col`` as literals, which unlike a subquery allow predicate pushdown."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return F.timestamp_micros(F.lit(min_micros).cast("bigint")), F.timestamp_micros(
        F.lit(max_micros).cast("bigint")
    )


class RunningAggregate(NamedTuple):
    """An associative running aggregate: its input, aggregate function and merge function for partial results."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Build a running sum that ignores nulls."""
    return RunningAggregate(
        as_column(value), F.sum, lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Build a running maximum that ignores nulls."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def add_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    aggregates: dict[str, RunningAggregate],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per group, sorted by ``order_by`` and including the current row if ``inclusive``.

    Uses a regular window unless a group is too large for one task, in which case it uses a partitioned prefix scan.
    """
    if not by:
        return add_running_aggregates(
            df.withColumn("_table", F.lit(0)),
            ["_table"],
            order_by,
            aggregates,
            inclusive,
        ).drop("_table")
    values_df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    values_df, metrics = materialize_with_metrics(values_df, rows=F.count("*"))
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    if metrics["rows"] > hot_key_limit(df.sparkSession) and HotKeys(values_df, by):
        return _scan_by_range_partition(values_df, by, order_by, aggregates, frame)
    return values_df.withColumns(
        _build_window_aggregates(
            aggregates, Window.partitionBy(*by).orderBy(*order_by).rowsBetween(*frame)
        )
    )


def _scan_by_range_partition(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    aggregates: dict[str, RunningAggregate],
    frame: tuple[int, int],
) -> DataFrame:
    """Run a prefix scan within each range partition, then merge in each group's aggregate from earlier partitions.

    Only a partition's first group can start in an earlier one, so there is at most one offset row per partition,
    always few enough to broadcast. The source partition id breaks ties, so duplicate rows can be split up too.
    """
    sort_keys = [*by, *order_by, "_origin"]
    partitioned, metrics = materialize_with_metrics(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        ),
        last_range=F.max("_range"),
    )
    keys = ["_range", *by]
    local_scan = partitioned.withColumns(
        _build_window_aggregates(
            aggregates, Window.partitionBy(*keys).orderBy("_row").rowsBetween(*frame)
        )
    )
    if not metrics["last_range"]:
        return local_scan.select(*df.columns)

    totals = partitioned.groupBy(*keys).agg(
        *[agg.fold(F.col(name)).alias(name) for name, agg in aggregates.items()]
    )
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.withColumns(
        {
            **_build_window_aggregates(aggregates, preceding),
            "_earlier": F.count("*").over(preceding),
        }
    )
    offsets = offsets.filter(F.col("_earlier") > 0).toDF(
        *[f"_carried_{name}" for name in offsets.columns]
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_carried_{key}")) for key in keys]
    merged_cols = {
        name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    return (
        local_scan.join(F.broadcast(offsets), join_condition, "left")
        .withColumns(merged_cols)
        .select(*df.columns)
    )


def _build_window_aggregates(
    aggregates: dict[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg.fold(F.col(name)).over(window) for name, agg in aggregates.items()
    }


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, or across the whole table if ``by`` is empty."""
    return add_running_aggregates(df, by, order_by, {output_col: running_sum(F.lit(1))})


def order_statistics(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_col: str,
    ranks: dict[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the k-th smallest values of each group with non-null values; ``ranks`` maps the group size to each k.

    ``histogram`` holds the count for each group and value, and is scanned twice. Group sizes are propagated from a
    header row that sorts first, which avoids a potentially skewed join.
    """
    counts = histogram.filter(F.col(value_col).isNotNull()).select(
        *by, value_col, F.col(count_col).alias("_equal")
    )
    headers = counts.groupBy(*by).agg(F.sum("_equal").alias("_header"))
    entries = counts.unionByName(headers, allowMissingColumns=True).fillna(
        0, ["_equal", "_header"]
    )
    totals = {"_up_to": running_sum("_equal"), "_size": running_sum("_header")}
    ranked = add_running_aggregates(entries, by, [F.asc_nulls_first(value_col)], totals)
    rank_conditions = {
        name: F.col("_up_to") >= rank_fn(F.col("_size"))
        for name, rank_fn in ranks.items()
    }
    return ranked.groupBy(*by).agg(
        *[
            F.min(F.when(cond, F.col(value_col))).alias(name)
            for name, cond in rank_conditions.items()
        ]
    )
