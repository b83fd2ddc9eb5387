"""Intermediate results that outlive a lost executor, kept under ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hustings-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/hustings-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``. Use for results that are reused or contain generated ids."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute table-level numeric metrics in the same pass."""
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    # Observe by name: in Spark 4.1, an Observation object makes the session's fitted MLlib models unserialisable.
    observed_df = rows.observe("measures", *metric_exprs)
    materialized_df = materialize(observed_df)
    observed_metrics = (
        observed_df._jdf.queryExecution().observedMetrics().get("measures")
    )
    if observed_metrics.isDefined():
        return materialized_df, {
            name: observed_metrics.get().get(index)
            for index, name in enumerate(metrics)
        }
    # Spark reports no observed metrics when the optimizer proves that the plan is empty.
    return materialized_df, materialized_df.agg(*metric_exprs).first().asDict()


def materialize_to_storage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of ``materialize`` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which every self-join squares. Parquet files report actual sizes.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
