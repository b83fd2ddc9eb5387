"""Spark session configuration tuned for these jobs. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings, fixed at application startup.
APPLICATION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each streaming query runs in its own session; these two settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if the deployment has not already set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no statistics for the default legacy INT96 type, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Starting a streaming stage that is already running must fail rather than silently stop the active run.
    "spark.sql.streaming.stopActiveRunOnRestart": "false",
}

# Queries planned with this setting delete their shuffle files on completion instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Collect sets with a single sort. With many small groups, ObjectHashAggregate falls back early and holds two sorters.
SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def build_session(
    app_name: str = "hustings", settings: dict[str, str] | None = None
) -> SparkSession:
    """The running session, or a new one. The master and ``spark.checkpoint.dir`` are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**APPLICATION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
