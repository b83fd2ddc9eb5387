"""An archive of relevant post text, laid out for efficient reads of individual intervals."""

from bisect import bisect_left, bisect_right
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.functions.times import utc_date
from hustings.scale.joins import Lookup
from hustings.sources.batch_folder import BatchFolder, empty_dataframe
from hustings.sources.files import Location

# Maximum number of intervals in an IN filter; larger requests use a time range filter and a semi join.
MAX_NAMED_INTERVALS = 500

_DAY_PREFIX = "day="


class TextArchive:
    """Stores lines as UTF-8 Parquet, sorted by interval, in ``day=DATE/FIRST_LAST_BATCH`` directories.

    FIRST and LAST are the start times, in epoch seconds, of the batch's first and last intervals that day. Reading
    an interval therefore lists one day, opens only the overlapping batches and scans only the matching row groups.

    A batch is committed atomically under ``_batches``, then moved to day partitions. A replay completes pending moves.
    """

    COLUMNS = "window_start timestamp, post_id bigint, created_at timestamp, received_at timestamp, line string"

    def __init__(self, location: Location):
        self._location = location
        self._stored = f"{self.COLUMNS}, second bigint"
        self._batches = BatchFolder(
            location / "_batches", f"{self._stored}, day date", partition_by=["day"]
        )

    @classmethod
    def columns_of(cls, lines: DataFrame) -> DataFrame:
        """Project ``lines`` onto the archive schema."""
        return lines.to(StructType.fromDDL(cls.COLUMNS))

    def append(self, batch_name: str, lines: DataFrame) -> None:
        """Append a streaming micro-batch."""
        self._batches.append(batch_name, _partition_by_interval(lines))
        self._file_by_day(batch_name)

    def backfill(self, lines: DataFrame) -> None:
        """Append only the ``lines`` that are not yet archived, so that rewriting an interval is idempotent."""
        missing = self.columns_of(lines)
        if existing_batches := self._batches.batch_names():
            self._file_by_day(existing_batches[-1])
            missing = missing.exceptAll(self.read_intervals(lines))
        self._file_by_day(self._batches.append_next(_partition_by_interval(missing)))

    def read(self) -> DataFrame:
        """Read all archived lines."""
        day_paths = [
            (self._location / name).path
            for name in self._location.names()
            if name.startswith(_DAY_PREFIX)
        ]
        return self.columns_of(self._read(day_paths))

    def read_intervals(self, intervals: DataFrame) -> DataFrame:
        """Read the lines whose ``window_start`` appears in ``intervals``."""
        # Safe to collect: the size is bounded by the time range, regardless of the number of lines.
        starts_by_day = (
            _with_epoch_second(intervals)
            .groupBy("day")
            .agg(F.sort_array(F.collect_set("second")))
            .collect()
        )
        paths = [
            path
            for day, seconds in starts_by_day
            for path in self._spanning(day, seconds)
        ]
        lines = self._read(paths)
        starts = [second for _, seconds in starts_by_day for second in seconds]
        if len(starts) <= MAX_NAMED_INTERVALS:
            return self.columns_of(lines.filter(F.col("second").isin(starts)))
        interval_lookup = Lookup(
            lines.sparkSession.createDataFrame(pa.table({"second": starts})), ["second"]
        )
        lines_in_range = lines.filter(F.col("second").between(min(starts), max(starts)))
        return self.columns_of(interval_lookup.attach(lines_in_range, "left_semi"))

    def _file_by_day(self, batch_name: str) -> None:
        day_bounds = (
            self._batches.read([batch_name])
            .groupBy("day")
            .agg(F.min("second"), F.max("second"))
        )
        for day, first, last in day_bounds.collect():
            day_dir = self._location / f"{_DAY_PREFIX}{day}"
            day_dir.make_folder()
            (
                self._batches.batch_location(batch_name) / f"{_DAY_PREFIX}{day}"
            ).rename_to(day_dir / f"{first}_{last}_{batch_name}")

    def _spanning(self, day: date, seconds: list[int]) -> list[str]:
        """Return the day's batch directories whose time range contains any of ``seconds``, which must be sorted."""

        def contains_any_start(name: str) -> bool:
            first, last, _ = name.split("_", 2)
            return bisect_left(seconds, int(first)) < bisect_right(seconds, int(last))

        day_dir = self._location / f"{_DAY_PREFIX}{day}"
        return [
            f"{day_dir.path}/{name}"
            for name in day_dir.names()
            if contains_any_start(name)
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        spark = self._location.spark
        if not paths:
            return empty_dataframe(spark, self._stored)
        return spark.read.schema(self._stored).parquet(*paths, recursiveFileLookup=True)


def _with_epoch_second(lines: DataFrame) -> DataFrame:
    """Add the window start's ``day`` and epoch ``second``. Unlike timestamps, integers always get Parquet statistics."""
    return lines.withColumns(
        {"day": utc_date("window_start"), "second": F.unix_seconds("window_start")}
    )


def _partition_by_interval(lines: DataFrame) -> DataFrame:
    """Range-partition lines so that consecutive intervals share a file and large intervals span multiple files."""
    partitioned = (
        _with_epoch_second(lines)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange("second", "origin")
    )
    return partitioned.sortWithinPartitions("day", "second")
