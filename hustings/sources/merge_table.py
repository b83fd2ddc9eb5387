"""A Parquet table that supports incremental upserts without a full rewrite on every batch."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.scale.ordering import first_per_group
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location

Transform = Callable[[DataFrame], DataFrame]

SMALL_SEGMENT_SETTING = "spark.hustings.smallSegmentBytes"
DEFAULT_SMALL_SEGMENT_BYTES = 8 * 1024 * 1024
# Segments are grouped into directories by last batch ID, so listing the active ones skips most of the history.
BATCHES_PER_DIRECTORY = 500


def keep_latest_revision(*keys: str) -> Transform:
    """Return an upsert merge function that keeps the row with the highest ``revision`` per key."""
    return lambda df: first_per_group(df, keys, [F.desc("revision")])


def sum_by_key(*keys: str) -> Transform:
    """Return a merge function for running totals that sums every non-key column per key."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


class _Segment(NamedTuple):
    """A segment holding the merged rows of batches ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.last - self.last % BATCHES_PER_DIRECTORY:012d}/{self.first:012d}_{self.last:012d}"


def _next_batch_id(segments: list[_Segment]) -> int:
    return segments[-1].last + 1 if segments else 0


class MergeTable:
    """A merge-on-read table with a custom merge function.

    ``merge_fn`` reduces any mix of existing and new rows to the current rows, for example the latest per key; its
    result must not depend on batch boundaries. A small table is fully compacted on every merge, leaving a single
    directory of final rows. A large table keeps a few segments, each larger than all newer ones combined, so write
    amplification is logarithmic. Segments are immutable: an interrupted merge leaves the last committed version
    readable. A row whose ``deleted`` column is true is a tombstone that hides its key until a full compaction.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        merge_fn: Transform,
        deleted: str | None = None,
    ):
        self._folder = BatchFolder(location, schema)
        self._resolve = merge_fn
        self._deleted = deleted
        self._small = int(
            location.spark.conf.get(
                SMALL_SEGMENT_SETTING, str(DEFAULT_SMALL_SEGMENT_BYTES)
            )
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with exactly the columns and types of the table schema."""
        return self._folder.conform(df)

    def next_batch_id(self) -> int:
        """Return the last merged batch ID plus one, or 0 for a new table."""
        return _next_batch_id(self._segments())

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``df`` as ``batch_id``, which defaults to the next ID. Already merged batches are skipped."""
        segments = self._segments()
        next_id = _next_batch_id(segments)
        batch_id = next_id if batch_id is None else batch_id
        if batch_id < next_id:
            return
        to_compact = self._due_for_rewrite(segments)
        df = self._folder.conform(df)
        if to_compact:
            df = df.unionByName(
                self._folder.read([segment.name for segment in to_compact])
            )
        segment = _Segment(to_compact[0].first if to_compact else batch_id, batch_id)
        merged = self._resolve(df)
        self._folder.append(
            segment.name, self._standing(merged) if to_compact == segments else merged
        )

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the current snapshot, applying the optional ``key_filter`` before rows are merged."""
        segments = self._segments()
        df = self._folder.read([segment.name for segment in segments])
        df = key_filter(df) if key_filter else df
        return (
            self.conform(self._standing(self._resolve(df))) if len(segments) > 1 else df
        )

    def superseded_paths(self) -> list[str]:
        """Return the segment paths that new readers no longer use, for a retention policy to expire."""
        all_segments = {
            segment
            for directory in self._folder.batch_names()
            for segment in self._on_shelf(directory)
        }
        return [
            self._folder.batch_location(segment.name).path
            for segment in sorted(all_segments - set(self._segments()))
        ]

    def _standing(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(self._deleted)) if self._deleted else df

    def _segments(self) -> list[_Segment]:
        """Return the active segments (those not compacted into a later one), oldest first."""
        active, min_covered_batch = [], math.inf
        for directory in reversed(self._folder.batch_names()):
            for segment in (
                self._on_shelf(directory) if int(directory) < min_covered_batch else ()
            ):
                if segment.last < min_covered_batch:
                    active.insert(0, segment)
                    min_covered_batch = segment.first
        return active

    def _on_shelf(self, directory: str) -> list[_Segment]:
        """Return the committed segments in ``directory``, newest first."""
        names = [
            name
            for name in self._folder.batch_location(directory).names()
            if name[0].isdigit()
        ]
        return sorted(
            (_Segment(*map(int, name.split("_"))) for name in names),
            key=lambda segment: -segment.last,
        )

    def _due_for_rewrite(self, segments: list[_Segment]) -> list[_Segment]:
        sizes = [
            self._folder.batch_location(segment.name).size() for segment in segments
        ]
        for index, size in enumerate(sizes):
            if size <= max(self._small, sum(sizes[index + 1 :])):
                return segments[index:]
        return []
