"""Stages that aggregate relevant posts into two-minute windows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.times import shift_time
from hustings.operators.digests import (
    WINDOW_SECONDS,
    POSTING_ORDER,
    aggregate_digests,
    with_window_start,
)
from hustings.operators.posts import is_late
from hustings.scale.lineage import cached
from hustings.sources.archive import TextArchive
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location
from hustings.sources.merge_table import MergeTable, keep_latest_revision
from hustings.sources.summary_store import SummaryStore
from hustings.streaming.runner import Batch, Streams

_DIGEST_SCHEMA = "window_start timestamp, n_posts bigint, n_late bigint, text string, revision bigint"
_PENDING_SCHEMA = "window_start timestamp, summarised boolean, revision bigint"

# A window stays open until one starting this many seconds later is seen, to allow for out-of-order files.
CLOSING_DELAY = 2 * WINDOW_SECONDS


def maintain_digests(
    streams: Streams, lines: DataFrame, location: Location
) -> MergeTable:
    """Maintain one digest per event-time window, and route late-arriving lines to a separate sink.

    Lines are stored in an archive rather than in streaming state. Each batch recomputes only the affected windows.
    """
    archive = TextArchive(location / "archive")
    late_sink = BatchFolder(location / "late", TextArchive.COLUMNS)
    table = MergeTable(
        location / "digests", _DIGEST_SCHEMA, keep_latest_revision("window_start")
    )

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows):
            archive.append(batch.name, batch.rows)
            late_sink.append(batch.name, batch.rows.filter(is_late()))
            window_lines = archive.read_intervals(batch.rows).withColumn(
                "line", F.when(~is_late(), F.col("line"))
            )
        digests = aggregate_digests(window_lines, POSTING_ORDER).withColumnRenamed(
            "n_skipped", "n_late"
        )
        table.merge(digests.withColumn("revision", F.lit(batch.id)), batch.id)

    streams.each_batch(
        "interval_digests",
        TextArchive.columns_of(with_window_start(lines, "created_at")),
        process_batch,
    )
    return table


class IntervalSummaries:
    """Archives lines by arrival-time window and summarises each window once it closes.

    Windows close only after the input backlog is drained. A late-arriving line reopens its window, whose record
    is then superseded under the same serial. ``summarise`` aggregates archived lines into one row per window with
    ``n_posts``, ``text`` and ``summary``.
    """

    def __init__(self, location: Location, summarise: Callable[[DataFrame], DataFrame]):
        self.store = SummaryStore(location / "records")
        self._archive = TextArchive(location / "archive")
        self._pending = MergeTable(
            location / "pending",
            _PENDING_SCHEMA,
            keep_latest_revision("window_start"),
            "summarised",
        )
        self._summarise = summarise

    def follow(
        self, streams: Streams, lines: DataFrame, feed_complete: bool = False
    ) -> None:
        """Start the stage. If ``feed_complete`` is true, the latest windows are closed too."""
        windowed_lines = TextArchive.columns_of(with_window_start(lines, "received_at"))
        streams.backlog_by_backlog(
            start=lambda backlog: backlog.each_batch(
                "interval_summaries", windowed_lines, self._take
            ),
            caught_up=lambda: self._close(feed_complete),
        )

    def _take(self, batch: Batch) -> None:
        with cached(batch.rows):
            self._mark(batch.rows, summarised=False)
            self._archive.append(batch.name, batch.rows)

    def _close(self, feed_complete: bool) -> None:
        windows_to_close = self._pending.read()
        if not feed_complete:
            cutoff = windows_to_close.agg(
                shift_time(F.max("window_start"), -CLOSING_DELAY)
            ).scalar()
            windows_to_close = windows_to_close.filter(F.col("window_start") <= cutoff)
        if not windows_to_close.isEmpty():
            self.store.update(
                self._summarise(self._archive.read_intervals(windows_to_close))
            )
            self._mark(windows_to_close, summarised=True)

    def _mark(self, windows: DataFrame, summarised: bool) -> None:
        status_columns = {
            "summarised": F.lit(summarised),
            "revision": F.lit(self._pending.next_batch_id()),
        }
        self._pending.merge(
            windows.select("window_start").distinct().withColumns(status_columns)
        )
