"""Start, chain and await the streaming stages of a job."""

import threading
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hustings.functions.times import MICROS_PER_SECOND
from hustings.scale.joins import shuffle_partitions
from hustings.scale.lineage import cached, new_scratch_path
from hustings.session import configured
from hustings.sources.files import Location
from hustings.sources.merge_table import MergeTable

TRIGGER_INTERVAL = "5 seconds"
# Every state store partition writes files in every micro-batch, so cap the partition count when state is small.
SMALL_STATE_PARTITIONS = 4

_EARLIEST = -(2**63)
# A query copies the session config on startup and must not pick up another query's overrides.
_start_lock = threading.RLock()


class Batch(NamedTuple):
    """One micro-batch. After a restart it is replayed with the same rows, ``id`` and ``name``."""

    rows: DataFrame
    id: int
    name: str


Handler = Callable[[Batch], None]


class Streams:
    """Manages a job's streaming stages, each of which resumes from its own checkpoint.

    With ``follow``, stages run concurrently until one is stopped or fails. Otherwise they process the available input
    and terminate. Exiting the ``with`` block awaits termination and stops the remaining stages on any error.
    """

    def __init__(
        self,
        checkpoints: Location,
        follow: bool = True,
        interval: str = TRIGGER_INTERVAL,
    ):
        self.checkpoints = checkpoints
        self.follow = follow
        self._trigger = (
            {"processingTime": interval} if follow else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def remember(self, name: str, value: int) -> int:
        """Return the value stored under ``name``, persisting ``value`` alongside the checkpoints on first use."""
        value_dir = self.checkpoints / name
        if not value_dir.names():
            (value_dir / str(value)).make_folder()
        return int(value_dir.names()[0])

    def run_id(self, stage: str) -> int:
        """Return the stage's first start time, which distinguishes its running totals from other deployments'."""
        return self.remember(f"{stage}_run", time.time_ns() // 1000)

    def starting_point(self, reader: str, since: datetime | None) -> datetime | None:
        """Return the initial subscription time of ``reader``, or None for the earliest message. Stable across restarts."""
        micros = self.remember(
            f"{reader}_since",
            (
                _EARLIEST
                if since is None
                else round(since.timestamp() * MICROS_PER_SECOND)
            ),
        )
        return (
            None
            if micros == _EARLIEST
            else datetime.fromtimestamp(micros / MICROS_PER_SECOND, timezone.utc)
        )

    def each_batch(
        self, stage: str, df: DataFrame, handler: Handler, output_mode: str = "append"
    ) -> None:
        """Start a stage that passes every micro-batch to ``handler``, which must be idempotent on replay."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(Batch(batch_df, batch_id, f"{stage}-{batch_id:012d}"))

        self._start(
            stage, df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
        )

    def aggregate(
        self,
        stage: str,
        totals: DataFrame,
        handler: Handler,
        output_mode: str,
        small_state: bool = False,
    ) -> None:
        """Run ``each_batch`` on a streaming aggregation. Set ``small_state`` if it is keyed only by entity and time."""

        def materialize_and_handle(batch: Batch) -> None:
            # Evaluating the batch commits state. Force that once, since a handler may skip it on replay or do it twice.
            with cached(batch.rows):
                batch.rows.count()
                handler(batch)

        spark = totals.sparkSession
        with _start_lock:
            small_state_conf = {
                "spark.sql.shuffle.partitions": str(
                    min(shuffle_partitions(spark), SMALL_STATE_PARTITIONS)
                )
            }
            with configured(spark, small_state_conf if small_state else {}):
                self.each_batch(stage, totals, materialize_and_handle, output_mode)

    def merge_into(self, stage: str, df: DataFrame, table: MergeTable) -> MergeTable:
        """Start a stage that merges every micro-batch into ``table``."""
        self.each_batch(
            stage, table.conform(df), lambda batch: table.merge(batch.rows, batch.id)
        )
        return table

    def to_table(
        self,
        stage: str,
        df: DataFrame,
        table: Location,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Start a stage that appends to a Parquet table using Spark's built-in exactly-once file sink."""
        self._start(
            stage,
            df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", table.path),
        )

    def backlog_by_backlog(
        self, start: Callable[["Streams"], None], caught_up: Callable[[], None]
    ) -> None:
        """Process all available input with the stages launched by ``start``, then call ``caught_up``.

        In follow mode this repeats on every trigger. A single micro-batch cannot tell whether more input is pending.
        """

        def drain_backlog(*_args: object) -> None:
            with Streams(self.checkpoints, follow=False) as backlog_streams:
                start(backlog_streams)
            caught_up()

        if not self.follow:
            return drain_backlog()
        spark = self.checkpoints.spark
        ticks = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        self._start_at(
            new_scratch_path(spark), ticks.writeStream.foreachBatch(drain_backlog)
        )

    def hand_over(self) -> None:
        """Await running stages unless in follow mode. Call before starting a downstream stage so it sees all their output."""
        if not self.follow:
            for query in self._queries:
                query.awaitTermination()

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, exc_type: type | None, *_exc_info: object) -> None:
        try:
            if exc_type is None:
                self.hand_over()
                while self._queries and not any(
                    query.awaitTermination(1) for query in self._queries
                ):
                    continue
        finally:
            for query in self._queries:
                query.stop()

    def _start(self, stage: str, writer: DataStreamWriter) -> None:
        self._start_at((self.checkpoints / stage).path, writer)

    def _start_at(self, checkpoint: str, writer: DataStreamWriter) -> None:
        with _start_lock:
            self._queries.append(
                writer.option("checkpointLocation", checkpoint)
                .trigger(**self._trigger)
                .start()
            )
