"""The context shared by all jobs: inputs, output folder and settings."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hustings.operators.model_summaries import Summariser
from hustings.operators.names import Recogniser
from hustings.operators.posts import FEED_START, filter_new_posts, with_line
from hustings.operators.rankings import MAIN_COMMUNITY
from hustings.operators.sentiment import LONG_TEXT_FACTOR
from hustings.operators.tagging import Watchlist
from hustings.scale.lineage import new_scratch_path
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location
from hustings.sources.tables import SCHEMAS, Folders, Tables
from hustings.sources.topics import FolderTopic, KafkaTopic, Topic
from hustings.streaming.runner import TRIGGER_INTERVAL, Streams

TEXT_MESSAGE_SCHEMA = "msg_id bigint, published_at timestamp, value string"
SECOND_WEEK = FEED_START + timedelta(weeks=1)


@dataclass(frozen=True)
class Settings:
    """Job configuration. Each job ignores the settings that do not apply to it."""

    output: str | None = None
    """The folder for topics, tables and checkpoints. Reuse it to resume; defaults to a new scratch folder."""

    follow: bool = False
    """Whether streams run indefinitely. If False, they process the available input and the job returns its result."""

    trigger: str = TRIGGER_INTERVAL
    """The trigger interval used to poll the input when ``follow`` is set."""

    files_per_batch: int | None = None
    """The maximum number of input files per micro-batch; by default batches are sized to the cluster."""

    brokers: str | None = None
    """Kafka bootstrap servers. If unset, topics are backed by folders."""

    feed_start: datetime = FEED_START
    """The live feed skips posts created before this time."""

    feed_complete: bool = True
    """Whether the input ends with this run, so that the latest intervals can be summarised too."""

    from_latest: bool = False
    """Whether a new stage skips messages published before ``subscribe_at``, instead of reading the whole topic."""

    subscribe_at: datetime = SECOND_WEEK
    """The starting timestamp for a new consumer when ``from_latest`` is set."""

    summary_runs: tuple[datetime | None, ...] = (SECOND_WEEK, None, None)
    """One cutoff per run that appends summary records. A run reads the posts received before it, or all if None."""

    community: str = MAIN_COMMUNITY
    """The community whose top posts are tracked."""

    model: str | None = None
    """A saved linear or kernel sentiment model to use instead of training one."""

    long_text_factor: float | None = LONG_TEXT_FACTOR
    """Training texts longer than this multiple of the typical length are down-weighted. None weights all equally."""

    csv: str | None = None
    """Labelled CSV files to use instead of the ``labeled_files`` table."""

    summariser: Summariser | None = None
    """A language model that generates the summaries."""

    load_recogniser: Callable[[], Recogniser] | None = None
    """Loads a named-entity recognition model to use instead of the capitalisation heuristic."""


DEFAULT_SETTINGS = Settings()


class Job:
    """Context for one job run over the tables in ``input_dir`` and any topics other jobs published to its output."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: Folders,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self.tables = Tables(spark, input_dir, *filter(None, [settings.output]))

    @cached_property
    def output(self) -> Location:
        return Location(
            self.spark, self.settings.output or new_scratch_path(self.spark)
        )

    @cached_property
    def watchlist(self) -> Watchlist:
        return Watchlist.from_table(self.tables.read("tracked_keywords"))

    def posts(self, table: str = "submissions") -> DataFrame:
        """Read stored submissions or readings and add the ``line`` column."""
        return with_line(self.tables.read_for_text_work(table))

    def relevant_posts(self) -> DataFrame:
        """Return the stored submissions that mention anyone on the watchlist."""
        return self.watchlist.relevant(self.posts())

    def arriving(self, table: str) -> DataFrame:
        """Read a table's existing and new rows as a stream."""
        return self.tables.stream(table, self.settings.files_per_batch)

    def arriving_posts(self, table: str = "submissions") -> DataFrame:
        """Stream submissions or readings and add the ``line`` column."""
        return with_line(
            self.tables.stream_for_text_work(table, self.settings.files_per_batch)
        )

    def live_feed(self) -> DataFrame:
        """Stream the submissions created since ``feed_start``."""
        return filter_new_posts(self.arriving_posts(), self.settings.feed_start)

    def input_topic(self, name: str) -> Topic:
        """Return a topic to read. With ``follow``, a missing topic is awaited from another job in the output folder."""
        if self.settings.brokers or (
            self.settings.follow and not self.tables.has(name)
        ):
            return self.output_topic(name)
        return FolderTopic(
            self.tables.locate(name), SCHEMAS[name], self.settings.files_per_batch
        )

    def subscribe(self, name: str, consumer: str) -> DataFrame:
        """Stream an input topic from the consumer's starting position: the earliest message, unless ``from_latest``."""
        start_time = self.settings.subscribe_at if self.settings.from_latest else None
        return self.input_topic(name).subscribe(
            self.streams().starting_point(consumer, start_time)
        )

    def messages(self, name: str) -> DataFrame:
        """Read all messages in an input topic as a batch."""
        return (
            self.input_topic(name).read()
            if self.settings.brokers
            else self.tables.read_for_text_work(name)
        )

    def output_topic(self, name: str, *extra_columns: str) -> Topic:
        """Return a topic to publish to, with ``extra_columns`` added to its schema. Other jobs can consume it."""
        schema = ", ".join([SCHEMAS.get(name, TEXT_MESSAGE_SCHEMA), *extra_columns])
        if self.settings.brokers:
            return KafkaTopic(self.spark, self.settings.brokers, name, schema)
        return FolderTopic(self.output / name, schema, self.settings.files_per_batch)

    def quarantine(self, topic: str, consumer: str) -> BatchFolder:
        """Return the dead-letter folder for messages from ``topic`` that ``consumer`` could not parse."""
        return BatchFolder(self.output / "quarantine" / consumer, SCHEMAS[topic])

    def streams(self) -> Streams:
        return Streams(
            self.output / "checkpoints", self.settings.follow, self.settings.trigger
        )
