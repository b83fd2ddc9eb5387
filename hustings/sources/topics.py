"""Message topics backed by a folder or by Kafka.

A message has a ``msg_id``, a ``published_at`` timestamp and a ``value``. A topic may declare extra columns, such as
the source post of a message; these are carried as metadata and do not affect the payload format.
"""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location
from hustings.sources.tables import stream_files

_HEADER_KEY = "hustings"
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_OFFSET_BITS = 48


class Topic(Protocol):
    """The interface that jobs use to publish and consume messages."""

    def publish(self, batch_name: str, messages: DataFrame) -> None:
        """Publish a named batch of messages from the executors, adding ID and timestamp columns if missing."""

    def subscribe(self, since: datetime | None = None) -> DataFrame:
        """Stream messages starting at ``since``, or at the earliest message by default."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""


class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent: a retried batch is written exactly once."""

    def __init__(
        self, location: Location, schema: str, files_per_batch: int | None = None
    ):
        self._schema = schema
        self._files_per_batch = files_per_batch
        self._folder = BatchFolder(location, schema)

    def publish(self, batch_name: str, messages: DataFrame) -> None:
        self._folder.append(batch_name, _with_message_metadata(batch_name, messages))

    def subscribe(self, since: datetime | None = None) -> DataFrame:
        location = self._folder.location
        if not location.exists():
            location.make_folder()
        messages = stream_files(location, self._schema, self._files_per_batch)
        return (
            messages
            if since is None
            else messages.filter(F.col("published_at") >= F.lit(since))
        )

    def read(self) -> DataFrame:
        return self._folder.read()


class KafkaTopic:
    """A Kafka topic with at-least-once delivery: a retried batch is sent again. Requires Spark's Kafka connector.

    Columns other than ``value`` are serialized into one header. Messages from other producers lack this header, so
    their ID is derived from the partition and offset, and their timestamp comes from the broker.
    """

    def __init__(self, spark: SparkSession, brokers: str, name: str, schema: str):
        self._spark = spark
        self._name = name
        self._connection = {"kafka.bootstrap.servers": brokers}
        self._schema = StructType.fromDDL(schema)
        self._beside = StructType(
            [field for field in self._schema if field.name != "value"]
        )

    def publish(self, batch_name: str, messages: DataFrame) -> None:
        self.to_records(batch_name, messages).write.format("kafka").options(
            **self._connection, topic=self._name
        ).save()

    def subscribe(self, since: datetime | None = None) -> DataFrame:
        return self.from_records(
            self._spark.readStream.format("kafka")
            .options(**self.read_options(since))
            .load()
        )

    def read(self) -> DataFrame:
        return self.from_records(
            self._spark.read.format("kafka").options(**self.read_options()).load()
        )

    def read_options(self, since: datetime | None = None) -> dict[str, str]:
        """Return the connector options for reading from ``since``, or from the earliest offset by default."""
        options = {
            **self._connection,
            "subscribe": self._name,
            "includeHeaders": "true",
        }
        if since is None:
            return {**options, "startingOffsets": "earliest"}
        start_millis = str(int(since.timestamp() * 1000))
        return {
            **options,
            "startingTimestamp": start_millis,
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def to_records(self, batch_name: str, messages: DataFrame) -> DataFrame:
        """Serialize messages into the ``value`` and ``headers`` columns of the Kafka sink."""
        metadata = F.to_json(F.struct(*self._beside.names), _TIMESTAMP_OPTIONS).cast(
            "binary"
        )
        headers = F.array(
            F.struct(F.lit(_HEADER_KEY).alias("key"), metadata.alias("value"))
        )
        messages = _with_message_metadata(batch_name, messages).to(self._schema)
        return messages.select(F.col("value").cast("binary"), headers.alias("headers"))

    def from_records(self, records: DataFrame) -> DataFrame:
        """Deserialize Kafka source records into messages with the topic's schema."""
        header = F.get(
            F.filter("headers", lambda entry: entry["key"] == _HEADER_KEY), 0
        )["value"].cast("string")
        metadata = F.from_json(header, self._beside, _TIMESTAMP_OPTIONS)
        columns = {name: metadata[name] for name in self._beside.names}
        fallback_id = F.shiftleft(
            F.col("partition").cast("bigint"), _OFFSET_BITS
        ) + F.col("offset")
        columns["msg_id"] = F.coalesce(columns["msg_id"], fallback_id)
        columns["published_at"] = F.coalesce(
            columns["published_at"], F.col("timestamp")
        )
        columns["value"] = F.col("value").cast(self._schema["value"].dataType)
        return records.select(
            *[columns[name].alias(name) for name in self._schema.names]
        )


def _with_message_metadata(batch_name: str, messages: DataFrame) -> DataFrame:
    defaults = {
        "msg_id": F.xxhash64(F.lit(batch_name), F.monotonically_increasing_id()),
        "published_at": F.current_timestamp(),
    }
    return messages.select(
        "*",
        *[
            column.alias(name)
            for name, column in defaults.items()
            if name not in messages.columns
        ]
    )
