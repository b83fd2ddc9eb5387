"""Batch and streaming readers for the input tables, with explicit schemas."""

import posixpath
from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hustings.functions.payloads import UNLIMITED_STRING_OPTIONS
from hustings.sources.files import Location

_POST_COLUMNS = "community string, title string, selftext string, url string, score bigint, num_comments bigint"
_MESSAGE_COLUMNS = "msg_id bigint, published_at timestamp"
# Oversized snapshots are split across messages; records_before is a part's offset and is optional for unsplit ones.
_SNAPSHOT_SCHEMA = (
    f"{_MESSAGE_COLUMNS}, run_id bigint, records_before bigint, value string"
)
ANNOTATIONS_TYPE = "array<struct<start:int,phrase:string,kind:string>>"

SCHEMAS = {
    "submissions": f"post_id bigint, created_at timestamp, received_at timestamp, {_POST_COLUMNS}, parent_id bigint",
    "post_readings": f"post_id bigint, created_at timestamp, fetched_at timestamp, {_POST_COLUMNS}",
    "line_messages": f"{_MESSAGE_COLUMNS}, value binary",
    "hot_post_messages": f"{_MESSAGE_COLUMNS}, value string",
    "line_envelopes": f"{_MESSAGE_COLUMNS}, value string",
    "post_envelopes": f"{_MESSAGE_COLUMNS}, value string",
    "engagement_snapshots": _SNAPSHOT_SCHEMA,
    "domain_snapshots": _SNAPSHOT_SCHEMA,
    "labeled_texts": "text_id bigint, clean_text string, sentiment string",
    "labeled_files": "file_id bigint, file_name string, content string",
    "annotated_texts": f"text_id bigint, text string, marks {ANNOTATIONS_TYPE}",
    "tracked_keywords": "entity string, keyword string",
    "prompt_templates": "template_id bigint, template string",
}

Folders = str | PathLike | Sequence[str | PathLike]

_MIB = 1024 * 1024
_MIN_BYTES_PER_TASK = _MIB // 4
_SMALL_TABLE_BYTES = 256 * _MIB
_SMALL_TABLE_FILES = 16
_BATCH_BYTES_PER_CORE = 256 * _MIB


class Tables:
    """Reads tables from one or more folders, each a file or folder named ``name``, ``name.parquet`` or ``name.json``."""

    def __init__(self, spark: SparkSession, folders: Folders, *fallbacks: str):
        self.spark = spark
        self._folders = [
            *([folders] if isinstance(folders, (str, PathLike)) else folders),
            *fallbacks,
        ]

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def locate(self, name: str) -> Location:
        """Return the table's location in the first folder that contains it."""
        if location := self._find(name):
            return location
        raise FileNotFoundError(
            f"no table {name} in {', '.join(map(str, self._folders))}"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self._read(self.locate(name), name)

    def read_for_text_work(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if it consists of a few small files that would leave cores idle."""
        location = self.locate(name)
        return repartition_small_input(self._read(location, name), location)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        return stream_files(self.locate(name), SCHEMAS[name], files_per_batch)

    def stream_for_text_work(
        self, name: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a table, repartitioning it if it is one small file. Folders may grow, so they are not repartitioned."""
        location = self.locate(name)
        df = stream_files(location, SCHEMAS[name], files_per_batch)
        return repartition_small_input(df, location) if location.is_file() else df

    def _find(self, name: str) -> Location | None:
        candidates = (f"{name}.parquet", f"{name}.json", name)
        paths = [
            posixpath.join(folder, candidate)
            for folder in self._folders
            for candidate in candidates
        ]
        return next(
            filter(Location.exists, (Location(self.spark, path) for path in paths)),
            None,
        )

    def _read(self, location: Location, name: str) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        return self.spark.read.load(
            location.path, schema=schema, **_detect_format_options(location)
        ).select(*schema.names)


def stream_files(
    location: Location, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream arriving files in micro-batches capped at ``files_per_batch``, or sized to the cluster by default."""
    spark = location.spark
    # The default maxFileAge would silently skip files moved in with a modification time over a week old.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    if location.is_file():
        # The streaming file source only accepts directories and glob patterns.
        folder, name = posixpath.split(location.path)
        return reader.load(
            posixpath.join(folder, f"{{{name}}}"), **_detect_format_options(location)
        )
    return reader.load(location.path, **_detect_format_options(location))


def _detect_format_options(location: Location) -> dict[str, str]:
    """Return Parquet or JSON Lines reader options. Malformed records fail the job instead of becoming null rows."""
    if location.path.endswith(".json"):
        return {"format": "json", "mode": "FAILFAST", **UNLIMITED_STRING_OPTIONS}
    return {"format": "parquet"}


def repartition_small_input(df: DataFrame, location: Location) -> DataFrame:
    """Repartition a small input to increase parallelism. Large inputs have enough row groups and are not shuffled."""
    cores = location.spark.sparkContext.defaultParallelism
    sizes = location.file_sizes(at_most=_SMALL_TABLE_FILES + 1)
    is_small = 0 < len(sizes) <= _SMALL_TABLE_FILES and sum(sizes) <= _SMALL_TABLE_BYTES
    num_partitions = min(cores, sum(sizes) // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if is_small and num_partitions >= 2 * len(sizes)
        else df
    )
