"""An append-only directory with atomic, idempotent batch writes."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hustings.sources.files import Location

_BATCH_PREFIX = "batch="
_RUN_PREFIX = "run-"
# By default Parquet buffers 100 rows before checking the page size, but one row can hold an entire interval's text.
_LARGE_ROW_OPTIONS = {"parquet.page.size.row.check.min": "1"}


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can prune from joins and unions."""
    return (
        spark.range(0)
        .drop("id")
        .to(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        .limit(0)
    )


def write_once(target: Location, write_fn: Callable[[str], None]) -> bool:
    """Run ``write_fn`` on a staging directory and rename it to ``target``, unless ``target`` already exists.

    Spark's readers skip names that start with an underscore, so partial writes are never visible.
    Like a streaming checkpoint, this requires a file system with atomic renames.
    """
    if target.exists():
        return False
    staging_dir = target.beside(f"_attempt-{uuid.uuid4().hex}")
    write_fn(staging_dir.path)
    if target.exists():
        return False
    staging_dir.rename_to(target)
    return True


class BatchFolder:
    """Stores named batches. Writing an existing batch is a no-op, which makes micro-batch replays idempotent."""

    def __init__(
        self,
        location: Location,
        schema: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self._format = file_format
        self._partition_by = list(partition_by)

    def batch_names(self) -> list[str]:
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in self.location.names()
            if name.startswith(_BATCH_PREFIX)
        ]

    def batch_location(self, name: str) -> Location:
        return self.location / f"{_BATCH_PREFIX}{name}"

    def append(self, name: str, df: DataFrame) -> bool:
        """Write ``df`` as the batch ``name``. Return False if the batch already exists."""

        def write_batch(path: str) -> None:
            writer = (
                self.conform(df)
                .write.format(self._format)
                .options(**_LARGE_ROW_OPTIONS)
            )
            writer.partitionBy(self._partition_by).save(path)

        return write_once(self.batch_location(name), write_batch)

    def append_next(self, df: DataFrame) -> str:
        """Write ``df`` under the next run number and return the batch name. For directories with one batch per run."""
        run_ids = [
            int(name.removeprefix(_RUN_PREFIX))
            for name in self.batch_names()
            if name.startswith(_RUN_PREFIX)
        ]
        name = f"{_RUN_PREFIX}{max(run_ids, default=0) + 1:012d}"
        if not self.append(name, df):
            raise RuntimeError(f"another writer is using {self.location.path}")
        return name

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the batch schema."""
        return df.to(self.schema)

    def read_last(self) -> DataFrame:
        """Read the batch whose name sorts last."""
        return self.read(self.batch_names()[-1:])

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named batches, or all currently committed batches if ``names`` is None."""
        spark = self.location.spark
        if names is None:
            paths = [self.location.path] if self.location.exists() else []
        else:
            paths = [self.batch_location(name).path for name in names]
        if not paths:
            return empty_dataframe(spark, self.schema)
        reader = (
            spark.read.format(self._format)
            .schema(self.schema)
            .option("basePath", self.location.path)
        )
        return reader.load(paths).select(*self.schema.names)
