"""Append-only storage for window summaries, indexed by serial number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.functions.payloads import UNLIMITED_STRING_OPTIONS
from hustings.scale.joins import Lookup, anti_join
from hustings.scale.ordering import running_sum, add_running_aggregates
from hustings.sources.batch_folder import empty_dataframe, write_once
from hustings.sources.files import Location

_SUMMARY_SCHEMA = "window_start timestamp, n_posts bigint, text string, summary string"
_INDEX_SCHEMA = "serial bigint, window_start timestamp, run_no int, n_posts bigint"
_RECORD_SCHEMA = f"{_INDEX_SCHEMA}, text string, summary string"
_RUN_PREFIX = "run-"


class SummaryStore:
    """An append-only store of one UTF-8 JSON record per window, with consecutive serial numbers.

    Each run commits its ``records`` together with an ``index`` of all current records, so the next run can check
    what is stored without parsing any text. A record is current until a later run writes one with the same serial.
    """

    def __init__(self, location: Location):
        self._location = location

    def read(self) -> DataFrame:
        """Return the current record for each window."""
        spark = self._location.spark
        current_index = Lookup(
            self._index().select("serial", "run_no"), ["serial", "run_no"]
        )
        if not current_index.row_count:
            return empty_dataframe(spark, _RECORD_SCHEMA)
        reader = spark.read.schema(_RECORD_SCHEMA).options(
            **UNLIMITED_STRING_OPTIONS, mode="FAILFAST"
        )
        records = reader.json(f"{self._location.path}/{_RUN_PREFIX}*/records")
        return current_index.attach(records, "left_semi").select(*records.columns)

    def unstored(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``window_start`` has no stored record."""
        return anti_join(df, self._index().select("window_start"))

    def append(self, summaries: DataFrame) -> int:
        """Insert new windows as one run, assigning the next serials in time order, and return the number inserted."""
        return self.update(self.unstored(summaries))

    def update(self, summaries: DataFrame) -> int:
        """Upsert summaries: insert new windows as in ``append`` and supersede those whose ``n_posts`` has changed.

        Serials are assigned without evaluating the text columns, which are computed only once, at write time.
        """
        summaries, current_index = (
            summaries.to(StructType.fromDDL(_SUMMARY_SCHEMA)),
            self._index(),
        )
        run_no = len(self._runs()) + 1
        run_dir = self._location / f"{_RUN_PREFIX}{run_no:012d}"
        entries = Lookup(
            _build_index_entries(summaries, current_index, run_no), ["window_start"]
        )
        if not entries.row_count:
            run_dir.make_folder()
            return 0

        def write_run(path: str) -> None:
            entries.attach(summaries.drop("n_posts")).to(
                StructType.fromDDL(_RECORD_SCHEMA)
            ).write.json(f"{path}/records")
            updated_index = entries.table.unionByName(
                entries.attach(current_index, "left_anti")
            )
            updated_index.hint("rebalance").write.parquet(f"{path}/index")

        if not write_once(run_dir, write_run):
            raise RuntimeError(
                f"another writer stored run {run_no} in {self._location.path}"
            )
        return entries.row_count

    def _runs(self) -> list[str]:
        return [name for name in self._location.names() if name.startswith(_RUN_PREFIX)]

    def _index(self) -> DataFrame:
        spark = self._location.spark
        latest_index = next(
            filter(
                Location.exists,
                (self._location / run / "index" for run in reversed(self._runs())),
            ),
            None,
        )
        return (
            spark.read.schema(_INDEX_SCHEMA).parquet(latest_index.path)
            if latest_index
            else empty_dataframe(spark, _INDEX_SCHEMA)
        )


def _build_index_entries(
    summaries: DataFrame, current_index: DataFrame, run_no: int
) -> DataFrame:
    """Build index entries for windows that are new or whose post count has changed."""
    existing = current_index.select(
        "window_start", "serial", F.col("n_posts").alias("n_stored")
    )
    is_new = F.col("serial").isNull()
    joined = summaries.select("window_start", "n_posts").join(
        existing, "window_start", "left"
    )
    changed = joined.filter(is_new | (F.col("n_posts") != F.col("n_stored")))
    numbered = add_running_aggregates(
        changed, [], ["window_start"], {"place": running_sum(is_new.cast("int"))}
    )
    last_serial = current_index.agg(F.max("serial")).first()[0] or 0
    id_columns = {
        "serial": F.coalesce("serial", F.col("place") + last_serial),
        "run_no": F.lit(run_no),
    }
    return numbered.withColumns(id_columns).select(*current_index.columns)
