"""Test helpers for building input tables and comparing results."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from hustings.scale.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from hustings.sources.files import Location
from hustings.sources.merge_table import SMALL_SEGMENT_SETTING
from hustings.sources.tables import ANNOTATIONS_TYPE, SCHEMAS

# Force large-scale code paths on small inputs: shuffle joins, hot keys, multiple ranges and uncompacted segments.
# The time zone has a daylight saving transition within the test data's date range.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/St_Johns",
    BROADCAST_BYTES_SETTING: "-1",
    HOT_KEY_ROWS_SETTING: "2",
    SMALL_SEGMENT_SETTING: "0",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    ANNOTATIONS_TYPE: pa.list_(
        pa.struct({"start": pa.int32(), "phrase": pa.string(), "kind": pa.string()})
    ),
}


def at(**offset: float) -> datetime:
    """Return a UTC timestamp at the given offset from the start of the feed."""
    return datetime(2024, 3, 4, tzinfo=timezone.utc) + timedelta(**offset)


def make_post(post_id: int, title: str | None, **fields: object) -> dict:
    """Build a submission row, with ``received_at`` defaulting to ``created_at``."""
    created_at = fields.pop("created_at", at())
    defaults = {
        "received_at": created_at,
        "community": "politics",
        "selftext": "",
        "score": 1,
        "num_comments": 0,
    }
    return {
        "post_id": post_id,
        "title": title,
        "created_at": created_at,
        **defaults,
        **fields,
    }


def keywords(**keywords_by_entity: Sequence[str]) -> list[dict]:
    return [
        {"entity": entity, "keyword": word}
        for entity, words in keywords_by_entity.items()
        for word in words
    ]


def write_tables(input_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each named table in ``input_dir``; missing fields are written as null."""
    for name, rows in tables.items():
        columns = [column.split() for column in SCHEMAS[name].split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        temp_path = input_dir / f"{name}.parquet" / f"_{uuid.uuid4().hex}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
        temp_path.rename(temp_path.with_name(temp_path.name.lstrip("_")))
    return str(input_dir)


def sql(input_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def records(input_dir: str, source: str) -> list[dict]:
    """Return the rows of a table or subquery as dictionaries."""
    return sql(input_dir, f"SELECT * FROM {source}").to_pylist()


def collect_sorted_tuples(
    result: DataFrame | pa.Table | Sequence[tuple],
) -> list[tuple]:
    """Return rows as sorted tuples, with timestamp columns converted to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = [
            (
                col.cast(_ARROW_TYPES["timestamp"])
                if pa.types.is_timestamp(col.type)
                else col
            )
            for col in result
        ]
        result = zip(*[column.to_pylist() for column in columns])
    return sorted(
        map(tuple, result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Sequence[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a relative tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    approx_expected = [
        tuple(
            pytest.approx(value, rel=1e-9, abs=0) if isinstance(value, float) else value
            for value in row
        )
        for row in collect_sorted_tuples(expected)
    ]
    assert collect_sorted_tuples(actual) == approx_expected


def run_selected(
    request: pytest.FixtureRequest, run_job: Callable
) -> dict[Callable, Future]:
    """Call ``run_job`` with the ``job`` parameter of every selected test that uses this fixture.

    Query planning dominates runtime on small tables, so jobs run concurrently. Each job has its own future,
    so tests pass or fail independently.
    """
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in dict.fromkeys(item.callspec.params["job"] for item in items)
        }


class FailureInjector:
    """Inject a failure after a job commits a batch but before the checkpoint records the commit."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self.pending: set[str] = set()
        rename_to = Location.rename_to

        def rename_and_fail(source: Location, target: Location) -> None:
            rename_to(source, target)
            for output in [
                prefix
                for prefix in list(self.pending)
                if target.path.startswith(prefix)
            ]:
                self.pending.remove(output)
                raise OSError("simulated outage")

        monkeypatch.setattr(Location, "rename_to", rename_and_fail)
