"""Snapshots: full tables of running totals, serialised as JSON arrays of JSON-encoded record strings.

A snapshot is keyed by ``run_id``, ``published_at`` and ``msg_id``. A snapshot too large for one message is split into
parts that share this key and differ in ``records_before``, the number of records in earlier parts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions import payloads
from hustings.functions.payloads import to_json_record
from hustings.operators.engagement import STEP_HOURS
from hustings.operators.links import domain_order, domain_totals
from hustings.scale.joins import Lookup
from hustings.scale.lineage import materialize
from hustings.scale.ordering import SortOrder, running_sum, add_running_aggregates

SNAPSHOT_KEY_COLUMNS = ("run_id", "published_at", "msg_id")
# Stay below Kafka's default 1 MB message size limit.
MAX_PART_BYTES = 900 * 1024


def pack_engagement(
    totals: DataFrame, by: Sequence[str] = (), max_bytes: int = MAX_PART_BYTES
) -> DataFrame:
    """Serialise one engagement snapshot per ``by`` group into messages, with records sorted by entity."""
    record = to_json_record(
        F.col("entity").alias("ID"),
        F.col("upvotes").alias("sum(upvotes)"),
        F.col("comments").alias("sum(comments)"),
    )
    return _pack(totals, record, by, [F.asc_nulls_first("entity")], max_bytes)


def pack_domains(counts: DataFrame, max_bytes: int = MAX_PART_BYTES) -> DataFrame:
    """Serialise one snapshot of domain counts into messages."""
    record = to_json_record(
        F.col("entity").alias("ID"), "domain", F.col("n").alias("count")
    )
    return _pack(counts, record, (), domain_order(), max_bytes)


def filter_valid_snapshots(messages: DataFrame) -> DataFrame:
    """Keep messages that are well-formed, non-empty JSON arrays of strings. Individual records are not parsed."""
    return messages.filter(F.array_size(payloads.json_strings("value")) > 0)


def unpack_engagement(messages: DataFrame) -> DataFrame:
    """Parse engagement snapshots into one row per record. Malformed records keep their ``position`` with null fields."""
    return _unpack(messages, payloads.ENGAGEMENT_RECORD_SCHEMA).toDF(
        *SNAPSHOT_KEY_COLUMNS, "position", "entity", "upvotes", "comments"
    )


def unpack_domains(messages: DataFrame) -> DataFrame:
    """Parse domain snapshots into one row per record. Malformed records keep their ``position`` with null fields."""
    return _unpack(messages, payloads.DOMAIN_RECORD_SCHEMA).toDF(
        *SNAPSHOT_KEY_COLUMNS, "position", "entity", "domain", "n"
    )


def with_steps(records: DataFrame) -> DataFrame:
    """Add ``step``, the 1-based sequence number of each record's snapshot within its run."""
    is_first_record = (F.col("position") == 1).cast("int")
    numbered = add_running_aggregates(
        records,
        ["run_id"],
        ["published_at", "msg_id", "position"],
        {"step": running_sum(is_first_record)},
    )
    return numbered.withColumn("step", F.col("step").cast("int"))


def build_engagement_history(records: DataFrame) -> DataFrame:
    """Build each entity's engagement time series. Each step represents six ``hours``, the fetch interval."""
    return (
        with_steps(records)
        .filter(F.col("entity").isNotNull())
        .withColumn("hours", F.col("step") * STEP_HOURS)
    )


def get_latest_snapshots(df: DataFrame, of: Sequence[str] = ("run_id",)) -> DataFrame:
    """Keep the latest snapshot's messages or records per ``of`` group. Older ones are dropped before the shuffle."""
    recency_window = Window.partitionBy(*of).orderBy(
        F.desc("published_at"), F.desc("msg_id")
    )
    return (
        df.withColumn("_age", F.rank().over(recency_window))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def get_latest_revisions(df: DataFrame) -> DataFrame:
    """Drop snapshots superseded by one with the same ``run_id`` and ``published_at`` and a higher ``msg_id``."""
    return get_latest_snapshots(df, of=("run_id", "published_at"))


def latest_domain_totals(records: DataFrame) -> DataFrame:
    """Return link counts per domain from each run's latest snapshot. Snapshots are cumulative and must not be summed.

    A snapshot with no valid records produces a row with a null ``n``, so it still supersedes older snapshots.
    """
    return get_latest_snapshots(domain_totals(records, *SNAPSHOT_KEY_COLUMNS))


def diff_domain_snapshots(messages: DataFrame) -> DataFrame:
    """Return the counts that changed between consecutive steps of each run, including removed entries."""
    records = materialize(unpack_domains(messages))
    last_steps = records.groupBy("run_id").agg(
        F.count_if(F.col("position") == 1).alias("last_step")
    )
    counts = with_steps(records).filter(
        F.col("entity").isNotNull() & F.col("n").isNotNull()
    )
    # Add each count at its own step and retract it at the next, which avoids a self-join or window.
    addition = F.struct("step", "n", F.col("n").alias("delta"))
    retraction = F.struct(
        (F.col("step") + 1).alias("step"),
        F.lit(0).alias("n"),
        (-F.col("n")).alias("delta"),
    )
    return (
        Lookup(last_steps, ["run_id"])
        .attach(counts)
        .select(
            "run_id",
            "entity",
            "domain",
            "last_step",
            F.inline(F.array(addition, retraction)),
        )
        .filter(F.col("step") <= F.col("last_step"))
        .groupBy("run_id", "step", "entity", "domain")
        .agg(F.sum("n").alias("n"), F.sum("delta").alias("delta"))
        .filter(F.col("delta") != 0)
    )


def _pack(
    df: DataFrame, record: Column, by: Sequence[str], order: SortOrder, max_bytes: int
) -> DataFrame:
    records = df.withColumn("_record", record).withColumn(
        "_size", F.octet_length(F.to_json(F.array("_record")))
    )
    with_offsets = add_running_aggregates(
        records,
        by,
        order,
        {"_position": running_sum(F.lit(1)), "_so_far": running_sum("_size")},
    )
    sorted_records = F.sort_array(F.collect_list(F.struct("_position", "_record")))
    return (
        with_offsets.groupBy(
            *by,
            _message_part(F.col("_size"), F.col("_so_far"), max_bytes).alias("_part")
        )
        .agg(
            (F.min("_position") - 1).alias("records_before"),
            F.to_json(sorted_records["_record"]).alias("value"),
        )
        .drop("_part")
    )


def _message_part(
    record_bytes: Column, cumulative_bytes: Column, max_bytes: int
) -> Column:
    """Return a part id shared by consecutive records that fit in one message, based on their cumulative size.

    Records are bucketed by end offset into ranges of half ``max_bytes``, so a bucket exceeds its range by at most the
    size of its first record. A record larger than half a message gets its own part.
    """
    bucket_bytes = max_bytes // 2
    return 2 * F.floor((cumulative_bytes - 1) / bucket_bytes) + (
        record_bytes < bucket_bytes
    ).cast("int")


def _unpack(messages: DataFrame, schema: str) -> DataFrame:
    records = messages.select(
        *SNAPSHOT_KEY_COLUMNS,
        "records_before",
        F.posexplode(payloads.parse_json_records("value", schema))
    )
    position = F.coalesce("records_before", F.lit(0)) + F.col("pos") + 1
    return records.select(*SNAPSHOT_KEY_COLUMNS, position, "col.*")
