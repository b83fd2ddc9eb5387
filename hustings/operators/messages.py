"""Serialise and parse topic payloads: lines, top posts and envelopes of tagged records."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from hustings.functions import payloads
from hustings.functions.evaluation import with_expensive_column
from hustings.functions.figures import parse_figure
from hustings.functions.payloads import POST_FIELDS, to_json_record
from hustings.functions.text import decode_utf8

# Small enough for a task to hold the thousands of envelopes that Spark reads from Parquet in one batch.
MAX_ENVELOPE_BYTES = 128 * 1024


def decode_lines(messages: DataFrame) -> DataFrame:
    """Add ``line``, the decoded message value, or null if the value is missing or is not valid UTF-8."""
    return messages.withColumn("line", decode_utf8("value"))


def serialize_hot_post() -> Column:
    """Serialise a post snapshot or submission as the five-field JSON message of the top-post topic."""
    source_cols = ("title", "selftext", "url", "score", "num_comments")
    return to_json_record(
        *[F.col(source).alias(field) for source, field in zip(source_cols, POST_FIELDS)]
    )


def parse_hot_posts(messages: DataFrame) -> DataFrame:
    """Add a ``readable`` flag, the five post fields as strings, and ``corrupt``, the text of a malformed message."""
    is_valid = F.col("_post").isNotNull()
    return with_expensive_column(messages, "_post", payloads.hot_post("value")).select(
        *messages.columns,
        is_valid.alias("readable"),
        "_post.*",
        F.when(~is_valid, F.col("value")).alias("corrupt")
    )


def parse_envelopes(messages: DataFrame, element_schema: str) -> DataFrame:
    """Add each envelope's parsed ``elements``, or null if it is not a complete JSON array of objects."""
    return with_expensive_column(
        messages, "elements", payloads.parse_json_objects("value", element_schema)
    )


def unpack_lines(messages: DataFrame) -> DataFrame:
    """Explode envelopes to one row per tagged line, with the message columns, ``position``, ``entity`` and ``line``."""
    return _unpack(messages, payloads.TAGGED_LINE_SCHEMA, [F.col("element.line")])


def unpack_post_strings(messages: DataFrame) -> DataFrame:
    """Explode envelopes to one row per tagged post, keeping its five fields as raw strings."""
    post_cols = [F.col("element.post_data")[name].alias(name) for name in POST_FIELDS]
    return _unpack(messages, payloads.TAGGED_POST_SCHEMA, post_cols)


def unpack_posts(messages: DataFrame) -> DataFrame:
    """Explode envelopes to one row per tagged post, with ``upvotes`` and ``comments`` as integers."""
    return with_integer_figures(unpack_post_strings(messages))


def with_integer_figures(posts: DataFrame) -> DataFrame:
    """Parse ``upvotes`` and ``comments`` as integers. Invalid values become null."""
    return posts.withColumns(
        {name: parse_figure(name) for name in ("upvotes", "comments")}
    )


def pack_lines(
    mentions: DataFrame, sources: Sequence[str], max_bytes: int = MAX_ENVELOPE_BYTES
) -> DataFrame:
    """Build envelopes of ``{ID, line}`` records, with each record's ``sources`` columns in a parallel array."""
    return _pack(
        mentions,
        to_json_record(F.col("entity").alias("ID"), "line"),
        sources,
        max_bytes,
    )


def pack_posts(
    mentions: DataFrame, sources: Sequence[str], max_bytes: int = MAX_ENVELOPE_BYTES
) -> DataFrame:
    """Build envelopes of ``{ID, post_data}`` records, with each record's ``sources`` columns in a parallel array."""
    element = to_json_record(
        F.col("entity").alias("ID"), F.struct(*POST_FIELDS).alias("post_data")
    )
    return _pack(mentions, element, sources, max_bytes)


def _pack(
    df: DataFrame, element: Column, sources: Sequence[str], max_bytes: int
) -> DataFrame:
    """Pack rows into messages within each partition, without a shuffle. An oversized element gets its own message."""
    elements = df.select(element.alias("json"), F.struct(*sources).alias("sources"))
    packed_schema = StructType(
        [
            StructField(field.name, ArrayType(field.dataType))
            for field in elements.schema
        ]
    )
    packed = elements.mapInArrow(
        partial(_pack_batches, max_bytes=max_bytes), packed_schema
    )
    return packed.select(
        F.concat(F.lit("["), F.array_join("json", ","), F.lit("]")).alias("value"),
        "sources",
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Allow one byte per element for its trailing comma or closing bracket, plus one for the opening bracket.
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(batch["json"]).to_numpy() + 1)]
        )
        boundaries = [0]
        while boundaries[-1] < batch.num_rows:
            end_index = (
                np.searchsorted(offsets, offsets[boundaries[-1]] + max_bytes) - 1
            )
            boundaries.append(max(int(end_index), boundaries[-1] + 1))
        yield pa.record_batch(
            [pa.ListArray.from_arrays(boundaries, column) for column in batch.columns],
            batch.column_names,
        )


def _unpack(
    messages: DataFrame, element_schema: str, content_cols: Sequence[Column]
) -> DataFrame:
    metadata_cols = [
        name for name in messages.columns if name not in ("value", "sources")
    ]
    parsed = parse_envelopes(messages, element_schema)
    if "sources" in messages.columns:
        elements = parsed.select(
            *metadata_cols, F.posexplode(F.arrays_zip("elements", "sources"))
        )
        elements = elements.withColumns(
            {"element": F.col("col.elements"), "source": F.col("col.sources")}
        )
        metadata_cols.append("source")
    else:
        elements = parsed.select(
            *metadata_cols, F.posexplode("elements").alias("pos", "element")
        )
    return elements.select(
        *metadata_cols,
        (F.col("pos") + 1).alias("position"),
        F.col("element.ID").alias("entity"),
        *content_cols
    )
