"""Shared helpers for the corpus operators: document keys, intermediate tables and text expressions."""

import posixpath
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import null_to_empty
from hustings.scale.lineage import materialize_to_storage
from hustings.session import SHUFFLE_CLEANUP_CONF, configured
from hustings.sources.files import Location
from hustings.sources.tables import repartition_small_input

SPACE = r"\x20\x09-\x0D"
# On the JVM, \s is equivalent to SPACE and matches faster than the explicit character class.
WORD = r"\S+"

# Composite document key for intermediate tables. Both columns are non-null, and together they define document order.
KEY_COLUMNS = ("_doc", "_version")
KEY_SCHEMA = "_doc bigint, _version bigint"
_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the full Parquet table ``name`` from ``directory``."""
    location = Location(spark, posixpath.join(directory, f"{name}.parquet"))
    return repartition_small_input(spark.read.parquet(location.path), location)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files before the next step starts."""
    with configured(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_to_storage(df)


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``KEY_COLUMNS``, derived from the document ID and a hash of the text."""
    non_null_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return docs.withColumns(
        {"_doc": non_null_id, "_version": F.xxhash64(null_to_empty("text"))}
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and ``text``, replacing null text with an empty string."""
    return with_key(docs.select("doc_id", "text")).select(
        *KEY_COLUMNS, null_to_empty("text").alias("text")
    )


def doc_id(key_column: str = "_doc") -> Column:
    """Recover ``doc_id`` from the first key column, mapping the sentinel back to null."""
    return F.nullif(F.col(key_column), F.lit(_NULL_ID_SENTINEL)).alias("doc_id")


class InputTable:
    """An input table with all columns except ``used_columns`` aliased to avoid collisions with internal columns."""

    def __init__(self, table: DataFrame, *used_columns: str):
        self._names = table.columns
        self._aliases = [
            name if name.lower() in used_columns else f"_given{i}"
            for i, name in enumerate(self._names)
        ]
        self.rows = table.toDF(*self._aliases)

    def restore(self, df: DataFrame, *added_columns: str) -> DataFrame:
        """Select the input columns from ``df`` under their original names, followed by ``added_columns``."""
        pairs = zip(self._aliases, self._names)
        return df.select(
            *[
                F.col(alias).alias(name)
                for alias, name in pairs
                if name.lower() not in added_columns
            ],
            *added_columns,
        )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``text`` is evaluated several times, so it should be a cheap expression."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of the regex ``pattern`` in ``text``."""
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("bigint")
