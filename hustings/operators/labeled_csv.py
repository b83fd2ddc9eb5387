"""Parse labelled training texts from CSV files with differing schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.evaluation import with_expensive_column
from hustings.functions.labels import polarity

TEXT_COLUMN = "clean_text"
LABEL_COLUMN = "sentiment"

# A quote is special only at the start of a field. An unclosed quoted field extends to the end of the file.
_QUOTED = r'"((?:[^"]++|"")*+)"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"(?:[^"]++|"")*+\z')


def check_headers(
    files: DataFrame, text_column: str = TEXT_COLUMN, label_column: str = LABEL_COLUMN
) -> DataFrame:
    """Add each file's parsed ``header`` and the required columns that are ``missing`` from it."""
    first_record = F.regexp_extract("content", rf"\A(?:\r?\n)*+{_RECORD}", 1)
    required = F.array(F.lit(text_column), F.lit(label_column))
    return with_expensive_column(files, "header", _fields(first_record)).withColumn(
        "missing", F.array_except(required, "header")
    )


def unusable_files(
    files: DataFrame, text_column: str = TEXT_COLUMN, label_column: str = LABEL_COLUMN
) -> DataFrame:
    """Return the files that are skipped because their header is missing a required column."""
    return (
        check_headers(files, text_column, label_column)
        .filter(F.size("missing") > 0)
        .drop("content")
    )


def parse_labeled_records(
    files: DataFrame, text_column: str = TEXT_COLUMN, label_column: str = LABEL_COLUMN
) -> DataFrame:
    """Parse each file's ``content`` into records with ``file_id``, ``text``, ``sentiment`` and ``polarity``.

    Columns are resolved by name from each file's own header, which Spark's CSV reader cannot do. Empty lines and
    repeated headers are dropped, and empty or missing fields become null.
    """
    valid_files = check_headers(files, text_column, label_column).filter(
        F.size("missing") == 0
    )
    record = F.explode(F.regexp_extract_all("content", F.lit(_RECORD), 1)).alias(
        "record"
    )
    records = valid_files.select("file_id", "header", record)
    records = with_expensive_column(
        records.filter(F.col("record") != ""), "fields", _fields(F.col("record"))
    )

    def get_field(name: str) -> Column:
        return F.nullif(
            F.try_element_at("fields", F.array_position("header", name).cast("int")),
            F.lit(""),
        )

    return (
        records.filter(F.col("fields") != F.col("header"))
        .select(
            "file_id",
            get_field(text_column).alias("text"),
            get_field(label_column).alias("sentiment"),
        )
        .withColumn("polarity", polarity("sentiment"))
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, rf"\A{_QUOTED}", 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(field, rf"\A{_QUOTED}", "")
        return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
            field
        )

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1),
        unquote,
    )
