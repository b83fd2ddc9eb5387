"""UTC timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of length ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def shift_time(timestamp: Column | str, seconds: int) -> Column:
    """Shift ``timestamp`` by an exact number of seconds."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def time_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd_HH-mm-ss`` in UTC, which is sortable and safe in file names."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    time_parts = [
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    ]
    return F.format_string(
        "%s_%02d-%02d-%02d", utc_date(timestamp).cast("string"), *time_parts
    )
