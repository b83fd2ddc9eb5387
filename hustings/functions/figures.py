"""Parsing and aggregation of upvote and comment counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions.evaluation import as_column


def parse_figure(text: Column | str) -> Column:
    """Parse a signed 64-bit integer, allowing surrounding spaces. Return null for values like ``12.7`` or ``1.2k``."""
    text = as_column(text)
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def total(metric: Column | str) -> Column:
    """Sum a metric over a group, treating null as 0."""
    return F.coalesce(F.sum(metric), F.lit(0))
