"""Helpers for evaluating an expensive expression only once per row.

Catalyst inlines a column's expression into every filter that references it, so a JSON parse or a lower-cased
text used in twenty predicates would be computed twenty times.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown so filters on it don't recompute ``expr``."""
    return df.withColumn(name, F.explode(F.array(expr)))
