"""The three sentiment classes and how training labels map onto them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions.evaluation import as_column

CLASSES = ("negative", "neutral", "positive")


def sentiment_class(label: Column | str) -> Column:
    """Map a label to its class: ``positive`` or ``neutral`` on an exact match, otherwise ``negative``."""
    label = as_column(label)
    return F.when(label.isin("positive", "neutral"), label).otherwise("negative")


def polarity(label: Column | str) -> Column:
    """Map a label to 1.0 (positive), 0.0 (neutral) or -1.0 (anything else)."""
    label = as_column(label)
    return (
        F.when(label == "positive", 1.0).when(label == "neutral", 0.0).otherwise(-1.0)
    )


def argmax_class(scores: dict[str, Column]) -> Column:
    """Return the class with the highest score, breaking ties by the order of ``CLASSES``."""
    max_score = F.greatest(*scores.values())
    return F.coalesce(*[F.when(scores[name] == max_score, name) for name in CLASSES])
