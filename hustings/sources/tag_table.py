"""A persistent table mapping posts to the entities they mention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.mentions import diff_tags
from hustings.scale.lineage import materialize_with_metrics
from hustings.sources.files import Location
from hustings.sources.merge_table import MergeTable, keep_latest_revision

_SCHEMA = "post_id bigint, entity string, removed boolean, revision bigint"


class TagTable:
    """A table of (``post_id``, ``entity``) pairs, updated incrementally by writing only the changes."""

    def __init__(self, location: Location):
        self._table = MergeTable(
            location,
            _SCHEMA,
            keep_latest_revision("post_id", "entity"),
            deleted="removed",
        )

    def read(self) -> DataFrame:
        return self._table.read().select("post_id", "entity")

    def create(self, tags: DataFrame) -> None:
        """Write the initial version of the table, unless it already exists."""
        self._table.merge(
            tags.withColumns({"removed": F.lit(False), "revision": F.lit(0)}),
            batch_id=0,
        )

    def update_to(self, tags: DataFrame) -> DataFrame:
        """Sync the table to match ``tags``, and return every pair from either version with its ``change`` type."""
        is_changed = F.col("change") != "kept"
        changes, metrics = materialize_with_metrics(
            diff_tags(self.read(), tags), differences=F.count_if(is_changed)
        )
        if metrics["differences"]:
            merge_columns = {
                "removed": F.col("change") == "removed",
                "revision": F.lit(self._table.next_batch_id()),
            }
            self._table.merge(changes.filter(is_changed).withColumns(merge_columns))
        return changes
