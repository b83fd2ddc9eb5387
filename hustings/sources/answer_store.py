"""A persistent cache of summariser responses, to avoid paying for the same prompt twice."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.model_summaries import Summariser, run_prompts
from hustings.scale.joins import Lookup
from hustings.scale.lineage import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.files import Location

log = logging.getLogger(__name__)

_SCHEMA = "prompt_id string, model string, summary string, attempts int, error string"

# Approximate batch size for committing responses, which bounds the prompts resent after an interrupted run.
PROMPTS_PER_COMMIT = 20_000


class AnswerStore:
    """Caches responses by a hash of the model and prompt. Failures are also recorded, and retried on the next run."""

    def __init__(self, location: Location, summariser: Summariser, prompt_prefix: str):
        self._folder = BatchFolder(location, _SCHEMA)
        self._summariser = summariser
        self._prompt = F.concat(F.lit(prompt_prefix), "text").alias("prompt")

    def summarise(self, texts: DataFrame) -> DataFrame:
        """Add a ``summary`` of each ``text``, calling the model on cache misses. Failures are logged and yield null."""
        prompt_id = F.sha2(
            F.concat_ws("\n", F.lit(self._summariser.name), self._prompt), 256
        )
        keyed = materialize(texts.withColumn("prompt_id", prompt_id))
        uncached = (
            keyed.select("prompt_id", self._prompt)
            .distinct()
            .join(self._answered(), "prompt_id", "left_anti")
        )
        batch_names = [self._ask(batch) for batch in _split_into_batches(uncached)]
        if (
            failure_count := self._folder.read(batch_names)
            .filter(F.col("summary").isNull())
            .count()
        ):
            log.warning(
                "%d prompts got no answer; their errors are in %s",
                failure_count,
                self._folder.location.path,
            )
        summaries = self._answered().join(
            keyed.select("prompt_id").distinct(), "prompt_id", "left_semi"
        )
        return (
            Lookup(summaries.select("prompt_id", "summary"), ["prompt_id"])
            .attach(keyed, "left")
            .drop("prompt_id")
        )

    def _ask(self, prompts: DataFrame) -> str:
        responses = run_prompts(prompts, self._summariser)
        return self._folder.append_next(
            responses.withColumn("model", F.lit(self._summariser.name))
        )

    def _answered(self) -> DataFrame:
        return self._folder.read().filter(F.col("summary").isNotNull())


def _split_into_batches(prompts: DataFrame) -> list[DataFrame]:
    """Split prompts into batches with a single partitioned write, so that each batch scans only its own directory."""
    spark = prompts.sparkSession
    prompts, metrics = materialize_with_metrics(prompts, prompts=F.count("*"))
    if not metrics["prompts"]:
        return []
    batch_id = F.pmod(
        F.xxhash64("prompt_id"),
        F.lit(math.ceil(metrics["prompts"] / PROMPTS_PER_COMMIT)),
    )
    scratch_dir = Location(spark, new_scratch_path(spark))
    prompts.withColumn("part", batch_id).repartition("part").write.partitionBy(
        "part"
    ).parquet(scratch_dir.path)
    partition_dirs = [
        scratch_dir / name for name in scratch_dir.names() if name.startswith("part=")
    ]
    return [
        spark.read.schema(prompts.schema).parquet(partition_dir.path)
        for partition_dir in partition_dirs
    ]
