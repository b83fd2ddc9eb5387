"""Summarise intervals with a user-supplied language model, called from the executors."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.digests import ARRIVAL_ORDER, aggregate_digests
from hustings.scale.joins import Lookup
from hustings.scale.lineage import materialize, materialize_with_metrics

PROMPT_TEXT_LENGTH = 12_000
SUMMARIES_PER_PROMPT = 10

SummariseFn = Callable[[DataFrame], DataFrame]
"""A transform that adds a ``summary`` of each row's ``text``, or null if summarisation failed."""


class PermanentFailure(Exception):
    """Raised by a summariser to signal a non-retryable failure for a prompt."""


@dataclass(frozen=True)
class Summariser:
    """A user-supplied prompt-to-summary function with its retry and concurrency settings."""

    answer: Callable[[str], str]
    name: str = "custom"
    attempts: int = 4
    first_pause: float = 1.0
    calls_at_once: int = 8

    def ask(self, prompt: str) -> tuple[str | None, int, str | None]:
        """Call the model with exponential backoff. Return (summary, attempts, None) or (None, attempts, last error)."""
        last_error = None
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.first_pause * 2 ** (attempt - 2))
            try:
                return self.answer(prompt), attempt, None
            except PermanentFailure as error:
                return None, attempt, repr(error)
            except Exception as error:
                last_error = repr(error)
        return None, self.attempts, last_error


def run_prompts(prompts: DataFrame, summariser: Summariser) -> DataFrame:
    """Add ``summary``, ``attempts`` and ``error`` per ``prompt``. Every action on the result calls the model again."""

    @F.pandas_udf("summary string, attempts int, error string")
    def call_model(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [summariser.ask(text) for text in texts],
            columns=["summary", "attempts", "error"],
        )

    responses = prompts.repartition(summariser.calls_at_once).withColumn(
        "_answer", call_model.asNondeterministic()("prompt")
    )
    return responses.select(*prompts.columns, "_answer.*")


def summarise_whole(lines: DataFrame, summarise: SummariseFn) -> DataFrame:
    """Return each interval's digest with a single-pass ``summary`` of its full text. Raise if any summary is null."""
    digests = summarise(aggregate_digests(lines, ARRIVAL_ORDER))
    if failed_count := digests.where(F.col("summary").isNull()).count():
        raise RuntimeError(
            f"the summariser failed for {failed_count} intervals; run again to retry them"
        )
    return digests


def summarise_hierarchically(chunks: DataFrame, summarise: SummariseFn) -> DataFrame:
    """Reduce each interval's numbered chunks to its ``n_posts``, ``summary`` and the number of ``rounds`` needed.

    Each chunk is summarised, then the summaries are summarised in batches until one remains, so no post is skipped
    or truncated. The summary is null if summarisation failed for any part of the interval.
    """
    round_results = []
    while True:
        summaries, metrics = materialize_with_metrics(
            summarise(chunks).drop("text"), pieces=F.max("piece_no")
        )
        output_cols = [
            "window_start",
            "n_posts",
            "summary",
            F.lit(len(round_results) + 1).alias("rounds"),
        ]
        if (metrics["pieces"] or 1) == 1:
            return reduce(
                DataFrame.unionByName, round_results, summaries.select(*output_cols)
            )
        intervals = materialize(
            summaries.groupBy("window_start").agg(
                F.sum("n_posts").alias("n_posts"),
                F.when(F.count("*") == 1, F.min("summary")).alias("summary"),
                ((F.count("*") > 1) & (F.count("summary") == F.count("*"))).alias(
                    "goes_on"
                ),
            )
        )
        round_results.append(intervals.where(~F.col("goes_on")).select(*output_cols))
        pending = Lookup(
            intervals.where("goes_on").select("window_start"), ["window_start"]
        ).attach(summaries)
        sorted_summaries = F.sort_array(
            F.collect_list(F.struct("piece_no", "summary"))
        )["summary"]
        chunks = (
            pending.groupBy(
                "window_start",
                F.ceil(F.col("piece_no") / SUMMARIES_PER_PROMPT).alias("next_piece"),
            )
            .agg(
                F.sum("n_posts").alias("n_posts"),
                F.array_join(sorted_summaries, "\n").alias("text"),
            )
            .withColumnRenamed("next_piece", "piece_no")
        )
