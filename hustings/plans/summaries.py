"""Jobs that aggregate post text by time window and summarise it."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.times import DAY, HOUR, utc_date
from hustings.job import DEFAULT_SETTINGS, Job, Settings
from hustings.operators import centrality, digests, model_summaries, pieces, summaries
from hustings.scale.lineage import materialize
from hustings.scale.ordering import number_rows
from hustings.sources.answer_store import AnswerStore
from hustings.sources.archive import TextArchive
from hustings.sources.summary_store import SummaryStore
from hustings.sources.tables import Folders
from hustings.streaming import intervals

log = logging.getLogger(__name__)


def summarize_intervals(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise relevant live posts per two-minute window, and store each text and summary with a sequence number.

    Uses the configured summariser, falling back to an extractive summary of the window's top-ranked sentences.
    """
    job = Job(spark, input_dir, settings)
    prompt_prefixes = digests.load_prompt_prefixes(job.tables.read("prompt_templates"))
    if settings.summariser:
        summarise = partial(
            model_summaries.summarise_whole,
            summarise=_build_cached_summariser(job, prompt_prefixes),
        )
    else:
        summarise = summaries.extractive_summaries
    stage = intervals.IntervalSummaries(job.output / "interval_summaries", summarise)
    with job.streams() as streams:
        stage.follow(
            streams,
            job.watchlist.relevant(job.live_feed()),
            settings.feed_complete and not settings.follow,
        )
    return stage.store.read().select(
        "window_start", "serial", "n_posts", "text", "summary"
    )


def chat_model_summaries(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise relevant posts per two-minute window with a chat model, caching responses by prompt.

    If no summariser is configured, falls back to an extractive summary of the window's full text and sets the
    ``model`` column to "extractive".
    """
    job = Job(spark, input_dir, settings)
    prompt_prefixes = digests.load_prompt_prefixes(job.tables.read("prompt_templates"))
    if settings.summariser:
        chunks = pieces.split_into_chunks(
            _window_by_arrival_time(job),
            digests.ARRIVAL_ORDER,
            model_summaries.PROMPT_TEXT_LENGTH,
        )
        window_summaries = model_summaries.summarise_hierarchically(
            chunks, _build_cached_summariser(job, prompt_prefixes)
        )
        model_name = settings.summariser.name
    else:
        log.warning("no chat model is configured, so the summaries are extractive")
        window_summaries = summaries.extractive_summaries(_window_by_arrival_time(job))
        model_name = "extractive"
    return window_summaries.select(
        "window_start", "n_posts", "summary", F.lit(model_name).alias("model")
    )


def daily_briefing(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reduce each day's relevant posts to one summary by summarising each chunk and then the chunk summaries.

    Uses the configured summariser, falling back to an extractive summary of each text's top-ranked sentences.
    """
    job = Job(spark, input_dir, settings)
    summarise = summaries.summarise_pieces
    if settings.summariser:
        summarise = _build_cached_summariser(
            job, digests.load_prompt_prefixes(job.tables.read("prompt_templates"))
        )
    chunks = pieces.renumber_chunks(
        split_digest_for_prompts(spark, input_dir, settings), DAY
    )
    chunk_counts = chunks.groupBy("window_start").agg(F.count("*").alias("n_pieces"))
    briefings = model_summaries.summarise_hierarchically(chunks, summarise).join(
        chunk_counts, "window_start"
    )
    return briefings.select(
        utc_date("window_start").alias("briefing_date"),
        "n_posts",
        "n_pieces",
        "rounds",
        "summary",
    )


def interval_digest_stream(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain a text digest of relevant posts per two-minute event-time window; late arrivals are only counted."""
    job = Job(spark, input_dir, settings)
    relevant_posts = job.watchlist.relevant(job.arriving_posts())
    with job.streams() as streams:
        table = intervals.maintain_digests(
            streams, relevant_posts, job.output / "interval_digests"
        )
    return table.read().drop("revision")


def build_interval_prompts(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a summariser prompt for each window and valid template; rejected templates are logged."""
    job = Job(spark, input_dir, settings)
    prompt_prefixes = digests.load_prompt_prefixes(job.tables.read("prompt_templates"))
    return digests.build_prompts(
        digests.aggregate_digests(_window_by_arrival_time(job), digests.ARRIVAL_ORDER),
        prompt_prefixes,
    )


def split_digest_for_prompts(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each hour's relevant text into prompt-sized chunks, without splitting or dropping any post."""
    hourly_posts = digests.with_window_start(
        Job(spark, input_dir, settings).relevant_posts(), "received_at", HOUR
    )
    return pieces.split_into_chunks(hourly_posts, digests.ARRIVAL_ORDER)


def rank_interval_sentences(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top three sentences per two-minute window, scored by word frequency."""
    return summaries.rank_sentences(
        _window_by_arrival_time(Job(spark, input_dir, settings))
    ).filter(F.col("score") > 0)


def central_headlines(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each relevant headline by its centrality among that day's relevant headlines."""
    return centrality.headline_centrality(
        Job(spark, input_dir, settings).relevant_posts()
    )


def read_archived_interval(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive all relevant text by window, and read back the busiest window of each day."""
    job = Job(spark, input_dir, settings)
    lines = _window_by_creation_time(job)
    archive = TextArchive(job.output / "text_archive")
    archive.backfill(lines)
    busiest_window_lines = archive.read_intervals(digests.find_busiest_windows(lines))
    numbered_lines = number_rows(
        busiest_window_lines, digests.POSTING_ORDER, "position", by=["window_start"]
    )
    return numbered_lines.select(
        "window_start", F.col("position").cast("int"), "post_id", "line"
    )


def append_summary_records(
    spark: SparkSession, input_dir: Folders, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append new windows to the summary store as numbered records on each run, never overwriting existing ones.

    Each window's first line is used as a placeholder summary.
    """
    job = Job(spark, input_dir, settings)
    lines = _window_by_creation_time(job)
    store = SummaryStore(job.output / "summary_records")
    for as_of in settings.summary_runs:
        received_lines = (
            lines
            if as_of is None
            else lines.filter(F.col("received_at") < F.lit(as_of))
        )
        new_digests = digests.aggregate_digests(
            store.unstored(received_lines), digests.POSTING_ORDER
        )
        store.append(new_digests.withColumnRenamed("first_line", "summary"))
    return store.read().drop("n_posts")


def _build_cached_summariser(
    job: Job, prompt_prefixes: dict[int, str]
) -> model_summaries.SummariseFn:
    return AnswerStore(
        job.output / "answers",
        job.settings.summariser,
        digests.get_first_prefix(prompt_prefixes),
    ).summarise


def _window_by_arrival_time(job: Job) -> DataFrame:
    return digests.with_window_start(job.relevant_posts(), "received_at")


def _window_by_creation_time(job: Job) -> DataFrame:
    return materialize(
        TextArchive.columns_of(
            digests.with_window_start(job.relevant_posts(), "created_at")
        )
    )
