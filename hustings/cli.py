"""Command-line interface: ``python -m hustings JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hustings.job import DEFAULT_SETTINGS, Settings
from hustings.operators.model_summaries import Summariser
from hustings.plans import (
    engagement,
    feeds,
    links,
    mentions,
    messages,
    rankings,
    sentiment,
    summaries,
    text,
)
from hustings.scale.concurrency import run_concurrently
from hustings.session import build_session
from hustings.sources.batch_folder import BatchFolder
from hustings.sources.chat import ChatModel
from hustings.sources.files import Location

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        feeds,
        messages,
        mentions,
        engagement,
        rankings,
        links,
        summaries,
        text,
        sentiment,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and "input_dir" in inspect.signature(function).parameters
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the named jobs in one Spark application and write each result under ``OUTPUT/results``.

    Jobs run concurrently by default. With ``--drain`` they run in the order given, so each can feed the next.
    """
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"hustings {' '.join(options.jobs)}")
    runs = [
        partial(_run, spark, name, options.input, _settings(options))
        for name in options.jobs
    ]
    if options.drain or len(runs) == 1:
        for run in runs:
            run()
    else:
        run_concurrently(
            spark,
            [partial(_run_or_stop_application, spark, run) for run in runs],
            at_once=len(runs),
        )


def _run(
    spark: SparkSession, name: str, inputs: Sequence[str], settings: Settings
) -> None:
    result_df = JOBS[name](spark, inputs, settings)
    sink = BatchFolder(
        Location(spark, settings.output) / "results" / name, result_df.schema.toDDL()
    )
    sink.append_next(result_df)
    print(f"{name}: {sink.batch_location(sink.batch_names()[-1]).path}")


def _run_or_stop_application(spark: SparkSession, run: Callable[[], None]) -> None:
    """Run a job and stop the application if it fails, so other long-running jobs don't mask the failure."""
    try:
        run()
    except Exception:
        logging.getLogger(__name__).exception("a job failed, so all jobs are stopped")
        spark.stop()
        raise


def _settings(options: argparse.Namespace) -> Settings:
    summariser = None
    if options.chat_endpoint:
        model = ChatModel(
            options.chat_endpoint,
            options.chat_model,
            options.chat_key_variable,
            options.chat_key_header,
        )
        summariser = Summariser(
            model, name=options.chat_model, calls_at_once=options.chat_calls
        )
    return Settings(
        output=options.output,
        follow=not options.drain,
        trigger=options.trigger,
        files_per_batch=options.files_per_batch,
        brokers=options.brokers,
        feed_start=options.feed_start,
        feed_complete=options.feed_complete,
        from_latest=options.subscribe_at is not None,
        subscribe_at=options.subscribe_at or _parse_timestamp("now"),
        summary_runs=(options.received_before,),
        community=options.community,
        model=options.model,
        long_text_factor=options.long_text_factor or None,
        csv=options.csv,
        summariser=summariser,
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    job_descriptions = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="hustings",
        description="Follow how public figures are talked about on a forum.",
        epilog="\n".join(["jobs:", *job_descriptions]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add(
        "jobs",
        nargs="+",
        choices=JOBS,
        metavar="JOB",
        help="one or more of the jobs below",
    )
    add(
        "--input",
        action="append",
        required=True,
        help="a folder of input tables and topics; may be repeated",
    )
    add(
        "--output",
        required=True,
        help="the folder for topics, tables and checkpoints; name it again to resume",
    )
    add(
        "--received-before",
        type=_parse_timestamp,
        help="append summary records only for posts received before this UTC time",
    )
    add(
        "--community",
        default=DEFAULT_SETTINGS.community,
        help="whose top posts to follow (default: %(default)s)",
    )

    add = parser.add_argument_group("streams").add_argument
    add(
        "--drain",
        action="store_true",
        help="work off the input that is there and stop, instead of following it",
    )
    add(
        "--trigger",
        default=DEFAULT_SETTINGS.trigger,
        help="how often to poll a followed input (default: %(default)s)",
    )
    add("--files-per-batch", type=int, help="the most input files in one micro-batch")
    add("--brokers", help="Kafka bootstrap servers; without them, topics are folders")
    add(
        "--feed-start",
        type=_parse_timestamp,
        default=DEFAULT_SETTINGS.feed_start,
        help="skip live posts created before this UTC time",
    )
    add(
        "--subscribe-at",
        type=_parse_timestamp,
        help="new stages skip the messages before this UTC time, or before 'now'",
    )
    add(
        "--feed-complete",
        action="store_true",
        help="no more posts will come, so summarise the last intervals too",
    )

    add = parser.add_argument_group("models").add_argument
    add(
        "--model",
        help="a saved linear or kernel sentiment model to use in place of training one",
    )
    add(
        "--long-text-factor",
        type=float,
        default=DEFAULT_SETTINGS.long_text_factor,
        help="training texts over so many times the usual length count for less; 0 for never (default: %(default)s)",
    )
    add("--csv", help="labelled CSV files to use in place of the labeled_files table")
    add(
        "--chat-endpoint",
        help="the chat-completions address of a model that writes the summaries",
    )
    add("--chat-model", default="default", help="the name of that model")
    add(
        "--chat-key-variable",
        default=ChatModel.key_variable,
        help="the executors' environment variable with its key",
    )
    add(
        "--chat-key-header",
        default=ChatModel.key_header,
        help="the request header that carries the key",
    )
    add(
        "--chat-calls",
        type=int,
        default=Summariser.calls_at_once,
        help="the most requests at once",
    )
    return parser
