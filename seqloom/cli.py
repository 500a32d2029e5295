"""Command-line interface: ``python -m seqloom --action ACTION ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException

from seqloom.config import FeedConfig, PreprocessingConfig
from seqloom.errors import ConfigError, SeqloomError
from seqloom.jobs.feed import Feed
from seqloom.jobs.preprocessing import run_preprocessing
from seqloom.models.network import TrainingSchedule, train_network
from seqloom.plans.catalog import BATCH_JOBS, STREAM_JOBS, get_job_summary
from seqloom.session import create_session
from seqloom.sources.location import Location

BATCH_FORMATS = {
    "padded": Feed.batches,
    "sparse": Feed.sparse_batches,
    "inputs": Feed.model_inputs,
}


def _require_arguments(arguments: argparse.Namespace, *names: str) -> None:
    if missing := [f"--{name}" for name in names if getattr(arguments, name) is None]:
        raise ConfigError(
            f"the action {arguments.action} needs {' and '.join(missing)}"
        )


def _get_job(jobs: Mapping[str, Callable], name: str) -> Callable:
    if name not in jobs:
        raise ConfigError(f"there is no such job as {name!r}; see --action list")
    return jobs[name]


def preprocess(arguments: argparse.Namespace) -> None:
    """Run preprocessing from --config, or continue an interrupted run with --resume."""
    _require_arguments(arguments, "config")
    config = PreprocessingConfig.load(arguments.config)
    run = run_preprocessing(
        create_session("seqloom-preprocessing"), config, arguments.resume
    )
    print(run.location)


def write_batches(arguments: argparse.Namespace) -> None:
    """Write one --mode of the latest run as batches to --output."""
    _require_arguments(arguments, "config", "mode", "output")
    config = FeedConfig.load(arguments.config)
    spark = create_session("seqloom-batching")
    feed = Feed.of_latest_run(spark, config)
    with Location(spark, arguments.output).publishing() as staging:
        batches_df = BATCH_FORMATS[arguments.form](
            feed, arguments.mode, arguments.epochs
        )
        batches_df.write.partitionBy("epoch").parquet(staging.path)
    print(arguments.output)


def train(arguments: argparse.Namespace) -> None:
    """Train the recurrent forecaster on the latest run for --epochs and save to --output."""
    _require_arguments(arguments, "config", "epochs", "output")
    config = FeedConfig.load(arguments.config)
    spark = create_session("seqloom-training")
    feed = Feed.of_latest_run(spark, config)
    output_dir = Location(spark, arguments.output)
    schedule = TrainingSchedule(arguments.workers)
    model = train_network(feed, output_dir, arguments.epochs, schedule)
    model.report(spark).show(2 * len(model.history) + 1)


def run_job(arguments: argparse.Namespace) -> None:
    """Run the built-in job --name on --data; show its first rows, or write all to --result."""
    _require_arguments(arguments, "name", "data")
    job = _get_job(BATCH_JOBS, arguments.name)
    options = {} if arguments.output is None else {"output": arguments.output}
    if options and "output" not in inspect.signature(job).parameters:
        raise ConfigError(f"{arguments.name} stores nothing of its own; use --result")
    result_df = job(
        create_session(f"seqloom-{arguments.name}"), arguments.data, **options
    )
    if arguments.result is None:
        result_df.show()
    else:
        with Location(result_df.sparkSession, arguments.result).publishing() as staging:
            result_df.write.parquet(staging.path)


def follow_stream(arguments: argparse.Namespace) -> None:
    """Start or resume the streaming job --name on the files in --inbox."""
    _require_arguments(arguments, "name", "data", "inbox", "output")
    build_job = _get_job(STREAM_JOBS, arguments.name)
    spark = create_session(f"seqloom-{arguments.name}")
    job = build_job(arguments.data, Location(spark, arguments.output))
    input_dir = Location(spark, arguments.inbox)
    job.follow(input_dir, arguments.interval, arguments.max_bytes).awaitTermination()


def list_jobs(arguments: argparse.Namespace) -> None:
    """List the built-in batch and streaming jobs."""
    for action, jobs in {"job": BATCH_JOBS, "streaming": STREAM_JOBS}.items():
        print(f"--action {action} --name")
        for name, job in jobs.items():
            print(f"  {name:36} {get_job_summary(job)}")


ACTIONS = {
    "preprocessing": preprocess,
    "batching": write_batches,
    "training": train,
    "job": run_job,
    "streaming": follow_stream,
    "list": list_jobs,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seqloom",
        description="Prepare sequence datasets with Spark, and feed them to a model.",
        epilog="\n".join(
            ["actions:", *(f"  {n:15}{get_job_summary(a)}" for n, a in ACTIONS.items())]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("--action", required=True, choices=ACTIONS, metavar="ACTION", help="see below")
    add("--config", help="JSON file: that of preprocessing, or else that of the feed")
    add("--resume", metavar="RUN", help="the folder of a stopped run")
    add("--mode", help="the mode to read, such as training")
    add(
        "--form",
        choices=BATCH_FORMATS,
        default="sparse",
        help="the form of the batches",
    )
    add("--epochs", type=int, help="passes over the dataset")
    add(
        "--workers",
        type=int,
        default=TrainingSchedule.workers,
        help="tasks that train side by side",
    )
    add("--name", help="a job, as listed by --action list")
    add("--data", help="the folder of source tables")
    add("--output", help="the folder for what the action stores")
    add("--result", help="a new folder for a job's result, as Parquet")
    add("--inbox", help="the folder in which deliveries appear")
    add(
        "--interval",
        help="keep watching, such as every '1 minute'; else stop once caught up",
    )
    add("--max-bytes", type=int, help="the most input that one micro-batch takes on")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one action. On invalid input, print an error message and exit with status 1."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seqloom").setLevel(logging.INFO)
    try:
        ACTIONS[arguments.action](arguments)
    except (
        SeqloomError,
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        parser.exit(1, f"seqloom: {error}\n")
