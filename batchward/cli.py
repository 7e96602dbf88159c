"""CLI to run a batch job, stream from a landing directory, or process a single delivery."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from batchward.operators.routing import SUCCESS
from batchward.plans.model_calls import CallPolicy
from batchward.plans.orders_run import (
    OrdersRun,
    model_replies,
    make_stored_reply_diagnoser,
)
from batchward.plans.outputs import Outputs
from batchward.plans.quality import QualityJob
from batchward.queries import history, models, profiles, quality, repairs, runs, streams
from batchward.session import build_session
from batchward.sources import files
from batchward.sources.tables import BATCH_DIAGNOSES
from batchward.streaming.catalog import STREAMS

_JOB_MODULES = (quality, repairs, profiles, runs, history, models, streams)
_MODEL_HELP = (
    "MODULE:FUNCTION that returns a function from a request to the model's reply"
)
# EX_TEMPFAIL from sysexits.h: the exit code for a transient failure.
_EXIT_TEMPFAIL = 75
_DELIVERY_SCHEMA = "batch_id bigint, feed string, arrived_at timestamp_ntz, input_path string, location string"


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs and reports, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("batchward").setLevel(logging.INFO)
    return arguments.command(build_session(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="batchward", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=_get_summary_line(handler), description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    job_subparsers = add_command("run", _run).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in get_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, help=_get_summary_line(job), description=job.__doc__
        )
        _add_job_options(job_parser, job)

    follow = add_command("follow", _follow)
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--landing", required=True, help="folder of the tables that files land in"
    )
    follow.add_argument("--data", help="folder with the tables to look things up in")
    follow.add_argument(
        "--output", required=True, help="folder for the results and the checkpoint"
    )
    follow.add_argument(
        "--every", help="keep running, and look for files this often: '1 minute'"
    )
    follow.add_argument(
        "--max-bytes", type=int, help="the most input for one micro-batch"
    )

    delivery = add_command("delivery", _delivery)
    delivery.add_argument(
        "--input", required=True, help="the delivered Parquet file or folder"
    )
    delivery.add_argument(
        "--output", required=True, help="folder shared by all deliveries"
    )
    delivery.add_argument(
        "--batch-id", required=True, type=int, help="a number for this delivery"
    )
    delivery.add_argument(
        "--feed", default="orders", help="the sender, for the row-count history"
    )
    delivery.add_argument(
        "--arrived-at", type=_utc_time, help="ISO time; by default, now"
    )
    delivery.add_argument("--connect", type=pkgutil.resolve_name, help=_MODEL_HELP)
    _add_policy_options(delivery)
    return parser


def _get_summary_line(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("%", "%%")


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--result", help="new folder for the result, instead of showing it"
    )
    for parameter in _get_job_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.name == "output":
            parser.add_argument(
                flag, required=True, help="folder for the tables the job keeps"
            )
        elif parameter.name == "connect":
            parser.add_argument(
                flag, required=True, type=pkgutil.resolve_name, help=_MODEL_HELP
            )
        elif parameter.name == "policy":
            _add_policy_options(parser)
        else:
            arg_type = int if parameter.annotation in (int, int | None) else str
            parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )


def _add_policy_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("model calls", CallPolicy.__doc__)
    for field in dataclasses.fields(CallPolicy):
        flag = "--" + field.name.replace("_", "-")
        default = field.default
        group.add_argument(
            flag, type=field.type, default=default, help=f"default: {default}"
        )


def _build_call_policy(arguments: argparse.Namespace) -> CallPolicy:
    return CallPolicy(
        *(getattr(arguments, field.name) for field in dataclasses.fields(CallPolicy))
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a job or report on the tables in a data directory."""
    names = [parameter.name for parameter in _get_job_parameters(arguments.job)]
    options = {
        n: _build_call_policy(arguments) if n == "policy" else getattr(arguments, n)
        for n in names
    }
    result = arguments.job(spark, arguments.data, **options)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(truncate=60)
    return 0


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a streaming job on the files that have landed since its last run."""
    data_dir = arguments.data or arguments.landing
    outputs = Outputs(spark, arguments.output)
    job = STREAMS[arguments.stream].job(
        data_dir, arguments.landing, outputs, arguments.max_bytes
    )
    job.start(arguments.every).awaitTermination()
    return 0


def _delivery(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run the full pipeline on a single delivery.

    The exit code is 1 if the delivery raises an alert, and 75 if its files could not be fetched.
    """
    files.require_disjoint_paths(spark, arguments.input, arguments.output)
    outputs = Outputs(spark, arguments.output)
    arrived_at = arguments.arrived_at or datetime.now(UTC).replace(tzinfo=None)
    location = files.qualify_path(spark, arguments.input)
    batch = (arguments.batch_id, arguments.feed, arrived_at, arguments.input, location)
    if arguments.connect:
        diagnose = model_replies(
            arguments.connect, outputs, _build_call_policy(arguments)
        )
    else:
        diagnose = make_stored_reply_diagnoser(
            files.create_empty_df(spark, BATCH_DIAGNOSES.schema)
        )

    batches = spark.createDataFrame([batch], _DELIVERY_SCHEMA)
    pipeline = OrdersRun.on_deliveries(batches, diagnose, QualityJob(outputs))
    pipeline.run()
    report = pipeline.report().first()
    if report is None:
        print(
            f"{arguments.input} could not be fetched; nothing was decided, so try again"
        )
        return _EXIT_TEMPFAIL
    print("\n".join(f"{name}: {value}" for name, value in report.asDict().items()))
    return 0 if report.outcome == SUCCESS else 1
