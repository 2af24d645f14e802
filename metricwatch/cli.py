"""Command-line interface: one subcommand per job, with the job's keyword-only parameters exposed as flags."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from metricwatch.plans import (
    collect,
    dashboard,
    datasets,
    detect,
    evaluate,
    explore,
    features,
    models,
    prepare,
    scrapes,
    slo,
    train,
)
from metricwatch.session import build_session
from metricwatch.streaming import detect as live_detect
from metricwatch.streaming import ingest, report
from metricwatch.streaming import slo as live_slo
from metricwatch.streaming.flow import FOLLOW, TriggerSettings

_JOB_MODULES = (
    collect,
    datasets,
    scrapes,
    features,
    explore,
    prepare,
    train,
    models,
    evaluate,
    detect,
    slo,
    dashboard,
    live_detect,
    report,
    live_slo,
    ingest,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

# Help text for flags that are not self-explanatory.
_FLAG_HELP = {
    "output": "folder for the job's tables; a new one under spark.checkpoint.dir if not given",
    "registry": "folder of the model registry",
    "version": "a version number; where a model is loaded also 'latest' or an alias",
    "csv_folder": "folder of collected metrics_*.csv files",
    "json_folder": "folder of answers saved as run_id=<id>/metric=<name>/*.json",
    "n_estimators": "trees in the forest",
    "contamination": "share of its own training rows that the model should flag",
    "max_features": "share of the features that each tree may use",
    "interval_seconds": "time between ticks",
    "severity_threshold": "score from which an event is a warning; 1.5 times it is critical",
    "required_hits": "hits in a row that confirm an anomaly",
    "target": "the objective, as a share",
    "hold_seconds": "how long a breach must last before the alert fires",
    "mode": "'finish', 'catch-up' or 'follow'",
    "files_per_batch": "most input files in one micro-batch",
    "bytes_per_batch": "input bytes in one micro-batch, unless files are counted instead",
    "disorder_seconds": "how far a new file may reach back behind the newest row that has been read",
    "landing_seconds": "how long after its arrival a row is sure to be in a file; silent ticks close then",
    "events": "a detector's event table, to read instead of scoring again",
}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _get_flag_fields(settings: object) -> list[dataclasses.Field]:
    return [
        field for field in dataclasses.fields(settings) if not callable(field.default)
    ]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    arg_type = (typing.get_args(annotation) or (annotation,))[0]
    parse = arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
    required = default is inspect.Parameter.empty
    help_text = _FLAG_HELP.get(name, "") + (
        "" if required or default is None else " (default: %(default)s)"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=parse,
        required=required,
        default=default,
        help=help_text,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs. Dataclass options expand to one flag per field.

    Streaming jobs launched from the command line run continuously by default.
    """
    parser = argparse.ArgumentParser(
        prog="metricwatch", description="Anomaly detection and SLO analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "data_dir", help="folder that holds the input tables as <name>.parquet"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: %(default)s)",
        )
        command.add_argument("--save", help="new Parquet folder for the whole result")
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.default):
                for field in _get_flag_fields(option.default):
                    _add_flag(
                        command,
                        field.name,
                        field.type,
                        getattr(option.default, field.name),
                    )
                if isinstance(option.default, TriggerSettings):
                    command.set_defaults(mode=FOLLOW)
            else:
                _add_flag(command, option.name, option.annotation, option.default)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments."""
    job, flags = JOBS[args.job], vars(args)

    def resolve_option(option: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(option.default):
            return option.annotation(
                **{
                    field.name: flags[field.name]
                    for field in _get_flag_fields(option.default)
                }
            )
        return flags[option.name]

    return job(
        spark,
        args.data_dir,
        **{option.name: resolve_option(option) for option in _get_job_options(job)},
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then optionally save and print its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("metricwatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = run_job(spark, args)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.schema(result.schema).parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
