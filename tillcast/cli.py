"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tillcast.errors import TillcastError
from tillcast.plans import (
    baselines,
    datasets,
    drift,
    evaluation,
    experiments,
    feature_tables,
    forecasts,
    ingest,
    profiling,
    sale_features,
    serving,
    trained_models,
    training,
    updates,
)
from tillcast.session import build_session
from tillcast.streaming import ingest as streaming_ingest
from tillcast.streaming import sales as streaming_sales
from tillcast.streaming import serving as streaming_serving

JOB_MODULES = (
    ingest,
    profiling,
    sale_features,
    feature_tables,
    updates,
    datasets,
    baselines,
    training,
    trained_models,
    evaluation,
    drift,
    experiments,
    forecasts,
    serving,
    streaming_ingest,
    streaming_sales,
    streaming_serving,
)
JOB_SIGNATURES = (["spark", "data_dir"], ["spark", "csv_folder"])

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` that take a SparkSession and an input directory, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] in JOB_SIGNATURES
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tillcast", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        hints = get_type_hints(job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter, hints[parameter.name])
        subparser.add_argument(
            "--result",
            help="write the result as Parquet to this new path instead of showing it",
        )
        subparser.add_argument(
            "--master",
            help="the Spark master, if the job is not started by spark-submit",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job. Input and configuration errors produce a one-line message and exit code 1."""
    args = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    job = discover_jobs(modules)[args["job"]]
    try:
        result = job(
            build_session(args["master"]),
            *(args[parameter.name] for parameter in _get_job_parameters(job)),
        )
    except TillcastError as error:
        print(f"tillcast {args['job']}: {error}", file=sys.stderr)
        return 1
    if args["result"]:
        result.write.parquet(args["result"])
    else:
        result.show(100, truncate=40)
    return 0


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: Any
) -> None:
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, type=hint)
        return
    option = f"--{parameter.name.replace('_', '-')}"
    help_text = None if default is None else f"default: {default}"
    if hasattr(default, "_fields"):
        parser.add_argument(
            option,
            type=_make_override_parser(default),
            default=default,
            metavar="NAME=VALUE,...",
            help=help_text,
        )
        return
    arg_type = get_args(hint)[0] if default is None else hint
    if arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif hint == int | None:
        parser.add_argument(
            option,
            type=_number_or_all,
            default=default,
            metavar="NUMBER|all",
            help=help_text,
        )
    elif get_origin(arg_type) is Sequence:
        parser.add_argument(
            option,
            type=get_args(arg_type)[0],
            nargs="+",
            default=default,
            help=help_text,
        )
    else:
        parser.add_argument(option, type=arg_type, default=default, help=help_text)


def _number_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _make_override_parser(defaults: Any) -> Callable[[str], Any]:
    """Return a parser that applies ``name=value,name=value`` overrides to the ``defaults`` named tuple."""

    def settings(text: str) -> Any:
        overrides = dict(pair.split("=") for pair in text.split(","))
        if not overrides.keys() <= set(defaults._fields):
            raise argparse.ArgumentTypeError(
                f"the settings are {', '.join(defaults._fields)}"
            )
        return defaults._replace(
            **{
                name: type(getattr(defaults, name))(value)
                for name, value in overrides.items()
            }
        )

    return settings
