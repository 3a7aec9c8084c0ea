"""Command-line interface with one subcommand for each function in `barrelwise.jobs`.

Required job parameters become positional arguments; parameters with defaults become options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from barrelwise import jobs
from barrelwise.session import build_session, setting
from barrelwise.workspace import tidy


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_PARSERS = {date: date.fromisoformat, datetime: _utc_time}


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name, type=_PARSERS.get(param_type, param_type)
            )
        elif param_type is bool:
            bool_action = argparse.BooleanOptionalAction
            parser.add_argument(option, action=bool_action, default=parameter.default)
        else:
            parser.add_argument(
                option,
                type=_PARSERS.get(param_type, param_type),
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barrelwise", description=jobs.__doc__)
    parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting spark.barrelwise.NAME for this run, such as filesPerBatch=100",
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in vars(jobs).items():
        if inspect.isfunction(job) and job.__module__ == jobs.__name__:
            description = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=description.splitlines()[0],
                description=description,
            )
            subparser.set_defaults(job=job)
            _add_parameters(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("barrelwise").setLevel(logging.INFO)
    job = arguments.pop("job")
    spark = spark or build_session(f"barrelwise {job.__name__}")
    with tidy(spark), ExitStack() as config_overrides:
        for name, _, value in (
            pair.partition("=") for pair in arguments.pop("settings")
        ):
            config_overrides.enter_context(
                setting(spark, f"spark.barrelwise.{name}", value)
            )
        job(spark, **arguments)
