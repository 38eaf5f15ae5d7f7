"""The CLI: ``hearthmark JOB DATA_DIR [options]``. Options are generated from each job function's scalar parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from hearthmark.plans import (
    accounts,
    collection,
    evaluation,
    landing,
    listings,
    market,
    preparation,
    regression,
    responses,
    training,
    tuning,
    valuation,
)
from hearthmark.session import build_session
from hearthmark.streaming import collection as collection_streams
from hearthmark.streaming import pricing, searches

JOB_MODULES = (
    collection,
    responses,
    landing,
    listings,
    preparation,
    regression,
    tuning,
    training,
    valuation,
    evaluation,
    market,
    accounts,
    collection_streams,
    pricing,
    searches,
)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``(spark, data_dir)`` and return a DataFrame."""

    def is_job(func: Callable) -> bool:
        signature = inspect.signature(func)
        return (
            list(signature.parameters)[:2] == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        )

    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(func)
    }


def utc_time(text: str) -> datetime:
    """Parse an ISO date or datetime, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is datetime:
        subparser.add_argument(
            flag,
            type=utc_time,
            default=datetime.now(UTC).replace(microsecond=0),
            help="default: now",
        )
    elif annotation is bool:
        action = argparse.BooleanOptionalAction
        subparser.add_argument(
            flag, action=action, default=parameter.default, help="default: %(default)s"
        )
    elif annotation in (int, float, str, str | None):
        arg_type = str if annotation == str | None else annotation
        subparser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hearthmark", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result-dir",
            help="write the result there as Parquet instead of showing its first rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command line and run the selected job from ``modules``."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hearthmark").setLevel(logging.INFO)
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()
