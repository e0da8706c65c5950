"""Command-line interface: `python -m cabinwise <job> <data_dir> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from cabinwise.learning.models import NoSavedModel
from cabinwise.plans import (
    distributions,
    drift,
    evaluation,
    explanation,
    exploration,
    history,
    inference,
    ingestion,
    preparation,
    pricing,
    production,
    quality,
    report,
    serving,
    training,
    tuning,
    views,
)
from cabinwise.session import build_session
from cabinwise.streaming import bookings, requests

# Listed in typical workflow order.
JOB_MODULES = (
    ingestion,
    quality,
    views,
    exploration,
    distributions,
    inference,
    report,
    preparation,
    training,
    tuning,
    pricing,
    explanation,
    evaluation,
    serving,
    production,
    drift,
    history,
    bookings,
    requests,
)

OPTION_HELP = {
    "out_dir": "the folder to write to; by default a new one among the results",
    "models_dir": "the folder of published models and their run records",
    "train": "first train and publish a model, instead of using the latest published one",
    "every": 'keep running, and look for new files this often, such as "1 minute"',
    "ref_year": "the year to compare against; by default the first",
    "cmp_year": "the year to check for drift; by default the last",
    "count": "how many rows to list",
    "bins": "how many bins a histogram has",
    "welch": "do not assume that both groups have the same variance",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    parser.add_argument(
        flag,
        default=parameter.default,
        required=parameter.default is parameter.empty,
        help=OPTION_HELP.get(parameter.name),
        **kwargs,
    )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="cabinwise")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result", help="write the result here as Parquet; else it is shown"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except NoSavedModel as error:
        raise SystemExit(str(error)) from error
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)
