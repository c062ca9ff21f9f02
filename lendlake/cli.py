"""CLI entry point: ``python -m lendlake <job> --input-dir DIR [--output-dir DIR] [options]``.

Options are generated from each job's keyword parameters, so the two always stay in sync.
"""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from lendlake import jobs
from lendlake.session import build_session
from lendlake.sources.folders import reclaiming_scratch

# Secrets are passed through Spark config to keep them out of process listings and shell history.
_SECRET_PARAMS = ("secret", "salt")

_ARG_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    param_type = get_origin(param_type) or param_type
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        converter = _ARG_PARSERS.get(param_type, param_type)
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="(%(default)s)"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lendlake", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        docstring = inspect.getdoc(job)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name not in _SECRET_PARAMS:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, save its result or show the first rows, and clean up its scratch tables."""
    options = vars(build_parser().parse_args(argv))
    job = getattr(jobs, options.pop("job"))
    save_to = options.pop("save_to")
    spark = build_session()
    with reclaiming_scratch(spark):
        result_df = job(spark, **options)
        if save_to:
            result_df.write.parquet(save_to)
        else:
            result_df.show(truncate=60)
