"""Command-line interface: `python -m wardbook JOB --source STORE [--target STORE] [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import types
import typing
from collections.abc import Mapping, Sequence

from wardbook.catalog import Job, discover_jobs
from wardbook.errors import RecordsError
from wardbook.plans.quality.validation import require_equal_counts, validate_migration
from wardbook.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show or write its result. Return 1 if the data fails a required check."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(num_rows, truncate=120)
        if job is validate_migration:
            require_equal_counts(result_df)
    except RecordsError as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardbook", description="Hospital records on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="else show this many of its rows"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter after `spark`, with the same name and default."""
    for parameter in list(inspect.signature(job, eval_str=True).parameters.values())[
        1:
    ]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
            **_get_argument_options(parameter.annotation),
        )


def _get_argument_options(annotation: object) -> dict:
    """Return the `add_argument` keyword arguments for a parameter's type annotation."""
    is_union = typing.get_origin(annotation) in (types.UnionType, typing.Union)
    member_types = typing.get_args(annotation) if is_union else (annotation,)
    origin_types = [
        typing.get_origin(member_type) or member_type for member_type in member_types
    ]
    for scalar_type in (str, int, float):
        if scalar_type in origin_types:
            return {"type": scalar_type}
    return {
        bool: {"action": argparse.BooleanOptionalAction},
        Sequence: {"nargs": "+"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
    }[origin_types[0]]
