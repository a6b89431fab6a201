"""Command-line interface: `python -m starmart JOB ...`. Options are derived from job signatures."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from starmart.jobs import JOBS, TOPICS
from starmart.session import build_session
from starmart.warehouse.rules import Level


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result to Parquet or print the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job_name, master, output, num_rows = (
        options.pop(name) for name in ("job", "master", "output", "show")
    )
    result = JOBS[job_name](build_session(master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    job_listing = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(f"  {job.__name__}\n      {_get_job_summary(job)}" for job in jobs),
            ]
        )
        for topic, jobs in TOPICS.items()
    )
    parser = argparse.ArgumentParser(
        prog="starmart",
        epilog=job_listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(job))
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless run through spark-submit"
        )
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    parameter_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    converters = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Level: _level,
    }
    converter = converters.get(parameter_type, parameter_type)
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=converter)
    else:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=converter,
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
        )


def _level(text: str) -> Level:
    return Level(int(text))
