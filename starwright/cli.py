"""Command-line interface with one subcommand per job. Job parameters are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starwright.jobs import all_jobs
from starwright.session import build_session

_PARSERS = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    int: int,
    float: float,
}
_HELP = {
    "target": "the warehouse folder",
    "landing": "the folder of delivered CSV files",
}


def _add_job_subcommand(
    subparsers: argparse._SubParsersAction, name: str, run: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(run)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument(
        "source",
        help="the folder of extracts, or of CSV files for the jobs that read those",
    )
    for parameter in list(inspect.signature(run).parameters.values())[2:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_PARSERS.get(parameter.annotation, str),
            default=parameter.default,
            help=(
                _HELP.get(parameter.name)
                if parameter.default is None
                else "default: %(default)s"
            ),
        )
    subparser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    subparser.set_defaults(run=run)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "starwright", description="Build, maintain, check and report on a star schema."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, run in all_jobs().items():
        _add_job_subcommand(subparsers, name, run)
    options = vars(parser.parse_args(argv))
    run = options.pop("run")
    output_path = options.pop("output")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = run(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
