"""Command-line interface: ``python -m reelmart <job> [options]``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog import JOBS
from reelmart.schema import TICKET_FEED
from reelmart.session import get_spark
from reelmart.sources.csv_files import write_csv
from reelmart.sources.fact_files import read_fact_files
from reelmart.sources.tables import table_path
from reelmart.streaming.runtime import Pace
from reelmart.warehouse import Warehouse

Job = Callable[..., DataFrame]


def _sql_reports(folder: str) -> dict[str, str]:
    """Read each ``<name>.sql`` file in a local directory into a mapping of name to SQL text."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(folder).glob("*.sql"))
    }


# argparse settings by type annotation. Parameters of other types are only available from Python.
_OPTION_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Years": {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[str, str]": {"type": _sql_reports, "metavar": "FOLDER_OF_SQL_FILES"},
    "Pace": {"type": Pace, "metavar": "INTERVAL"},
    "Source": {"metavar": "FOLDER"},
    "Folder": {"metavar": "FOLDER"},
}

_OPTION_HELP = {
    "source": "the folder that holds the input tables",
    "target": "the folder to write to; where it is optional, leaving it out makes a trial run",
    "pace": "keep running and look for new files this often, such as '1 minute'",
}


def _reads_warehouse(job: Job) -> bool:
    return job.__annotations__.get("source") == "Source"


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        option_kwargs = _OPTION_KWARGS_BY_TYPE.get(
            parameter.annotation.removesuffix(" | None")
        )
        if option_kwargs is not None:
            show_default = isinstance(
                parameter.default, int | float | str | tuple | date
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=(
                    f"default: {parameter.default}"
                    if show_default
                    else _OPTION_HELP.get(name)
                ),
                **option_kwargs,
            )
    if _reads_warehouse(job):
        parser.add_argument(
            "--fact-files",
            metavar="FOLDER",
            help="read the ticket feed from tab-separated files",
        )
    output_group = parser.add_argument_group("result").add_mutually_exclusive_group()
    output_group.add_argument(
        "--show", type=int, default=25, metavar="ROWS", help="rows to print"
    )
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="export all rows instead of printing"
    )
    output_group.add_argument(
        "--parquet", metavar="FOLDER", help="store all rows as a new table"
    )


def _build_parser(
    jobs: Sequence[Job], program: str, description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.set_defaults(job=job)
        _add_job_options(job_parser, job)
    return parser


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse.open(spark, options.source)
    if options.fact_files:
        return warehouse.with_table(
            TICKET_FEED, read_fact_files(spark, options.fact_files)
        )
    return warehouse


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = inspect.signature(options.job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if _reads_warehouse(options.job):
        job_kwargs["source"] = _open_warehouse(spark, options)
    result_df = options.job(spark, **job_kwargs)
    if options.csv:
        print(write_csv(result_df, options.csv, options.job.__name__))
    elif options.parquet:
        result_df.write.parquet(
            path := table_path(options.parquet, options.job.__name__)
        )
        print(path)
    else:
        result_df.show(options.show, truncate=False)


def main(
    arguments: Sequence[str] | None = None,
    jobs: Sequence[Job] = JOBS,
    program: str = "reelmart",
    description: str = "A cinema sales warehouse on Spark.",
) -> None:
    """Run one of the ``jobs`` and print or export its result."""
    options = _build_parser(jobs, program, description).parse_args(arguments)
    logging.basicConfig(stream=sys.stdout, format="%(message)s\n")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        _run_job(get_spark(), options)
    except (AnalysisException, FileExistsError, ValueError) as exc:
        sys.exit(f"{program}: {exc}")
