"""The command line: ``tallyworks JOB --data-dir DIR [--output-dir DIR] [job parameters]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date
from typing import Any

from tallyworks.catalog import JOBS, Job
from tallyworks.functions.dates import as_date
from tallyworks.recipes.catalog import RECIPES
from tallyworks.session import build_session
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.storage import get_job_folder
from tallyworks.sources.views import publish_view

PREVIEW_ROWS = 20

# Use "none" for jobs that write their own tables, where saving the result would create a redundant copy.
RESULT_FORMATS = ("parquet", "csv", "none")

DATE_ARG_KWARGS = {"type": as_date, "metavar": "YYYY-MM-DD|today"}

# argparse settings by job parameter type. Other types are passed as a ``module:name`` object reference.
ARG_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: DATE_ARG_KWARGS,
    date | str: DATE_ARG_KWARGS,
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"nargs": "+", **DATE_ARG_KWARGS},
}
OBJECT_ARG_KWARGS = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run a job or recipe."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in {**JOBS, **RECIPES}.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir",
            required=True,
            help="a folder, catalog:DATABASE or namespaces:[RENAMES]",
        )
        command.add_argument(
            "--output-dir", help="where to write; without it, the first rows are shown"
        )
        command.add_argument(
            "--format",
            choices=RESULT_FORMATS,
            default="parquet",
            help="of the stored result",
        )
        command.add_argument(
            "--view",
            help="publish the stored Parquet result in the catalog under this name",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        for param in _get_job_parameters(job):
            if param.name != "output_dir":
                arg_kwargs = ARG_KWARGS_BY_TYPE.get(param.annotation, OBJECT_ARG_KWARGS)
                flag = "--" + param.name.replace("_", "-")
                command.add_argument(
                    flag,
                    default=param.default,
                    help="default: %(default)s",
                    **arg_kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to ``<output dir>/<job>/result``, alongside the job's other outputs."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.view and not (args.output_dir and args.format == "parquet"):
        parser.error("--view needs --output-dir and the format parquet")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark, job = build_session(args.master), args.job
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    result_df = job(spark, args.data_dir, **job_kwargs)
    if not args.output_dir:
        result_df.show(PREVIEW_ROWS)
        return
    folder = get_job_folder(spark, args.output_dir, job.__name__) / "result"
    if args.format == "csv":
        write_csv(result_df, folder)
    elif args.format == "parquet":
        folder.store(result_df)
        if args.view:
            publish_view(folder, args.view)
