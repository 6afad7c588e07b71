"""Command-line interface: `tillbook JOB --input FOLDER [options]`. Options map to the job's keyword arguments."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillbook import plans
from tillbook.plans.base import JOBS
from tillbook.plans.batch import RejectedWorkbooks
from tillbook.plans.warehouse import FailedCheck
from tillbook.schemas import SchemaError
from tillbook.session import build_session
from tillbook.sinks.publishing import WRITERS
from tillbook.storage import exists, join_path

Jobs = Mapping[str, Callable[..., DataFrame]]

EXPECTED_ERRORS = (
    AnalysisException,
    FailedCheck,
    FileExistsError,
    FileNotFoundError,
    RejectedWorkbooks,
    SchemaError,
)

OPTION_HELP = {
    "output": "where the job stores its datasets",
    "publish_to": "where to publish, if not in OUTPUT/published",
    "publish_raw": "also publish the unmasked input under raw/",
    "file_format": "the format of the processed datasets: parquet or csv",
    "strict": "stop before any output if a workbook cannot be loaded",
    "repair_dates": "correct datetime cells whose day and month are swapped",
    "extra_columns": "also carry the feeds' unknown columns, unmasked, into the export",
    "batches": "how many batches to cut the arrivals into",
    "every": "keep running and look for new files at this interval, such as '5 minutes'",
    "max_files": "the most files in one micro-batch; 0 for no limit",
    "cutoff": "learn only from sales before this day, given as YYYY-MM-DD",
    "cutoffs": "the days to compare segments on, given as YYYY-MM-DD",
    "factor": "how many times off the list price counts as an outlier",
    "k": "how many products to list",
    "rows": "how many rows to show of each feed",
}


def discover_jobs() -> Jobs:
    """Import every module in `tillbook.plans` and return the registered jobs, keyed by name."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _infer_argument_kwargs(default: object) -> dict:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return _infer_argument_kwargs(default[0]) | {"nargs": "+"}
    return {"type": {int: int, date: date.fromisoformat}.get(type(default), str)}


def _add_option(
    subparser: argparse.ArgumentParser, name: str, default: object, help_text: str
) -> None:
    """Add a job option. `output` is required because its default, a temporary directory, is deleted on exit."""
    default_display = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    help_text = (
        help_text if default is None else f"{help_text} (default: {default_display})"
    )
    flag = "--" + name.replace("_", "-")
    subparser.add_argument(
        flag,
        default=default,
        required=name == "output",
        help=help_text,
        **_infer_argument_kwargs(default),
    )


def build_parser(
    jobs: Jobs | None = None, option_help: Mapping[str, str] = OPTION_HELP
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder that holds the landed tables or workbooks",
        )
        for option in _get_job_options(job):
            _add_option(
                subparser, option.name, option.default, option_help[option.name]
            )
        subparser.add_argument(
            "--save-to",
            help="write the result to the new folder SAVE_TO/JOB instead of printing it",
        )
        subparser.add_argument(
            "--save-as",
            choices=list(WRITERS),
            default="parquet",
            help="default: %(default)s",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs | None = None,
    option_help: Mapping[str, str] = OPTION_HELP,
) -> int:
    """Run one job and return the exit code. On an invalid input or path, print an error and return 1."""
    jobs = jobs or discover_jobs()
    args = build_parser(jobs, option_help).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    spark = build_session(f"tillbook {args.job}")
    try:
        if args.save_to and exists(spark, join_path(args.save_to, args.job)):
            raise FileExistsError(f"{join_path(args.save_to, args.job)} exists already")
        result_df = job(spark, args.input, **options)
    except EXPECTED_ERRORS as error:
        print(f"tillbook: {args.job} stopped: {error}", file=sys.stderr)
        return 1
    if args.save_to:
        WRITERS[args.save_as](result_df, args.save_to, args.job)
    else:
        result_df.show(truncate=False)
    return 0
