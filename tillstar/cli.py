"""Command-line interface: `tillstar JOB SOURCE [options]`. Options map to the job function's keyword arguments."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.catalog import JOBS, Job
from tillstar.schemas import STAR_SCHEMA_TABLES
from tillstar.session import build_session
from tillstar.sources.exports import publish
from tillstar.sources.frames import create_small_df
from tillstar.sources.snapshot import Snapshot
from tillstar.sources.table import Table
from tillstar.streaming.runner import Pace


def sql(spark: SparkSession, source: str, query: str) -> DataFrame:
    """Run an ad-hoc SQL query against the four warehouse tables."""
    return Snapshot(spark, source).sql(query)


def locate(spark: SparkSession, source: str, table: str) -> DataFrame:
    """List a table's active Parquet directories, for external readers, and those no longer in use."""
    source_table = Table(spark, source, table)
    rows = [(path, True) for path in source_table.paths()] + [
        (path, False) for path in source_table.unused_paths()
    ]
    return create_small_df(spark, rows, "path string, in_use boolean")


def history(spark: SparkSession, source: str, table: str) -> DataFrame:
    """List a table's commits, oldest first, with the number of rows written by each."""
    commits = Table(spark, source, table).commits()
    return create_small_df(
        spark, commits, "commit string, kind string, label string, rows bigint"
    )


def compact(spark: SparkSession, source: str) -> DataFrame:
    """Compact each warehouse table that spans multiple commits into a single commit."""
    tables = [Table(spark, source, spec) for spec in STAR_SCHEMA_TABLES]
    compacted = [
        (table.spec.name, table.compact()) for table in tables if len(table.paths()) > 1
    ]
    return create_small_df(spark, compacted, "table_name string, rows bigint")


COMMANDS: dict[str, Job] = {
    **JOBS,
    **{command.__name__: command for command in (sql, locate, history, compact)},
}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] = COMMANDS
) -> None:
    args = _build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)

    job = commands[args.job]
    options = {
        option.name: (
            Pace(args.interval, args.max_files)
            if option.name == "pace"
            else getattr(args, option.name)
        )
        for option in _get_job_options(job)
    }
    result_df = job(
        SparkSession.getActiveSession() or build_session(args.master),
        args.source,
        **options,
    )
    if args.save_to:
        result_df = publish(result_df, args.save_to, args.job)
    result_df.show(args.rows, truncate=False)


def _build_parser(commands: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Run a job on Spark and show its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in commands.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="the folder that holds the job's tables")
        for option in _get_job_options(job):
            _add_option(subparser, option)
        subparser.add_argument(
            "--save-to", metavar="FOLDER", help="publish the result there as a table"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after the session and source, excluding callbacks."""
    parameters = list(inspect.signature(job).parameters.values())
    return [
        option for option in parameters[2:] if not inspect.isfunction(option.default)
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    if option.name == "pace":
        parser.add_argument(
            "--interval",
            help="keep running and look for new files this often, as in '1 minute'",
        )
        parser.add_argument(
            "--max-files", type=int, help="the most files in one micro-batch"
        )
    elif option.default is option.empty:
        parser.add_argument(option.name)
    else:
        arg_type = str if option.default is None else type(option.default)
        flag = f"--{option.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=arg_type, default=option.default, help="default: %(default)s"
        )
