"""Command-line interface to list jobs, run a job, or query tables with SQL."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stopwise.functions.times import Period
from stopwise.jobs import JOBS
from stopwise.session import LOCAL_SETTINGS, build_session
from stopwise.sources.catalog import register_view
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import SCHEMAS, Tables


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Parse `name=value`, trying JSON, an ISO date and a `start..end` date range before plain text."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    for convert in (json.loads, date.fromisoformat, Period.parse):
        try:
            return name, convert(value)
        except ValueError:
            continue
    return name, value


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="stopwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(compute=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--region",
        action="append",
        dest="region_ids",
        metavar="UUID",
        help="repeatable",
    )
    run_parser.add_argument(
        "--requests", help="a Parquet table of journey requests to plan"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
    )

    sql_parser = subparsers.add_parser(
        "sql", help="query the input tables and finished stages by their names"
    )
    sql_parser.set_defaults(compute=_run_sql)
    sql_parser.add_argument("statement")

    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "data_dir", help="the folder of input tables, or catalog:<schema>"
        )
        subparser.add_argument(
            "--output-dir", help="where jobs keep their stages, and resume from"
        )
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result there and don't show it"
        )
        subparser.add_argument(
            "--local", action="store_true", help="run on this machine, tuned for that"
        )
    return parser.parse_args(argv)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    common_options = {
        "output_dir": arguments.output_dir,
        "region_ids": arguments.region_ids,
        "requests": arguments.requests and spark.read.parquet(arguments.requests),
    }
    job_kwargs = {
        name: value for name, value in common_options.items() if value is not None
    }
    return JOBS[arguments.job](
        spark, arguments.data_dir, **job_kwargs, **dict(arguments.set)
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    tables = Tables(spark, arguments.data_dir)
    store = StageStore(spark, arguments.output_dir)
    for name in SCHEMAS:
        if name in tables:
            register_view(tables[name], name)
    for name in store.readable_stages():
        register_view(store.read(name), name)
    return spark.sql(arguments.statement)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stopwise").setLevel(logging.INFO)
    spark = (
        build_session("local[*]", LOCAL_SETTINGS)
        if arguments.local
        else build_session()
    )
    result = arguments.compute(spark, arguments)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=60)
