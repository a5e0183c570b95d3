"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import NoneType
from typing import Literal, get_args, get_origin
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from coldtally import defaults
from coldtally.jobs import JOBS
from coldtally.session import build_session
from coldtally.sources.database import Database
from coldtally.sources.folders import read_page_files, read_upload_files
from coldtally.sources.tables import Tables
from coldtally.storage.scratch import release_scratch

log = logging.getLogger("coldtally")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        return run_job(spark, args)
    finally:
        release_scratch(spark)
        spark.stop()


def run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected job and write or show its result. Return 0 on success, 1 on failure."""
    job = JOBS[args.job]
    try:
        job_args = {**vars(args), "database": _get_database(args)}
        if job_args.get("filters"):
            job_args["filters"] = spark.read.parquet(job_args["filters"])
        registry_db = (
            None if "database" in _get_job_parameters(job) else job_args["database"]
        )
        tables = _tables(spark, args, registry_db)
        result_df = job(
            spark, tables, **{name: job_args[name] for name in _get_job_parameters(job)}
        )
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(args.show, truncate=40)
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source", help="folder that holds the input tables as <name>.parquet"
    )
    common.add_argument(
        "--reconciled", metavar="FOLDER", help="reuse what reconcile_load stored"
    )
    common.add_argument(
        "--database", metavar="URL", help="read the registry over JDBC instead"
    )
    common.add_argument(
        "--login", type=Path, help="JSON file of JDBC options, such as the user"
    )
    common.add_argument(
        "--page-files", metavar="FOLDER", help="read pages from .html files"
    )
    common.add_argument(
        "--upload-files", metavar="FOLDER", help="read uploads from .csv files"
    )
    common.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    common.add_argument(
        "--result", help="new folder in which to store the result as Parquet"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print without --result"
    )

    parser = argparse.ArgumentParser(
        prog="coldtally", description="Run a reconciliation job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job).values():
            if parameter.name != "database":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_argument_kwargs(parameter),
                )
    return parser


def _get_database(args: argparse.Namespace) -> Database | None:
    jdbc_options = json.loads(args.login.read_text()) if args.login else {}
    return Database(args.database, jdbc_options) if args.database else None


def _tables(
    spark: SparkSession, args: argparse.Namespace, registry_db: Database | None
) -> Tables:
    overrides = registry_db.land_registry(spark) if registry_db else {}
    if args.page_files:
        overrides["dashboard_pages"] = read_page_files(spark, args.page_files)
    if args.upload_files:
        overrides["stage_uploads"] = read_upload_files(spark, args.upload_files)
    return Tables(spark, args.source, overrides, args.reconciled)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {name: p for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY}


def _parse_datetime(text: str) -> datetime:
    now = datetime.now(ZoneInfo(defaults.TIME_ZONE)).replace(tzinfo=None)
    return now if text == "now" else datetime.fromisoformat(text)


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.name == "output":
        # Scratch space is released at the end of the run, so an explicit output path is required.
        return {"required": True, "help": "folder to write to"}
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    type_args = get_args(parameter.annotation) or (parameter.annotation,)
    if get_origin(parameter.annotation) is Literal:
        return {**kwargs, "choices": type_args}
    converter = {
        date: date.fromisoformat,
        datetime: _parse_datetime,
        DataFrame: str,
    }.get(type_args[0], type_args[0])

    def parse_value(text: str):
        return None if text == "none" and NoneType in type_args else converter(text)

    return {**kwargs, "type": parse_value}
