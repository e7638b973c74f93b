"""Command-line interface to load, test and query the warehouse, erase customer PII, or run a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.days import parse_utc_timestamp
from salesmart.jobs import get_all_jobs
from salesmart.quality.suite import (
    CORE_TESTS,
    DataTestError,
    check_warehouse,
    require_passed,
)
from salesmart.session import build_session
from salesmart.sources.exports import ExportedFeeds
from salesmart.sources.feeds import Feeds
from salesmart.storage.drift import SchemaDriftError
from salesmart.streaming.runner import Trigger
from salesmart.warehouse.erasure import erase_pii, list_folders_to_purge
from salesmart.warehouse.gate import PrimaryKeyError
from salesmart.warehouse.mart import Warehouse

log = logging.getLogger("salesmart")

_MAX_DISPLAY_ROWS = 40

# argparse settings for each job parameter type. Other types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "*"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if an input is missing, is rejected or fails a data test."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session(options.master, dict(options.conf))
    try:
        options.command(spark, options)
    except (
        AnalysisException,
        DataTestError,
        FileNotFoundError,
        PrimaryKeyError,
        SchemaDriftError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.export:
        feeds = ExportedFeeds(
            spark, options.feeds, options.city_list, options.exported_at
        )
    else:
        feeds = Feeds(spark, options.feeds, options.before, options.city_list)
    warehouse = Warehouse(spark, options.warehouse, options.database)
    warehouse.load(feeds, options.snapshot or options.export, options.full_refresh)


def _run_data_tests(spark: SparkSession, options: argparse.Namespace) -> None:
    results = check_warehouse(Warehouse(spark, options.warehouse))
    results.orderBy("passed", "table_name", "column_name").show(
        len(CORE_TESTS), truncate=False
    )
    require_passed(results)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    Warehouse(spark, options.warehouse).create_views()
    _write_or_show(spark.sql(options.query), options.save)


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in Warehouse(spark, options.warehouse).unused_folders(
        options.keep_versions
    ):
        print(folder)


def _run_erasure(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse, options.database)
    customers = erase_pii(warehouse, options.inactive_since)
    log.info(
        "The tables no longer show the details of %d customers",
        customers.filter("erased").count(),
    )
    for folder in list_folders_to_purge(warehouse):
        print(folder)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    if "interval" in options:
        options.trigger = Trigger(options.files_per_batch, options.interval)
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    _write_or_show(options.job(spark, options.feeds, **job_kwargs), options.save)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    feed_args, warehouse_args, catalog_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    feed_args.add_argument("--feeds", required=True, help="the folder of the feeds")
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    catalog_args.add_argument(
        "--database",
        default="core",
        help="where the catalog lists the core tables (default: core)",
    )
    output_args.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )

    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    load = commands.add_parser(
        "load",
        parents=[feed_args, warehouse_args, catalog_args],
        help="bring the warehouse up to date",
    )
    load.add_argument(
        "--city-list",
        help="the CSV file of cities, instead of the feed folder's Parquet copy",
    )
    source = load.add_mutually_exclusive_group()
    source.add_argument(
        "--before",
        type=parse_utc_timestamp,
        help="take only deliveries before this moment (ISO, UTC by default)",
    )
    source.add_argument(
        "--export",
        action="store_true",
        help="the feeds are a full export of the source systems",
    )
    load.add_argument(
        "--exported-at",
        type=parse_utc_timestamp,
        help="when the export was taken, if not now; loads go on from there",
    )
    load.add_argument(
        "--snapshot",
        action="store_true",
        help="the feeds were replaced whole: restage every sale",
    )
    load.add_argument(
        "--full-refresh",
        action="store_true",
        help="discard the stored sales and rebuild them",
    )
    load.set_defaults(command=_load)

    commands.add_parser(
        "test", parents=[warehouse_args], help="run the data tests"
    ).set_defaults(command=_run_data_tests)

    sql = commands.add_parser(
        "sql",
        parents=[warehouse_args, output_args],
        help="query the star schema in Spark SQL",
    )
    sql.add_argument("query")
    sql.set_defaults(command=_run_sql)

    unused = commands.add_parser(
        "unused",
        parents=[warehouse_args],
        help="list the folders that no recent version needs",
    )
    unused.add_argument(
        "--keep-versions", type=int, default=2, help="default: %(default)s"
    )
    unused.set_defaults(command=_list_unused_folders)

    erase = commands.add_parser(
        "erase",
        parents=[warehouse_args, catalog_args],
        help="erase inactive customers' details, and list the folders to purge",
    )
    erase.add_argument(
        "--inactive-since",
        type=parse_utc_timestamp,
        required=True,
        help="the cut-off (ISO, UTC by default)",
    )
    erase.set_defaults(command=_run_erasure)

    jobs = commands.add_parser("run", help="run one job").add_subparsers(
        required=True, metavar="job"
    )
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.split("\n")[0].replace("%", "%%")
        _add_job_options(
            jobs.add_parser(
                name,
                parents=[feed_args, output_args],
                help=summary,
                description=description,
            ),
            job,
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    types = get_type_hints(job)
    for parameter in _get_job_parameters(job):
        if types[parameter.name] is Trigger:
            parser.add_argument(
                "--interval",
                help="keep running, with a batch this often, such as '5 minutes'",
            )
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="take at most this many files per feed and batch",
            )
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(types[parameter.name], {})
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
    parser.set_defaults(command=_run_job, job=job)


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
