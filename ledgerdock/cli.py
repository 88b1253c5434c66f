"""CLI for running loads, reports and jobs via ``spark-submit`` or ``python -m ledgerdock``."""

import argparse
import logging
import sys
from collections import Counter
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerdock.errors import LedgerdockError
from ledgerdock.functions.file_names import MANIFEST_NAME
from ledgerdock.loading import loader
from ledgerdock.loading.migration import migrate
from ledgerdock.loading.outcome import require_verified
from ledgerdock.loading.rules import LoadRules
from ledgerdock.plans.registry import get_all_jobs
from ledgerdock.reports import text
from ledgerdock.reports.custom import ReportRegistry
from ledgerdock.reports.standard import STANDARD_REPORTS
from ledgerdock.runtime.session import session_builder
from ledgerdock.sources.database import Database, get_configured_url
from ledgerdock.sources.ledger import Ledger
from ledgerdock.sources.manifest import read_manifest
from ledgerdock.sources.warehouse import Warehouse

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Tables persist in the Hive metastore."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerdock").setLevel(logging.INFO)
    try:
        arguments.command(
            spark or session_builder().enableHiveSupport().getOrCreate(), arguments
        )
    except (LedgerdockError, OSError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.database, arguments.location)
    manifest_path = arguments.manifest or f"{arguments.folder}/{MANIFEST_NAME}"
    rules = LoadRules(fill_missing_columns=arguments.fill_missing_columns)
    load_fn = loader.load_folder if arguments.append else loader.refresh
    outcomes = load_fn(warehouse, manifest_path, arguments.folder, rules)
    status_counts = Counter(outcome.status for outcome in outcomes)
    print(
        ", ".join(f"{count} {status}" for status, count in status_counts.items())
        or "no data files"
    )
    require_verified(outcomes)


def _run_migrate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    manifest = read_manifest(spark, arguments.manifest)
    migrate(Warehouse(spark, arguments.database), manifest)
    print(f"{len(manifest.tables)} tables have the declared columns")


def _run_withdraw(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = Warehouse(spark, arguments.database).table(arguments.table)
    print(f"{table.withdraw(arguments.delivery).count()} rows withdrawn")


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    ledger = Ledger.in_store(Warehouse(spark, arguments.database))
    text.write_report(text.report_lines(ledger), f"{arguments.output}/analysis")
    if arguments.sql_folder:
        registry = ReportRegistry(spark)
        registry.register_folder(arguments.sql_folder)
        for name in registry.names:
            if name not in STANDARD_REPORTS:
                registry.run(name, ledger).write.parquet(f"{arguments.output}/{name}")
    print(f"reports written to {arguments.output}")


def _run_publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    database = Database(spark, arguments.url or get_configured_url(spark))
    warehouse = Warehouse(spark, arguments.database)
    for table in warehouse.tables():
        print(
            f"{table.name}: {database.replace(table.name, warehouse.read(table.name))} rows"
        )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = get_all_jobs()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerdock")
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", help="recreate the declared tables and load a folder"
    )
    load_parser.set_defaults(command=_load)
    load_parser.add_argument("folder", help="folder of CSV files")
    load_parser.add_argument("database", help="catalog database to load into")
    load_parser.add_argument(
        "--manifest", help=f"default: {MANIFEST_NAME} in the folder"
    )
    load_parser.add_argument("--location", help="where a new database keeps its tables")
    load_parser.add_argument(
        "--append", action="store_true", help="keep the tables and their rows"
    )
    load_parser.add_argument(
        "--fill-missing-columns",
        action="store_true",
        help="store null for absent columns",
    )

    migrate_parser = subparsers.add_parser(
        "migrate", help="give stored tables the columns of a new manifest"
    )
    migrate_parser.set_defaults(command=_run_migrate)
    migrate_parser.add_argument("database")
    migrate_parser.add_argument("manifest")

    withdraw_parser = subparsers.add_parser(
        "withdraw", help="take one delivery's rows out of a table"
    )
    withdraw_parser.set_defaults(command=_run_withdraw)
    withdraw_parser.add_argument("database")
    withdraw_parser.add_argument("table")
    withdraw_parser.add_argument(
        "delivery", type=date.fromisoformat, help="the folder's date, yyyy-MM-dd"
    )

    report_parser = subparsers.add_parser(
        "report", help="write the reports on the loaded tables"
    )
    report_parser.set_defaults(command=_run_report)
    report_parser.add_argument("database")
    report_parser.add_argument("output", help="new folder for the reports")
    report_parser.add_argument(
        "--sql-folder", type=Path, help="local folder of <name>.sql reports"
    )

    publish_parser = subparsers.add_parser(
        "publish", help="copy the loaded tables to a JDBC database"
    )
    publish_parser.set_defaults(command=_run_publish)
    publish_parser.add_argument("database")
    publish_parser.add_argument("--url", help="JDBC URL; default: the configured one")

    job_parser = subparsers.add_parser(
        "job", help="run a job on a folder of Parquet tables"
    )
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument(
        "name", choices=get_all_jobs(), metavar="name", help="one of: %(choices)s"
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output", help="new Parquet folder; default: show the first rows"
    )
    return parser
