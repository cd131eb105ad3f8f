"""Command-line interface: `python -m evenbooks --help`, or `spark-submit evenbooks/__main__.py ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from evenbooks import schemas
from evenbooks.plans import bank, incremental, layers, load_reports, refresh
from evenbooks.queries import catalog
from evenbooks.queries.books import RUN_TIME
from evenbooks.session import build_session
from evenbooks.settings import Settings
from evenbooks.sources.landing import Landing
from evenbooks.sources.layouts import GL_LAYOUT
from evenbooks.sources.store import TableStore
from evenbooks.sources.tables import (
    read_table,
    with_deposit_prefixes,
    with_document_types,
)


class Jobs:
    """Batch jobs for one landing zone and warehouse. Each returns a summary of the data it wrote."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options
        self._landing = Landing(spark, options.landing)
        self._warehouse = layers.Warehouse(spark, options.warehouse)
        settings = Settings(
            options.run_time, currency=options.currency, strict_amounts=options.strict
        )
        settings = with_deposit_prefixes(
            settings, self._lookup(schemas.DEPOSIT_PREFIXES)
        )
        self._settings = with_document_types(
            settings, self._lookup(schemas.DOCUMENT_TYPES)
        )

    def refresh(self) -> DataFrame:
        """Load all three layers and publish the deposits reconciliation."""
        folders = self._landing.current_ledger_folders()
        options = self._options
        gold = refresh.warehouse_refresh(
            self._warehouse,
            *folders,
            self._settings,
            options.run_id,
            options.allow_empty,
        )
        return gold.read(layers.CONTROL_TOTALS)

    def bronze(self) -> DataFrame:
        """Load the current ledger and subledger files into the bronze layer."""
        layers.load_bronze(
            self._warehouse,
            *self._landing.current_ledger_folders(),
            self._options.allow_empty,
        )
        return load_reports.bronze_report(self._warehouse.bronze.snapshot())

    def silver(self) -> DataFrame:
        """Rebuild the silver layer from bronze."""
        layers.load_silver(self._warehouse, self._settings)
        return load_reports.silver_report(self._warehouse.silver.snapshot()).orderBy(
            "table_name", "posting_month"
        )

    def gold(self) -> DataFrame:
        """Rebuild the fact and the dimension from silver."""
        layers.load_gold(self._warehouse, self._settings)
        return load_reports.gold_report(self._warehouse.gold.snapshot())

    def bank(self) -> DataFrame:
        """Reconcile the current statement files with the current ledger files."""
        published = bank.bank_recon_refresh(
            self._store("bank"),
            self._landing.current_statement_folders(),
            self._landing.current_folders(GL_LAYOUT),
            self._lookup(schemas.GL_ACCOUNTS),
            self._settings,
            allow_empty=self._options.allow_empty,
        )
        return published.read(bank.RECON).groupBy("status").count()

    def update_journal(self) -> DataFrame:
        """Merge new ledger deliveries into the stored journal."""
        journal = incremental.incremental_load(self._store("journal"), self._landing)
        return (
            journal.groupBy("file_month", "delivered_at").count().orderBy("file_month")
        )

    def update_recon(self) -> DataFrame:
        """Merge new deliveries into the stored deposits reconciliation."""
        recon = incremental.recon_incremental_refresh(
            self._store("recon"), self._landing, self._settings
        )
        return recon.groupBy("status").count()

    def _lookup(self, table: schemas.Declaration) -> DataFrame:
        return read_table(self._spark, self._options.lookups, table)

    def _store(self, name: str) -> TableStore:
        return TableStore(self._spark, f"{self._options.warehouse}/{name}")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("evenbooks").setLevel(logging.INFO)
    options.command(options)


def _run_job(options: argparse.Namespace) -> None:
    options.job(Jobs(build_session(options.local), options)).show(100, truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    spark = build_session(
        options.local, {RUN_TIME: str(options.run_time)} if options.run_time else None
    )
    result = catalog()[options.name](spark, options.tables)
    if options.output:
        result.write.save(
            options.output, format=options.format, header=True, escape='"'
        )
    else:
        result.show(truncate=False)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:30} {_docstring_summary(query)}")


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="evenbooks", description="Ledger, subledger and bank reconciliation."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for job in (
        Jobs.refresh,
        Jobs.bronze,
        Jobs.silver,
        Jobs.gold,
        Jobs.bank,
        Jobs.update_journal,
        Jobs.update_recon,
    ):
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=_docstring_summary(job)
        )
        job_parser.set_defaults(command=_run_job, job=job)
        job_parser.add_argument(
            "--landing",
            required=True,
            help="folder to which the export files are delivered",
        )
        job_parser.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        job_parser.add_argument(
            "--lookups", required=True, help="folder of the settings tables"
        )
        job_parser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="default: now",
        )
        job_parser.add_argument("--currency", default=Settings.currency)
        job_parser.add_argument(
            "--strict", action="store_true", help="fail on an unreadable amount"
        )
        if job in (Jobs.refresh, Jobs.bronze, Jobs.bank):
            job_parser.add_argument(
                "--allow-empty",
                action="store_true",
                help="clear a table that has no delivery",
            )
        if job is Jobs.refresh:
            job_parser.add_argument(
                "--run-id", help="give a stopped run's id again to resume it"
            )

    query_parser = subparsers.add_parser(
        "query", help="Run one query on a folder of tables."
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument("name", choices=catalog(), metavar="NAME")
    query_parser.add_argument("tables", help="folder of the input tables")
    query_parser.add_argument("--run-time", type=datetime.fromisoformat)
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )
    query_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    subparsers.add_parser("list", help="List the queries.").set_defaults(
        command=_list_queries
    )
    return parser
