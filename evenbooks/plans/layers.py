"""Bronze, silver and gold layer loads, each of which can run independently.

Each load is a full refresh of one layer and modifies no other layer. On failure it raises, and readers
still see the previous tables. Per-table durations in seconds are logged and stored in the layer's notes.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.concurrency import run_in_parallel
from evenbooks.errors import ControlError, LayerError
from evenbooks.functions.dates import month_start
from evenbooks.operators import cleansing, codes, controls, deposits, movements
from evenbooks.operators.conformance import conform_schema, overlong_values
from evenbooks.schemas import (
    DIM_TRANSACTION_CODES,
    FACT_DEPOSITS_MOVEMENT,
    GL_JOURNAL,
    SILVER_GL,
    SILVER_SL,
)
from evenbooks.settings import Settings
from evenbooks.sources.layouts import GL_LAYOUT, SL_LAYOUT, Layout
from evenbooks.sources.lines import count_files, read_lines
from evenbooks.sources.records import parse_records, store_records
from evenbooks.sources.store import UNPARTITIONED, Draft, Snapshot, TableStore

JOURNAL = SILVER_GL.name
SUBLEDGER = SILVER_SL.name
QUARANTINE = "gl_quarantine"
FACT = FACT_DEPOSITS_MOVEMENT.name
DIMENSION = DIM_TRANSACTION_CODES.name
OVERLONG = "overlong_values"
SUBLEDGER_QUARANTINE = "sl_quarantine"
RECON = "recon_deposits"
DAILY_SUMMARY = "summary_deposits_daily"
CONTROL_TOTALS = "control_totals"


class Warehouse:
    """The bronze, silver and gold stores under one root path. Each layer is created on its first load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bronze = TableStore(spark, f"{root}/bronze")
        self.silver = TableStore(spark, f"{root}/silver")
        self.gold = TableStore(spark, f"{root}/gold")

    @contextmanager
    def loading(self, layer: str) -> Iterator[Draft]:
        """Yield an empty draft of a layer and publish it on exit. Failures are wrapped in `LayerError`."""
        try:
            with getattr(self, layer).transaction() as draft:
                draft.tables, draft.notes = {}, {}
                yield draft
        except Exception as error:
            raise LayerError(layer) from error


def read_ledgers(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Read the journal and subledger from a bronze or silver snapshot."""
    return snapshot.read(JOURNAL), snapshot.read(SUBLEDGER)


def load_bronze(
    warehouse: Warehouse,
    gl_folders: Sequence[str],
    sl_folders: Sequence[str],
    allow_empty: bool = False,
) -> None:
    """Ingest the raw CSV exports. Lines that cannot be parsed go to the `_rejects` tables.

    A source with no files overwrites existing rows only if `allow_empty` is set.
    """
    with warehouse.loading("bronze") as draft:
        write_bronze(draft, gl_folders, sl_folders, allow_empty)


def load_silver(
    warehouse: Warehouse,
    settings: Settings,
    bronze: tuple[DataFrame, DataFrame] | None = None,
) -> None:
    """Cleanse the raw journal and subledger from the bronze layer, or from `bronze` if provided."""
    with warehouse.loading("silver") as draft:
        write_silver(
            draft, *(bronze or read_ledgers(warehouse.bronze.snapshot())), settings
        )


def load_gold(
    warehouse: Warehouse,
    settings: Settings,
    silver: tuple[DataFrame, DataFrame] | None = None,
) -> None:
    """Build the fact and dimension tables from the silver layer, or from `silver` if provided.

    If the previous gold version included a reconciliation, it is rebuilt from the new fact table.
    """
    was_reconciled = RECON in warehouse.gold.snapshot().tables
    with warehouse.loading("gold") as draft:
        snapshot = warehouse.silver.snapshot()
        tables = silver or read_ledgers(snapshot)
        write_gold(draft, *tables, settings)
        if was_reconciled:
            has_totals = not silver and CONTROL_TOTALS in snapshot.tables
            write_recon(
                draft,
                (
                    snapshot.read(CONTROL_TOTALS)
                    if has_totals
                    else controls.silver_totals(*tables, settings)
                ),
            )


def require_source_files(store: TableStore, table: str, folders: Sequence[str]) -> None:
    """Raise if there are no source files for a non-empty table, e.g. because of a mistyped path."""
    if not count_files(store.spark, folders) and store.snapshot().has_rows(table):
        raise ControlError(
            f"no file was delivered for {table}, which has rows; allow an empty load to clear it"
        )


def write_bronze(
    draft: Draft,
    gl_folders: Sequence[str],
    sl_folders: Sequence[str],
    allow_empty: bool,
) -> None:
    """Write both raw tables and their rejects, and record each table's source file count."""
    spark = draft.store.spark

    def ingest_source(layout: Layout, folders: Sequence[str]) -> None:
        if not allow_empty:
            require_source_files(draft.store, layout.fields.name, folders)
        records = parse_records(read_lines(spark, folders), layout)
        store_records(draft, layout.fields.name, records, layout.fields.columns)
        draft.notes.setdefault("files", {})[layout.fields.name] = count_files(
            spark, folders
        )

    run_in_parallel(
        spark,
        partial(ingest_source, GL_LAYOUT, gl_folders),
        partial(ingest_source, SL_LAYOUT, sl_folders),
    )


def write_silver(
    draft: Draft, raw_journal: DataFrame, raw_subledger: DataFrame, settings: Settings
) -> None:
    """Write the cleansed journal (partitioned by month), subledger (sorted by date) and their quarantine tables."""
    journal = cleansing.cleanse_journal_with_rejects(
        conform_schema(raw_journal, GL_JOURNAL), settings
    )
    subledger = conform_schema(cleansing.silver_sl(raw_subledger, settings), SILVER_SL)
    month = F.when(
        F.isnull("reason"), month_start("posting_date").cast("string")
    ).otherwise(UNPARTITIONED)
    run_in_parallel(
        draft.store.spark,
        lambda: store_cleansed(draft, JOURNAL, journal, part=month, gather=True),
        lambda: draft.replace(SUBLEDGER, subledger, order=["transaction_posting_date"]),
        lambda: draft.replace(
            SUBLEDGER_QUARANTINE,
            cleansing.sl_quarantine(raw_subledger, settings).hint("rebalance"),
        ),
    )
    conform_schema(draft.read(JOURNAL), SILVER_GL)


def store_cleansed(
    draft: Draft, table: str, journal: DataFrame, *extra_columns: str, **write_options
) -> None:
    """Write the valid rows from `cleanse_journal_with_rejects` to `table` and quarantine the rest."""
    columns_by_table = {
        table: [*SILVER_GL.columns, *extra_columns],
        QUARANTINE: [*GL_JOURNAL.columns, "reason", *extra_columns],
    }
    draft.split(
        journal,
        F.when(F.isnull("reason"), table).otherwise(QUARANTINE),
        columns_by_table,
        **write_options,
    )


def write_gold(
    draft: Draft, journal: DataFrame, subledger: DataFrame, settings: Settings
) -> None:
    """Write the fact table, partitioned by month, and the dimension table.

    Values over their length limit are stored untruncated and reported in a separate table.
    """
    fact = conform_schema(
        movements.fact_deposits_movement(journal, subledger, settings),
        FACT_DEPOSITS_MOVEMENT,
    )
    dimension = conform_schema(
        codes.dim_transaction_codes(journal, subledger, settings), DIM_TRANSACTION_CODES
    )

    def write_fact() -> None:
        draft.replace(
            FACT, fact, part=month_start("posting_date"), order=["posting_date"]
        )
        draft.replace(
            OVERLONG, overlong_values(draft.read(FACT), FACT_DEPOSITS_MOVEMENT)
        )

    run_in_parallel(
        draft.store.spark, write_fact, lambda: draft.replace(DIMENSION, dimension)
    )


def write_recon(draft: Draft, upstream_totals: DataFrame) -> None:
    """Reconcile the draft's fact table, then validate it and the result against upstream control totals."""
    fact = draft.read(FACT)
    draft.replace(RECON, deposits.recon_deposits(fact), order=deposits.RECON_KEY)
    recon = draft.read(RECON)

    def validate_control_totals() -> None:
        draft.replace(
            CONTROL_TOTALS, upstream_totals.union(controls.gold_totals(fact, recon))
        )
        controls.check_control_totals(
            draft.read(CONTROL_TOTALS), controls.GOLD_CONTROL_RULES
        )

    run_in_parallel(
        draft.store.spark,
        validate_control_totals,
        lambda: draft.replace(DAILY_SUMMARY, deposits.summary_deposits_daily(recon)),
    )
