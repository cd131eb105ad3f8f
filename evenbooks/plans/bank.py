"""Jobs that load bank statement files and reconcile them with general ledger files."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.concurrency import run_in_parallel
from evenbooks.operators import bank, cleansing
from evenbooks.operators.controls import require_same_rows
from evenbooks.plans.layers import JOURNAL, QUARANTINE, require_source_files
from evenbooks.settings import Settings
from evenbooks.sources.layouts import GL_LAYOUT, STATEMENT_LAYOUTS, Layout
from evenbooks.sources.lines import read_lines
from evenbooks.sources.records import (
    STATEMENT_COLUMNS,
    parse_records,
    parse_statements,
    store_records,
)
from evenbooks.sources.store import Draft, Snapshot, TableStore

RAW_STATEMENTS = "statement_file_lines"
STATEMENTS = "statements"
STATEMENT_QUARANTINE = "statement_quarantine"
BANK_LINES = "gl_bank_lines"
RECON = "recon_bank"
DAILY_SUMMARY = "summary_bank_daily"


def clean_statements(
    store: TableStore,
    folders: Mapping[str, Sequence[str]],
    layouts: Sequence[Layout] = STATEMENT_LAYOUTS,
) -> DataFrame:
    """Load the statement files into one table and return the stored result.

    `folders` is keyed by layout name. Invalid records are written to `statements_rejects`.
    """
    lines_by_layout = [
        (layout, read_lines(store.spark, folders.get(layout.name, [])))
        for layout in layouts
    ]
    with store.transaction() as txn:
        store_records(
            txn, STATEMENTS, parse_statements(lines_by_layout), STATEMENT_COLUMNS
        )
    return txn.read(STATEMENTS)


def bank_recon_refresh(
    store: TableStore,
    statement_folders: Mapping[str, Sequence[str]],
    gl_folders: Sequence[str],
    accounts: DataFrame,
    settings: Settings,
    layouts: Sequence[Layout] = STATEMENT_LAYOUTS,
    allow_empty: bool = False,
) -> Snapshot:
    """Run the full bank reconciliation from source files and commit all its tables atomically.

    Nothing is committed unless every line from both sides appears in the result exactly once. A side
    with no source files overwrites existing rows only if `allow_empty` is set.
    """
    if not allow_empty:
        require_source_files(
            store,
            STATEMENTS,
            [folder for folders in statement_folders.values() for folder in folders],
        )
        require_source_files(store, JOURNAL, gl_folders)
    with store.transaction() as txn:
        statement, ledger = run_in_parallel(
            store.spark,
            lambda: _load_statement_side(txn, statement_folders, layouts),
            lambda: _load_ledger_side(txn, gl_folders, accounts, settings),
        )
        txn.replace(RECON, bank.recon_bank(statement, ledger))
        recon = txn.read(RECON)
        run_in_parallel(
            store.spark,
            lambda: txn.replace(
                DAILY_SUMMARY, bank.summary_bank_daily(statement, ledger)
            ),
            lambda: _require_each_line_once(statement, recon, "statement_amount"),
            lambda: _require_each_line_once(ledger, recon, "gl_amount"),
        )
    return txn


def _load_statement_side(
    txn: Draft, folders: Mapping[str, Sequence[str]], layouts: Sequence[Layout]
) -> DataFrame:
    layout_dfs = [
        read_lines(txn.store.spark, folders.get(layout.name, [])).withColumn(
            "layout", F.lit(layout.name)
        )
        for layout in layouts
    ]
    lines = reduce(DataFrame.union, layout_dfs)
    txn.split(
        lines,
        F.lit(RAW_STATEMENTS),
        {RAW_STATEMENTS: lines.columns},
        part=F.col("layout"),
    )
    records = parse_statements(
        (layout, txn.read(RAW_STATEMENTS, [layout.name])) for layout in layouts
    )
    records_with_id = records.withColumn("line_id", F.monotonically_increasing_id())
    store_records(txn, STATEMENTS, records_with_id, ["line_id", *STATEMENT_COLUMNS])
    return bank.prepare_statement_lines(txn.read(STATEMENTS))


def _load_ledger_side(
    txn: Draft, folders: Sequence[str], accounts: DataFrame, settings: Settings
) -> DataFrame:
    records = parse_records(read_lines(txn.store.spark, folders), GL_LAYOUT)
    store_records(txn, JOURNAL, records, GL_LAYOUT.fields.columns)
    journal = txn.read(JOURNAL)
    bank_lines = bank.gl_bank_lines(
        cleansing.filter_valid_lines(journal, settings.strict_amounts), accounts
    )
    run_in_parallel(
        txn.store.spark,
        lambda: txn.replace(BANK_LINES, bank_lines),
        lambda: txn.replace(
            QUARANTINE, cleansing.gl_quarantine(journal).hint("rebalance")
        ),
    )
    return txn.read(BANK_LINES)


def _require_each_line_once(
    source_df: DataFrame, recon: DataFrame, amount_column: str
) -> None:
    reconciled_df = (
        recon.filter(F.isnotnull(amount_column))
        .withColumnRenamed(amount_column, "amount")
        .select(*source_df.columns)
    )
    require_same_rows(
        f"the loaded and the reconciled lines with a {amount_column}",
        source_df,
        reconciled_df,
    )
