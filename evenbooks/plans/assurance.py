"""Jobs that write audit evidence: quality gate results, line lineage, variance artifacts and bank matches."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.concurrency import run_in_parallel
from evenbooks.errors import ControlError
from evenbooks.functions.money import sum_if
from evenbooks.operators import artifacts, cleansing, deposits, lineage, movements
from evenbooks.operators.controls import require_same_rows
from evenbooks.operators.gate import Check, Tables
from evenbooks.operators.matching import waterfall
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.scratch import materialize
from evenbooks.settings import Settings
from evenbooks.sources.archive import archived_lines, current_files
from evenbooks.sources.layouts import GL_LAYOUT, SL_LAYOUT
from evenbooks.sources.records import get_valid_records
from evenbooks.sources.store import TableStore

GATE_RESULTS = "quality_gate"
LINE_LINEAGE = "line_lineage"
BANK_MATCHES = "bank_matches"
OPEN_ITEMS = "bank_open_items"


def quality_gate(
    store: TableStore, tables: Tables, checks: Mapping[str, Check], strict: bool = False
) -> DataFrame:
    """Run the named checks and write each one's status ('PASS', 'FAIL' or 'INFO') and row counts.

    Failing rows are written to `found_<name>`. If `strict`, a failure raises `ControlError` after
    the results have been committed.
    """
    row_counts = {
        name: tables[name].count()
        for name in {check.table for check in checks.values()}
    }
    with store.transaction() as txn:
        txn.tables = {}

        def run_check(name: str, check: Check) -> tuple:
            violations = check.find(tables)
            violation_count = violations.count()
            status = (
                "INFO" if check.informational else "FAIL" if violation_count else "PASS"
            )
            if status == "FAIL":
                txn.replace(f"found_{name}", violations.hint("rebalance"))
            return name, row_counts[check.table], violation_count, status

        results = run_in_parallel(
            store.spark,
            *[partial(run_check, name, check) for name, check in checks.items()],
        )
        schema = "check_name string, rows_tested long, rows_found long, status string"
        txn.replace(
            GATE_RESULTS, store.spark.createDataFrame(results, schema).coalesce(1)
        )
    if strict and (
        failed := [name for name, *_, status in results if status == "FAIL"]
    ):
        raise ControlError(f"release tests failed: {', '.join(failed)}")
    return txn.read(GATE_RESULTS)


def line_lineage(
    store: TableStore, archive: DataFrame, settings: Settings
) -> DataFrame:
    """Write the outcome of every delivered line. Commit only if the lineage totals match the reconciliation."""
    latest_files = current_files(archive)
    records = [
        get_valid_records(archived_lines(latest_files, layout), layout)
        for layout in (GL_LAYOUT, SL_LAYOUT)
    ]
    recon = materialize(_reconcile_raw_tables(*records, settings))
    outcomes = lineage.trace_line_outcomes(archive, settings)
    lineage_df = outcomes.join(
        broadcast_if_small(recon.select(*deposits.RECON_KEY, "status")),
        list(deposits.RECON_KEY),
        "left",
    )
    with store.transaction() as txn:
        txn.replace(
            LINE_LINEAGE,
            lineage_df.select(
                *outcomes.columns[:-2], "status", "amount_dr", "amount_cr"
            ),
        )
        layout_conditions = [
            F.col("layout") == layout.name for layout in (GL_LAYOUT, SL_LAYOUT)
        ]
        aggregates = [
            *map(F.count_if, layout_conditions),
            *[
                sum_if(condition, name)
                for condition in layout_conditions
                for name in outcomes.columns[-2:]
            ],
        ]
        columns = [
            *deposits.RECON_KEY,
            *deposits.COUNT_COLUMNS,
            *deposits.AMOUNT_COLUMNS,
        ]
        lineage_totals = (
            txn.read(LINE_LINEAGE)
            .filter(F.col("fate") == lineage.RECONCILED)
            .groupBy(*deposits.RECON_KEY)
            .agg(*aggregates)
        )
        require_same_rows(
            "the reconciliation and the sums of its trail",
            recon.select(columns),
            lineage_totals.toDF(*columns),
        )
    return txn.read(LINE_LINEAGE)


def variance_artifacts(
    store: TableStore, journal: DataFrame, subledger: DataFrame, settings: Settings
) -> DataFrame:
    """Compare the reconciliations of the raw and cleaned tables. Removed rows are written to separate tables."""
    (clean_journal, journal_rejects), (clean_subledger, subledger_rejects) = (
        run_in_parallel(
            store.spark,
            lambda: artifacts.clean_raw_rows(
                journal, "transaction_code", settings.currency
            ),
            lambda: artifacts.clean_raw_rows(subledger, "transaction_type_code"),
        )
    )
    with store.transaction() as txn:
        txn.replace("gl_set_aside", journal_rejects.hint("rebalance"))
        txn.replace("sl_set_aside", subledger_rejects.hint("rebalance"))
    raw_recon = _reconcile_raw_tables(journal, subledger, settings)
    clean_recon = _reconcile_raw_tables(clean_journal, clean_subledger, settings)
    return artifacts.compare_reconciliations(raw_recon, clean_recon)


def bank_match_waterfall(store: TableStore, recon: DataFrame) -> DataFrame:
    """Write the bank matches and open items. Commit only if no line is missing or duplicated."""
    recon = materialize(recon)
    output_lines = waterfall.apply_match_rules(recon)
    input_lines = waterfall.unpivot_recon_lines(recon)
    target_table = F.when(F.col("match_rule") == waterfall.OPEN, OPEN_ITEMS).otherwise(
        BANK_MATCHES
    )
    with store.transaction() as txn:
        txn.split(
            output_lines,
            target_table,
            dict.fromkeys((BANK_MATCHES, OPEN_ITEMS), output_lines.columns),
        )
        stored_lines = txn.read(BANK_MATCHES).union(txn.read(OPEN_ITEMS))
        require_same_rows(
            "the reconciled and the settled lines",
            input_lines,
            stored_lines.select(input_lines.columns),
        )
    return stored_lines


def _reconcile_raw_tables(
    journal: DataFrame, subledger: DataFrame, settings: Settings
) -> DataFrame:
    silver_tables = cleansing.silver_gl(journal, settings), cleansing.silver_sl(
        subledger, settings
    )
    return deposits.recon_deposits(
        movements.fact_deposits_movement(*silver_tables, settings)
    )
