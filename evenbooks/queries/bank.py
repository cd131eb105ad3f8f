"""Queries for bank reconciliation, exception matching and combined reports."""

from pyspark.sql import DataFrame, SparkSession

from evenbooks.concurrency import run_in_parallel
from evenbooks.operators import bank, completeness, reporting
from evenbooks.operators.matching import date_window, subsets, typos
from evenbooks.plans import assurance
from evenbooks.plans.bank import STATEMENT_QUARANTINE
from evenbooks.queries.books import SourceTables
from evenbooks.scratch import materialize


def gl_bank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger side of the bank reconciliation: cleansed lines posted to bank accounts."""
    sources = SourceTables(spark, folder)
    return bank.gl_bank_lines(sources.lines, sources.accounts)


def recon_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile statement lines with ledger lines. Lines missing an account, date or amount are quarantined."""
    sources = SourceTables(spark, folder)
    store = sources.new_store("quarantine")
    invalid_lines = bank.statement_quarantine(sources.statements)
    recon, _ = run_in_parallel(
        spark,
        sources.bank_recon,
        lambda: store.full_refresh(
            STATEMENT_QUARANTINE, invalid_lines.hint("rebalance")
        ),
    )
    return recon


def summary_bank_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return statement totals, ledger totals and reconciliation status per bank account and day."""
    return bank.summary_bank_daily(*SourceTables(spark, folder).bank_sides())


def bank_month_end_proof(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each account's ledger total to its statement total using the unmatched items."""
    return bank.bank_month_end_proof(SourceTables(spark, folder).bank_recon())


def statement_balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing, duplicate or misparsed statement lines using line numbers and running balances."""
    return completeness.statement_balance_breaks(SourceTables(spark, folder).statements)


def statement_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each opening balance with the previous closing balance to detect missing statements."""
    return completeness.statement_continuity(SourceTables(spark, folder).statements)


def bank_match_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find one-to-many matches, in either direction, among exceptions that share a reference."""
    return bank.bank_match_batches(*SourceTables(spark, folder).bank_sides())


def bank_match_similar_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match each unmatched statement line with a likely reference typo to a ledger line."""
    return typos.bank_match_similar_reference(
        *bank.unmatched_lines(SourceTables(spark, folder).bank_recon())
    )


def bank_match_date_window(spark: SparkSession, folder: str) -> DataFrame:
    """Pair unmatched lines with equal amounts up to three days apart, nearest dates first."""
    return date_window.bank_match_date_window(
        *bank.unmatched_lines(SourceTables(spark, folder).bank_recon())
    )


def bank_match_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find subsets of unmatched ledger lines with no shared reference that sum to an unmatched statement line."""
    return subsets.bank_match_subsets(
        *bank.unmatched_lines(SourceTables(spark, folder).bank_recon(with_texts=True))
    )


def bank_match_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all matching rules in order, using each line once, and return the final matches and open items."""
    sources = SourceTables(spark, folder)
    return assurance.bank_match_waterfall(
        sources.new_store("waterfall"), sources.bank_recon()
    )


def report_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all unmatched rows from both reconciliations, largest difference first."""
    sources = SourceTables(spark, folder, prefixes=True)
    report = materialize(
        reporting.report_exceptions(sources.deposits_recon, sources.bank_recon())
    )
    sources.new_store("exceptions").full_refresh("report_exceptions", report)
    return report


def source_coverage_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether both sides of each reconciliation have data for each day of the year."""
    sources = SourceTables(spark, folder, prefixes=True)
    return reporting.source_coverage_calendar(
        sources.fact, *sources.bank_sides(), sources.accounts, sources.settings
    )
