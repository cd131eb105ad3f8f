"""Period-close reports and document controls on the general ledger."""

from pyspark.sql import DataFrame, SparkSession

from evenbooks.operators import balances, completeness, documents, reversals
from evenbooks.queries.books import SourceTables
from evenbooks.schemas import PROFIT_CENTERS


def account_monthly_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trial balance: opening balance, debits, credits and closing balance per account."""
    sources = SourceTables(spark, folder)
    return balances.account_monthly_balances(sources.lines, sources.accounts)


def open_items_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return an aging report of each account's uncleared lines."""
    sources = SourceTables(spark, folder)
    return balances.open_items_aging(sources.journal, sources.settings.run_date)


def prior_period_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Sum prior-period adjustments by account and posting month."""
    return balances.prior_period_adjustments(SourceTables(spark, folder).journal)


def branch_movement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up deposit movements by month, branch and category, with subtotals and a grand total."""
    sources = SourceTables(spark, folder, prefixes=True)
    return balances.branch_movement_rollup(
        sources.lines, sources.table(PROFIT_CENTERS), sources.settings
    )


def document_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the journal's document number sequence to check that the export is complete."""
    return completeness.document_number_gaps(SourceTables(spark, folder).raw_journal)


def unbalanced_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents whose debits and credits differ after cleansing, with their quarantined lines."""
    return documents.unbalanced_documents(SourceTables(spark, folder).raw_journal)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate entries posted under different document numbers."""
    return documents.find_duplicate_documents(SourceTables(spark, folder).lines)


def clearing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by clearing links and flag whether each group nets to zero."""
    return documents.build_clearing_groups(SourceTables(spark, folder).lines)


def reversal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link each reversal to the original referenced in its text and flag whether it is a full reversal."""
    sources = SourceTables(spark, folder, types=True)
    return reversals.link_reversals(sources.lines, sources.settings)


def reversal_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace chained reversals to their root document and report whether each reverses or reinstates it."""
    sources = SourceTables(spark, folder, types=True)
    return reversals.trace_reversal_chains(sources.lines, sources.settings)
