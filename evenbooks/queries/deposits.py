"""Queries for the deposits reconciliation and its downstream reports."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from evenbooks.operators import completeness, deposits, feed, movements, variances
from evenbooks.plans import assurance
from evenbooks.queries.books import SourceTables
from evenbooks.queries.layers import fact_by_base_code
from evenbooks.schemas import SL_POSTINGS

DEPOSIT_ACCOUNT_KINDS = ("savings", "time_deposit")
ROUNDING_TOLERANCE = Decimal("0.05")


def recon_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the subledger to the general ledger by day and transaction code, with variances and a status."""
    return SourceTables(spark, folder, prefixes=True).deposits_recon


def summary_deposits_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day with ledger and subledger totals, exception counts and a status."""
    return deposits.summary_deposits_daily(recon_deposits(spark, folder))


def summary_deposits_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the deposits reconciliation by month for the period close."""
    return deposits.summary_deposits_monthly(summary_deposits_daily(spark, folder))


def recon_deposit_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile against deposit accounts only, with a tolerance, to detect lines posted to the wrong account."""
    sources = SourceTables(spark, folder, prefixes=True)
    journal = movements.filter_by_account_kind(
        sources.journal, sources.accounts, DEPOSIT_ACCOUNT_KINDS
    )
    fact = movements.fact_deposits_movement(
        journal, sources.subledger, sources.settings
    )
    return deposits.recon_deposits(fact, ROUNDING_TOLERANCE)


def recon_by_base_code(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile by day and base code, grouping reversals with their originals."""
    return deposits.recon_by_base_code(fact_by_base_code(spark, folder))


def drill_down(spark: SparkSession, folder: str, **filters: str) -> DataFrame:
    """Return detail rows for deposit exceptions; filter by `account`, `transaction_code` or `deposit_reversal`."""
    sources = SourceTables(spark, folder, prefixes=True)
    return deposits.drill_down(sources.fact, sources.deposits_recon, **filters)


def recon_deposit_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the row-level feed to the ledger by transaction, identifying the postings that cause a variance."""
    sources = SourceTables(spark, folder, prefixes=True)
    postings = feed.build_silver_postings(sources.table(SL_POSTINGS), sources.settings)
    return feed.recon_deposit_postings(sources.lines, postings, sources.settings)


def feed_export_tieout(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the row-level feed with the daily export it is intended to replace."""
    sources = SourceTables(spark, folder)
    postings = feed.build_silver_postings(
        sources.table(SL_POSTINGS).drop("transaction_reference"), sources.settings
    )
    return feed.feed_export_tieout(postings, sources.subledger)


def posting_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's audit trail of changes to posting amounts and dates."""
    return completeness.posting_corrections(
        SourceTables(spark, folder).table(SL_POSTINGS)
    )


def timing_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find cut-off variances, which are offset by an opposite variance on the same code within five days."""
    return variances.timing_differences(recon_deposits(spark, folder))


def variance_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify deposit exceptions as genuine or caused by duplicate rows, padded codes or currencies."""
    sources = SourceTables(spark, folder, prefixes=True)
    store = sources.new_store("artifacts")
    return assurance.variance_artifacts(
        store, sources.raw_journal, sources.raw_subledger, sources.settings
    )


def variance_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Return each code's cumulative variance by day and the date it last balanced."""
    return variances.variance_rollforward(recon_deposits(spark, folder))


def exception_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of days on which a code stays unreconciled, indicating a persistent issue."""
    return variances.exception_streaks(recon_deposits(spark, folder))
