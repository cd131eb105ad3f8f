"""Period-close reports on the silver journal. Each report aggregates before any further processing."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.dates import month_start
from evenbooks.functions.logic import first_matching_label
from evenbooks.functions.money import debit_credit_totals, null_safe_difference, total
from evenbooks.functions.text import fold
from evenbooks.operators.enrichment import with_category, with_labels
from evenbooks.operators.movements import deposit_scope
from evenbooks.schemas import TOTAL
from evenbooks.settings import Settings

# Inclusive upper bound of each age band, in days; anything older falls into `OLDEST_BAND`.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "91+"


def account_monthly_balances(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the trial balance for each account and month with activity."""
    monthly = journal.groupBy(_normalized_account(), _posting_month()).agg(
        *_line_totals()
    )
    closing_balance = F.sum(_net_amount()).over(
        Window.partitionBy("account").orderBy("posting_month")
    )
    balances = monthly.withColumn("closing_balance", closing_balance.cast(TOTAL))
    return with_labels(balances, accounts, "account").select(
        "account",
        "posting_month",
        "account_label",
        "line_count",
        null_safe_difference("closing_balance", _net_amount()).alias("opening_balance"),
        "total_dr",
        "total_cr",
        "closing_balance",
    )


def open_items_aging(journal: DataFrame, as_of: date) -> DataFrame:
    """Aggregate uncleared lines posted on or before `as_of` by account and age band."""
    is_open = (F.col("cleared_open_items_symbol") == "Open") & F.isnull(
        "clearing_document"
    )
    age = F.datediff(F.lit(as_of), "posting_date")
    band = first_matching_label(
        {name: age <= days for name, days in AGE_BANDS.items()}, otherwise=OLDEST_BAND
    )
    return (
        journal.filter(is_open & (F.col("posting_date") <= as_of))
        .groupBy(_normalized_account(), band.alias("age_band"))
        .agg(*_line_totals(), F.min("posting_date").alias("oldest_date"))
        .select(
            "account",
            "age_band",
            "line_count",
            "total_dr",
            "total_cr",
            _net_amount().alias("net"),
            "oldest_date",
        )
    )


def prior_period_adjustments(journal: DataFrame) -> DataFrame:
    """Aggregate prior-period adjustments by account, document month and posting month."""
    document_month = month_start("document_date")
    months_late = F.months_between(month_start("posting_date"), document_month).cast(
        "int"
    )
    return (
        journal.filter(F.col("is_prior_period_adjustment") == "Yes")
        .groupBy(
            _normalized_account(),
            document_month.alias("document_month"),
            _posting_month(),
            months_late.alias("months_late"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(fold("document_number")).alias("document_count"),
            *debit_credit_totals(),
        )
    )


def branch_movement_rollup(
    journal: DataFrame, profit_centers: DataFrame, settings: Settings
) -> DataFrame:
    """Roll up deposit movements by month, branch and category, with subtotals and a grand total.

    Lines are pre-aggregated per profit center to reduce the input to the join and the rollup.
    """
    profit_center_totals = (
        with_category(deposit_scope(journal, settings), settings)
        .groupBy(_posting_month(), "profit_center", "category")
        .agg(*_line_totals())
    )
    levels = {"ALL": "posting_month", "MONTH": "branch", "BRANCH": "category"}
    level = first_matching_label(
        {name: F.grouping(column) == 1 for name, column in levels.items()}, "CATEGORY"
    )
    return (
        with_labels(profit_center_totals, profit_centers, "profit_center")
        .fillna({"branch": "UNMAPPED"})
        .rollup(*levels.values())
        .agg(
            level.alias("total_level"),
            F.sum("line_count").alias("line_count"),
            total("total_dr").alias("total_dr"),
            total("total_cr").alias("total_cr"),
        )
        .select(
            "total_level",
            *levels.values(),
            "line_count",
            "total_dr",
            "total_cr",
            _net_amount().alias("net"),
        )
    )


def _normalized_account() -> Column:
    return fold("account").alias("account")


def _posting_month() -> Column:
    return month_start("posting_date").alias("posting_month")


def _line_totals() -> list[Column]:
    return [F.count("*").alias("line_count"), *debit_credit_totals()]


def _net_amount() -> Column:
    return null_safe_difference("total_dr", "total_cr")
