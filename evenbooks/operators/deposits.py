"""Deposits reconciliation: subledger against general ledger per day and transaction code.

Both sides are stored in one fact table, so the comparison is a single aggregation rather than a join.
Partial aggregation reduces skewed transaction codes before the shuffle.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.dates import month_start
from evenbooks.functions.logic import all_of, first_matching_label
from evenbooks.functions.money import null_safe_difference, total
from evenbooks.functions.text import fold
from evenbooks.operators.movements import GL, SL, coalesce_sides
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.operators.status import (
    GL_ONLY,
    MATCHED,
    SL_ONLY,
    VARIANCE,
    is_exception,
    matched_if,
)
from evenbooks.schemas import TOTAL

RECON_KEY = ("posting_date", "transaction_code")
COUNT_COLUMNS = ("gl_rows", "sl_rows")
AMOUNT_COLUMNS = ("gl_dr", "gl_cr", "sl_dr", "sl_cr")

_STATUS_COUNTS = {
    "matched_rows": MATCHED,
    "variance_rows": VARIANCE,
    "gl_only_rows": GL_ONLY,
    "sl_only_rows": SL_ONLY,
}


def aggregate_side_totals(fact: DataFrame, *extra_keys: str) -> DataFrame:
    """Total each side's rows, debits and credits per day and normalized code. Totals are additive across loads."""
    code = fold(F.coalesce("gl_transaction_code", "sl_transaction_code")).alias(
        "transaction_code"
    )
    return fact.groupBy("posting_date", code, *extra_keys).agg(
        F.count_if(F.col("source_system") == GL).alias("gl_rows"),
        F.count_if(F.col("source_system") == SL).alias("sl_rows"),
        total("gl_amount_dr").alias("gl_dr"),
        total("gl_amount_cr").alias("gl_cr"),
        total("sl_amount_dr").alias("sl_dr"),
        total("sl_amount_cr").alias("sl_cr"),
    )


def side_total_sums() -> list[Column]:
    """Return aggregate expressions that roll up the output of `aggregate_side_totals`."""
    return [
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        *[total(name).alias(name) for name in AMOUNT_COLUMNS],
    ]


def with_variances(totals: DataFrame, tolerance: Decimal = Decimal(0)) -> DataFrame:
    """Add variance and status columns to the output of `aggregate_side_totals`.

    Debits and credits must each match. Comparing only the net would let any balanced entry pass.
    """
    variances = totals.withColumns(
        {
            "variance_dr": null_safe_difference("sl_dr", "gl_dr"),
            "variance_cr": null_safe_difference("sl_cr", "gl_cr"),
        }
    )
    is_within_tolerance = (F.abs("variance_dr") <= tolerance) & (
        F.abs("variance_cr") <= tolerance
    )
    return variances.withColumns(
        {
            "variance": null_safe_difference("variance_dr", "variance_cr"),
            "status": _recon_status(is_within_tolerance),
        }
    )


def recon_deposits(fact: DataFrame, tolerance: Decimal = Decimal(0)) -> DataFrame:
    """Reconcile the movement fact table. Codes keep their reversal digit, so reversals reconcile separately."""
    return with_variances(aggregate_side_totals(fact), tolerance)


def recon_by_base_code(base_fact: DataFrame) -> DataFrame:
    """Reconcile `fact_by_base_code`, grouping reversals with their originals and also comparing reversed amounts."""
    is_reversal = F.col("gl_deposit_reversal") == "Reversal"
    totals = base_fact.groupBy(*RECON_KEY).agg(
        F.count_if(F.col("source_system") == GL).alias("gl_rows"),
        F.count_if(F.col("source_system") == SL).alias("sl_rows"),
        total("gl_amount_dr").alias("gl_dr"),
        total("gl_amount_cr").alias("gl_cr"),
        total(F.when(is_reversal, F.coalesce("gl_amount_dr", "gl_amount_cr"))).alias(
            "gl_reversed"
        ),
        total("sl_amount_dr").alias("sl_dr"),
        total("sl_amount_cr").alias("sl_cr"),
        total("sl_reversal_amount").alias("sl_reversed"),
    )
    amounts_match = all_of(
        F.col(f"gl_{suffix}") == F.col(f"sl_{suffix}")
        for suffix in ("dr", "cr", "reversed")
    )
    return totals.withColumn("status", _recon_status(amounts_match)).drop(
        *COUNT_COLUMNS
    )


def gross_variance() -> Column:
    """Sum a row's absolute debit and credit variances, so they cannot offset each other."""
    return (F.abs("variance_dr") + F.abs("variance_cr")).cast(TOTAL)


def summary_deposits_daily(recon: DataFrame) -> DataFrame:
    """Summarize the reconciliation by day. A day is matched only if all of its codes are matched."""
    return recon.groupBy("posting_date").agg(
        *[
            F.count_if(F.col("status") == status).alias(name)
            for name, status in _STATUS_COUNTS.items()
        ],
        total(null_safe_difference("sl_dr", "sl_cr")).alias("sl_net"),
        total(null_safe_difference("gl_dr", "gl_cr")).alias("gl_net"),
        total("variance").alias("variance"),
        total(gross_variance()).alias("gross_variance"),
        matched_if(F.count_if(is_exception()) == 0).alias("status"),
    )


def summary_deposits_monthly(daily_summary: DataFrame) -> DataFrame:
    """Roll up `summary_deposits_daily` by month. A month is matched only if all of its days are matched."""
    return daily_summary.groupBy(
        month_start("posting_date").alias("posting_month")
    ).agg(
        F.count("*").alias("day_count"),
        F.count_if(~is_exception()).alias("matched_days"),
        *[F.sum(name).alias(name) for name in _STATUS_COUNTS],
        *[
            total(name).alias(name)
            for name in ("sl_net", "gl_net", "variance", "gross_variance")
        ],
        matched_if(F.count_if(is_exception()) == 0).alias("status"),
    )


def drill_down(
    fact: DataFrame,
    recon: DataFrame,
    account: str | None = None,
    transaction_code: str | None = None,
    deposit_reversal: str | None = None,
) -> DataFrame:
    """Return the fact rows for each exception, optionally filtered by account, code or reversal label."""
    filters = {
        "account": account,
        "transaction_code": transaction_code,
        "deposit_reversal": deposit_reversal,
    }
    matches_filters = all_of(
        fold(name) == fold(F.lit(value))
        for name, value in filters.items()
        if value is not None
    )
    filtered_df = coalesce_sides(fact).filter(matches_filters)
    exceptions = recon.filter(is_exception()).select(*RECON_KEY, "status", "variance")
    return filtered_df.join(broadcast_if_small(exceptions), list(RECON_KEY)).select(
        *exceptions.columns,
        "source_system",
        "account",
        "amount_dr",
        "amount_cr",
        "deposit_reversal",
    )


def _recon_status(amounts_match: Column) -> Column:
    one_sided_conditions = {
        SL_ONLY: F.col("gl_rows") == 0,
        GL_ONLY: F.col("sl_rows") == 0,
    }
    return first_matching_label(
        one_sided_conditions, otherwise=matched_if(amounts_match)
    )
