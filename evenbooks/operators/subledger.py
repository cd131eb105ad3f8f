"""Derived views of the raw subledger totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.logic import all_of, first_matching_label, yes_no
from evenbooks.functions.text import fold
from evenbooks.operators.cleansing import (
    CREDIT,
    DEBIT,
    NORMAL,
    REVERSAL,
    category_digit,
    reversal_digit,
)
from evenbooks.schemas import TOTAL
from evenbooks.settings import Settings

WIDE_KEY = ("transaction_posting_date", "transaction_code")


def wide_totals() -> dict[str, Column]:
    """Map each of the four wide-format total columns to the condition that selects its raw rows."""
    return {
        "total_amount_dr": category_digit() == DEBIT,
        "total_amount_cr": category_digit() == CREDIT,
        "reversal_flag_0": reversal_digit() == NORMAL,
        "reversal_flag_1": reversal_digit() == REVERSAL,
    }


def sl_daily_wide(subledger: DataFrame) -> DataFrame:
    """Pivot to debit, credit, original and reversal totals per day and base transaction code.

    A total with no matching rows is zero. If all matching amounts are null, it is unknown and stays null.
    """
    amount = F.col("transaction_total_amount")
    totals = [
        F.when(F.bool_or(condition), F.sum(F.when(condition, amount)))
        .otherwise(0)
        .cast(TOTAL)
        .alias(name)
        for name, condition in wide_totals().items()
    ]
    normalized_df = subledger.withColumn(
        "transaction_code", fold("transaction_type_code")
    )
    return normalized_df.groupBy(*WIDE_KEY).agg(*totals)


def sl_balance_check(wide_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter to valid wide-format rows and flag whether debits equal credits.

    A valid row has a transaction code, a posting date in the allowed range and non-negative totals.
    """
    is_valid = (
        F.isnotnull("transaction_code")
        & F.col("transaction_posting_date").between(
            settings.earliest_date, settings.run_date
        )
        & all_of(F.col(name) >= 0 for name in wide_totals())
    )
    is_balanced = F.col("total_amount_dr") == F.col("total_amount_cr")
    return wide_df.filter(is_valid).withColumn("is_dr_cr_balanced", yes_no(is_balanced))


def classify_reversals(subledger: DataFrame) -> DataFrame:
    """Classify each raw row as 'normal' or 'reversal', or as 'invalid' if its flag is neither."""
    conditions = {
        "normal": reversal_digit() == NORMAL,
        "reversal": reversal_digit() == REVERSAL,
    }
    return subledger.withColumn(
        "reversal_class", first_matching_label(conditions, otherwise="invalid")
    )
