"""Day-over-day analysis of deposit variances.

The reconciliation has one row per day and transaction code, so a window partitioned by code is
bounded by the number of days, regardless of transaction volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.money import null_safe_difference, total
from evenbooks.operators.deposits import RECON_KEY, gross_variance
from evenbooks.operators.status import is_exception
from evenbooks.schemas import TOTAL


def timing_differences(recon: DataFrame, max_days: int = 5) -> DataFrame:
    """Find variances offset by an equal and opposite variance for the same code at most `max_days` later."""
    lookahead_window = (
        Window.partitionBy("transaction_code")
        .orderBy(F.unix_date("posting_date"))
        .rangeBetween(1, max_days)
    )
    following_variances = F.collect_list(
        F.struct("posting_date", "variance_dr", "variance_cr")
    ).over(lookahead_window)
    offsetting_variances = F.filter(
        "following",
        lambda row: (row.variance_dr == -F.col("variance_dr"))
        & (row.variance_cr == -F.col("variance_cr")),
    )
    return (
        recon.filter(gross_variance() != 0)
        .withColumn("following", following_variances)
        .withColumn("offset_date", F.array_min(offsetting_variances["posting_date"]))
        .filter(F.isnotnull("offset_date"))
        .select(*RECON_KEY, "status", "variance_dr", "variance_cr", "offset_date")
        .withColumn("days_later", F.datediff("offset_date", "posting_date"))
    )


def variance_rollforward(recon: DataFrame) -> DataFrame:
    """Compute each code's cumulative variance and the last date its open debit and credit were both zero."""
    cumulative_window = (
        Window.partitionBy("transaction_code")
        .orderBy("posting_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = recon.withColumns(
        {
            f"open_{side}": F.sum(f"variance_{side}")
            .over(cumulative_window)
            .cast(TOTAL)
            for side in ("dr", "cr")
        }
    )
    closing_variance = null_safe_difference("open_dr", "open_cr")
    is_reconciled = (F.col("open_dr") == 0) & (F.col("open_cr") == 0)
    return cumulative_df.select(
        *RECON_KEY,
        null_safe_difference(closing_variance, "variance").alias("opening_variance"),
        "variance",
        closing_variance.alias("closing_variance"),
        "open_dr",
        "open_cr",
        F.max(F.when(is_reconciled, F.col("posting_date")))
        .over(cumulative_window)
        .alias("last_square_date"),
    )


def exception_streaks(recon: DataFrame) -> DataFrame:
    """Find streaks of consecutive exceptions per code. Days without movements neither end nor extend a streak."""
    code_window = Window.partitionBy("transaction_code").orderBy("posting_date")
    annotated_df = recon.withColumns(
        {
            "matches_before": F.count_if(~is_exception()).over(code_window),
            "is_latest": F.lead("posting_date").over(code_window).isNull(),
        }
    )
    return (
        annotated_df.filter(is_exception())
        .groupBy("transaction_code", "matches_before")
        .agg(
            F.min("posting_date").alias("first_date"),
            F.max("posting_date").alias("last_date"),
            F.count("*").alias("exception_days"),
            total("variance").alias("variance"),
            total(gross_variance()).alias("gross_variance"),
            F.bool_or("is_latest").alias("is_open"),
        )
        .drop("matches_before")
    )
