"""Source completeness checks that compare each row with the previous row in its sequence.

A reconciliation cannot detect records that are missing from both sides or that changed after it ran.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.logic import first_matching_label
from evenbooks.functions.money import null_safe_difference
from evenbooks.functions.text import tidy
from evenbooks.operators.skew import with_previous
from evenbooks.schemas import TOTAL
from evenbooks.scratch import materialize


def statement_balance_breaks(statements: DataFrame) -> DataFrame:
    """Return loaded statement lines whose line number or running balance is inconsistent with the previous line."""
    id_columns = ["line_id", "statement_id", "line_no", "account"]
    lines = with_previous(
        statements.select(*id_columns, "amount", "balance"),
        ["statement_id"],
        ["line_no", "line_id"],
        ["balance"],
    )
    difference = (F.col("balance") - F.col("previous.balance") - F.col("amount")).cast(
        TOTAL
    )
    checks = {
        "REPEATED": F.col("line_no") == F.col("previous.line_no"),
        "GAP": F.col("line_no").cast("long") - F.coalesce("previous.line_no", F.lit(0))
        > 1,
        "UNKNOWN": F.isnotnull("previous") & difference.isNull(),
        "BALANCE": difference != 0,
    }
    checked = lines.select(
        *id_columns,
        first_matching_label(checks).alias("problem"),
        difference.alias("difference"),
    )
    return checked.filter(F.isnotnull("problem"))


def statement_continuity(statements: DataFrame) -> DataFrame:
    """Check that each statement's opening balance equals the account's previous closing balance.

    The status is 'FIRST', 'CONTINUOUS', 'BREAK' or, if either of the compared balances is null, 'UNKNOWN'.
    A break indicates a missing statement, or missing lines at the start or end of one. Balances come from
    a statement's first and last lines, even if null; its account and date are the first non-null values.
    A statement with no account or no date cannot be ordered and is reported as 'UNKNOWN'.
    """
    sort_key = F.struct("line_no", "line_id")

    def first_non_null(column: str) -> Column:
        return F.min_by(column, F.when(F.isnotnull(column), sort_key))

    summaries = materialize(
        statements.withColumn("account", tidy("account"))
        .groupBy("statement_id")
        .agg(
            first_non_null("account").alias("account"),
            first_non_null("posting_date").alias("opening_date"),
            F.min_by(F.col("balance") - F.col("amount"), sort_key)
            .cast(TOTAL)
            .alias("opening_balance"),
            F.max_by("balance", sort_key).cast(TOTAL).alias("closing_balance"),
        )
        .select(
            "account",
            "statement_id",
            "opening_date",
            "opening_balance",
            "closing_balance",
        )
    )
    is_orderable = F.isnotnull("account") & F.isnotnull("opening_date")
    keyed = summaries.withColumn("apart", F.when(~is_orderable, F.col("statement_id")))
    difference = (F.col("opening_balance") - F.col("previous.closing_balance")).cast(
        TOTAL
    )
    cases = {
        "FIRST": is_orderable & F.isnull("previous"),
        "UNKNOWN": difference.isNull(),
        "CONTINUOUS": difference == 0,
    }
    return with_previous(
        keyed,
        ["account", "apart"],
        ["opening_date", "statement_id"],
        ["closing_balance"],
    ).select(
        *summaries.columns,
        F.col("previous.statement_id").alias("previous_statement_id"),
        difference.alias("difference"),
        first_matching_label(cases, otherwise="BREAK").alias("status"),
    )


def document_number_gaps(
    raw_journal: DataFrame, digits: int = 10, range_digits: int = 1
) -> DataFrame:
    """Find gaps in the journal's document numbers, which may indicate deleted or unexported documents.

    Documents are numbered consecutively within a number range, identified by the first `range_digits` digits.
    Numbers that do not have exactly `digits` digits are ignored.
    """
    text = F.trim("document_number")
    numbers = materialize(
        raw_journal.filter(text.rlike(rf"\A[0-9]{{{digits}}}\z"))
        .select(
            F.substring(text, 1, range_digits).alias("number_range"),
            text.try_cast("long").alias("number"),
        )
        .distinct()
    )
    gap_start = F.col("previous.number") + 1
    gap_end = F.col("number") - 1
    return (
        with_previous(numbers, ["number_range"], ["number"])
        .filter(gap_start <= gap_end)
        .select(
            "number_range",
            F.lpad(gap_start, digits, "0").alias("first_missing"),
            F.lpad(gap_end, digits, "0").alias("last_missing"),
            (gap_end - gap_start + 1).alias("missing_count"),
        )
    )


def posting_corrections(feed: DataFrame) -> DataFrame:
    """Return posting versions that changed the amount or date and therefore affect an earlier reconciliation."""
    tracked_columns = ["transaction_posting_date", "transaction_amount"]
    versions = materialize(
        feed.select("posting_id", "updated_at", *tracked_columns).distinct()
    )
    is_unchanged = F.struct(*tracked_columns) == F.struct(
        *[f"previous.{name}" for name in tracked_columns]
    )
    return (
        with_previous(versions, ["posting_id"], ["updated_at"], tracked_columns)
        .filter(F.isnotnull("previous") & ~is_unchanged)
        .select(
            "posting_id",
            "updated_at",
            F.col("previous.transaction_posting_date").alias("date_before"),
            F.col("transaction_posting_date").alias("date_after"),
            F.col("previous.transaction_amount").alias("amount_before"),
            F.col("transaction_amount").alias("amount_after"),
            null_safe_difference(
                "transaction_amount", "previous.transaction_amount"
            ).alias("amount_change"),
        )
    )
