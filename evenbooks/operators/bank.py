"""Bank reconciliation: match statement lines against ledger lines on bank accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.dates import month_start
from evenbooks.functions.logic import first_matching_label
from evenbooks.functions.money import null_safe_difference, signed_amount, total, sum_if
from evenbooks.functions.text import fold, tidy
from evenbooks.operators.movements import filter_by_account_kind
from evenbooks.operators.skew import Scan, with_row_number, apply_per_group
from evenbooks.operators.status import GL_ONLY, STATEMENT_ONLY, VARIANCE, matched_if
from evenbooks.schemas import TOTAL
from evenbooks.scratch import materialize, materialize_and_measure

BANK_ACCOUNT_KIND = "bank"

# Lines can only match within this key. The most selective column comes first to speed up sorting.
_MATCH_KEY = ("reference", "account", "posting_date")
_SIDES = ("statement", "gl")


def prepare_statement_lines(statements: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid statement lines with normalized accounts and references."""
    return statements.filter(_statement_rejection_reason().isNull()).select(
        tidy("account").alias("account"),
        "posting_date",
        tidy("reference").alias("reference"),
        "amount",
        "line_id",
        *extra_columns,
    )


def statement_quarantine(statements: DataFrame) -> DataFrame:
    """Return the statement lines rejected by `prepare_statement_lines`, with the rejection reason."""
    return statements.withColumn("reason", _statement_rejection_reason()).filter(
        F.isnotnull("reason")
    )


def gl_bank_lines(
    journal: DataFrame, accounts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return silver journal lines on bank accounts in the statement line layout. Inflows are positive."""
    return filter_by_account_kind(journal, accounts, [BANK_ACCOUNT_KIND]).select(
        fold("account").alias("account"),
        "posting_date",
        tidy("reference_key_3").alias("reference"),
        signed_amount().alias("amount"),
        fold("document_number").alias("document_number"),
        *extra_columns,
    )


def recon_bank(statement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Match `prepare_statement_lines` and `gl_bank_lines` rows one-to-one by account, date and reference.

    Equal amounts are paired first, ordered by line id and document number. Remaining lines are paired
    in amount order and reported as variances. Lines without a reference are never paired. Every line
    appears exactly once, and extra columns from either side are appended to the output.
    """
    statement = statement.withColumnRenamed("amount", "statement_amount")
    ledger = ledger.withColumnRenamed("amount", "gl_amount")
    lines, line_count = materialize_and_measure(
        statement.unionByName(ledger, allowMissingColumns=True), F.count("*")
    )
    paired = apply_per_group(
        lines.filter(F.isnotnull("reference")), _MATCH_KEY, _match_lines, line_count
    )

    base_columns = [
        "account",
        "posting_date",
        "reference",
        "line_id",
        "document_number",
    ]
    base_columns += ["statement_amount", "gl_amount"]
    one_sided = {
        STATEMENT_ONLY: F.isnull("gl_amount"),
        GL_ONLY: F.isnull("statement_amount"),
    }
    status = first_matching_label(
        one_sided, otherwise=matched_if(F.col("statement_amount") == F.col("gl_amount"))
    )
    return paired.unionByName(lines.filter(F.isnull("reference"))).select(
        *base_columns,
        null_safe_difference("statement_amount", "gl_amount").alias("variance"),
        status.alias("status"),
        *[name for name in lines.columns if name not in base_columns],
    )


def unmatched_lines(recon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched statement lines and the unmatched ledger lines, each with an `amount` column."""
    unmatched = materialize(
        recon.filter(F.col("status").isin(STATEMENT_ONLY, GL_ONLY))
        .withColumn("amount", F.coalesce("statement_amount", "gl_amount"))
        .drop("statement_amount", "gl_amount", "variance")
    )
    return (
        unmatched.filter(F.col("status") == STATEMENT_ONLY).drop(
            "status", "document_number"
        ),
        unmatched.filter(F.col("status") == GL_ONLY).drop("status", "line_id"),
    )


def summary_bank_daily(statement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize `recon_bank` by account and day. A day is matched only if all of its lines are."""
    open_stmt = F.col("open.statement_rows")
    open_gl = F.col("open.gl_rows")
    num_exceptions = F.sum(
        F.when(F.isnull("reference"), open_stmt + open_gl).otherwise(
            F.greatest(open_stmt, open_gl)
        )
    )
    return (
        _totals_by_reference(statement, ledger)
        .groupBy("account", "posting_date")
        .agg(
            *[F.sum(f"all.{side}_rows").alias(f"{side}_rows") for side in _SIDES],
            num_exceptions.alias("exception_rows"),
            *[total(f"all.{side}_total").alias(f"{side}_total") for side in _SIDES],
            total(null_safe_difference("all.statement_total", "all.gl_total")).alias(
                "variance"
            ),
            matched_if(num_exceptions == 0).alias("status"),
        )
    )


def bank_match_batches(statement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare the totals of exceptions that share a reference, since one payment may settle several lines."""
    groups = _totals_by_reference(statement, ledger).select(
        "account", "posting_date", "reference", "open.*"
    )
    is_batch = (F.least("statement_rows", "gl_rows") > 0) & (
        F.greatest("statement_rows", "gl_rows") > 1
    )
    variance = null_safe_difference("statement_total", "gl_total")
    batches = groups.filter(F.isnotnull("reference") & is_batch)
    return batches.withColumns(
        {"variance": variance, "status": matched_if(variance == 0)}
    )


def bank_month_end_proof(recon: DataFrame) -> DataFrame:
    """Reconcile each account's cumulative ledger and statement totals at every month end."""
    status = F.col("status")
    monthly = recon.groupBy(
        "account", month_start("posting_date").alias("posting_month")
    ).agg(
        *_side_totals(),
        sum_if((status == GL_ONLY) & (F.col("gl_amount") > 0), "gl_amount").alias(
            "receipts_in_transit"
        ),
        sum_if((status == GL_ONLY) & (F.col("gl_amount") < 0), "gl_amount").alias(
            "payments_outstanding"
        ),
        sum_if(status == STATEMENT_ONLY, "statement_amount").alias("unbooked_items"),
        sum_if(status == VARIANCE, "variance").alias("pair_variance"),
    )
    cumulative_window = Window.partitionBy("account").orderBy("posting_month")
    amount_columns = monthly.drop("account", "posting_month").columns
    return monthly.withColumns(
        {
            name: F.sum(name).over(cumulative_window).cast(TOTAL)
            for name in amount_columns
        }
    )


def _statement_rejection_reason() -> Column:
    return first_matching_label(
        {
            "missing account": tidy("account").isNull(),
            "missing posting_date": F.isnull("posting_date"),
            "missing amount": F.isnull("amount"),
        }
    )


def _match_lines(lines: DataFrame, scan: Scan) -> DataFrame:
    lines = lines.withColumn("amount", F.coalesce("statement_amount", "gl_amount"))
    equal_amounts_paired = _match_in_order(lines, [*_MATCH_KEY, "amount"], scan)
    return _match_in_order(equal_amounts_paired, _MATCH_KEY, scan).drop("amount")


def _match_in_order(rows: DataFrame, keys: Sequence[str], scan: Scan) -> DataFrame:
    """Merge each group's unmatched statement and ledger lines by row number. Existing pairs pass through."""
    value_columns = [name for name in rows.columns if name not in keys]
    order_by = list(
        dict.fromkeys(["amount", "line_id", "document_number", *value_columns])
    )
    flagged = rows.withColumns(
        {
            "has_statement": F.isnotnull("statement_amount"),
            "is_pair": F.isnotnull("statement_amount") & F.isnotnull("gl_amount"),
        }
    )
    return (
        with_row_number(
            flagged, [*keys, "is_pair", "has_statement"], order_by, "position", scan
        )
        .groupBy(*keys, "is_pair", "position")
        .agg(*[F.max(name).alias(name) for name in value_columns])
        .drop("is_pair", "position")
    )


def _totals_by_reference(statement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each side's row count and total for `all` lines and for those still `open` after exact matching.

    The results are derived from counts, which avoids sorting or pairing individual lines.
    """
    key = [*_MATCH_KEY, "amount"]
    lines = statement.select(*key, F.lit(1), F.lit(0)).union(
        ledger.select(*key, F.lit(0), F.lit(1))
    )
    counts = (
        lines.toDF(*key, *_SIDES)
        .groupBy(*key)
        .agg(*[F.sum(side).alias(side) for side in _SIDES])
    )

    def summarize(excluded_count: Column) -> Column:
        return F.struct(
            *[
                F.sum(F.col(side) - excluded_count).alias(f"{side}_rows")
                for side in _SIDES
            ],
            *[
                total((F.col(side) - excluded_count) * F.col("amount")).alias(
                    f"{side}_total"
                )
                for side in _SIDES
            ],
        )

    matched_count = F.when(F.isnull("reference"), 0).otherwise(F.least(*_SIDES))
    return counts.groupBy(*_MATCH_KEY).agg(
        summarize(F.lit(0)).alias("all"), summarize(matched_count).alias("open")
    )


def _side_totals() -> list[Column]:
    return [
        total("statement_amount").alias("statement_total"),
        total("gl_amount").alias("gl_total"),
    ]
