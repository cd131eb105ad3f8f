"""Cleanse raw journal lines and subledger totals for the silver layer.

Every step is a filter or a projection, so cleansing runs in a single pass without a shuffle and also
works on streaming DataFrames. The steps can be used individually; `silver_gl` and `silver_sl` chain them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.dates import month_start, time_literal
from evenbooks.functions.logic import (
    all_of,
    evaluate_once,
    first_matching_label,
    yes_no,
)
from evenbooks.functions.money import parse_amount
from evenbooks.functions.text import fold, lookup_label, starts_with_any
from evenbooks.schemas import GL_JOURNAL, SILVER_GL, SILVER_SL, SL_AGGREGATES
from evenbooks.settings import Settings

# A journal line with a null in any of these is rejected; the first null column is reported as the reason.
REQUIRED_COLUMNS = (
    "company_code",
    "document_number",
    "document_type",
    "posting_date",
    "account",
)

# Source codes for the subledger category and for the reversal flag used by both systems.
DEBIT, CREDIT = "0", "1"
NORMAL, REVERSAL = "0", "1"

GL_SOURCE_FILE = "gl_journal.csv"
SL_SOURCE_FILE = "sl_aggregates.csv"

_RAW_AMOUNT_COLUMN = "amount_in_local_currency"
_RELABELLED_COLUMNS = ("cleared_open_items_symbol", "document_type")


def audit_columns(
    rows: DataFrame, source_file: str | Column, settings: Settings
) -> DataFrame:
    """Add audit columns for the run timestamp and source file."""
    return rows.withColumns(
        {
            "dwh_create_date": time_literal(settings.run_time),
            "dwh_source_file": F.lit(source_file),
        }
    )


def gl_required_filter(journal: DataFrame) -> DataFrame:
    """Keep lines whose required columns are all non-null. Blank strings do not count as missing."""
    return journal.filter(all_of(F.isnotnull(name) for name in REQUIRED_COLUMNS))


def gl_amount_decimal(journal: DataFrame) -> DataFrame:
    """Add the signed `amount`, which is null if the raw string cannot be parsed."""
    return journal.withColumn(
        "amount", evaluate_once(parse_amount(F.col(_RAW_AMOUNT_COLUMN)))
    )


def gl_split_dr_cr(journal: DataFrame) -> DataFrame:
    """Split the signed `amount` into positive debit and credit columns. Both are null for a zero amount."""
    amount = F.col("amount")
    return journal.withColumns(
        {
            "amount_dr": F.when(amount > 0, amount),
            "amount_cr": F.when(amount < 0, -amount),
        }
    )


def gl_clearing_status(journal: DataFrame) -> DataFrame:
    """Map the status token to 'Open', 'Cleared' or 'Posted'. Unknown tokens are left unchanged."""
    token = F.col("cleared_open_items_symbol")
    cases = {
        "Open": token.isNull(),
        "Cleared": F.upper(token).contains("CLEARED"),
        "Posted": F.upper(token).contains("POSTED"),
    }
    return journal.withColumn(
        "cleared_open_items_symbol", first_matching_label(cases, otherwise=token)
    )


def gl_doc_type_upper(journal: DataFrame) -> DataFrame:
    """Upper-case the document type."""
    return journal.withColumn("document_type", F.upper("document_type"))


def gl_doc_type_label(journal: DataFrame, settings: Settings) -> DataFrame:
    """Add the document type description, defaulting to 'N/A' for unknown types."""
    description = lookup_label(fold("document_type"), settings.document_types)
    return journal.withColumn(
        "document_type_description", F.coalesce(description, F.lit("N/A"))
    )


def gl_prior_period(journal: DataFrame) -> DataFrame:
    """Flag lines whose posting month is later than their document month."""
    is_prior_period = month_start("posting_date") > month_start("document_date")
    return journal.withColumn("is_prior_period_adjustment", yes_no(is_prior_period))


def is_deposit_line(settings: Settings) -> Column:
    """Check whether a journal line's transaction code starts with a deposit prefix (case-insensitive)."""
    return starts_with_any(F.upper("transaction_code"), settings.deposit_prefixes)


def gl_deposit_reversal(journal: DataFrame, settings: Settings) -> DataFrame:
    """Label deposit lines 'Normal' or 'Reversal' by the last character of their code."""
    label = _reversal_label(F.substring("transaction_code", -1, 1))
    return journal.withColumn(
        "is_deposit_reversal", F.when(is_deposit_line(settings), label)
    )


def is_reversal_document(settings: Settings) -> Column:
    """Check whether a journal line has a reversal document type."""
    return fold("document_type").isin(sorted(settings.reversal_types))


def gl_doc_reversal(journal: DataFrame, settings: Settings) -> DataFrame:
    """Flag lines from reversal documents, regardless of transaction code."""
    return journal.withColumn("is_reversal", yes_no(is_reversal_document(settings)))


def validate_journal(journal: DataFrame, strict: bool = False) -> DataFrame:
    """Add parsed amounts and a rejection `reason` to every raw line. The reason is null for valid lines.

    If `strict`, an unparseable amount on an otherwise valid line fails the job instead.
    """
    reasons = {f"missing {name}": F.isnull(name) for name in REQUIRED_COLUMNS}
    reasons["bad amount"] = _amount_is_unreadable(strict)
    return gl_split_dr_cr(gl_amount_decimal(journal)).withColumn(
        "reason", first_matching_label(reasons)
    )


def gl_quarantine(journal: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, with the rejection reason."""
    return (
        validate_journal(journal)
        .filter(F.isnotnull("reason"))
        .select(*journal.columns, "reason")
    )


def filter_valid_lines(journal: DataFrame, strict: bool = False) -> DataFrame:
    """Return the raw lines that pass validation, with `amount`, `amount_dr` and `amount_cr` added."""
    parsed = gl_amount_decimal(gl_required_filter(journal))
    return gl_split_dr_cr(parsed.filter(~_amount_is_unreadable(strict)))


def silver_gl(
    journal: DataFrame, settings: Settings, source_file: str | Column = GL_SOURCE_FILE
) -> DataFrame:
    """Return the cleansed journal. Input columns outside the raw schema are appended to the output."""
    extra_columns = [name for name in journal.columns if name not in GL_JOURNAL.types]
    lines = filter_valid_lines(journal, settings.strict_amounts)
    return _add_labels(lines, settings, source_file).select(
        *SILVER_GL.columns, *extra_columns
    )


def cleanse_journal_with_rejects(
    journal: DataFrame, settings: Settings, source_file: str | Column = GL_SOURCE_FILE
) -> DataFrame:
    """Return the `silver_gl` and `gl_quarantine` rows in a single pass. Only rejected rows have a `reason`."""
    is_rejected = F.isnotnull("reason")
    validated = validate_journal(journal, settings.strict_amounts).withColumn(
        "raw", F.struct(*_RELABELLED_COLUMNS)
    )
    overrides = {
        name: F.when(is_rejected, F.col("raw")[name]).otherwise(F.col(name))
        for name in _RELABELLED_COLUMNS
    }
    overrides[_RAW_AMOUNT_COLUMN] = F.when(is_rejected, F.col(_RAW_AMOUNT_COLUMN))
    return (
        _add_labels(validated, settings, source_file)
        .withColumns(overrides)
        .drop("raw", "amount")
    )


def category_digit() -> Column:
    """Return the raw subledger category for comparison with `DEBIT` and `CREDIT`."""
    return F.rtrim("transaction_category")


def reversal_digit() -> Column:
    """Return the raw subledger reversal flag for comparison with `NORMAL` and `REVERSAL`."""
    return F.rtrim("transaction_reversal_flag")


def is_valid_subledger_row(settings: Settings) -> Column:
    """Check whether a row has a code and a posting date after `earliest_date` and on or before `run_date`."""
    posting_date = F.col("transaction_posting_date")
    in_period = (
        posting_date.isNotNull()
        & (posting_date > settings.earliest_date)
        & (posting_date <= settings.run_date)
    )
    return F.isnotnull("transaction_type_code") & in_period


def sl_valid_filter(subledger: DataFrame, settings: Settings) -> DataFrame:
    """Keep the subledger rows that have a code and a posting date in the valid range."""
    return subledger.filter(is_valid_subledger_row(settings))


def sl_quarantine(subledger: DataFrame, settings: Settings) -> DataFrame:
    """Return the raw subledger rows that fail validation, with the rejection reason."""
    null_checks = {
        f"missing {name}": F.isnull(name)
        for name in ("transaction_type_code", "transaction_posting_date")
    }
    rejected = subledger.filter(~is_valid_subledger_row(settings))
    return rejected.withColumn(
        "reason", first_matching_label(null_checks, otherwise="implausible date")
    )


def sl_code_suffix(subledger: DataFrame) -> DataFrame:
    """Append the raw reversal digit to the code to match the ledger's format."""
    code = F.col("transaction_type_code")
    digit = reversal_digit()
    suffixed = F.when(digit.isin(NORMAL, REVERSAL), F.concat(code, digit)).otherwise(
        code
    )
    return subledger.withColumn("transaction_type_code", suffixed)


def sl_split_dr_cr(subledger: DataFrame) -> DataFrame:
    """Split the amount into debit and credit columns by the raw category, regardless of sign."""
    amount = F.col("transaction_total_amount")
    return subledger.withColumns(
        {
            "sl_amount_dr": F.when(category_digit() == DEBIT, amount),
            "sl_amount_cr": F.when(category_digit() == CREDIT, amount),
        }
    )


def sl_category_label(subledger: DataFrame) -> DataFrame:
    """Replace the raw category with 'Debit' or 'Credit'. Apply it after `sl_split_dr_cr`."""
    label = first_matching_label(
        {"Debit": category_digit() == DEBIT, "Credit": category_digit() == CREDIT}
    )
    return subledger.withColumn("transaction_category", label)


def sl_reversal_label(subledger: DataFrame) -> DataFrame:
    """Replace the raw flag with 'Normal' or 'Reversal'. Apply it after `sl_code_suffix`."""
    return subledger.withColumn(
        "transaction_reversal_flag", _reversal_label(reversal_digit())
    )


def silver_sl(
    subledger: DataFrame, settings: Settings, source_file: str | Column = SL_SOURCE_FILE
) -> DataFrame:
    """Return the cleansed subledger. Input columns outside the raw schema are appended to the output."""
    extra_columns = [
        name for name in subledger.columns if name not in SL_AGGREGATES.types
    ]
    return (
        sl_valid_filter(subledger, settings)
        .transform(sl_code_suffix)
        .transform(sl_split_dr_cr)
        .transform(sl_category_label)
        .transform(sl_reversal_label)
        .transform(audit_columns, source_file, settings)
        .select(*SILVER_SL.columns, *extra_columns)
    )


def _add_labels(
    lines: DataFrame, settings: Settings, source_file: str | Column
) -> DataFrame:
    return (
        gl_clearing_status(lines)
        .transform(gl_doc_type_upper)
        .transform(gl_doc_type_label, settings)
        .transform(gl_prior_period)
        .transform(gl_deposit_reversal, settings)
        .transform(audit_columns, source_file, settings)
    )


def _amount_is_unreadable(strict: bool) -> Column:
    parse_failed = F.isnull("amount") & F.isnotnull(_RAW_AMOUNT_COLUMN)
    if not strict:
        return parse_failed
    parse_error = F.raise_error(
        F.concat(F.lit("unreadable journal amount: "), _RAW_AMOUNT_COLUMN)
    )
    return F.when(parse_failed, parse_error).otherwise(False)


def _reversal_label(digit: Column) -> Column:
    return first_matching_label(
        {"Normal": digit == NORMAL, "Reversal": digit == REVERSAL}
    )
