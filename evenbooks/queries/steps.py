"""Individual transformations from the silver and gold loads, with each output shown alongside its input.

Use these to debug how a row was transformed without running or reading through a full load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.functions.dates import month_start
from evenbooks.operators import cleansing, codes, movements
from evenbooks.plans.layers import JOURNAL, SUBLEDGER
from evenbooks.queries.books import SourceTables

_LINE_COLUMNS = ("document_number", "account", "posting_date")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw journal to a table as a full refresh and read it back."""
    sources = SourceTables(spark, folder)
    return sources.new_store("journal").full_refresh(JOURNAL, sources.raw_journal)


def date_ordered_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleansed subledger partitioned by month, with each file sorted by date, and read it back."""
    sources = SourceTables(spark, folder)
    date_column = "transaction_posting_date"
    return sources.new_store("subledger").full_refresh(
        SUBLEDGER, sources.subledger, part=month_start(date_column), order=[date_column]
    )


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add the run timestamp and source file audit columns to the raw subledger."""
    sources = SourceTables(spark, folder)
    return cleansing.audit_columns(
        sources.raw_subledger, cleansing.SL_SOURCE_FILE, sources.settings
    )


def gl_required_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the raw journal to lines with all required fields populated."""
    return cleansing.gl_required_filter(SourceTables(spark, folder).raw_journal)


def gl_clearing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each journal line's raw status token and its clearing status label."""
    lines = _lines(SourceTables(spark, folder), "cleared_open_items_symbol")
    return cleansing.gl_clearing_status(
        _with_raw_value(lines, "cleared_open_items_symbol")
    )


def gl_doc_type_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Return each journal line's raw and uppercased document type."""
    lines = _lines(SourceTables(spark, folder), "document_type")
    return cleansing.gl_doc_type_upper(_with_raw_value(lines, "document_type"))


def gl_doc_type_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each journal line's document type and its description."""
    sources = SourceTables(spark, folder, types=True)
    return cleansing.gl_doc_type_label(
        _lines(sources, "document_type"), sources.settings
    )


def gl_prior_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each journal line's posting date, document date and prior-period adjustment flag."""
    return cleansing.gl_prior_period(
        _lines(SourceTables(spark, folder), "document_date")
    )


def gl_amount_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each journal line's amount string and its decimal value, which is null if parsing fails."""
    return cleansing.gl_amount_decimal(
        _lines(SourceTables(spark, folder), "amount_in_local_currency")
    )


def gl_split_dr_cr(spark: SparkSession, folder: str) -> DataFrame:
    """Split each journal line's signed amount into debit and credit columns."""
    return cleansing.gl_split_dr_cr(gl_amount_decimal(spark, folder))


def gl_deposit_reversal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each journal line's transaction code, with a reversal label for deposit codes."""
    sources = SourceTables(spark, folder, prefixes=True)
    return cleansing.gl_deposit_reversal(
        _lines(sources, "transaction_code"), sources.settings
    )


def sl_valid_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the raw subledger to rows with a transaction code and a valid posting date."""
    sources = SourceTables(spark, folder)
    return cleansing.sl_valid_filter(sources.raw_subledger, sources.settings)


def sl_code_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subledger row's code before and after appending the reversal digit."""
    return cleansing.sl_code_suffix(
        _with_raw_value(
            SourceTables(spark, folder).raw_subledger, "transaction_type_code"
        )
    )


def sl_category_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subledger row's raw category digit and its label."""
    return cleansing.sl_category_label(
        _with_raw_value(
            SourceTables(spark, folder).raw_subledger, "transaction_category"
        )
    )


def sl_reversal_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subledger row's raw reversal flag and its label."""
    df = _with_raw_value(
        SourceTables(spark, folder).raw_subledger, "transaction_reversal_flag"
    )
    return cleansing.sl_reversal_label(df)


def sl_split_dr_cr(spark: SparkSession, folder: str) -> DataFrame:
    """Split each raw subledger row's amount into debit and credit columns."""
    return cleansing.sl_split_dr_cr(SourceTables(spark, folder).raw_subledger)


def deposit_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the raw journal to lines with a deposit transaction code."""
    sources = SourceTables(spark, folder, prefixes=True)
    return movements.deposit_scope(sources.raw_journal, sources.settings)


def align_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the full cleansed journal to the movement fact schema."""
    return movements.align_movements(
        SourceTables(spark, folder, prefixes=True).journal, movements.GL
    )


def union_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Union both cleansed tables in the movement fact schema, before the journal is filtered to deposits."""
    sources = SourceTables(spark, folder, prefixes=True)
    return movements.union_movements(sources.journal, sources.subledger)


def join_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Join the deposit codes and labels from the ledger and the subledger."""
    sources = SourceTables(spark, folder, prefixes=True)
    return codes.join_code_sets(sources.journal, sources.subledger, sources.settings)


def code_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each deposit code and label, and whether it appears in the ledger, the subledger or both."""
    return codes.code_presence(join_code_sets(spark, folder))


def code_base(spark: SparkSession, folder: str) -> DataFrame:
    """Map each deposit code in use to the base code it shares with its reversal."""
    return codes.code_base(
        code_presence(spark, folder).select("transaction_code").distinct()
    )


def _lines(sources: SourceTables, column: str) -> DataFrame:
    return sources.raw_journal.select(*_LINE_COLUMNS, column)


def _with_raw_value(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn("raw_value", F.col(column))
