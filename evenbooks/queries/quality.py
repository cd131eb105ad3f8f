"""Data quality suites, individual checks and profiling queries for the raw and cleansed tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.operators import gate, profiling, quality, sketches, subledger, suites
from evenbooks.operators.bank import BANK_ACCOUNT_KIND
from evenbooks.operators.codes import dim_transaction_codes
from evenbooks.plans import assurance
from evenbooks.queries.books import SourceTables
from evenbooks.schemas import DOCUMENT_TYPES, PROFIT_CENTERS, SL_AGGREGATES
from evenbooks.scratch import materialize

# Default search values for `lookup_rows`, keyed by column.
DEFAULT_SEARCHES = {
    "document_number": "1000000001",
    "cleared_open_items_symbol": "#H4\\Held#",
    "amount_in_local_currency": "1,000.00",
    "tax_code": "T1",
}

_IDENTIFIER_COLUMNS = (
    "account",
    "document_number",
    "reference_key_3",
    "transaction_code",
)


def profile_bronze_gl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full data quality and profiling suite on the raw journal."""
    sources = SourceTables(spark, folder)
    return suites.profile_bronze_gl(sources.raw_journal, sources.settings)


def profile_bronze_sl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full data quality and profiling suite on the raw subledger."""
    sources = SourceTables(spark, folder)
    return suites.profile_bronze_sl(sources.raw_subledger, sources.settings)


def validate_silver_gl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validation suite on the cleansed journal."""
    sources = SourceTables(spark, folder, types=True)
    return suites.validate_silver_gl(sources.journal, sources.settings)


def quality_gate(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Run the release checks across all layers: date ranges, prefixes, nulls, uniqueness and foreign keys."""
    sources = SourceTables(spark, folder, prefixes=True, types=True)
    settings = sources.settings
    tables = {
        "raw_journal": sources.raw_journal,
        "raw_subledger": sources.raw_subledger,
        "statements": sources.statements,
        "journal": sources.journal,
        "fact": sources.fact,
        "codes": materialize(
            dim_transaction_codes(sources.journal, sources.subledger, settings)
        ),
        "accounts": sources.accounts,
        "bank_accounts": sources.accounts.filter(
            F.col("account_kind") == BANK_ACCOUNT_KIND
        ),
        "types": sources.table(DOCUMENT_TYPES),
        "centers": sources.table(PROFIT_CENTERS),
    }
    date_range = settings.earliest_date, settings.run_date
    transaction_code = F.coalesce("gl_transaction_code", "sl_transaction_code")
    checks = {
        "sl_date": gate.dates_outside(
            "raw_subledger", "transaction_posting_date", *date_range, null_fails=True
        ),
        "sl_prefix": gate.check_prefix(
            "raw_subledger", "transaction_type_code", settings.deposit_prefixes
        ),
        "type_filled": gate.check_nulls(
            "raw_journal", "document_type", negate=True, informational=True
        ),
        "bank_account": gate.check_foreign_key(
            "statements", "account", "bank_accounts", "account"
        ),
        "account": gate.check_foreign_key("journal", "account", "accounts", "account"),
        "document_type": gate.check_foreign_key(
            "journal", "document_type", "types", "document_type"
        ),
        "profit_center": gate.check_foreign_key(
            "journal", "profit_center", "centers", "profit_center"
        ),
        "clearing_document": gate.check_foreign_key(
            "journal", "clearing_document", "journal", "document_number"
        ),
        "code_unique": gate.check_unique("codes", "transaction_code"),
        "fact_code": gate.check_foreign_key(
            "fact", transaction_code, "codes", "transaction_code"
        ),
    }
    return assurance.quality_gate(sources.new_store("gate"), tables, checks, strict)


def gl_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw journal rows that violate each rule."""
    sources = SourceTables(spark, folder)
    return suites.gl_rule_violations(sources.raw_journal, sources.settings)


def sl_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw subledger rows with invalid dates or amounts, missing codes or unknown indicator digits."""
    sources = SourceTables(spark, folder)
    return suites.sl_rule_violations(sources.raw_subledger, sources.settings)


def sample_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 100 references of invalid length and 10 amounts containing a quote."""
    journal = SourceTables(spark, folder).raw_journal
    column = "reference_key_3"
    length_rule = quality.has_length(
        column, suites.IDENTIFIER_LENGTHS[column], null_fails=False, folded=False
    )
    quote_rule = quality.not_containing("amount_in_local_currency", '"', "amount_quote")
    length_violations = quality.sample_violations(
        journal, length_rule._replace(check_name="reference_length"), 100
    )
    return length_violations.union(quality.sample_violations(journal, quote_rule, 10))


def lookup_rows(
    spark: SparkSession, folder: str, searches: Mapping[str, str] = DEFAULT_SEARCHES
) -> DataFrame:
    """Look up raw journal rows by column value: by default, document, status token, amount string and tax code."""
    return quality.lookup_rows(SourceTables(spark, folder).raw_journal, searches)


def check_null(
    spark: SparkSession,
    folder: str,
    column: str = "document_number",
    negate: bool = False,
) -> DataFrame:
    """Return raw journal or subledger rows where `column` is null, or non-null if `negate` is set."""
    return quality.list_violations(
        _get_table_for_column(SourceTables(spark, folder), column),
        [quality.not_null(column, negate)],
    )


def check_length(
    spark: SparkSession, folder: str, column: str = "account"
) -> DataFrame:
    """Return raw journal rows where an identifier is null or has the wrong length."""
    rule = quality.has_length(column, suites.IDENTIFIER_LENGTHS[column], folded=False)
    return quality.list_violations(SourceTables(spark, folder).raw_journal, [rule])


def check_date_range(
    spark: SparkSession,
    folder: str,
    column: str = "document_date",
    first_day: date | None = None,
    null_fails: bool = False,
) -> DataFrame:
    """Return raw journal or subledger rows dated after the run date or before `first_day` (default: year start)."""
    sources = SourceTables(spark, folder)
    rules = quality.within_date_range(
        column,
        first_day or sources.settings.year_start,
        sources.settings.run_date,
        null_fails,
    )
    return quality.list_violations(_get_table_for_column(sources, column), rules)


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw journal rows whose currency differs from the ledger currency."""
    sources = SourceTables(spark, folder)
    return quality.list_violations(
        sources.raw_journal,
        [quality.one_of("local_currency", [sources.settings.currency])],
    )


def check_contains(
    spark: SparkSession,
    folder: str,
    column: str = "amount_in_local_currency",
    text: str = '"',
) -> DataFrame:
    """Return raw journal rows where `column` contains `text`, such as a stray quote in an amount."""
    return quality.list_violations(
        SourceTables(spark, folder).raw_journal, [quality.not_containing(column, text)]
    )


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Return one violation row for each negative or null total in the pivoted subledger."""
    pivoted_df = subledger.sl_daily_wide(SourceTables(spark, folder).raw_subledger)
    return quality.list_violations(
        pivoted_df, [quality.not_negative(name) for name in subledger.wide_totals()]
    )


def distinct_values(
    spark: SparkSession, folder: str, column: str = "transaction_code"
) -> DataFrame:
    """Return the distinct values of a raw journal column."""
    return profiling.distinct_values(SourceTables(spark, folder).raw_journal, column)


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct document type and description pairs in the cleansed journal."""
    journal = SourceTables(spark, folder, types=True).journal
    return profiling.distinct_values(
        journal, "document_type", "document_type_description"
    )


def repeated_values(
    spark: SparkSession, folder: str, column: str = "reference_key_3"
) -> DataFrame:
    """Return the duplicate values in a raw journal column."""
    return profiling.repeated_values(SourceTables(spark, folder).raw_journal, [column])


def frequency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the raw journal's repeated accounts, documents and document types by row count."""
    columns = ["account", "document_number", "document_type"]
    return profiling.frequency_ranking(SourceTables(spark, folder).raw_journal, columns)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of the raw journal's identifier columns, per month and overall."""
    columns = [*_IDENTIFIER_COLUMNS, "clearing_document"]
    return sketches.approx_distinct_profile(
        SourceTables(spark, folder).raw_journal, "posting_date", columns
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate line amount quantiles per account, as a basis for review thresholds."""
    return sketches.approx_amount_quantiles(SourceTables(spark, folder).lines)


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return identifiers estimated to appear in at least 0.5% of raw journal rows."""
    return sketches.approx_frequent_values(
        SourceTables(spark, folder).raw_journal, _IDENTIFIER_COLUMNS
    )


def _get_table_for_column(sources: SourceTables, column: str) -> DataFrame:
    return (
        sources.raw_subledger
        if column in SL_AGGREGATES.columns
        else sources.raw_journal
    )
