"""Data quality suites that run before and after cleansing.

Each suite returns `check_name`, `column_name`, `column_value` and `row_count`, with one row per rule
(null `column_value`) and one row per profiled value.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.text import fold
from evenbooks.operators import quality
from evenbooks.operators.cleansing import (
    CREDIT,
    DEBIT,
    NORMAL,
    REVERSAL,
    category_digit,
    reversal_digit,
)
from evenbooks.operators.quality import Profile, Rule
from evenbooks.settings import Settings

# Expected length of each journal identifier, in characters.
IDENTIFIER_LENGTHS = {
    "account": 7,
    "reference_key_3": 16,
    "clearing_document": 10,
    "profit_center": 3,
    "cost_center": 3,
}

_REQUIRED_COLUMNS = (
    "company_code",
    "document_number",
    "document_type",
    "posting_date",
    "local_currency",
)
_VALUE_PROFILE_COLUMNS = (
    "document_type",
    "clearing_document",
    "profit_center",
    "cost_center",
    "transaction_code",
)
_DUPLICATE_PROFILE_COLUMNS = (
    "account",
    "document_number",
    "reference_key_3",
    "tax_code",
)
_STATUS_COLUMN = "cleared_open_items_symbol"
_AMOUNT_COLUMN = "amount_in_local_currency"


def bronze_gl_rules(
    settings: Settings, optional_may_be_null: bool = False
) -> list[Rule]:
    """Return the validation rules for raw journal lines. All identifiers except the account are optional."""
    return [
        *_journal_rules(settings, settings.year_start, optional_may_be_null),
        quality.not_null(_AMOUNT_COLUMN),
        quality.not_containing(_AMOUNT_COLUMN, '"', "quote"),
    ]


def bronze_sl_rules(settings: Settings) -> list[Rule]:
    """Return the validation rules for raw subledger totals."""
    date_column = "transaction_posting_date"
    amount_column = "transaction_total_amount"
    return [
        quality.not_null(date_column),
        quality.not_before(date_column, settings.earliest_date),
        quality.not_after(date_column, settings.run_date),
        quality.not_null("transaction_type_code"),
        quality.not_negative(
            amount_column, "bad_debit", among=category_digit() == DEBIT
        ),
        quality.not_negative(
            amount_column, "bad_credit", among=category_digit() == CREDIT
        ),
        quality.not_negative(
            amount_column, "bad_normal", among=reversal_digit() == NORMAL
        ),
        quality.not_negative(
            amount_column, "bad_reversal", among=reversal_digit() == REVERSAL
        ),
    ]


def profile_bronze_gl(journal: DataFrame, settings: Settings) -> DataFrame:
    """Run the data quality suite on the raw journal."""
    return quality.run_suite(
        journal,
        bronze_gl_rules(settings),
        [*_journal_profiles(), quality.repeats(_STATUS_COLUMN)],
    )


def profile_bronze_sl(subledger: DataFrame, settings: Settings) -> DataFrame:
    """Run the data quality suite on the raw subledger."""
    return quality.run_suite(
        subledger,
        bronze_sl_rules(settings),
        [quality.all_values("transaction_type_code")],
    )


def validate_silver_gl(journal: DataFrame, settings: Settings) -> DataFrame:
    """Run the data quality suite on the silver journal, also profiling document type and description pairs."""
    rules = [
        *_journal_rules(settings, settings.earliest_date, optional_may_be_null=False),
        Rule("null", "amount", F.isnull("amount_dr") & F.isnull("amount_cr")),
    ]
    document_type_profile = Profile(
        "pairs",
        "document_type",
        F.concat_ws("=", fold("document_type"), "document_type_description"),
    )
    return quality.run_suite(
        journal,
        rules,
        [
            *_journal_profiles(),
            quality.all_values(_STATUS_COLUMN),
            document_type_profile,
        ],
    )


def gl_rule_violations(journal: DataFrame, settings: Settings) -> DataFrame:
    """Return the raw journal lines to correct at the source, with one row per violated rule."""
    return quality.list_violations(
        journal, bronze_gl_rules(settings, optional_may_be_null=True)
    )


def sl_rule_violations(subledger: DataFrame, settings: Settings) -> DataFrame:
    """Return the raw subledger rows to correct at the source, including invalid categories and reversal flags."""
    allowed_value_rules = [
        quality.one_of("transaction_category", [DEBIT, CREDIT], null_fails=True),
        quality.one_of(
            "transaction_reversal_flag", [NORMAL, REVERSAL], null_fails=True
        ),
    ]
    return quality.list_violations(
        subledger, [*bronze_sl_rules(settings), *allowed_value_rules]
    )


def _journal_rules(
    settings: Settings, min_document_date: date, optional_may_be_null: bool
) -> list[Rule]:
    return [
        *map(quality.not_null, _REQUIRED_COLUMNS),
        *[
            quality.has_length(
                name, length, null_fails=name == "account" or not optional_may_be_null
            )
            for name, length in IDENTIFIER_LENGTHS.items()
        ],
        quality.not_before("document_date", min_document_date),
        quality.not_after("document_date", settings.run_date),
        quality.one_of("local_currency", [settings.currency], "currency"),
    ]


def _journal_profiles() -> list[Profile]:
    return [
        *map(quality.all_values, _VALUE_PROFILE_COLUMNS),
        *map(quality.repeats, _DUPLICATE_PROFILE_COLUMNS),
    ]
