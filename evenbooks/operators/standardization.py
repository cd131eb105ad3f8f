"""Optional transformations for journal rows. None of them run in the standard silver load."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.dates import parse_date
from evenbooks.functions.logic import all_of, first_matching_label
from evenbooks.functions.money import zero_if_null
from evenbooks.functions.text import tidy
from evenbooks.operators.skew import count_copies
from evenbooks.settings import Settings

DATE_PATTERNS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy", "yyyyMMdd")

_DATE_COLUMNS = ("document_date", "posting_date")
_CODE_COLUMNS = (
    "account",
    "document_number",
    "document_type",
    "local_currency",
    "transaction_code",
)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as `copies`.

    Identical journal lines can be legitimate, so this is not part of cleansing.
    """
    return count_copies(df, "copies")


def resolve_null_amounts(
    df: DataFrame,
    policy: Literal["zero", "drop"] = "zero",
    amount_columns: Sequence[str] = ("amount_dr", "amount_cr"),
) -> DataFrame:
    """Fill null amounts with zero. Rows where every amount was null are flagged or dropped, per `policy`."""
    if policy not in ("zero", "drop"):
        raise ValueError(f"policy must be 'zero' or 'drop', not {policy!r}")
    filled_df = df.withColumns(
        {
            "had_no_amount": all_of(map(F.isnull, amount_columns)),
            **{name: zero_if_null(name) for name in amount_columns},
        }
    )
    return filled_df.filter(~F.col("had_no_amount")) if policy == "drop" else filled_df


def standardize_fields(
    records: DataFrame, settings: Settings, date_patterns: Sequence[str] = DATE_PATTERNS
) -> DataFrame:
    """Parse journal dates using the first matching pattern, and normalize the code columns.

    Records that must be quarantined get a `reason`. No currency conversion is performed.
    """
    parsed_dates = {
        name: F.coalesce(
            *[
                parse_date(F.col(name).cast("string"), pattern)
                for pattern in date_patterns
            ]
        )
        for name in _DATE_COLUMNS
    }
    reject_conditions = {
        "currency": ~F.col("local_currency").eqNullSafe(settings.currency),
        "posting_date": F.isnull("posting_date"),
    }
    standardized_df = records.withColumns(
        {**parsed_dates, **{name: tidy(name) for name in _CODE_COLUMNS}}
    )
    return standardized_df.withColumn("reason", first_matching_label(reject_conditions))
