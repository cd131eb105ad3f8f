"""Parse CSV lines into typed records. Invalid records retain their raw text and get a rejection `reason`."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.dates import parse_date
from evenbooks.functions.logic import any_of, evaluate_once, first_matching_label
from evenbooks.functions.money import parse_amount
from evenbooks.functions.text import is_longer_than, tidy
from evenbooks.schemas import DATE, MONEY
from evenbooks.sources.layouts import Layout
from evenbooks.sources.store import Draft

STATEMENT_COLUMNS = (
    "file_name",
    "account",
    "posting_date",
    "reference",
    "amount",
    "description",
)
REJECT_COLUMNS = ("layout", "file_name", "line_text", "reason")

# Spark's CSV parser drops or stops at these characters, so the rare lines containing them are URL-encoded first.
_PARSER_UNSAFE_CHARS = "\0\ufeff\uffff"


def split_fields(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's fields as string columns (null if empty) and a `well_formed` flag.

    A line is well formed if it follows RFC 4180 quoting and has exactly the layout's field count. This is
    validated before parsing because Spark would otherwise parse malformed lines on a best-effort basis.
    """
    field_names = layout.fields.columns
    line_text = F.col("line_text")
    fields = F.from_csv(
        F.when(F.col("encoded"), _url_encode(line_text)).otherwise(line_text),
        ", ".join(f"{name} string" for name in field_names),
        {"sep": layout.separator, "escape": '"'},
    )
    decode_exprs = [
        f"if(encoded, url_decode(fields.{name}), fields.{name}) AS {name}"
        for name in field_names
    ]
    return (
        lines_df.withColumn(
            "encoded", any_of(line_text.contains(char) for char in _PARSER_UNSAFE_CHARS)
        )
        .withColumn(
            "fields",
            evaluate_once(
                F.when(line_text.rlike(_well_formed_line_pattern(layout)), fields)
            ),
        )
        .selectExpr(
            *lines_df.columns, *decode_exprs, "fields IS NOT NULL AS well_formed"
        )
    )


def parse_records(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout name, typed fields and a rejection `reason`: 'shape', 'date', 'amount', 'width' or null."""
    date_columns = layout.fields.columns_of(DATE)
    amount_columns = layout.fields.columns_of(MONEY)
    typed_struct = F.struct(
        *[
            parse_date(F.col(name), layout.date_pattern).alias(name)
            for name in date_columns
        ],
        *[
            parse_amount(F.col(name), layout.thousands, layout.point).alias(name)
            for name in amount_columns
        ],
    )
    typed_columns = {
        name: F.col(f"typed.{name}") for name in date_columns + amount_columns
    }
    reject_conditions = {
        "shape": ~F.col("well_formed"),
        "date": any_of(
            F.isnotnull(name) & typed_columns[name].isNull() for name in date_columns
        ),
        "amount": any_of(
            F.isnotnull(name) & typed_columns[name].isNull() for name in amount_columns
        ),
        "width": any_of(
            is_longer_than(name, width) for name, width in layout.fields.widths.items()
        ),
    }
    return (
        split_fields(lines_df, layout)
        .withColumn("typed", evaluate_once(typed_struct))
        .withColumn("reason", evaluate_once(first_matching_label(reject_conditions)))
        .withColumns({"layout": F.lit(layout.name), **typed_columns})
        .drop("typed", "well_formed")
    )


def get_valid_records(
    lines_df: DataFrame, layout: Layout, *leading_columns: str
) -> DataFrame:
    """Return the valid records, with the input's `leading_columns` followed by the typed fields."""
    return (
        parse_records(lines_df, layout)
        .filter(F.isnull("reason"))
        .select(*leading_columns, *layout.fields.columns)
    )


def get_rejected_records(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that fail validation, each with its first matching rejection reason."""
    return (
        parse_records(lines_df, layout)
        .filter(F.isnotnull("reason"))
        .select(*REJECT_COLUMNS)
    )


def parse_statements(lines_by_layout: Iterable[tuple[Layout, DataFrame]]) -> DataFrame:
    """Parse statement lines from multiple layouts into a common schema with signed amounts and a `reason`."""
    return reduce(
        DataFrame.unionByName,
        [_parse_statement(lines_df, layout) for layout, lines_df in lines_by_layout],
    )


def rejects_table_name(table: str) -> str:
    return f"{table}_rejects"


def store_records(
    draft: Draft, table: str, records_df: DataFrame, columns: Sequence[str], **options
) -> None:
    """Write `columns` of the valid records to `table` and the rejected records to `<table>_rejects`.

    Each file is read and parsed only once. `options` are passed to `Draft.split`.
    """
    is_rejected = F.isnotnull("reason")
    rejects_table = rejects_table_name(table)
    df = records_df.withColumn("line_text", F.when(is_rejected, F.col("line_text")))
    draft.split(
        df,
        F.when(is_rejected, rejects_table).otherwise(table),
        {table: columns, rejects_table: REJECT_COLUMNS},
        **options,
    )


def _well_formed_line_pattern(layout: Layout) -> str:
    separator = re.escape(layout.separator)
    field_pattern = f'(?:"(?:[^"]++|"")*+"|[^"{separator}]*+)'
    return rf"\A{field_pattern}(?:{separator}{field_pattern}){{{len(layout.fields.columns) - 1}}}+\z"


def _url_encode(text: Column) -> Column:
    """URL-encode only the characters that the parser would misread or that decoding would otherwise change."""
    for char in "%+" + _PARSER_UNSAFE_CHARS:
        text = F.replace(text, F.lit(char), F.lit(quote(char)))
    return text


def _parse_statement(lines_df: DataFrame, layout: Layout) -> DataFrame:
    records_df = parse_records(lines_df, layout).withColumns(
        {
            "account": tidy("account"),
            "reference": tidy("reference"),
            "amount": layout.signed_amount(),
        }
    )
    null_checks = {
        "account": F.isnull("account"),
        "date": F.isnull("posting_date"),
        "amount": F.isnull("amount"),
    }
    reason = F.coalesce("reason", first_matching_label(null_checks))
    return records_df.select(
        *STATEMENT_COLUMNS, "layout", "line_text", reason.alias("reason")
    )
