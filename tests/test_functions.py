"""Tests for the amount, date, timestamp and string key column functions."""

import itertools
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from evenbooks.functions.dates import hour_of, parse_date, seconds_between
from evenbooks.functions.hashing import row_hash
from evenbooks.functions.money import parse_amount
from evenbooks.functions.text import (
    fold,
    lookup_label_by_longest_prefix,
    starts_with_any,
    tidy,
)
from tests.helpers import make_df, to_decimal


def evaluate_column_function(spark, function, inputs, dtype="string") -> dict:
    df = make_df(spark, f"value {dtype}", [(value,) for value in inputs])
    return dict(df.select("value", function(F.col("value"))).collect())


def parse_expected_amount(text: str) -> Decimal | None:
    normalized = text.replace(",", "").strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", normalized):
        return None
    amount = Decimal(normalized).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None


def test_parse_amount_follows_grammar_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("05.,-+ e", repeat=length)
    ]
    texts += [
        "9999999999999999.994",
        "9999999999999999.995",
        "0" * 50 + "1",
        "-1,234.505",
        "5\n",
        "\t5",
        "٣",
        "NaN",
    ]
    assert evaluate_column_function(spark, parse_amount, texts) == {
        text: parse_expected_amount(text) for text in texts
    }


def test_parse_amount_supports_custom_separators(spark):
    european_cases = {
        "1.234,505": to_decimal("1234.51"),
        "1,2,3": None,
        "-,5": to_decimal("-0.50"),
    }
    assert (
        evaluate_column_function(
            spark, lambda col: parse_amount(col, ".", ","), european_cases
        )
        == european_cases
    )
    ungrouped_cases = {"1234.5": to_decimal("1234.50"), "1,234.50": None}
    assert (
        evaluate_column_function(
            spark, lambda col: parse_amount(col, thousands=""), ungrouped_cases
        )
        == ungrouped_cases
    )


def test_parse_date_requires_valid_date_in_exact_format(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-2-01",
        "2025-02",
        "2025-02-01 ",
        "2025-02-01T00",
        "0000-01-01",
        "2025-02-01\n",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "1500-01-31": date(1500, 1, 31),
        **dict.fromkeys(invalid_dates),
    }
    assert evaluate_column_function(spark, parse_date, expected) == expected
    dotted_cases = {
        "31.01.2025": date(2025, 1, 31),
        "31-01-2025": None,
        "01.31.2025": None,
    }
    assert (
        evaluate_column_function(
            spark, lambda col: parse_date(col, "dd.MM.yyyy"), dotted_cases
        )
        == dotted_cases
    )


def test_hour_truncation_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 30),
    ]
    expected = {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps}
    assert (
        evaluate_column_function(spark, hour_of, timestamps, "timestamp_ntz")
        == expected
    )


def test_seconds_between_floors_negative_intervals(spark):
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2025, 1, 1, 0, 0, 1, 1), datetime(2025, 1, 1))],
    )
    a, b = F.col("a"), F.col("b")
    assert df.select(seconds_between(a, b), seconds_between(b, a)).first() == (-2, 1)


def test_trims_only_ascii_spaces(spark):
    assert evaluate_column_function(spark, fold, [" é ", "a\t", " "]) == {
        " é ": " É",
        "a\t": "A\t",
        " ": "",
    }
    assert evaluate_column_function(spark, tidy, [" é ", "a\xa0", " "]) == {
        " é ": "É",
        "a\xa0": "A\xa0",
        " ": None,
    }


def test_matches_prefixes_of_different_lengths(spark):
    labels = {"AB": "short", "AB_D": "long"}
    texts = ["AB_DE", "ABCD", "A"]
    assert evaluate_column_function(
        spark, lambda col: lookup_label_by_longest_prefix(col, labels), texts
    ) == {
        "AB_DE": "long",
        "ABCD": "short",
        "A": None,
    }
    assert evaluate_column_function(
        spark, lambda col: starts_with_any(col, []), texts
    ) == dict.fromkeys(texts, False)


def test_row_hash_distinguishes_null_positions(spark):
    df = make_df(spark, "a string, b string", [("x", None), (None, "x")])
    assert df.select(row_hash("a", "b")).distinct().count() == 2
