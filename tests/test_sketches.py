"""Tests that approximate profiles match the exact results within their error bounds."""

import bisect
from collections import Counter

import pytest

from evenbooks.queries import quality
from tests.sql import fetch_sql_rows

IDENTIFIER_COLUMNS = [
    "account",
    "document_number",
    "reference_key_3",
    "transaction_code",
]


@pytest.fixture(params=["awkward", "large"])
def folder(request, odd_books, data_root) -> str:
    """Return the path of the edge-case or large dataset. The large one exceeds every sketch's capacity."""
    return odd_books if request.param == "awkward" else str(data_root / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = {}
    for column in [*IDENTIFIER_COLUMNS, "clearing_document"]:
        query = f"""
            SELECT coalesce(scope, 'ALL'), count({column}), count(DISTINCT upper(rtrim({column}, ' ')))
            FROM (SELECT *, coalesce(strftime(posting_date, '%Y-%m'), 'NONE') AS scope FROM gl_journal)
            GROUP BY ROLLUP (scope)"""
        exact_counts |= {
            (scope, column): counts for scope, *counts in fetch_sql_rows(folder, query)
        }
    rows = quality.approx_distinct_profile(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(exact_counts.keys())
    for row in rows:
        non_null_count, distinct_count = exact_counts[row[:2]]
        assert row.non_null_rows == non_null_count
        assert abs(row.approx_distinct - distinct_count) <= 0.05 * distinct_count


def test_finds_frequent_values_and_excludes_rare_values(spark, folder):
    ((total_rows,),) = fetch_sql_rows(folder, "SELECT count(*) FROM gl_journal")
    exact_counts = {}
    for column in IDENTIFIER_COLUMNS:
        query = f"SELECT upper(rtrim({column}, ' ')), count(*) FROM gl_journal WHERE {column} IS NOT NULL GROUP BY 1"
        exact_counts |= {
            (column, value): count for value, count in fetch_sql_rows(folder, query)
        }
    approx_counts = {
        row[:2]: row.approx_count
        for row in quality.approx_frequent_values(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= approx_counts.keys()
    assert all(
        exact_counts[key] >= 0.0025 * total_rows
        and abs(count - exact_counts[key]) <= 0.001 * total_rows
        for key, count in approx_counts.items()
    )
