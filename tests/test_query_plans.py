"""Tests for the physical plans of the highest-volume queries."""

import re

import pytest

from evenbooks.queries import catalog
from evenbooks.queries.books import SourceTables
from evenbooks.sources.archive import archived_lines
from evenbooks.sources.layouts import GL_LAYOUT
from evenbooks.sources.records import get_valid_records
from tests.helpers import get_query_plan

QUERIES = catalog()

EXPECTED_SHUFFLES = {
    "silver_gl": 0,
    "silver_sl": 0,
    "fact_deposits_movement": 0,
    "enrich_labels": 0,
    "gl_bank_lines": 0,
    "gl_rule_violations": 0,
    "technical_columns": 0,
    "recon_deposits": 1,
    "recon_deposit_accounts": 1,
    "recon_bank": 1,
    "unbalanced_documents": 1,
    "statement_balance_breaks": 1,
    "exception_streaks": 2,
    "profile_bronze_gl": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, odd_books, name
):
    plan = get_query_plan(QUERIES[name](spark, odd_books))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLES[name]
    )
    assert not re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["profile_bronze_gl", "validate_silver_gl", "approx_distinct_profile"]
)
def test_data_quality_suite_scans_table_once(spark, odd_books, name):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Scan parquet",
                get_query_plan(QUERIES[name](spark, odd_books)),
                re.MULTILINE,
            )
        )
        == 1
    )


def test_reconciliation_uses_column_pruning_and_predicate_pushdown(spark, odd_books):
    plan = get_query_plan(QUERIES["recon_deposits"](spark, odd_books))
    assert "je_text" not in plan and "reference_key_3" not in plan
    assert (
        "IsNotNull(company_code)" in plan
        and "GreaterThan(transaction_posting_date,2020-01-01)" in plan
    )
    assert plan.count("RLIKE(amount_in_local_currency") == 1


def test_downstream_filters_do_not_duplicate_csv_parsing(spark, odd_books):
    valid_df = get_valid_records(
        archived_lines(SourceTables(spark, odd_books).archive, GL_LAYOUT), GL_LAYOUT
    )
    assert get_query_plan(valid_df.dropna()).count("from_csv(") == 1
