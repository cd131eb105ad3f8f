"""Test reports on small synthetic datasets against manually calculated expected rows."""

from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from evenbooks.errors import ControlError
from evenbooks.queries import catalog
from tests.helpers import (
    make_arrow_table,
    collect_row_counts,
    make_date,
    make_gl_csv_line,
    make_journal_line,
    to_decimal,
)
from tests.odd_rows import DATA_TABLES, LOOKUP_TABLES

BASE_CODE = "DEMO_ADR00001"
CODE, REVERSAL = BASE_CODE + "0", BASE_CODE + "1"
CASH, SAVINGS = "1000100", "2000100"
NOVEMBER = make_date(1, 11)
DECEMBER = make_date(1)
LOOKUPS = {
    "deposit_prefixes": [("DEMO_ADR", "Paid out")],
    "document_types": [("AU", "Automated", False)],
    "gl_accounts": [(CASH, "Cash", "bank"), (SAVINGS, "Savings", "savings")],
    "profit_centers": [("100", "North"), ("200", None)],
}


@pytest.fixture
def books(spark, tmp_path):
    """Provide a factory that writes tables to Parquet and returns a function to query them.

    Omitted tables use the default rows in LOOKUPS, or are written empty.
    """

    def write_tables(**rows_by_table):
        for table in DATA_TABLES + LOOKUP_TABLES:
            table_rows = (LOOKUPS | rows_by_table).get(table.name, [])
            records = [
                row if isinstance(row, dict) else dict(zip(table.columns, row))
                for row in table_rows
            ]
            pq.write_table(
                make_arrow_table(table, records), tmp_path / f"{table.name}.parquet"
            )
        return lambda name, *columns, **options: collect_row_counts(
            catalog()[name](spark, str(tmp_path), **options), *columns
        )

    return write_tables


def rows(*expected: tuple) -> Counter:
    return Counter(expected)


def make_gl_row(posting_date: date, amount, **overrides) -> dict:
    fields = {
        "posting_date": posting_date,
        "document_date": posting_date,
        "amount_in_local_currency": amount and str(amount),
    }
    return make_journal_line(**fields | overrides)


def make_sl_row(
    posting_date: date | None, amount, category="0", flag="0", code=BASE_CODE
) -> tuple:
    return posting_date, code, category, flag, amount and to_decimal(amount)


def make_posting(
    posting_id: int, reference, posting_date: date, amount, version: int = 1
) -> tuple:
    return (
        posting_id,
        reference,
        *make_sl_row(posting_date, amount),
        None,
        datetime(2025, 12, version),
    )


def bank(
    line_id: int,
    line_date,
    reference,
    amount,
    statement=1,
    line_no=1,
    balance=None,
    account=CASH,
) -> tuple:
    amount, balance = (value and to_decimal(value) for value in (amount, balance))
    return (
        line_id,
        account,
        line_date,
        reference,
        amount,
        None,
        statement,
        line_no,
        balance,
    )


def make_export_lines(
    file_name: str, layout: str, delivery_day: int, *lines: str
) -> list[tuple]:
    delivered_at = datetime(2025, 12, delivery_day)
    return [
        (file_name, line_no, layout, NOVEMBER, delivered_at, text)
        for line_no, text in enumerate([file_name, *lines], start=1)
    ]


def test_variance_reports_across_posting_dates(books):
    query = books(
        gl_journal=[
            make_gl_row(make_date(30, 11), 4),
            make_gl_row(make_date(3), 7),
            make_gl_row(make_date(6), 10),
            make_gl_row(make_date(20), -3),
        ],
        sl_aggregates=[
            make_sl_row(make_date(30, 11), 4),
            make_sl_row(make_date(1), 10),
            make_sl_row(make_date(3), 7),
            make_sl_row(make_date(12), 10),
        ],
    )
    # Dec 6 offsets Dec 1 on the last day of the matching window; Dec 12 offsets Dec 6 one day outside it.
    assert query("timing_differences") == rows(
        (make_date(1), CODE, "SL ONLY", 10, 0, make_date(6), 5)
    )
    assert query("variance_rollforward") == rows(
        (make_date(30, 11), CODE, 0, 0, 0, 0, 0, make_date(30, 11)),
        (make_date(1), CODE, 0, 10, 10, 10, 0, make_date(30, 11)),
        (make_date(3), CODE, 10, 0, 10, 10, 0, make_date(30, 11)),
        (make_date(6), CODE, 10, -10, 0, 0, 0, make_date(6)),
        (make_date(12), CODE, 0, 10, 10, 10, 0, make_date(6)),
        (make_date(20), CODE, 10, 3, 13, 10, -3, make_date(6)),
    )
    assert query("exception_streaks") == rows(
        (CODE, make_date(1), make_date(1), 1, 10, 10, False),
        (CODE, make_date(6), make_date(20), 3, 3, 23, True),
    )
    assert query("summary_deposits_monthly") == rows(
        (NOVEMBER, 1, 1, 1, 0, 0, 0, 4, 4, 0, 0, "MATCHED"),
        (DECEMBER, 5, 1, 1, 0, 2, 2, 27, 14, 13, 33, "VARIANCE"),
    )


def test_deposit_accounts_match_within_five_cents(books):
    savings_rows = [
        make_gl_row(make_date(day), amount, account=SAVINGS)
        for day, amount in ((1, 10.05), (2, 10.06), (4, 0.01))
    ]
    query = books(
        gl_journal=[
            *savings_rows,
            make_gl_row(make_date(3), 10),
            make_gl_row(make_date(5), 10),
        ],
        sl_aggregates=[make_sl_row(make_date(day), 10) for day in (1, 2, 3)],
    )
    assert query(
        "recon_deposit_accounts", "posting_date", "variance", "status"
    ) == rows(
        (make_date(1), to_decimal(-0.05), "MATCHED"),
        (make_date(2), to_decimal(-0.06), "VARIANCE"),
        (make_date(3), 10, "SL ONLY"),
        (make_date(4), to_decimal(-0.01), "GL ONLY"),
    )


def test_base_code_reconciliation_requires_matching_reversals(books):
    query = books(
        gl_journal=[
            make_gl_row(make_date(1), 10),
            *[
                make_gl_row(make_date(day), amount, transaction_code=REVERSAL)
                for day, amount in ((1, -4), (2, 5))
            ],
        ],
        sl_aggregates=[
            make_sl_row(make_date(1), 10),
            make_sl_row(make_date(1), 4, "1", "1"),
            make_sl_row(make_date(2), 5),
            make_sl_row(make_date(3), 1),
        ],
    )
    assert query("recon_by_base_code") == rows(
        (make_date(1), BASE_CODE, 10, 4, 4, 10, 4, 4, "MATCHED"),
        (make_date(2), BASE_CODE, 5, 0, 5, 5, 0, 0, "VARIANCE"),
        (make_date(3), BASE_CODE, 0, 0, 0, 1, 0, 0, "SL ONLY"),
    )


def test_feed_uses_latest_version_of_each_posting(books):
    posting_versions = [
        make_posting(1, "a", make_date(1), 9),
        *[make_posting(1, "a", make_date(1), 10, version) for version in (2, 2, 3)],
    ]
    query = books(
        sl_postings=[
            *posting_versions,
            make_posting(2, "B", make_date(2), 5),
            make_posting(3, "C", make_date(3), 6),
            make_posting(4, " ", make_date(3), 1),
        ],
        gl_journal=[
            make_gl_row(make_date(1), amount, reference_key_3=reference)
            for reference, amount in zip((" A", *"BCD"), (10, 5, 7, -2))
        ],
        sl_aggregates=[
            make_sl_row(make_date(1), 10),
            make_sl_row(make_date(3), 3),
            make_sl_row(make_date(3), 3),
            make_sl_row(make_date(4), 8, "1"),
        ],
    )
    assert query("recon_deposit_postings") == rows(
        (CODE, "A", 1, 1, make_date(1), make_date(1), 0, 0, "MATCHED"),
        (CODE, "B", 1, 1, make_date(1), make_date(2), 0, 0, "TIMING"),
        (CODE, "C", 1, 1, make_date(1), make_date(3), -1, 0, "VARIANCE"),
        (CODE, "D", 1, 0, make_date(1), None, 0, -2, "GL ONLY"),
        (CODE, None, 0, 1, None, make_date(3), 1, 0, "NO REFERENCE"),
    )
    assert query("feed_export_tieout") == rows(
        (make_date(1), CODE, 1, 1, 10, 0, 10, 0, "MATCHED"),
        (make_date(2), CODE, 1, 0, 5, 0, 0, 0, "FEED ONLY"),
        (make_date(3), CODE, 2, 2, 7, 0, 6, 0, "VARIANCE"),
        (make_date(4), CODE, 0, 1, 0, 0, 0, 8, "EXPORT ONLY"),
    )
    assert query("posting_corrections") == rows(
        (1, datetime(2025, 12, 2), make_date(1), make_date(1), 9, 10, 1)
    )


def test_subledger_pivot_balance_and_date_range_checks(books):
    min_date = date(2020, 1, 1)
    too_old = date(2019, 12, 31)
    balanced_rows = [
        make_sl_row(min_date, 5),
        make_sl_row(min_date, 5, "1 ", "1", code=BASE_CODE.lower() + " "),
    ]
    edge_case_rows = [
        make_sl_row(too_old, 1),
        make_sl_row(None, 1),
        make_sl_row(make_date(1), 2),
        make_sl_row(make_date(1), 3, category="9"),
        make_sl_row(make_date(2), None),
        make_sl_row(make_date(3), -1),
    ]
    query = books(sl_aggregates=balanced_rows + edge_case_rows)
    assert query("sl_daily_wide") == rows(
        (min_date, BASE_CODE, 5, 5, 5, 5),
        (too_old, BASE_CODE, 1, 0, 1, 0),
        (None, BASE_CODE, 1, 0, 1, 0),
        (make_date(1), BASE_CODE, 2, 0, 5, 0),
        (make_date(2), BASE_CODE, None, 0, None, 0),
        (make_date(3), BASE_CODE, -1, 0, -1, 0),
    )
    assert query("sl_balance_check") == rows(
        (min_date, BASE_CODE, 5, 5, 5, 5, "Yes"),
        (make_date(1), BASE_CODE, 2, 0, 5, 0, "No"),
    )
    options = {"column": "transaction_posting_date", "first_day": min_date}
    assert query("check_date_range", "check_name", **options) == rows(("too_old",))
    assert query("check_date_range", "check_name", null_fails=True, **options) == rows(
        ("too_old",), ("null",)
    )


def test_length_check_uses_raw_values_and_null_check_can_be_negated(books):
    valid_row = make_gl_row(
        make_date(1),
        1,
        reference_key_3="ß" + "1" * 15 + " ",
        account="ß123456",
        tax_code="",
    )
    query = books(
        gl_journal=[
            valid_row,
            make_gl_row(
                make_date(2), 1, reference_key_3="ß" + "1" * 14, account="ß12345"
            ),
        ]
    )
    assert (
        query("sample_violations", "posting_date")
        == query("check_length", "posting_date")
        == rows((make_date(2),))
    )
    assert query("check_null", "posting_date", column="tax_code") == rows(
        (make_date(2),)
    )
    assert query("check_null", "posting_date", column="tax_code", negate=True) == rows(
        (make_date(1),)
    )


def test_bank_month_end_proof_batch_matching_and_source_coverage(books):
    gl_entries = [
        (make_date(30, 11), "A", 10),
        (make_date(30, 11), "B", 4),
        (make_date(1), "C", -3),
        (make_date(1), "D", 6),
        (make_date(1), "D", 2),
    ]
    query = books(
        gl_journal=[
            make_gl_row(
                posting_date,
                amount,
                reference_key_3=reference,
                transaction_code="OTHER",
            )
            for posting_date, reference, amount in gl_entries
        ],
        statement_lines=[
            bank(1, make_date(30, 11), "A", 10),
            bank(2, make_date(1), "D", 8),
            bank(3, make_date(2), None, -1),
        ],
    )
    assert query("bank_month_end_proof") == rows(
        (CASH, NOVEMBER, 10, 14, 4, 0, 0, 0), (CASH, DECEMBER, 17, 19, 10, -3, -1, 6)
    )
    assert query("bank_match_batches") == rows(
        (CASH, make_date(1), "D", 1, 2, 8, 8, 0, "MATCHED")
    )
    calendar = query("source_coverage_calendar")
    assert calendar.total() == 2 * 365 and calendar >= rows(
        ("BANK", CASH, make_date(29, 11), 0, 0, "EMPTY", None),
        ("BANK", CASH, make_date(1), 3, 1, "BOTH", make_date(1)),
        ("BANK", CASH, make_date(2), 0, 1, "SOURCE ONLY", make_date(2)),
        ("BANK", CASH, make_date(31), 0, 0, "EMPTY", make_date(2)),
        ("DEPOSITS", None, make_date(1), 0, 0, "EMPTY", None),
    )


def test_bank_waterfall_applies_first_matching_rule(books):
    gl_entries = [
        ("A", 10),
        ("B", 6),
        ("B", 2),
        ("C", 20),
        ("X", 30),
        (None, 30),
        ("Y", 15),
        ("Z", 25),
    ]
    statement_entries = [
        ("A", 10),
        ("B", 8),
        ("C", 19),
        ("E", 30),
        ("F", 40),
        ("G", 20),
    ]
    query = books(
        gl_journal=[
            make_gl_row(
                make_date(1),
                amount,
                reference_key_3=reference,
                document_number=f"D{amount % 2}",
            )
            for reference, amount in gl_entries
        ],
        statement_lines=[
            bank(line_id, make_date(1 if line_id < 4 else 4), *entry)
            for line_id, entry in enumerate(statement_entries, start=1)
        ],
    )
    columns = (
        "line_id",
        "reference",
        "amount",
        "match_rule",
        "match_id",
        "match_variance",
    )
    assert query("bank_match_waterfall", *columns) == rows(
        *[(line_id, "A", 10, "EXACT", 1, 0) for line_id in (1, None)],
        *[
            (line_id, "B", amount, "BATCH", 2, 0)
            for line_id, amount in ((2, 8), (None, 6), (None, 2))
        ],
        (3, "C", 19, "VARIANCE", 3, -1),
        (None, "C", 20, "VARIANCE", 3, -1),
        (4, "E", 30, "DATE WINDOW", 4, 0),
        (None, None, 30, "DATE WINDOW", 4, 0),
        (5, "F", 40, "DOCUMENT", 5, 0),
        (None, "Y", 15, "DOCUMENT", 5, 0),
        (None, "Z", 25, "DOCUMENT", 5, 0),
        (6, "G", 20, "OPEN", None, None),
        (None, "X", 30, "OPEN", None, None),
    )


def test_detects_sequence_and_balance_breaks_within_statement(books):
    entries = [
        (2, 5, 5),
        (3, 5, 10),
        (3, 5, 10),
        (5, 1, 13),
        (6, None, 14),
        (7, 1, 20),
        (8, 1, 21),
    ]
    statement_rows = [
        bank(line_id, make_date(1), None, amount, 1, line_no, balance)
        for line_id, (line_no, amount, balance) in enumerate(entries)
    ]
    query = books(statement_lines=statement_rows)
    assert query(
        "statement_balance_breaks", "line_id", "problem", "difference"
    ) == rows(
        (0, "GAP", None),
        (2, "REPEATED", -5),
        (3, "GAP", 2),
        (4, "UNKNOWN", None),
        (5, "BALANCE", 5),
    )


def test_statement_continuity_handles_null_date_or_account_on_boundary_lines(books):
    query = books(
        statement_lines=[
            bank(1, make_date(1), None, 10, statement=1, line_no=1, balance=10),
            bank(2, None, None, 5, statement=1, line_no=2, balance=15),
            bank(3, None, None, 1, statement=2, line_no=1, balance=16, account=None),
            bank(4, make_date(5), None, 1, statement=2, line_no=2, balance=17),
            bank(5, make_date(9), None, 1, statement=3, balance=20),
            bank(6, make_date(12), None, None, statement=4, balance=25),
            bank(7, None, None, 1, statement=5, balance=1),
        ]
    )
    assert query("statement_continuity") == rows(
        (CASH, 1, make_date(1), 0, 15, None, None, "FIRST"),
        (CASH, 2, make_date(5), 15, 17, 1, 0, "CONTINUOUS"),
        (CASH, 3, make_date(9), 19, 20, 2, 2, "BREAK"),
        (CASH, 4, make_date(12), None, 25, 3, None, "UNKNOWN"),
        (CASH, 5, None, 0, 1, None, None, "UNKNOWN"),
    )


def test_monthly_balances_and_open_item_aging(books):
    open_amounts_by_date = {
        make_date(1): 1,
        make_date(30, 11): 2,
        make_date(1, 11): -4,
        make_date(2, 10): 8,
        make_date(1, 10): None,
    }
    cleared_rows = [
        make_gl_row(make_date(1, 8), 100, clearing_document="D9"),
        make_gl_row(make_date(2), -20, cleared_open_items_symbol="Cleared"),
    ]
    future_row = make_gl_row(date(2026, 1, 1), 7, account="x ")
    query = books(
        gl_journal=[
            *[
                make_gl_row(posting_date, amount)
                for posting_date, amount in open_amounts_by_date.items()
            ],
            *cleared_rows,
            future_row,
        ]
    )
    assert query("account_monthly_balances") == rows(
        (CASH, make_date(1, 8), "Cash", 1, 0, 100, 0, 100),
        (CASH, make_date(1, 10), "Cash", 2, 100, 8, 0, 108),
        (CASH, NOVEMBER, "Cash", 2, 108, 2, 4, 106),
        (CASH, DECEMBER, "Cash", 2, 106, 1, 20, 87),
        ("X", date(2026, 1, 1), None, 1, 0, 7, 0, 7),
    )
    assert query("open_items_aging") == rows(
        (CASH, "0-30", 1, 1, 0, 1, make_date(1)),
        (CASH, "31-60", 2, 2, 4, -2, make_date(1, 11)),
        (CASH, "61-90", 1, 8, 0, 8, make_date(2, 10)),
        (CASH, "91+", 1, 0, 0, 0, make_date(1, 10)),
    )


def test_prior_period_adjustments_and_branch_rollup(books):
    prior_period_rows = [
        make_gl_row(
            make_date(1), amount, document_date=make_date(30, 11), profit_center="100"
        )
        for amount in (5, -2)
    ]
    other_rows = [
        make_gl_row(make_date(2), 1, document_date=None, profit_center="200"),
        make_gl_row(make_date(3, 11), 4, document_date=make_date(1)),
    ]
    query = books(
        gl_journal=[
            *prior_period_rows,
            *other_rows,
            make_gl_row(make_date(1), 99, transaction_code="OTHER"),
        ]
    )
    assert query("prior_period_adjustments") == rows(
        (CASH, NOVEMBER, DECEMBER, 1, 2, 1, 5, 2)
    )
    branch_totals = [
        (DECEMBER, "North", 2, 5, 2, 3),
        (DECEMBER, "UNMAPPED", 1, 1, 0, 1),
        (NOVEMBER, "UNMAPPED", 1, 4, 0, 4),
    ]
    assert query("branch_movement_rollup") == rows(
        *[
            ("CATEGORY", month, branch, "Paid out", *metrics)
            for month, branch, *metrics in branch_totals
        ],
        *[
            ("BRANCH", month, branch, None, *metrics)
            for month, branch, *metrics in branch_totals
        ],
        ("MONTH", DECEMBER, None, None, 3, 6, 2, 4),
        ("MONTH", NOVEMBER, None, None, 1, 4, 0, 4),
        ("ALL", None, None, None, 4, 10, 2, 8),
    )


def test_detects_unbalanced_documents_and_number_gaps(books):
    amounts_by_document = {
        "1000000001": [5, -5],
        "1000000002": [5, 5, -3, "x"],
        "1000000005": ["x"],
    }
    amounts_by_document |= {"2000000009": [None], "7": [None]}
    query = books(
        gl_journal=[
            make_gl_row(make_date(1), amount, document_number=document)
            for document in amounts_by_document
            for amount in amounts_by_document[document]
        ]
    )
    assert query("unbalanced_documents") == rows(
        ("1000000002", make_date(1), 3, 10, 3, 7, 1)
    )
    assert query("document_number_gaps") == rows(("1", "1000000003", "1000000004", 2))


def test_corrected_delivery_reports_line_changes_and_restatements(books):
    unchanged, duplicated, removed, added = (
        make_gl_csv_line(5, f"2025-11-0{day}") for day in (1, 2, 3, 4)
    )
    corrected_lines = [added, duplicated, duplicated, "", unchanged + "\r"]
    archive = make_export_lines(
        "a", "GL", 2, unchanged, duplicated, removed
    ) + make_export_lines("b", "GL", 3, *corrected_lines)
    query = books(
        export_lines=archive + make_export_lines("c", "GL", 9, *corrected_lines)
    )
    delivered_at = datetime(2025, 12, 3)
    assert query("delivery_changes") == rows(
        ("GL", NOVEMBER, delivered_at, duplicated, 1, 2),
        ("GL", NOVEMBER, delivered_at, removed, 1, 0),
        ("GL", NOVEMBER, delivered_at, added, 0, 1),
    )
    assert query("recon_restatement") == rows(
        (make_date(2, 11), CODE, "CHANGED", "GL ONLY", "GL ONLY", -5, -10),
        (make_date(3, 11), CODE, "REMOVED", "GL ONLY", None, -5, None),
        (make_date(4, 11), CODE, "ADDED", None, "GL ONLY", None, -5),
    )


def test_lineage_assigns_one_outcome_per_delivered_line(books):
    gl_lines = [
        make_gl_csv_line(5) + "\r",
        "",
        "cut",
        make_gl_csv_line("five"),
        make_gl_csv_line(code=""),
    ]
    sl_lines = [f"2025-12-01,{BASE_CODE},0,0,5", f"2020-01-01,{BASE_CODE},0,0,5"]
    archive = (
        make_export_lines("old", "GL", 1)
        + make_export_lines("gl", "GL", 2, *gl_lines)
        + make_export_lines("sl", "SL", 2, *sl_lines)
    )
    query = books(export_lines=archive)
    assert query(
        "line_lineage",
        "line_text",
        "fate",
        "reason",
        "transaction_code",
        "status",
        "amount_dr",
    ) == rows(
        ("old", "SUPERSEDED", None, None, None, None),
        *[(text, "SKIPPED", None, None, None, None) for text in ("gl", "sl", "")],
        *[
            (text, "RECONCILED", None, CODE, "MATCHED", 5)
            for text in (gl_lines[0], sl_lines[0])
        ],
        ("cut", "REJECTED", "shape", None, None, None),
        (gl_lines[3], "REFUSED", "bad amount", None, None, None),
        (gl_lines[4], "OUT OF SCOPE", None, None, None, None),
        (sl_lines[1], "REFUSED", None, None, None, None),
    )


def test_data_quality_issues_cause_hide_or_distort_exceptions(books):
    duplicate_rows = [make_gl_row(make_date(day), 5) for day in (1, 2, 3)] * 2
    other_rows = [
        make_gl_row(make_date(4), 5),
        make_gl_row(make_date(5), 5, local_currency="XXX"),
    ]
    other_rows += [
        make_gl_row(make_date(6), 5, transaction_code=" " + CODE),
        make_gl_row(make_date(7), 5),
    ]
    sl_totals = {1: 5, 2: 10, 3: 7, 4: 7, 6: 5, 7: 5}
    query = books(
        gl_journal=duplicate_rows + other_rows,
        sl_aggregates=[
            make_sl_row(make_date(day), sl_totals[day]) for day in sl_totals
        ],
    )
    assert query("variance_artifacts") == rows(
        (make_date(1), CODE, "VARIANCE", -5, "MATCHED", 0, "ARTIFACT"),
        (make_date(2), CODE, "MATCHED", 0, "VARIANCE", 5, "HIDDEN"),
        (make_date(3), CODE, "VARIANCE", -3, "VARIANCE", 2, "DISTORTED"),
        (make_date(4), CODE, "VARIANCE", 2, "VARIANCE", 2, "REAL"),
        (make_date(5), CODE, "GL ONLY", -5, None, None, "ARTIFACT"),
        (make_date(6), CODE, "SL ONLY", 5, "MATCHED", 0, "ARTIFACT"),
    )


def test_quality_gate_reports_failures_and_raises_in_strict_mode(books):
    query = books(
        gl_journal=[
            make_gl_row(make_date(1), 1, profit_center="", clearing_document="d1 "),
            make_gl_row(make_date(1), 1, account="9", clearing_document="D2"),
            make_gl_row(make_date(1), 1, document_type=None, document_number="D2"),
        ],
        sl_aggregates=[
            make_sl_row(date(2020, 1, 1), 1),
            make_sl_row(None, 1, code=None),
            make_sl_row(make_date(1), 1, code="X"),
            make_sl_row(make_date(1), 1, flag="9", code="X0"),
        ],
        statement_lines=[
            bank(1, make_date(1), None, 1, account=SAVINGS),
            bank(2, make_date(1), None, 1, account=None),
        ],
    )
    assert query("quality_gate") == rows(
        ("sl_date", 4, 1, "FAIL"),
        ("sl_prefix", 4, 2, "FAIL"),
        ("type_filled", 3, 2, "INFO"),
        ("bank_account", 2, 1, "FAIL"),
        ("account", 2, 1, "FAIL"),
        ("document_type", 2, 0, "PASS"),
        ("profit_center", 2, 1, "FAIL"),
        ("clearing_document", 2, 1, "FAIL"),
        ("code_unique", 3, 2, "FAIL"),
        ("fact_code", 4, 0, "PASS"),
    )
    with pytest.raises(ControlError, match="sl_date, sl_prefix"):
        query("quality_gate", strict=True)
