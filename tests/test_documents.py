"""Duplicate document detection and reversal linking, tested against hand-computed results."""

from evenbooks.operators.cleansing import filter_valid_lines
from evenbooks.operators.documents import find_duplicate_documents
from evenbooks.operators.reversals import trace_reversal_chains, link_reversals
from tests.helpers import TEST_SETTINGS, make_journal_line, raw_journal


def make_document_lines(
    document_number: str, *postings: tuple[str, int], cites: str | None = None
) -> list[dict]:
    reversal_fields = (
        {"document_type": "RV", "je_text": f"Reversal of {cites}"} if cites else {}
    )
    return [
        make_journal_line(
            document_number=document_number,
            account=account,
            amount_in_local_currency=str(amount),
            **reversal_fields,
        )
        for account, amount in postings
    ]


def test_duplicate_detection_ignores_line_order_but_counts_repeated_lines(spark):
    lines = [
        *make_document_lines("9", ("A", 5), ("B", -5), ("B", -5), ("C", -5)),
        *make_document_lines("10", ("b ", -5), ("C", -5), ("A", 5), ("B", -5)),
        *make_document_lines("11", ("A", 5), ("B", -5), ("C", -5), ("C", -5)),
        *make_document_lines("12", ("A", 7)),
        *make_document_lines("13", ("A", -7)),
    ]
    duplicates = find_duplicate_documents(
        filter_valid_lines(raw_journal(spark, lines))
    ).collect()
    assert sorted(duplicates) == [("10", "10", 2, 4, 5), ("9", "10", 2, 4, 5)]


def test_reversals_are_linked_and_traced(spark):
    lines = [
        *make_document_lines("1", ("A", 5), ("B", -5), ("C", 0)),
        *make_document_lines(
            "2", ("A", -2), ("a", -3), ("B", 5), ("D", 1), ("D", -1), cites="1"
        ),
        *make_document_lines("3", ("A", -5), cites="1"),
        *make_document_lines("4", ("A", -5), ("B", 5), ("E", 1), cites="1"),
        *make_document_lines("5", ("A", 5), ("B", -5), cites="2"),
        *make_document_lines("6", ("A", 1), cites="6"),
        *make_document_lines("7", ("A", 0), cites="01"),
    ]
    journal_df = filter_valid_lines(raw_journal(spark, lines))
    assert sorted(link_reversals(journal_df, TEST_SETTINGS).collect()) == [
        ("2", "1", "FULL", 3),
        ("3", "1", "PARTIAL", 3),
        ("4", "1", "PARTIAL", 3),
        ("5", "2", "FULL", 1),
        ("6", "6", "SELF", 1),
        ("7", "01", "NOT FOUND", 1),
    ]
    assert sorted(trace_reversal_chains(journal_df, TEST_SETTINGS).collect())[2:] == [
        ("4", "1", 1, "ROOTED", "REVERSES"),
        ("5", "1", 2, "ROOTED", "RESTORES"),
        ("6", None, None, "LOOP", None),
        ("7", "01", 1, "DANGLING", "REVERSES"),
    ]
