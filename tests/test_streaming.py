"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import shutil
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from evenbooks.plans.layers import QUARANTINE, RECON
from evenbooks.schemas import (
    GL_ACCOUNTS,
    GL_JOURNAL,
    SL_AGGREGATES,
    SL_POSTINGS,
    STATEMENT_LINES,
    Declaration,
)
from evenbooks.sources.lines import stream_lines
from evenbooks.sources.store import TableStore
from evenbooks.sources.upsert import PART_ROWS
from evenbooks.streaming import feed, ledger_files, reconciliation
from evenbooks.streaming.sink import read_stream
from tests.helpers import (
    TEST_SETTINGS,
    make_arrow_table,
    collect_row_counts,
    crash_on_publish,
    make_date,
    make_df,
    make_gl_csv_line,
    make_journal_line,
    to_decimal,
    session_settings,
    write_file,
)


class LandingFolder:
    """A landing directory that serves as the streaming file source for one table."""

    def __init__(self, spark, root: Path, table: Declaration):
        self.table, self.folder = table, root / table.name
        self.folder.mkdir()
        self.stream = read_stream(
            spark, str(self.folder), table, maxFilesPerTrigger="1"
        )

    def receive(self, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(self.table, list(rows)),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )


def version(posting_id: int, updated_on: int, amount, posted_on: int = 1) -> dict:
    return {
        "posting_id": posting_id,
        "transaction_posting_date": make_date(posted_on),
        "transaction_type_code": "code",
        "transaction_category": "0",
        "transaction_amount": amount and to_decimal(amount),
        "booked_at": datetime(2025, 12, 1, 9, 30),
        "updated_at": datetime(2025, 12, updated_on, 10),
    }


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Split stored tables into tiny partitions so that merges must select which ones to rewrite."""
    with session_settings(spark, {PART_ROWS: "1"}):
        yield


@pytest.fixture
def postings(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path, SL_POSTINGS)


def test_upsert_keeps_latest_version_regardless_of_arrival_order(postings, store):
    def run_upsert() -> dict:
        feed.stream_feed_upsert(postings.stream, store).awaitTermination()
        return collect_row_counts(
            store.read(feed.POSTINGS_TABLE), "posting_id", "transaction_amount"
        )

    assert run_upsert() == {}
    postings.receive(version(1, 5, 50), version(2, 1, 10), version(2, 1, 10))
    assert run_upsert() == Counter([(1, 50), (2, 10)])
    postings.receive(version(1, 4, 40), version(2, 2, None))
    assert run_upsert() == Counter([(1, 50), (2, None)])


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_correction_updates_daily_totals_exactly_once_after_crash(
    postings, store, published
):
    def run_daily_totals() -> None:
        feed.stream_feed_daily_totals(postings.stream, store).awaitTermination()

    postings.receive(version(1, 1, 10, posted_on=1), version(2, 5, 20, posted_on=2))
    run_daily_totals()
    postings.receive(version(1, 2, 11, posted_on=2), version(2, 4, 99, posted_on=3))
    with crash_on_publish(store, afterwards=published), pytest.raises(
        StreamingQueryException
    ):
        run_daily_totals()
    run_daily_totals()
    assert store.read(feed.DAILY_TOTALS_TABLE).collect() == [
        (make_date(2), "CODE", 31, 0, 0, 0, 2)
    ]


def test_two_jobs_can_share_a_store(postings, store):
    postings.receive(version(1, 1, 10))
    feed.stream_feed_upsert(postings.stream, store).awaitTermination()
    feed.stream_feed_daily_totals(postings.stream, store).awaitTermination()
    assert [
        store.read(table).count()
        for table in (feed.POSTINGS_TABLE, feed.DAILY_TOTALS_TABLE)
    ] == [1, 1]


def test_stream_fails_if_tables_are_restored_without_checkpoint(
    spark, postings, store, tmp_path
):
    postings.receive(version(1, 1, 10))
    feed.stream_feed_upsert(postings.stream, store).awaitTermination()
    restored_path = shutil.copytree(
        store.root, tmp_path / "restored", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(StreamingQueryException, match="is not the progress"):
        feed.stream_feed_upsert(
            postings.stream, TableStore(spark, str(restored_path))
        ).awaitTermination()


def test_lateness_metrics_deduplicate_redelivered_versions(postings, store):
    postings.receive(
        version(1, 1, 10), version(1, 2, 11), version(2, 9, 5) | {"booked_at": None}
    )
    postings.receive(version(1, 2, 11), version(3, 1, 7), version(3, 1, 7))
    feed.stream_feed_lateness(postings.stream, store).awaitTermination()
    assert store.read(feed.LATENESS_TABLE).collect() == [
        (datetime(2025, 12, 1, 9), 3, 1, 11, 24 * 3600 + 1800)
    ]


def test_reconciliation_matches_once_both_ledgers_arrive(spark, store, tmp_path):
    journal = LandingFolder(spark, tmp_path, GL_JOURNAL)
    subledger = LandingFolder(spark, tmp_path, SL_AGGREGATES)

    def run_reconciliation() -> dict:
        reconciliation.stream_recon_deposits(
            journal.stream, subledger.stream, store, TEST_SETTINGS
        ).awaitTermination()
        return collect_row_counts(store.read(RECON), "gl_rows", "sl_rows", "status")

    subledger.receive(
        dict(
            zip(
                SL_AGGREGATES.columns,
                [make_date(1), "DEMO_ADR00001", "0", "0", to_decimal(20)],
            )
        )
    )
    assert run_reconciliation() == {(0, 1, "SL ONLY"): 1}
    journal.receive(*[make_journal_line(), make_journal_line(account=None)] * 2)
    with crash_on_publish(store, afterwards=True), pytest.raises(
        StreamingQueryException
    ):
        run_reconciliation()
    assert run_reconciliation() == {(2, 1, "MATCHED"): 1}
    assert collect_row_counts(store.read(QUARANTINE), "reason") == {
        ("missing account",): 2
    }


def test_bank_items_match_one_to_one_across_micro_batches(spark, store, tmp_path):
    statements = LandingFolder(spark, tmp_path, STATEMENT_LINES)
    journal = LandingFolder(spark, tmp_path, GL_JOURNAL)
    accounts_df = make_df(spark, GL_ACCOUNTS.schema, [("1000100", "Cash", "bank")])

    def match_and_get_open_items() -> dict:
        reconciliation.stream_bank_matching(
            statements.stream, journal.stream, accounts_df, store
        ).awaitTermination()
        return {
            row.reference: row[-2:]
            for row in store.read(reconciliation.OPEN_ITEMS_TABLE).collect()
        }

    line = {
        "account": "1000100",
        "posting_date": make_date(1),
        "amount": to_decimal(10),
    }
    invalid_line = line | {"amount": None}
    statements.receive(
        *[line | {"reference": reference} for reference in ("A", "B", "B", None)],
        invalid_line,
    )
    assert match_and_get_open_items() == {"A": (1, 0), "B": (2, 0), None: (1, 0)}
    journal.receive(
        *[
            make_journal_line(reference_key_3=reference)
            for reference in ("a", "B", "C", " ")
        ]
    )
    assert match_and_get_open_items() == {"B": (1, 0), "C": (0, 1), None: (1, 1)}
    assert collect_row_counts(
        store.read(reconciliation.REJECTED_LINES_TABLE), "statement_line.reason"
    ) == {("missing amount",): 1}


def test_each_landing_file_is_logged_and_loaded_once(spark, store, tmp_path):
    def write_and_ingest(file_name: str, *lines: str) -> None:
        landing_dir = write_file(tmp_path / "inbox" / file_name, "header", *lines)
        ledger_files.stream_gl_files(
            stream_lines(spark, landing_dir), store, TEST_SETTINGS
        ).awaitTermination()

    # The unparseable amount and the truncated line are synthetic bad records.
    write_and_ingest(
        "first.csv",
        make_gl_csv_line("5"),
        make_gl_csv_line("-2"),
        make_gl_csv_line("five"),
        "cut",
    )
    write_and_ingest("second.csv", make_gl_csv_line("5"))
    assert sorted(store.read(ledger_files.LOAD_LOG_TABLE).collect()) == [
        ("first.csv", 4, 1, 1, 2, 5, 2),
        ("second.csv", 1, 0, 0, 1, 5, 0),
    ]
    assert collect_row_counts(
        store.read(ledger_files.SILVER_TABLE), "dwh_source_file"
    ) == {("first.csv",): 2, ("second.csv",): 1}
    assert [
        store.read(table).count()
        for table in (ledger_files.BRONZE_TABLE, "bronze_gl_rejects", QUARANTINE)
    ] == [4, 1, 1]
