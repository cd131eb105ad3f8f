"""Tests that the models beat simple baselines on held-out data, without data leakage."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from evenbooks.models.anomalies import journal_anomaly_scores
from evenbooks.models.exception_causes import exception_cause_model
from evenbooks.models.volume_forecast import deposit_volume_forecast
from evenbooks.operators.bank import unmatched_lines
from evenbooks.operators.cleansing import filter_valid_lines
from evenbooks.queries.books import SourceTables
from evenbooks.schemas import EXCEPTION_REVIEWS, GL_ACCOUNTS, MANUAL_MATCHES
from tests.helpers import (
    TEST_SETTINGS,
    collect_row_counts,
    make_date,
    make_df,
    make_journal_line,
    raw_journal,
)

OCTOBER = make_date(1, 10)


@pytest.fixture(scope="module")
def books(spark, data_root) -> SourceTables:
    return SourceTables(spark, str(data_root / "sf0.01"), prefixes=True)


def test_cause_model_supports_high_cardinality_labels(books, store):
    reviews_df = books.table(EXCEPTION_REVIEWS).withColumn(
        "cause", F.col("review_id").cast("string")
    )
    rows = exception_cause_model(
        store, books.journal, books.subledger, reviews_df, books.settings, OCTOBER
    ).collect()
    causes = store.snapshot().notes["causes"]
    assert len(causes) > 100 and {row.predicted_cause for row in rows} <= set(causes)


def test_forecast_trains_on_history_older_than_one_year(spark, store):
    def run_forecast(old_volume_multiplier: int) -> float:
        day_offsets = [
            *range(1, 400),
            *list(range(400, 730)) * old_volume_multiplier,
        ] * 2
        journal_df = raw_journal(
            spark,
            [
                make_journal_line(posting_date=make_date(1) - timedelta(offset))
                for offset in day_offsets
            ],
        )
        return max(
            collect_row_counts(
                deposit_volume_forecast(
                    store, journal_df, TEST_SETTINGS, make_date(1), make_date(1)
                ),
                "forecast_lines",
            )
        )[0]

    assert run_forecast(1) == pytest.approx(1.7) and run_forecast(5) > 1.9


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, store):
    def make_document(
        number: str, amount="125.10", debit_account="COST", **overrides
    ) -> list[dict]:
        return [
            make_journal_line(
                document_number=number,
                account=account,
                amount_in_local_currency=sign + amount,
                **overrides,
            )
            for account, sign in ((debit_account, ""), ("CASH", "-"))
        ]

    lines = [line for number in range(60) for line in make_document(f"usual {number}")]
    lines += make_document("huge", amount="98765432.10") + make_document(
        "diverted", debit_account="UNLISTED"
    )
    lines += make_document(
        "sunday", posting_date=make_date(7), document_date=make_date(7)
    )
    accounts_df = make_df(
        spark,
        GL_ACCOUNTS.schema,
        [("COST", "Costs", "expense"), ("CASH", "Cash", "bank")],
    )
    rows = journal_anomaly_scores(
        store, filter_valid_lines(raw_journal(spark, lines)), accounts_df, TEST_SETTINGS
    ).collect()
    assert {
        row.document_number: row.main_reason for row in rows if row.anomaly_rank <= 3
    } == {
        "HUGE": "amount_digits=8",
        "DIVERTED": "accounts=bank to other",
        "SUNDAY": "weekend=true",
    }
    assert (
        Counter((row.anomaly_rank, row.anomaly_score, row.main_reason) for row in rows)[
            4, 0, None
        ]
        == 60
    )
