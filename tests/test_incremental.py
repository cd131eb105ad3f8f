"""Tests for incremental loading of landing files, using synthetic data."""

from datetime import datetime

import pytest

from evenbooks.errors import ControlError
from evenbooks.plans.incremental import incremental_load, recon_incremental_refresh
from evenbooks.sources.landing import Landing
from tests.helpers import (
    TEST_SETTINGS,
    collect_row_counts,
    crash_on_publish,
    make_date,
    write_landing_file,
    make_gl_csv_line,
)


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path))


def test_missing_landing_zone_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Landing(spark, str(tmp_path / "mistyped"))


def test_correction_overwrites_only_its_month_partition(store, landing, tmp_path):
    def run_load() -> dict:
        return collect_row_counts(
            incremental_load(store, landing), "file_month", "amount_in_local_currency"
        )

    assert run_load() == {}
    write_landing_file(
        tmp_path,
        "GL",
        "2025-10",
        "20251102T060000",
        make_gl_csv_line("1"),
        make_gl_csv_line("1"),
    )
    write_landing_file(
        tmp_path, "GL", "2025-11", "20251202T060000", make_gl_csv_line("2")
    )
    assert run_load() == {(make_date(1, 10), "1"): 2, (make_date(1, 11), "2"): 1}
    november_partition = store.snapshot().parts("gl_journal")["2025-11-01"]

    write_landing_file(
        tmp_path, "GL", "2025-10", "20251209T150000", make_gl_csv_line("3")
    )
    corrected_counts = {(make_date(1, 10), "3"): 1, (make_date(1, 11), "2"): 1}
    assert run_load() == corrected_counts
    assert store.snapshot().parts("gl_journal")["2025-11-01"] == november_partition

    version = store.latest_version()
    write_landing_file(
        tmp_path, "GL", "2025-10", "20251105T060000", make_gl_csv_line("older")
    )
    assert run_load() == corrected_counts and store.latest_version() == version

    write_landing_file(tmp_path, "GL", "2025-10", "20251210T060000", "nothing readable")
    assert run_load() == {(make_date(1, 11), "2"): 1}


def test_load_fails_when_reject_threshold_is_exceeded(store, landing, tmp_path):
    write_landing_file(
        tmp_path, "GL", "2025-10", "20251102T060000", make_gl_csv_line(), "cut", "off"
    )
    with pytest.raises(ControlError, match="2 bad records among 3"):
        incremental_load(store, landing, max_reject_share=0.5)
    assert store.latest_version() == 0


def test_reconciliation_applies_inserts_updates_and_deletes_after_crash(
    store, landing, tmp_path
):
    def run_refresh() -> list:
        recon_df = recon_incremental_refresh(store, landing, TEST_SETTINGS)
        return sorted(
            recon_df.select(
                "posting_date", "gl_dr", "status", "last_changed_at"
            ).collect()
        )

    def make_lines(amounts_by_day: dict) -> list[str]:
        return [
            make_gl_csv_line(amount, posted=str(make_date(day)))
            for day, amount in amounts_by_day.items()
        ]

    first_ts = datetime(2025, 12, 10)
    second_ts = datetime(2025, 12, 20)
    write_landing_file(
        tmp_path,
        "GL",
        "2025-12",
        "20251210T000000",
        *make_lines({1: "10", 2: "20", 3: "30"})
    )
    write_landing_file(
        tmp_path, "SL", "2025-11", "20251210T000000", "2025-12-02,DEMO_ADR00001,0,0,25"
    )
    expected = [
        (make_date(1), 10, "GL ONLY", first_ts),
        (make_date(2), 20, "VARIANCE", first_ts),
        (make_date(3), 30, "GL ONLY", first_ts),
    ]
    assert run_refresh() == expected

    # Processed files are never re-read, so truncating one must have no effect.
    write_landing_file(tmp_path, "GL", "2025-12", "20251210T000000")
    for timestamp in ("20251220T000000", "20251221T000000"):
        write_landing_file(
            tmp_path,
            "GL",
            "2025-12",
            timestamp,
            *make_lines({1: "10", 2: "25", 4: "40"})
        )
    with crash_on_publish(store), pytest.raises(OSError, match="crash"):
        run_refresh()
    expected = [
        (make_date(1), 10, "GL ONLY", first_ts),
        (make_date(2), 25, "MATCHED", second_ts),
        (make_date(4), 40, "GL ONLY", second_ts),
    ]
    assert run_refresh() == run_refresh() == expected
