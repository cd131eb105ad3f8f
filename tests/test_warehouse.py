"""End-to-end tests for the batch jobs, from source files to published tables, using a small synthetic ledger."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from evenbooks.errors import ControlError, LayerError
from evenbooks.operators import bank, movements
from evenbooks.plans import layers, load_reports, refresh
from evenbooks.plans.bank import DAILY_SUMMARY, RECON, bank_recon_refresh
from evenbooks.plans.single_tables import (
    BY_REVERSAL_CLASS,
    upsert_code_dimension,
    separate_reversals,
)
from evenbooks.schemas import GL_ACCOUNTS
from tests.helpers import (
    GL_HEADER,
    TEST_SETTINGS,
    SL_HEADER,
    collect_row_counts,
    make_date,
    make_df,
    make_gl_csv_line,
    to_decimal,
    write_file,
)

JOURNAL_CSV_LINES = [
    'x\\Cleared,C01,1000100,D01,AU,2025-12-01,2025-12-01,,"1,200.50",XTS,,1,"say ""hi"", ok",100,,DEMO_ADR000010',
    ",C01,1000100,D02,au,2025-11-30,2025-12-01,,-300.00,XTS,,,,100,,DEMO_ACR000010",
    "x\\Posted,C01,1000100,D03,RV,2026-01-02,2025-12-02,SHORT,50.005,XTS,,,,,,DEMO_ADR000011",
    "other,C01,1000100,D04,QQ,,2025-12-02,,0.00,XTS,,,,10,,DEMO_ADR00002X",
    ',C01,1000900,D01,AU,2025-12-01,2025-12-01,,"-1,200.50",XXX,T1,,,100,200,MISC1',
    ",,1000100,D06,AU,2025-12-01,2025-12-01,,9.00,XTS,,,,,,DEMO_ADR000010",
    ",C01,1000100,D07,MN,2024-12-15,2025-12-03,,,XTS,,,,,,DEMO_ADR000010",
    "cut,off",
]
SUBLEDGER_CSV_LINES = [
    "2025-12-31,OTHER001,1,1,7.00",
    "2025-12-01,DEMO_ADR00001,0,0,1200.50",
    "2025-12-04,OTHER0011,9,9,4.00",
    "2025-12-01,DEMO_ACR00001,1,0,310.00",
    "2025-12-03,DEMO_ADR00001,0,0,5.00",
    "2020-01-01,DEMO_ADR00001,0,0,1.00",
    "2026-01-01,DEMO_ADR00001,0,0,1.00",
    "2025-12-01,,0,0,1.00",
    ",DEMO_ADR00001,0,0,1.00",
]


def write_exports(
    root: Path, journal=JOURNAL_CSV_LINES, subledger=SUBLEDGER_CSV_LINES
) -> tuple[list[str], list[str]]:
    gl_dir = write_file(root / "gl" / "gl.csv", GL_HEADER, *journal)
    return [gl_dir], [write_file(root / "sl" / "sl.csv", SL_HEADER, *subledger)]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> layers.Warehouse:
    root = tmp_path_factory.mktemp("loaded")
    warehouse = layers.Warehouse(spark, str(root / "warehouse"))
    refresh.warehouse_refresh(warehouse, *write_exports(root), TEST_SETTINGS)
    return warehouse


def test_bronze_accounts_for_every_line(loaded):
    report_df = load_reports.bronze_report(loaded.bronze.snapshot()).drop(
        "first_date", "last_date"
    )
    assert sorted(report_df.collect()) == [
        ("bronze.gl_journal", 1, 7, 1),
        ("bronze.sl_aggregates", 1, 9, 0),
    ]
    assert ('say "hi", ok',) in collect_row_counts(
        loaded.bronze.read(layers.JOURNAL), "je_text"
    )


def test_silver_journal(loaded):
    columns = [
        "document_number",
        "cleared_open_items_symbol",
        "document_type",
        "document_type_description",
    ]
    columns += [
        "is_prior_period_adjustment",
        "amount_dr",
        "amount_cr",
        "is_deposit_reversal",
    ]
    assert collect_row_counts(loaded.silver.read(layers.JOURNAL), *columns) == Counter(
        [
            (
                "D01",
                "Cleared",
                "AU",
                "Automated",
                "No",
                to_decimal("1200.50"),
                None,
                "Normal",
            ),
            ("D02", "Open", "AU", "Automated", "Yes", None, to_decimal(300), "Normal"),
            (
                "D03",
                "Posted",
                "RV",
                "Reversal",
                "No",
                to_decimal("50.01"),
                None,
                "Reversal",
            ),
            ("D04", "other", "QQ", "N/A", "No", None, None, None),
            ("D01", "Open", "AU", "Automated", "No", None, to_decimal("1200.50"), None),
            ("D07", "Open", "MN", "Manual", "Yes", None, None, "Normal"),
        ]
    )
    assert collect_row_counts(loaded.silver.read(layers.QUARANTINE), "reason") == {
        ("missing company_code",): 1
    }


def test_code_dimension(loaded):
    assert collect_row_counts(
        loaded.gold.read(layers.DIMENSION).drop("is_active", "date_created")
    ) == Counter(
        [
            ("DEMO_ACR000010", "DEMO_ACR00001", "Normal", "Both"),
            ("DEMO_ADR000010", "DEMO_ADR00001", "Normal", "Both"),
            ("DEMO_ADR000011", "DEMO_ADR00001", "Reversal", "GL"),
            ("DEMO_ADR00002X", "DEMO_ADR00002", None, "GL"),
            ("OTHER0011", "OTHER001", "Reversal", "SL"),
            ("OTHER0011", "OTHER001", None, "SL"),
        ]
    )


def test_deposits_reconciliation(loaded):
    recon_df = loaded.gold.read(layers.RECON).select(
        "posting_date", "transaction_code", "variance", "status"
    )
    assert sorted(recon_df.collect()) == [
        (make_date(1), "DEMO_ACR000010", -10, "VARIANCE"),
        (make_date(1), "DEMO_ADR000010", 0, "MATCHED"),
        (make_date(2), "DEMO_ADR000011", to_decimal("-50.01"), "GL ONLY"),
        (make_date(2), "DEMO_ADR00002X", 0, "GL ONLY"),
        (make_date(3), "DEMO_ADR000010", 5, "VARIANCE"),
        (make_date(4), "OTHER0011", 0, "SL ONLY"),
        (make_date(31), "OTHER0011", -7, "SL ONLY"),
    ]


def test_checks_totals_and_durations_are_stored(loaded):
    null_company_filter = "check_name = 'null' AND column_name = 'company_code'"
    check_dfs = [
        layer.read(refresh.JOURNAL_CHECKS) for layer in (loaded.bronze, loaded.silver)
    ]
    assert [df.filter(null_company_filter).first().row_count for df in check_dfs] == [
        1,
        0,
    ]
    assert loaded.gold.read(layers.CONTROL_TOTALS).count() == 12
    assert loaded.gold.read(layers.DAILY_SUMMARY).count() == 5
    assert {layers.FACT, layers.DIMENSION} <= loaded.gold.snapshot().notes[
        "seconds"
    ].keys()


def test_rows_are_sorted_by_date_within_files(loaded):
    for df in (
        loaded.silver.read(layers.SUBLEDGER),
        loaded.gold.read(layers.FACT, ["2025-12-01"]),
    ):
        assert df.inputFiles()
        for path in df.inputFiles():
            dates = pq.read_table(path).column(0).to_pylist()
            assert dates == sorted(dates)


def test_failed_refresh_preserves_gold_and_resumes_after_bronze(spark, tmp_path):
    warehouse = layers.Warehouse(spark, str(tmp_path / "warehouse"))
    refresh.warehouse_refresh(
        warehouse,
        *write_exports(tmp_path / "first", [make_gl_csv_line("1")], []),
        TEST_SETTINGS,
    )
    second_exports = write_exports(
        tmp_path / "second", [make_gl_csv_line("2"), make_gl_csv_line("12.50-")], []
    )

    with pytest.raises(LayerError, match="silver") as exc_info:
        refresh.warehouse_refresh(
            warehouse,
            *second_exports,
            replace(TEST_SETTINGS, strict_amounts=True),
            run_id="second",
        )
    assert "unreadable journal amount: 12.50-" in str(exc_info.value.__cause__)
    assert collect_row_counts(warehouse.silver.read(layers.JOURNAL), "amount_dr") == {
        (1,): 1
    }
    assert collect_row_counts(warehouse.gold.read(layers.FACT), "gl_amount_dr") == {
        (1,): 1
    }

    for _ in range(2):
        gold_snapshot = refresh.warehouse_refresh(
            warehouse, *second_exports, TEST_SETTINGS, run_id="second"
        )
    assert collect_row_counts(gold_snapshot.read(layers.FACT), "gl_amount_dr") == {
        (2,): 1
    }
    assert [
        layer.latest_version()
        for layer in (warehouse.bronze, warehouse.silver, warehouse.gold)
    ] == [2, 2, 2]


def test_reconciliation_updates_after_corrected_file_and_standalone_gold_load(
    spark, tmp_path
):
    warehouse = layers.Warehouse(spark, str(tmp_path / "warehouse"))
    for amount in (1, 2):
        gold_snapshot = refresh.warehouse_refresh(
            warehouse,
            *write_exports(tmp_path, [make_gl_csv_line(amount)], []),
            TEST_SETTINGS,
            "today",
        )
        assert collect_row_counts(gold_snapshot.read(layers.RECON), "gl_dr") == {
            (amount,): 1
        }

    layers.load_bronze(warehouse, *write_exports(tmp_path, [make_gl_csv_line(3)], []))
    layers.load_silver(warehouse, TEST_SETTINGS)
    layers.load_gold(warehouse, TEST_SETTINGS)
    assert warehouse.gold.snapshot().tables.keys() == gold_snapshot.tables.keys()
    assert collect_row_counts(warehouse.gold.read(layers.RECON), "gl_dr") == {(3,): 1}


def test_load_without_files_truncates_table_only_with_allow_empty(spark, tmp_path):
    warehouse = layers.Warehouse(spark, str(tmp_path / "warehouse"))
    layers.load_bronze(warehouse, [], [])
    layers.load_bronze(warehouse, *write_exports(tmp_path))
    with pytest.raises(LayerError, match="bronze") as exc_info:
        refresh.warehouse_refresh(warehouse, [], [], TEST_SETTINGS)
    assert "no file was delivered" in str(exc_info.value.__cause__)
    assert warehouse.bronze.snapshot().has_rows(layers.JOURNAL)
    layers.load_bronze(warehouse, [], [], allow_empty=True)
    assert not warehouse.bronze.snapshot().has_rows(layers.JOURNAL)


def test_invalid_subledger_rows_are_quarantined_with_reason(loaded):
    assert collect_row_counts(
        loaded.silver.read(layers.SUBLEDGER_QUARANTINE), "reason"
    ) == {
        ("implausible date",): 2,
        ("missing transaction_type_code",): 1,
        ("missing transaction_posting_date",): 1,
    }


def test_gold_is_not_published_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        movements,
        "deposit_scope",
        lambda journal, settings: journal.filter("account = 'none'"),
    )
    warehouse = layers.Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(LayerError, match="gold") as exc_info:
        refresh.warehouse_refresh(warehouse, *write_exports(tmp_path), TEST_SETTINGS)
    assert "GL row_count: silver has 6, out_of_scope + fact 1" in str(
        exc_info.value.__cause__
    )
    assert warehouse.gold.latest_version() == 0


def test_layers_load_separately_and_report_long_codes_without_truncation(
    spark, tmp_path
):
    warehouse = layers.Warehouse(spark, str(tmp_path / "warehouse"))
    long_code = "X" * 50
    layers.load_bronze(
        warehouse, *write_exports(tmp_path, [], [f"2025-12-01,{long_code},0,0,1"])
    )
    assert warehouse.silver.latest_version() == 0
    layers.load_silver(warehouse, TEST_SETTINGS)
    layers.load_gold(warehouse, TEST_SETTINGS)
    assert collect_row_counts(
        warehouse.gold.read(layers.FACT), "sl_transaction_code"
    ) == {(long_code + "0",): 1}
    assert collect_row_counts(
        warehouse.gold.read(layers.OVERLONG), "column_value", "actual_length"
    ) == {(long_code + "0", 51): 1}


def test_separate_reversals_partitions_by_class_and_is_idempotent(loaded, store):
    for _ in range(2):
        separate_reversals(store, loaded.bronze.read(layers.SUBLEDGER))
    assert [
        store.read(BY_REVERSAL_CLASS, [partition]).count()
        for partition in ("normal", "reversal", "invalid")
    ] == [7, 1, 1]


def test_code_dimension_upsert_is_idempotent(loaded, store):
    silver_dfs = layers.read_ledgers(loaded.silver.snapshot())
    first_run_df = upsert_code_dimension(store, *silver_dfs, TEST_SETTINGS)
    rerun_df = upsert_code_dimension(
        store,
        *silver_dfs,
        replace(TEST_SETTINGS, run_time=TEST_SETTINGS.run_time.replace(hour=23)),
    )
    assert collect_row_counts(first_run_df) == collect_row_counts(rerun_df)


def test_bank_reconciliation_publishes_only_if_every_line_is_counted_once(
    spark, store, tmp_path, monkeypatch
):
    statement_dir = write_file(
        tmp_path / "bank" / "a.csv", "header", *["1000100,2025-12-01,R,,10"] * 2, "cut"
    )
    gl_dirs, _ = write_exports(
        tmp_path, [make_gl_csv_line(reference="r "), make_gl_csv_line(account="OTHER")]
    )
    inputs = (
        {"BANK_A": [statement_dir]},
        gl_dirs,
        make_df(spark, GL_ACCOUNTS.schema, [("1000100", "Cash", "bank")]),
    )
    snapshot = bank_recon_refresh(store, *inputs, TEST_SETTINGS)
    assert collect_row_counts(snapshot.read(RECON), "status") == Counter(
        [("MATCHED",), ("STATEMENT ONLY",)]
    )
    assert snapshot.read(DAILY_SUMMARY).collect() == [
        ("1000100", make_date(1), 2, 1, 1, 20, 10, 10, "VARIANCE")
    ]
    assert snapshot.read("statements_rejects").count() == 1

    original_recon_bank = bank.recon_bank
    monkeypatch.setattr(
        bank,
        "recon_bank",
        lambda *args: original_recon_bank(*args).filter("status = 'MATCHED'"),
    )
    with pytest.raises(ControlError):
        bank_recon_refresh(store, *inputs, TEST_SETTINGS)
    assert store.latest_version() == snapshot.version
