"""Tests that stages buffering full rows in memory scale by task count, keeping task size bounded."""

import pytest
from pyspark.sql import functions as F

from evenbooks.operators.skew import TASK_ROWS
from evenbooks.operators.standardization import dedupe_rows
from evenbooks.plans import layers
from evenbooks.schemas import SL_AGGREGATES
from tests.helpers import (
    TEST_SETTINGS,
    collect_row_counts,
    make_date,
    make_df,
    make_journal_line,
    raw_journal,
    session_settings,
)


def test_write_task_count_scales_with_month_partition_size(spark, tmp_path):
    lines = [make_journal_line(document_number=f"D{number}") for number in range(1000)]
    lines += [
        make_journal_line(document_number=f"N{number}", posting_date=make_date(3, 11))
        for number in range(30)
    ]
    bronze_dfs = raw_journal(spark, [*lines, make_journal_line(account=None)]), make_df(
        spark, SL_AGGREGATES.schema, []
    )
    warehouse = layers.Warehouse(spark, str(tmp_path))
    with session_settings(spark, {TASK_ROWS: "100"}):
        layers.load_silver(warehouse, TEST_SETTINGS, bronze_dfs)
    silver_df = warehouse.silver.read(layers.JOURNAL)
    rows_per_file = collect_row_counts(silver_df.select(F.input_file_name()))
    assert len(rows_per_file) == 11 and max(rows_per_file.values()) < 150
    assert collect_row_counts(silver_df, "document_number") == {
        (line["document_number"],): 1 for line in lines
    }
    assert warehouse.silver.read(layers.QUARANTINE).count() == 1


@pytest.mark.parametrize("copies", [2, 500])
def test_deduplication_counts_duplicates_with_bounded_task_size(
    spark, small_tasks, copies
):
    expected = {(str(number), None, 1) for number in range(1000)} | {
        ("x", None, copies),
        (None, "x", 3),
        ("x", "", 1),
    }
    df = make_df(
        spark,
        "a string, b string",
        [row[:2] for row in expected for _ in range(row[2])],
    )
    with session_settings(spark, {TASK_ROWS: "100"}):
        deduped_df = dedupe_rows(df)
        assert collect_row_counts(deduped_df) == dict.fromkeys(expected, 1)
        assert (
            max(collect_row_counts(deduped_df.select(F.spark_partition_id())).values())
            < 150
        )
