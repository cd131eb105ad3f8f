"""Tests for reading CSV export files. All malformed lines are synthetic."""

import csv
import gzip
import itertools
import re
from collections import Counter

import pytest

from evenbooks.errors import ControlError
from evenbooks.plans.bank import clean_statements
from evenbooks.plans.single_tables import (
    ingest_csv,
    ingest_rejects,
    standardize_journal,
)
from evenbooks.schemas import TEXT, Declaration
from evenbooks.sources.layouts import SL_LAYOUT, Layout
from evenbooks.sources.lines import read_lines
from evenbooks.sources.records import split_fields
from tests.helpers import (
    GL_HEADER,
    TEST_SETTINGS,
    SL_HEADER,
    collect_row_counts,
    make_date,
    make_df,
    make_gl_csv_line,
    to_decimal,
    get_query_plan,
    session_settings,
    write_file,
)


def parse_csv_fields(line: str) -> tuple | None:
    if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),){2}', line + ","):
        return None
    return tuple(
        field.replace("R", "\r") or None
        for field in next(csv.reader([line.replace("\r", "R")]))
    )


def test_split_fields_follows_csv_standard_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('", \\', repeat=length)
    ]
    lines += [
        "".join(chars)
        for chars in itertools.product('",#\r\0\t\ufeff\uffffé', repeat=4)
    ]
    lines += ['"' + 'a""' * 30_000 + '",b', "%FF+%25,%25FF\uffff%", "%FF+%25,%"]
    layout = Layout("PAIR", Declaration("pair", {"a": TEXT, "b": TEXT}))
    rows = split_fields(
        make_df(spark, "line_text string", [(line,) for line in lines]), layout
    ).collect()
    mismatches = [
        row
        for row in rows
        if ((row.a, row.b) if row.well_formed else None)
        != parse_csv_fields(row.line_text)
    ]
    assert len(rows) == len(lines) and mismatches[:5] == []


def test_skips_exactly_one_header_line_per_file(spark, tmp_path):
    write_file(
        tmp_path / "a b+c%.csv", "\ufeffheader", "one", "", " ", "header", ending="\r\n"
    )
    write_file(tmp_path / "blank_first.csv", "", "two\rstill two")
    write_file(tmp_path / "header_only.csv", "header")
    write_file(tmp_path / "later" / "header_only.csv", "header", "three")
    write_file(tmp_path / "empty.csv")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"header\nfour"))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        line_counts = collect_row_counts(read_lines(spark, [str(tmp_path)]))
    assert line_counts == Counter(
        [
            ("a b+c%.csv", "one"),
            ("a b+c%.csv", " "),
            ("a b+c%.csv", "header"),
            ("blank_first.csv", "two\rstill two"),
            ("header_only.csv", "three"),
            ("packed.csv.gz", "four"),
        ]
    )


def test_skips_only_header_when_file_spans_multiple_partitions(spark, tmp_path):
    records = [f"record {i}" for i in range(1000)]
    input_dir = write_file(tmp_path / "large.csv", "header", *records)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_partition_conf):
        lines_df = read_lines(spark, [input_dir])
        assert lines_df.rdd.getNumPartitions() > 5
        assert collect_row_counts(lines_df, "line_text") == Counter(
            (record,) for record in records
        )


def test_read_lines_runs_in_jvm_without_shuffle(spark, tmp_path):
    lines_df = read_lines(spark, [write_file(tmp_path / "a.csv", "header", "one")])
    assert lines_df.sparkSession is spark and not re.search(
        "Python|Arrow|Exchange", get_query_plan(lines_df)
    )


def test_read_lines_raises_on_data_file_spark_would_ignore(spark, tmp_path):
    write_file(tmp_path / "_SUCCESS")
    assert read_lines(spark, [str(tmp_path)]).isEmpty()
    write_file(tmp_path / "deeper" / "_b.csv", "header", "one")
    with pytest.raises(ControlError, match="_b.csv"):
        read_lines(spark, [str(tmp_path)])


def test_every_record_is_loaded_or_rejected(store, tmp_path):
    invalid_lines = {
        "2025-12-01,A,0,0": "shape",
        '2025-12-01,"A,0,0,1': "shape",
        SL_HEADER: "date",
        '2025-12-01,A,0,0,"1,000"': "amount",
        "2025-12-01,A,toolong,0,1": "width",
    }
    input_dir = write_file(
        tmp_path / "in" / "sl.csv",
        SL_HEADER,
        "2025-12-01, a ,0,,1.005",
        ",,,,",
        *invalid_lines,
    )
    loaded_df = ingest_csv(store, [input_dir], SL_LAYOUT)
    assert collect_row_counts(loaded_df) == Counter(
        [
            ("sl.csv", make_date(1), " a ", "0", None, to_decimal("1.01")),
            ("sl.csv", *[None] * 5),
        ]
    )
    assert collect_row_counts(
        store.read("sl_aggregates_rejects"), "line_text", "reason"
    ) == Counter(invalid_lines.items())
    assert collect_row_counts(
        ingest_rejects(store, [], [input_dir]), "line_text", "reason"
    ) == Counter(invalid_lines.items())


def test_normalizes_all_statement_layouts_to_signed_amounts(store, tmp_path):
    max_amount = "9999999999999999.99"
    lines_by_layout = {
        "BANK_A": [' a1 ,2025-12-01, r ,as is ,"-1,234.50"', " ,2025-12-01,,,1"],
        "BANK_B": [
            "12/02/2025,B1,,,30.00,5",
            "12/02/2025,B1,,,,",
            f"12/02/2025,B1,,,-1,{max_amount}",
        ],
        "BANK_C": ["C1;03.12.2025;;1.234,50;D;a,b", "C1;03.12.2025;;1;d;", "C1;;;1;C;"],
    }
    input_dirs = {
        layout: [write_file(tmp_path / layout / "s.csv", "header", *lines)]
        for layout, lines in lines_by_layout.items()
    }
    assert collect_row_counts(
        clean_statements(store, input_dirs).drop("file_name")
    ) == Counter(
        [
            ("A1", make_date(1), "R", to_decimal("-1234.50"), "as is "),
            ("B1", make_date(2), None, to_decimal(-25), None),
            ("C1", make_date(3), None, to_decimal("-1234.50"), "a,b"),
        ]
    )
    assert collect_row_counts(store.read("statements_rejects"), "reason") == {
        ("account",): 1,
        ("amount",): 3,
        ("date",): 1,
    }


def test_standardize_journal_rejects_invalid_records_with_reason(
    spark, store, tmp_path
):
    lines = [
        make_gl_csv_line(posted=text, code=" x ")
        for text in ("12/01/2025", "01.12.2025", "20251201", "20251301")
    ]
    input_dir = write_file(
        tmp_path / "in" / "gl.csv",
        GL_HEADER,
        *lines,
        make_gl_csv_line().replace("XTS", "XXX"),
        "cut",
    )
    valid_df = standardize_journal(store, read_lines(spark, [input_dir]), TEST_SETTINGS)
    assert collect_row_counts(valid_df, "posting_date", "transaction_code") == {
        (make_date(1), "X"): 3
    }
    reasons = collect_row_counts(store.read("gl_standardized_rejects"), "reason")
    assert reasons == Counter([("posting_date",), ("currency",), ("shape",)])
