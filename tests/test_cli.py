"""CLI tests using synthetic input files."""

import csv

import pytest

from evenbooks import cli
from tests.helpers import write_landing_file, make_gl_csv_line


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *options: spark)


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("refresh", "|recon "),
        ("bank", "|MATCHED"),
        ("update-journal", "|2025-12-01"),
        ("update-recon", "|MATCHED"),
    ],
)
def test_jobs_run_on_a_landing_zone(odd_books, tmp_path, capsys, command, shown):
    line_by_layout = {
        "GL": make_gl_csv_line(
            code="SVGPAYXF0000010", account="1010301", reference="R"
        ),
        "SL": "2025-12-01,SVGPAYXF000001,0,0,10",
        "BANK_C": "1010301;01.12.2025;R;10,00;C;",
    }
    for layout, line in line_by_layout.items():
        write_landing_file(
            tmp_path / "landing", layout, "2025-12", "20251231T060000", line
        )
    path_args = [
        f"--landing={tmp_path}/landing",
        f"--warehouse={tmp_path}/warehouse",
        f"--lookups={odd_books}",
    ]
    cli.main([command, *path_args, "--run-time=2025-12-31T12:00"])
    assert shown in capsys.readouterr().out


def test_query_command_writes_csv(odd_books, tmp_path):
    cli.main(
        [
            "query",
            "check_contains",
            odd_books,
            f"--output={tmp_path}/result",
            "--format=csv",
        ]
    )
    rows = [
        row
        for path in tmp_path.glob("result/*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert '"5"' in {row["amount_in_local_currency"] for row in rows}


def test_list_command_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.catalog()) and all(
        line.endswith(".") for line in lines
    )
