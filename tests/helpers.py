"""Helpers for building test data and comparing results."""

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenbooks import Settings
from evenbooks.operators.skew import BROADCAST_BYTES, HOT_GROUP_ROWS
from evenbooks.schemas import GL_JOURNAL, SL_AGGREGATES, Declaration
from evenbooks.sources.store import TableStore

TEST_SETTINGS = Settings(
    run_time=datetime(2025, 12, 31, 12),
    deposit_prefixes={"DEMO_ADR": "Paid out", "DEMO_ACR": "Paid in"},
    document_types={"AU": "Automated", "MN": "Manual", "RV": "Reversal"},
    reversal_types=frozenset({"RV"}),
)

# Force the large-input code paths: lower the skew threshold to 20 rows and disable broadcast joins.
SMALL_TASKS_CONF = {
    HOT_GROUP_ROWS: "20",
    BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

GL_HEADER = ",".join(GL_JOURNAL.columns)
SL_HEADER = ",".join(SL_AGGREGATES.columns)


def make_date(day: int, month: int = 12) -> date:
    return date(2025, month, day)


def to_decimal(amount) -> Decimal:
    return Decimal(str(amount))


def make_df(spark, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_arrow_table(table: Declaration, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_journal_line(**overrides) -> dict:
    """Build a raw journal line from valid defaults and the given field overrides."""
    defaults = {
        "company_code": "C01",
        "account": "1000100",
        "document_number": "D1",
        "document_type": "AU",
        "document_date": make_date(1),
        "posting_date": make_date(1),
        "amount_in_local_currency": "10.00",
        "local_currency": "XTS",
        "transaction_code": "DEMO_ADR000010",
    }
    return defaults | overrides


def raw_journal(spark, lines) -> DataFrame:
    return make_df(spark, GL_JOURNAL.schema, lines)


def make_gl_csv_line(
    amount="10.00",
    posted="2025-12-01",
    code="DEMO_ADR000010",
    account="1000100",
    reference="",
):
    return (
        f',C01,{account},D1,AU,{posted},{posted},{reference},"{amount}",XTS,,,,,,{code}'
    )


def write_file(path: Path, *lines: str, ending: str = "\n") -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path.parent)


def write_landing_file(
    root: Path, layout: str, month: str, delivered_at: str, *lines: str
) -> None:
    """Write a file with a header row to the landing zone."""
    write_file(
        root
        / f"layout={layout}/file_month={month}-01/delivered_at={delivered_at}/export.csv",
        "header",
        *lines,
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows, optionally projected to `columns`, into a Counter for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    missing = list(expected - actual)[:3]
    unexpected = list(actual - expected)[:3]
    assert not missing and not unexpected, f"missing {missing}, surplus {unexpected}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def crash_on_publish(store: TableStore, afterwards: bool = False):
    """Patch the store to simulate a crash just before a commit, or just after it if `afterwards` is set."""

    def failing_publish(draft) -> None:
        if afterwards:
            TableStore.publish(store, draft)
        raise OSError("crash made up for the test")

    return patch.object(store, "publish", failing_publish)
