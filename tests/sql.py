"""Helpers for running the reference SQL queries in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.helpers import assert_same_rows, collect_row_counts

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, allow_empty: bool = False
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert [_SQL_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes] == list(
            map(str, expected.types)
        )
        actual = collect_row_counts(df)
        assert_same_rows(actual, Counter(expected.fetchall()))
        assert actual or allow_empty, "both sides are empty, which proves nothing"


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Execute `sql` and return the rows of its last statement."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection
