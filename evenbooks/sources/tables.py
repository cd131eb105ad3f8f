"""Read Parquet input tables and load settings from configuration tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from evenbooks.schemas import Declaration
from evenbooks.settings import Settings

# Settings are inlined as literals in query plans, so these tables must stay small.
MAX_SETTING_ROWS = 10_000


def table_path(directory: str, table: Declaration) -> str:
    return f"{directory}/{table.name}.parquet"


def read_table(spark: SparkSession, directory: str, table: Declaration) -> DataFrame:
    """Read `<directory>/<table name>.parquet`, a single file or a directory, with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(directory, table))


def with_deposit_prefixes(settings: Settings, prefixes_df: DataFrame) -> Settings:
    """Return settings with deposit prefixes and their categories loaded from a `deposit_prefixes` table."""
    rows = _collect_setting_rows(prefixes_df)
    return replace(
        settings, deposit_prefixes={row.prefix: row.description for row in rows}
    )


def with_document_types(settings: Settings, document_types_df: DataFrame) -> Settings:
    """Return settings with type descriptions and reversal types loaded from a `document_types` table."""
    rows = _collect_setting_rows(document_types_df)
    return replace(
        settings,
        document_types={row.document_type: row.description for row in rows},
        reversal_types=frozenset(row.document_type for row in rows if row.is_reversal),
    )


def _collect_setting_rows(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_SETTING_ROWS + 1)
    if len(rows) > MAX_SETTING_ROWS:
        raise ValueError(
            f"the settings table with columns {df.columns} has over {MAX_SETTING_ROWS} rows"
        )
    return sorted(rows)
