"""Enrichment with lookup labels, surrogate keys and audit columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.errors import ControlError
from evenbooks.functions.dates import time_literal
from evenbooks.functions.hashing import row_hash
from evenbooks.functions.text import fold, lookup_label_by_longest_prefix
from evenbooks.operators.cleansing import validate_journal
from evenbooks.schemas import GL_JOURNAL
from evenbooks.scratch import materialize
from evenbooks.settings import Settings


def with_labels(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join `lookup` on each row's normalized `key`. The join key must be unique in `lookup`.

    The join has no hint: Spark broadcasts the lookup if its files are small, and shuffles otherwise.
    """
    labels = lookup.withColumnRenamed(key, "lookup_key")
    return rows.join(labels, fold(key) == F.col("lookup_key"), "left").drop(
        "lookup_key"
    )


def with_category(journal: DataFrame, settings: Settings) -> DataFrame:
    """Add the `category` of the longest deposit prefix matching the transaction code, if any."""
    category = lookup_label_by_longest_prefix(
        F.upper("transaction_code"), settings.deposit_prefixes
    )
    return journal.withColumn("category", category)


def enrich_labels(
    journal: DataFrame,
    accounts: DataFrame,
    profit_centers: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Enrich journal lines with account name and type, branch and category."""
    return (
        with_labels(journal, accounts, "account")
        .transform(with_labels, profit_centers, "profit_center")
        .transform(with_category, settings)
    )


def add_surrogate_keys(rows: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Add a `surrogate_key` column, and raise if it is not unique.

    The key is a hash of the natural key, so it needs no global counter and stays stable when other
    rows are inserted or deleted.
    """
    keyed_df = materialize(rows.withColumn("surrogate_key", row_hash(*natural_key)))
    duplicate = (
        keyed_df.groupBy("surrogate_key").count().filter(F.col("count") > 1).first()
    )
    if duplicate:
        raise ControlError(
            f"{duplicate['count']} rows share the surrogate key {duplicate.surrogate_key}"
        )
    return keyed_df


def technical_columns(records: DataFrame, settings: Settings) -> DataFrame:
    """Add audit columns to loaded journal records, which must include `file_name`."""
    return validate_journal(records).select(
        *GL_JOURNAL.columns,
        F.lit(settings.run_date).alias("dwh_load_date"),
        F.monotonically_increasing_id().alias("dwh_load_id"),
        F.substring_index("file_name", "/", -1).alias("dwh_source_file"),
        time_literal(settings.run_time).alias("dwh_created_at"),
        F.isnull("reason").cast("tinyint").alias("dwh_is_valid"),
    )
