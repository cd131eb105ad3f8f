"""The transaction code dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.dates import time_literal
from evenbooks.functions.logic import first_matching_label
from evenbooks.functions.text import fold, drop_last_character
from evenbooks.operators.movements import GL, SL, deposit_scope
from evenbooks.schemas import DIM_TRANSACTION_CODES
from evenbooks.settings import Settings


def join_code_sets(
    journal: DataFrame, subledger: DataFrame, settings: Settings
) -> DataFrame:
    """Full outer join the deposit codes of the two silver tables, including their reversal labels.

    Both sides are deduplicated first, so each has at most three rows per join key.
    """
    gl_codes = deposit_scope(journal, settings).select(
        fold("transaction_code").alias("gl_code"),
        F.col("is_deposit_reversal").alias("gl_label"),
    )
    sl_codes = subledger.select(
        fold("transaction_type_code").alias("sl_code"),
        F.col("transaction_reversal_flag").alias("sl_label"),
    )
    return gl_codes.distinct().join(
        sl_codes.distinct(), F.col("gl_code") == F.col("sl_code"), "full"
    )


def code_presence(joined: DataFrame) -> DataFrame:
    """Coalesce both sides of `join_code_sets`, preferring the ledger, and add each code's source system."""
    source_system = first_matching_label(
        {GL: F.isnull("sl_code"), SL: F.isnull("gl_code")}, otherwise="Both"
    )
    return joined.select(
        F.coalesce("gl_code", "sl_code").alias("transaction_code"),
        F.coalesce("gl_label", "sl_label").alias("normal_or_reversal"),
        source_system.alias("source_system"),
    )


def code_base(codes: DataFrame) -> DataFrame:
    """Add the base code that a transaction and its reversal share."""
    return codes.withColumn(
        "transaction_base_code", drop_last_character(F.rtrim("transaction_code"))
    )


def dim_transaction_codes(
    journal: DataFrame, subledger: DataFrame, settings: Settings
) -> DataFrame:
    """Build the deposit code dimension from the silver tables. A code with multiple labels has multiple rows."""
    return (
        join_code_sets(journal, subledger, settings)
        .transform(code_presence)
        .transform(code_base)
        .withColumns(
            {"is_active": F.lit(True), "date_created": time_literal(settings.run_time)}
        )
        .select(*DIM_TRANSACTION_CODES.columns)
    )


def merge_codes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a new period's codes into the dimension, returning one row per code and label.

    Rows in `updates` are active and overwrite the source system. All other rows are marked inactive.
    Existing rows keep their original `date_created`.
    """
    combined = existing.withColumn("is_active", F.lit(False)).unionByName(updates)
    return combined.groupBy(
        "transaction_code", "transaction_base_code", "normal_or_reversal"
    ).agg(
        F.max_by("source_system", "is_active").alias("source_system"),
        F.max("is_active").alias("is_active"),
        F.min_by("date_created", "is_active").alias("date_created"),
    )
