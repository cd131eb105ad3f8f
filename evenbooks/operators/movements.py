"""Build the deposit movement fact table from general ledger (GL) lines and subledger (SL) rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.text import fold, drop_last_character
from evenbooks.operators.cleansing import is_deposit_line
from evenbooks.schemas import FACT_DEPOSITS_MOVEMENT
from evenbooks.settings import Settings

GL, SL = "GL", "SL"

# Mapping of fact column to silver column for each source system.
_FACT_SOURCES = {
    GL: {
        "posting_date": "posting_date",
        "gl_transaction_code": "transaction_code",
        "gl_account_num": "account",
        "gl_amount_dr": "amount_dr",
        "gl_amount_cr": "amount_cr",
        "gl_deposit_reversal": "is_deposit_reversal",
    },
    SL: {
        "posting_date": "transaction_posting_date",
        "sl_transaction_code": "transaction_type_code",
        "sl_amount_dr": "sl_amount_dr",
        "sl_amount_cr": "sl_amount_cr",
        "sl_deposit_reversal": "transaction_reversal_flag",
    },
}


def deposit_scope(journal: DataFrame, settings: Settings) -> DataFrame:
    """Return journal lines with a deposit transaction code, regardless of account."""
    return journal.filter(is_deposit_line(settings))


def filter_by_account_kind(
    journal: DataFrame, accounts: DataFrame, kinds: Collection[str]
) -> DataFrame:
    """Return journal lines whose account has one of the given kinds in the chart of accounts."""
    selected_accounts = accounts.filter(F.col("account_kind").isin(*kinds)).select(
        F.col("account").alias("chosen")
    )
    return journal.join(
        selected_accounts, fold("account") == F.col("chosen"), "left_semi"
    )


def align_movements(silver: DataFrame, source: str, *extra_columns: str) -> DataFrame:
    """Conform silver `GL` or `SL` rows to the fact schema, leaving the other source's columns null."""
    source_exprs = {**_FACT_SOURCES[source], "source_system": f"'{source}'"}
    columns = [
        f"CAST({source_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in FACT_DEPOSITS_MOVEMENT.schema
    ]
    return silver.selectExpr(*columns, *extra_columns)


def union_movements(
    journal: DataFrame, subledger: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union silver journal lines and silver subledger rows, keeping duplicates."""
    return align_movements(journal, GL, *extra_columns).unionByName(
        align_movements(subledger, SL, *extra_columns)
    )


def fact_deposits_movement(
    journal: DataFrame, subledger: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Union the silver journal's deposit lines with the full silver subledger, tagging each row with its source."""
    return union_movements(deposit_scope(journal, settings), subledger, *extra_columns)


def coalesce_sides(fact: DataFrame) -> DataFrame:
    """Coalesce the GL and SL code, amount and reversal columns into common columns, normalizing the code."""
    return fact.select(
        "posting_date",
        fold(F.coalesce("gl_transaction_code", "sl_transaction_code")).alias(
            "transaction_code"
        ),
        "source_system",
        F.col("gl_account_num").alias("account"),
        F.coalesce("gl_amount_dr", "sl_amount_dr").alias("amount_dr"),
        F.coalesce("gl_amount_cr", "sl_amount_cr").alias("amount_cr"),
        F.coalesce("gl_deposit_reversal", "sl_deposit_reversal").alias(
            "deposit_reversal"
        ),
    )


def fact_by_base_code(
    journal: DataFrame, wide_subledger: DataFrame, settings: Settings
) -> DataFrame:
    """Union deposit lines and wide subledger totals, using the base transaction code (without the reversal digit)."""
    ledger = deposit_scope(journal, settings).select(
        "posting_date",
        drop_last_character(fold("transaction_code")).alias("transaction_code"),
        F.lit(GL).alias("source_system"),
        F.col("amount_dr").alias("gl_amount_dr"),
        F.col("amount_cr").alias("gl_amount_cr"),
        F.col("is_deposit_reversal").alias("gl_deposit_reversal"),
    )
    subledger = wide_subledger.select(
        F.col("transaction_posting_date").alias("posting_date"),
        "transaction_code",
        F.lit(SL).alias("source_system"),
        F.col("total_amount_dr").alias("sl_amount_dr"),
        F.col("total_amount_cr").alias("sl_amount_cr"),
        F.col("reversal_flag_0").alias("sl_not_reversal_amount"),
        F.col("reversal_flag_1").alias("sl_reversal_amount"),
    )
    return ledger.unionByName(subledger, allowMissingColumns=True)
