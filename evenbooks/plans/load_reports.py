"""Post-load metrics for each layer, computed from the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.dates import month_start
from evenbooks.functions.money import debit_credit_totals, total
from evenbooks.operators.movements import coalesce_sides
from evenbooks.plans.layers import DIMENSION, FACT, JOURNAL, SUBLEDGER
from evenbooks.sources.records import rejects_table_name
from evenbooks.sources.store import Snapshot


def bronze_report(bronze: Snapshot) -> DataFrame:
    """Report the file count, loaded and rejected row counts, and posting date range per raw table."""

    def summarize_table(table: str, date_column: str) -> DataFrame:
        loaded = bronze.read(table).select(F.lit(True).alias("loaded"), date_column)
        rejected = bronze.read(rejects_table_name(table)).select(
            F.lit(False).alias("loaded")
        )
        return loaded.unionByName(rejected, allowMissingColumns=True).agg(
            _table_name("bronze", table),
            F.lit(bronze.notes["files"][table]).cast("long").alias("files"),
            F.count_if("loaded").alias("rows_loaded"),
            F.count_if(~F.col("loaded")).alias("rows_rejected"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )

    return summarize_table(JOURNAL, "posting_date").union(
        summarize_table(SUBLEDGER, "transaction_posting_date")
    )


def silver_report(silver: Snapshot) -> DataFrame:
    """Report row counts, reversal counts, and debit and credit totals per cleansed table and month."""

    def summarize_table(
        table: str,
        date_column: str,
        reversal_column: str,
        debit_column: str,
        credit_column: str,
    ) -> DataFrame:
        by_month = silver.read(table).groupBy(
            _table_name("silver", table),
            month_start(date_column).alias("posting_month"),
        )
        return by_month.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(reversal_column) == "Reversal").alias("reversal_rows"),
            total(debit_column).alias("total_dr"),
            total(credit_column).alias("total_cr"),
        )

    return summarize_table(
        JOURNAL, "posting_date", "is_deposit_reversal", "amount_dr", "amount_cr"
    ).union(
        summarize_table(
            SUBLEDGER,
            "transaction_posting_date",
            "transaction_reversal_flag",
            "sl_amount_dr",
            "sl_amount_cr",
        )
    )


def gold_report(gold: Snapshot) -> DataFrame:
    """Report row and distinct code counts per gold table and source, plus amount totals for the fact table."""
    counts = [
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_code").alias("codes"),
    ]
    fact = coalesce_sides(gold.read(FACT)).groupBy(
        _table_name("gold", FACT), "source_system"
    )
    dimension = gold.read(DIMENSION).groupBy(
        _table_name("gold", DIMENSION), "source_system"
    )
    return fact.agg(*counts, *debit_credit_totals()).unionByName(
        dimension.agg(*counts), allowMissingColumns=True
    )


def monthly_movements(gold: Snapshot) -> DataFrame:
    """Aggregate the fact table's row count, debits and credits by month and source."""
    by_month = coalesce_sides(gold.read(FACT)).groupBy(
        month_start("posting_date").alias("posting_month"), "source_system"
    )
    return by_month.agg(F.count("*").alias("row_count"), *debit_credit_totals())


def _table_name(layer: str, table: str) -> Column:
    return F.lit(f"{layer}.{table}").alias("table_name")
