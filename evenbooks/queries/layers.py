"""Queries for the silver and gold tables, and the jobs that load and validate them."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks import schemas
from evenbooks.operators import (
    cleansing,
    codes,
    conformance,
    controls,
    enrichment,
    movements,
    standardization,
    subledger,
)
from evenbooks.plans import layers, load_reports, single_tables
from evenbooks.queries.books import SourceTables
from evenbooks.scratch import materialize, new_scratch_path
from evenbooks.sources.tables import table_path


def silver_gl(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleansed journal with status and type labels, debits, credits, and period and reversal flags."""
    return SourceTables(spark, folder, prefixes=True, types=True).journal


def silver_sl(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleansed subledger: valid rows with debits, credits and codes that include the reversal digit."""
    return SourceTables(spark, folder).subledger


def gl_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the journal lines rejected by cleansing, so that no amounts are silently dropped."""
    sources = SourceTables(spark, folder)
    rejected_lines = cleansing.gl_quarantine(sources.raw_journal).hint("rebalance")
    return sources.new_store("quarantine").full_refresh(
        layers.QUARANTINE, rejected_lines
    )


def fact_deposits_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Union the ledger's deposit lines with all subledger rows, tagging each row with its source."""
    return SourceTables(spark, folder, prefixes=True).fact


def dim_transaction_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each deposit code with its base code, reversal label and the sources that use it."""
    sources = SourceTables(spark, folder, prefixes=True)
    return codes.dim_transaction_codes(
        sources.journal, sources.subledger, sources.settings
    )


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Load a silver layer from the raw tables and report row counts and amount totals per month."""
    sources = SourceTables(spark, folder, prefixes=True, types=True)
    warehouse = layers.Warehouse(spark, new_scratch_path(spark, "warehouse"))
    layers.load_silver(
        warehouse, sources.settings, bronze=(sources.raw_journal, sources.raw_subledger)
    )
    return load_reports.silver_report(warehouse.silver.snapshot())


def load_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Load a gold layer from the cleansed tables and report row counts, code counts and amount totals per source."""
    sources = SourceTables(spark, folder, prefixes=True)
    warehouse = layers.Warehouse(spark, new_scratch_path(spark, "warehouse"))
    layers.load_gold(
        warehouse, sources.settings, silver=(sources.journal, sources.subledger)
    )
    return load_reports.gold_report(warehouse.gold.snapshot())


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and validate both sources' row counts and amounts at each stage from bronze to reconciliation."""
    sources = SourceTables(spark, folder, prefixes=True)
    return controls.control_totals(
        sources.raw_journal, sources.raw_subledger, sources.settings
    )


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw and fact table schemas and return values that exceed their length limit."""
    gl_violations, sl_violations = (
        conformance.overlong_values(
            spark.read.parquet(table_path(folder, schema)), schema
        )
        for schema in (schemas.GL_JOURNAL, schemas.SL_AGGREGATES)
    )
    fact_violations = conformance.overlong_values(
        SourceTables(spark, folder, prefixes=True).fact, schemas.FACT_DEPOSITS_MOVEMENT
    )
    return gl_violations.union(sl_violations).union(fact_violations)


def dim_codes_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the code dimension after loading the first half of the year and upserting the second."""
    sources = SourceTables(spark, folder, prefixes=True)
    store = sources.new_store("dimension")
    mid_year = sources.settings.run_time.replace(month=6, day=30)

    def upsert_half_year(run_time: datetime, first_half: bool) -> DataFrame:
        gl_rows, sl_rows = (
            df.filter((F.col(date_column) <= mid_year.date()) == first_half)
            for df, date_column in (
                (sources.journal, "posting_date"),
                (sources.subledger, "transaction_posting_date"),
            )
        )
        return single_tables.upsert_code_dimension(
            store, gl_rows, sl_rows, replace(sources.settings, run_time=run_time)
        )

    upsert_half_year(mid_year, first_half=True)
    return upsert_half_year(sources.settings.run_time, first_half=False)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Generate stable integer surrogate keys for reconciliation rows, transaction codes and accounts."""
    sources = SourceTables(spark, folder, prefixes=True)
    # The dimension has the same codes as the reconciliation, so one scan of the source tables covers both.
    recon_keys = materialize(
        sources.deposits_recon.select("transaction_code", "posting_date")
    )
    null_date = F.lit(None).cast(schemas.DATE)
    entities = (
        recon_keys.select(F.lit("recon"), "transaction_code", "posting_date")
        .union(
            recon_keys.select(
                F.lit("transaction"), "transaction_code", null_date
            ).distinct()
        )
        .union(sources.accounts.select(F.lit("account"), "account", null_date))
        .toDF("entity", "natural_key", "posting_date")
    )
    return enrichment.add_surrogate_keys(entities, entities.columns)


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the raw journal and count the occurrences of each row."""
    return standardization.dedupe_rows(SourceTables(spark, folder).raw_journal)


def resolve_null_amounts(
    spark: SparkSession, folder: str, policy: str = "zero"
) -> DataFrame:
    """Resolve null amounts in both cleansed tables (zero-filled by default) and flag rows that had no amount."""
    sources = SourceTables(spark, folder)
    movement_rows = movements.union_movements(
        sources.journal, sources.subledger
    ).select(
        "source_system",
        "posting_date",
        F.coalesce("gl_transaction_code", "sl_transaction_code").alias(
            "transaction_code"
        ),
        F.col("gl_account_num").alias("account"),
        *[
            F.coalesce(f"gl_{name}", f"sl_{name}").alias(name)
            for name in ("amount_dr", "amount_cr")
        ],
    )
    return standardization.resolve_null_amounts(movement_rows, policy)


def enrich_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich cleansed journal lines with account name, branch and transaction category."""
    sources = SourceTables(spark, folder, prefixes=True)
    profit_centers = sources.table(schemas.PROFIT_CENTERS)
    return enrichment.enrich_labels(
        sources.journal, sources.accounts, profit_centers, sources.settings
    ).select(
        "document_number",
        "posting_date",
        "account",
        "account_label",
        "account_kind",
        "profit_center",
        "branch",
        "transaction_code",
        "category",
        "amount_dr",
        "amount_cr",
    )


def gl_doc_reversal(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleansed lines with their signed amount and the document and transaction code reversal flags."""
    sources = SourceTables(spark, folder, prefixes=True, types=True)
    return (
        cleansing.filter_valid_lines(sources.raw_journal)
        .transform(cleansing.gl_doc_type_upper)
        .transform(cleansing.gl_doc_reversal, sources.settings)
        .transform(cleansing.gl_deposit_reversal, sources.settings)
        .select(
            "document_number",
            "document_type",
            "account",
            "posting_date",
            "transaction_code",
            "amount",
            "is_reversal",
            "is_deposit_reversal",
        )
    )


def separate_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw subledger to normal, reversal and invalid partitions, and return all rows."""
    sources = SourceTables(spark, folder)
    return single_tables.separate_reversals(
        sources.new_store("reversals"), sources.raw_subledger
    )


def sl_daily_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the subledger to one row per day and code, with debit, credit, original and reversed totals."""
    return subledger.sl_daily_wide(SourceTables(spark, folder).raw_subledger)


def sl_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid rows of the pivoted subledger, flagging whether debits equal credits."""
    return subledger.sl_balance_check(
        sl_daily_wide(spark, folder), SourceTables(spark, folder).settings
    )


def fact_by_base_code(spark: SparkSession, folder: str) -> DataFrame:
    """Combine ledger lines and pivoted subledger totals by base code in the temp view `fact_by_base_code`."""
    sources = SourceTables(spark, folder, prefixes=True)
    fact = movements.fact_by_base_code(
        sources.journal, sl_balance_check(spark, folder), sources.settings
    )
    fact.createOrReplaceTempView("fact_by_base_code")
    return spark.table("fact_by_base_code")
