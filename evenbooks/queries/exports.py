"""Audits of the archived export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.operators import cleansing, enrichment, movements, restatements
from evenbooks.plans import assurance
from evenbooks.plans.single_tables import standardize_journal
from evenbooks.queries.books import SourceTables
from evenbooks.sources.archive import (
    archived_deliveries,
    archived_lines,
    current_files,
    versioned_files,
)
from evenbooks.sources.layouts import GL_LAYOUT, SL_LAYOUT
from evenbooks.sources.records import get_valid_records


def technical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid ledger records with audit columns: load date, row ID, source file and validity."""
    sources = SourceTables(spark, folder)
    records = get_valid_records(
        archived_lines(sources.archive, GL_LAYOUT), GL_LAYOUT, "file_name"
    )
    return enrichment.technical_columns(records, sources.settings)


def standardize_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the current ledger exports: parse mixed date formats, keep one currency and normalize codes."""
    sources = SourceTables(spark, folder)
    lines = archived_lines(current_files(sources.archive), GL_LAYOUT)
    return standardize_journal(
        sources.new_store("standardized"), lines, sources.settings
    )


def line_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each delivered ledger and subledger line to its reconciliation row or the stage that dropped it."""
    sources = SourceTables(spark, folder, prefixes=True)
    return assurance.line_lineage(
        sources.new_store("lineage"), sources.archive, sources.settings
    )


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines added or removed by each redelivered monthly file."""
    archive = SourceTables(spark, folder).archive
    return restatements.delivery_changes(
        archived_lines(archive), archived_deliveries(archive)
    )


def recon_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how deliveries since the last close changed the reconciliation for closed months."""
    sources = SourceTables(spark, folder, prefixes=True)
    files = versioned_files(sources.archive, sources.last_close)
    version_columns = ("before", "after")
    journal, subledger = (
        cleanse(
            get_valid_records(archived_lines(files, layout), layout, *version_columns),
            sources.settings,
        )
        for layout, cleanse in (
            (GL_LAYOUT, cleansing.silver_gl),
            (SL_LAYOUT, cleansing.silver_sl),
        )
    )
    fact = movements.fact_deposits_movement(
        journal, subledger, sources.settings, *version_columns
    )
    return restatements.recon_restatement(
        fact.filter(F.col("posting_date") < sources.month_start)
    )
