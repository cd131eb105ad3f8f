"""Processing for the row-level subledger feed, which contains every version of every posting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.logic import first_matching_label
from evenbooks.functions.money import total
from evenbooks.functions.text import fold, tidy
from evenbooks.operators.cleansing import silver_sl
from evenbooks.operators.movements import deposit_scope
from evenbooks.operators.status import GL_ONLY, MATCHED, SL_ONLY, VARIANCE, matched_if
from evenbooks.settings import Settings


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each posting. Partial aggregation deduplicates resent rows before the shuffle."""
    version = F.struct(*[name for name in feed.columns if name != "posting_id"])
    latest_df = feed.groupBy("posting_id").agg(
        F.max_by(version, "updated_at").alias("version")
    )
    return latest_df.select("posting_id", "version.*")


def build_silver_postings(feed: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest postings, cleansed with the same rules as the subledger's daily totals."""
    latest_df = get_latest_versions(feed.drop("booked_at"))
    return silver_sl(
        latest_df.withColumnRenamed("transaction_amount", "transaction_total_amount"),
        settings,
    )


def recon_deposit_postings(
    journal: DataFrame, postings: DataFrame, settings: Settings
) -> DataFrame:
    """Reconcile the silver journal with the output of `build_silver_postings` by transaction code and reference."""
    ledger = deposit_scope(journal, settings).select(
        fold("transaction_code").alias("transaction_code"),
        tidy("reference_key_3").alias("reference"),
        F.col("posting_date").alias("gl_date"),
        F.negative("amount_dr").alias("variance_dr"),
        F.negative("amount_cr").alias("variance_cr"),
    )
    subledger = postings.select(
        fold("transaction_type_code").alias("transaction_code"),
        tidy("transaction_reference").alias("reference"),
        F.col("transaction_posting_date").alias("sl_date"),
        F.col("sl_amount_dr").alias("variance_dr"),
        F.col("sl_amount_cr").alias("variance_cr"),
    )
    status_conditions = {
        "NO REFERENCE": F.isnull("reference"),
        SL_ONLY: F.col("gl_rows") == 0,
        GL_ONLY: F.col("sl_rows") == 0,
        VARIANCE: (F.col("variance_dr") != 0) | (F.col("variance_cr") != 0),
        "TIMING": F.col("gl_date") != F.col("sl_date"),
    }
    return (
        ledger.unionByName(subledger, allowMissingColumns=True)
        .groupBy("transaction_code", "reference")
        .agg(
            F.count("gl_date").alias("gl_rows"),
            F.count("sl_date").alias("sl_rows"),
            F.min("gl_date").alias("gl_date"),
            F.min("sl_date").alias("sl_date"),
            total("variance_dr").alias("variance_dr"),
            total("variance_cr").alias("variance_cr"),
        )
        .withColumn(
            "status", first_matching_label(status_conditions, otherwise=MATCHED)
        )
    )


def feed_export_tieout(postings: DataFrame, export: DataFrame) -> DataFrame:
    """Reconcile the output of `build_silver_postings` with the silver daily export by day and code."""
    combined_df = _tieout_side(postings, "feed").unionByName(
        _tieout_side(export, "export"), allowMissingColumns=True
    )
    totals = combined_df.groupBy("posting_date", "transaction_code").agg(
        *[F.count(name).alias(name) for name in ("feed_rows", "export_rows")],
        *[
            total(name).alias(name)
            for name in ("feed_dr", "feed_cr", "export_dr", "export_cr")
        ],
    )
    return totals.withColumn("status", _tieout_status())


def _tieout_side(silver_df: DataFrame, side: str) -> DataFrame:
    return silver_df.select(
        F.col("transaction_posting_date").alias("posting_date"),
        fold("transaction_type_code").alias("transaction_code"),
        F.lit(1).alias(f"{side}_rows"),
        F.col("sl_amount_dr").alias(f"{side}_dr"),
        F.col("sl_amount_cr").alias(f"{side}_cr"),
    )


def _tieout_status() -> Column:
    one_sided_conditions = {
        "FEED ONLY": F.col("export_rows") == 0,
        "EXPORT ONLY": F.col("feed_rows") == 0,
    }
    amounts_match = (F.col("feed_dr") == F.col("export_dr")) & (
        F.col("feed_cr") == F.col("export_cr")
    )
    return first_matching_label(
        one_sided_conditions, otherwise=matched_if(amounts_match)
    )
