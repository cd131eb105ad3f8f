"""Reports that cover both the deposit and bank reconciliations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.dates import explode_date_range
from evenbooks.functions.logic import first_matching_label
from evenbooks.operators.bank import BANK_ACCOUNT_KIND
from evenbooks.operators.deposits import gross_variance
from evenbooks.operators.movements import GL
from evenbooks.operators.skew import rank_descending
from evenbooks.operators.status import GL_ONLY, is_exception
from evenbooks.settings import Settings

DEPOSITS, BANK = "DEPOSITS", "BANK"


def report_exceptions(deposit_recon: DataFrame, bank_recon: DataFrame) -> DataFrame:
    """Return the unmatched rows of both reconciliations, ranked and sorted by descending variance magnitude."""
    bank_exceptions = bank_recon.filter(is_exception()).select(
        F.lit(BANK).alias("recon"),
        "posting_date",
        "account",
        F.col("reference").alias("item"),
        "line_id",
        "document_number",
        "status",
        "variance",
        F.abs("variance").alias("magnitude"),
    )
    deposit_exceptions = deposit_recon.filter(is_exception()).select(
        F.lit(DEPOSITS).alias("recon"),
        "posting_date",
        F.col("transaction_code").alias("item"),
        "status",
        "variance",
        gross_variance().alias("magnitude"),
    )
    exceptions = bank_exceptions.unionByName(
        deposit_exceptions, allowMissingColumns=True
    )
    return rank_descending(exceptions, "magnitude", "exception_rank")


def source_coverage_calendar(
    fact: DataFrame,
    statement: DataFrame,
    bank_ledger: DataFrame,
    accounts: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Report daily GL and source data coverage over the run's year, for deposits and for each bank account."""
    scope_keys = ["recon", "account"]
    date_column = "calendar_date"
    deposit_columns = [
        F.lit(DEPOSITS).alias("recon"),
        F.lit(None).cast("string").alias("account"),
    ]
    bank_columns = [F.lit(BANK).alias("recon"), "account"]
    scopes = (
        accounts.filter(F.col("account_kind") == BANK_ACCOUNT_KIND)
        .select(*bank_columns)
        .union(
            accounts.sparkSession.range(0, 1, numPartitions=1).select(*deposit_columns)
        )
    )
    # Date spine rows count toward neither side and ensure that days without data still appear in the output.
    combined = (
        scopes.select(
            *scope_keys,
            explode_date_range(settings.year_start, settings.year_end).alias(
                date_column
            )
        )
        .withColumn("is_ledger", F.lit(None).cast("boolean"))
        .union(
            fact.select(*deposit_columns, "posting_date", F.col("source_system") == GL)
        )
        .union(bank_ledger.select(*bank_columns, "posting_date", F.lit(True)))
        .union(statement.select(*bank_columns, "posting_date", F.lit(False)))
    )
    daily_counts = combined.groupBy(*scope_keys, date_column).agg(
        F.count_if("is_ledger").alias("gl_rows"),
        F.count_if(~F.col("is_ledger")).alias("source_rows"),
        F.bool_or(F.isnull("is_ledger")).alias("in_calendar"),
    )
    has_gl = F.col("gl_rows") > 0
    has_source = F.col("source_rows") > 0
    status = first_matching_label(
        {"BOTH": has_gl & has_source, GL_ONLY: has_gl, "SOURCE ONLY": has_source},
        "EMPTY",
    )
    last_source_date = F.max(F.when(has_source, F.col(date_column))).over(
        Window.partitionBy(*scope_keys).orderBy(date_column)
    )
    return (
        daily_counts.filter("in_calendar")
        .drop("in_calendar")
        .withColumns({"status": status, "last_source_date": last_source_date})
    )
