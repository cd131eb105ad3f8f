"""Distinguish real deposit variances from those caused, distorted or hidden by data quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.logic import first_matching_label
from evenbooks.functions.text import tidy
from evenbooks.operators.deposits import RECON_KEY
from evenbooks.operators.status import MATCHED
from evenbooks.scratch import materialize_as_table


def compare_reconciliations(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Classify how cleansing affected each date and code that is an exception in either reconciliation."""
    versions = [
        recon.select(
            *RECON_KEY,
            F.struct("status", "variance", "variance_dr", "variance_cr").alias(name),
        )
        for name, recon in (("raw", raw), ("clean", clean))
    ]
    in_raw, in_clean = (
        F.coalesce(f"{name}.status", F.lit(MATCHED)) != MATCHED
        for name in ("raw", "clean")
    )
    cases = {
        "ARTIFACT": ~in_clean,
        "HIDDEN": ~in_raw,
        "REAL": F.col("raw") == F.col("clean"),
    }
    columns = [
        F.col(name)[key].alias(f"{key}_{name}")
        for name in ("raw", "clean")
        for key in ("status", "variance")
    ]
    exceptions = (
        versions[0].join(versions[1], list(RECON_KEY), "full").filter(in_raw | in_clean)
    )
    return exceptions.select(
        *RECON_KEY,
        *columns,
        first_matching_label(cases, otherwise="DISTORTED").alias("finding"),
    )


def clean_raw_rows(
    rows: DataFrame, code_col: str, currency: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate raw rows, filter to `currency` if given and normalize `code_col`. Return (cleaned, removed).

    Each removed row appears once, unmodified, with its `reason` and the number of `copies` dropped.
    """
    row_counts = materialize_as_table(rows.groupBy(*rows.columns).count())
    in_scope = tidy("local_currency").eqNullSafe(currency) if currency else F.lit(True)
    removed = row_counts.select(
        *rows.columns,
        F.when(in_scope, "repeated row").otherwise("other currency").alias("reason"),
        (F.col("count") - in_scope.cast("int")).alias("copies"),
    )
    return row_counts.filter(in_scope).drop("count").withColumn(
        code_col, tidy(code_col)
    ), removed.filter("copies > 0")
