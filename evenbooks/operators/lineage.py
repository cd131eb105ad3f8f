"""Row-level lineage from each source file line to its reconciliation row, or to the step that excluded it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.logic import first_matching_label
from evenbooks.functions.text import fold
from evenbooks.operators import cleansing
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.settings import Settings
from evenbooks.sources.archive import archived_lines
from evenbooks.sources.layouts import GL_LAYOUT, SL_LAYOUT
from evenbooks.sources.records import parse_records

RECONCILED = "RECONCILED"

_LINE_COLUMNS = ("file_name", "line_no", "layout", "delivered_at", "line_text")


def trace_line_outcomes(archive: DataFrame, settings: Settings) -> DataFrame:
    """Return each raw ledger and subledger line with its outcome (`fate`) and, if reconciled, its movement."""
    lines = archive.filter(F.col("layout").isin(GL_LAYOUT.name, SL_LAYOUT.name))
    latest_df = broadcast_if_small(
        lines.groupBy("layout", "file_month").agg(F.max("delivered_at").alias("latest"))
    )
    skip_conditions = {
        "SUPERSEDED": F.col("delivered_at") < F.col("latest"),
        "SKIPPED": (F.col("line_no") == 1) | F.col("line_text").isin("", "\r"),
    }
    lines = lines.join(latest_df, ["layout", "file_month"]).select(
        *_LINE_COLUMNS, first_matching_label(skip_conditions).alias("fate")
    )
    lines_to_parse = lines.filter(F.isnull("fate")).withColumn(
        "line", F.struct(*_LINE_COLUMNS)
    )
    journal, subledger = (
        parse_records(archived_lines(lines_to_parse, layout), layout).withColumnRenamed(
            "reason", "rejection"
        )
        for layout in (GL_LAYOUT, SL_LAYOUT)
    )

    is_out_of_scope = ~cleansing.is_deposit_line(settings).eqNullSafe(True)
    journal = _with_outcome(
        cleansing.validate_journal(journal),
        {"REFUSED": F.isnotnull("reason"), "OUT OF SCOPE": is_out_of_scope},
        F.coalesce("rejection", "reason"),
    )
    column_mapping = {
        "transaction_posting_date": "posting_date",
        "transaction_type_code": "transaction_code",
    }
    column_mapping |= {"sl_amount_dr": "amount_dr", "sl_amount_cr": "amount_cr"}
    subledger = subledger.withColumn(
        "is_valid", cleansing.is_valid_subledger_row(settings)
    )
    subledger = cleansing.sl_split_dr_cr(
        cleansing.sl_code_suffix(subledger)
    ).withColumnsRenamed(column_mapping)
    subledger = _with_outcome(
        subledger, {"REFUSED": ~F.col("is_valid")}, F.col("rejection")
    )
    return journal.union(subledger).unionByName(
        lines.dropna(subset="fate"), allowMissingColumns=True
    )


def _with_outcome(
    records: DataFrame, exclusions: dict[str, Column], reason: Column
) -> DataFrame:
    outcome = first_matching_label(
        {"REJECTED": F.isnotnull("rejection"), **exclusions}, otherwise=RECONCILED
    )
    movement_columns = ("posting_date", "transaction_code", "amount_dr", "amount_cr")
    return records.withColumns(
        {"fate": outcome, "transaction_code": fold("transaction_code")}
    ).select(
        "line.*",
        "fate",
        reason.alias("reason"),
        *[
            F.when(F.col("fate") == RECONCILED, F.col(name)).alias(name)
            for name in movement_columns
        ],
    )
