"""Jobs that write a single table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.operators import codes, standardization, subledger
from evenbooks.plans.layers import DIMENSION
from evenbooks.settings import Settings
from evenbooks.sources.layouts import GL_LAYOUT, SL_LAYOUT, Layout
from evenbooks.sources.lines import read_lines
from evenbooks.sources.records import (
    get_rejected_records,
    parse_records,
    split_fields,
    store_records,
)
from evenbooks.sources.store import TableStore

REJECTS = "rejects"
STANDARD_JOURNAL = "gl_standardized"
STANDARD_COLUMNS = (
    "account",
    "document_number",
    "document_type",
    "document_date",
    "posting_date",
    "amount_in_local_currency",
    "local_currency",
    "transaction_code",
)
BY_REVERSAL_CLASS = "sl_by_reversal_class"


def ingest_csv(store: TableStore, folders: Sequence[str], layout: Layout) -> DataFrame:
    """Load all files of one layout and return the valid records, each with its `file_name`.

    The table name is `layout.fields.name`. Invalid records go to `<table>_rejects`.
    """
    table = layout.fields.name
    records = parse_records(read_lines(store.spark, folders), layout)
    with store.transaction() as draft:
        store_records(draft, table, records, ["file_name", *layout.fields.columns])
    return draft.read(table)


def ingest_rejects(
    store: TableStore, gl_folders: Sequence[str], sl_folders: Sequence[str]
) -> DataFrame:
    """Validate ledger and subledger files without loading them, and write the rejected lines."""
    gl_rejects = get_rejected_records(read_lines(store.spark, gl_folders), GL_LAYOUT)
    sl_rejects = get_rejected_records(read_lines(store.spark, sl_folders), SL_LAYOUT)
    return store.full_refresh(REJECTS, gl_rejects.union(sl_rejects).hint("rebalance"))


def standardize_journal(
    store: TableStore, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Load ledger file lines, accepting multiple date formats, unnormalized codes and any field length.

    Records that are malformed, use another currency or have no posting date go to the rejects table.
    """
    records = standardization.standardize_fields(
        split_fields(lines, GL_LAYOUT), settings
    ).withColumns(
        {
            "reason": F.when(F.col("well_formed"), F.col("reason")).otherwise("shape"),
            "layout": F.lit(GL_LAYOUT.name),
        }
    )
    with store.transaction() as draft:
        store_records(draft, STANDARD_JOURNAL, records, STANDARD_COLUMNS)
    return draft.read(STANDARD_JOURNAL)


def separate_reversals(store: TableStore, raw_subledger: DataFrame) -> DataFrame:
    """Write the subledger partitioned by reversal class: 'normal', 'reversal' or 'invalid'."""
    classified_rows = subledger.classify_reversals(raw_subledger)
    return store.full_refresh(
        BY_REVERSAL_CLASS, classified_rows, part=F.col("reversal_class")
    )


def upsert_code_dimension(
    store: TableStore, journal: DataFrame, subledger_rows: DataFrame, settings: Settings
) -> DataFrame:
    """Upsert the codes from one period's silver rows into the dimension table and return it.

    The whole table is rewritten because `is_active` may change on any row.
    """
    period_codes = codes.dim_transaction_codes(journal, subledger_rows, settings)
    with store.transaction() as draft:
        existing_codes = (
            draft.read(DIMENSION)
            if DIMENSION in draft.tables
            else period_codes.limit(0)
        )
        draft.replace(DIMENSION, codes.merge_codes(existing_codes, period_codes))
    return draft.read(DIMENSION)
