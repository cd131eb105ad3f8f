"""Streaming ingestion of ledger export files."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from evenbooks.functions.money import debit_credit_totals, total
from evenbooks.operators.cleansing import cleanse_journal_with_rejects
from evenbooks.plans.layers import QUARANTINE, store_cleansed
from evenbooks.schemas import TEXT, TOTAL, Declaration
from evenbooks.settings import Settings
from evenbooks.sources.layouts import GL_LAYOUT
from evenbooks.sources.records import parse_records, rejects_table_name, store_records
from evenbooks.sources.store import Draft, TableStore
from evenbooks.sources.upsert import upsert
from evenbooks.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    create_if_missing,
    start,
)

BRONZE_TABLE = "bronze_gl"
SILVER_TABLE = "silver_gl"
LOAD_LOG_TABLE = "load_log"

_OUTCOMES = ("rejected", "quarantined", "loaded")
_COUNTS = ("records", *_OUTCOMES)
_TOTALS = ("total_dr", "total_cr")
_LOAD_LOG_SCHEMA = Declaration(
    LOAD_LOG_TABLE,
    {"file_name": TEXT}
    | dict.fromkeys(_COUNTS, LongType())
    | dict.fromkeys(_TOTALS, TOTAL),
)


def stream_gl_files(
    lines_df: DataFrame,
    store: TableStore,
    settings: Settings,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append records from `stream_lines` to the bronze and silver tables, and log load metrics per file.

    Malformed records go to `bronze_gl_rejects`, and lines that fail cleansing go to `gl_quarantine`.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        partition = uuid.uuid4().hex
        store_records(
            draft,
            BRONZE_TABLE,
            batch_df,
            ["file_name", *GL_LAYOUT.fields.columns],
            part=partition,
            replacing=(),
        )
        cleansed_df = cleanse_journal_with_rejects(
            draft.read(BRONZE_TABLE, [partition]),
            settings,
            source_file=F.col("file_name"),
        )
        store_cleansed(
            draft, SILVER_TABLE, cleansed_df, "file_name", part=partition, replacing=()
        )
        entries = _build_log_entries(
            *[
                draft.read(table, [partition])
                for table in (
                    rejects_table_name(BRONZE_TABLE),
                    QUARANTINE,
                    SILVER_TABLE,
                )
            ]
        )
        upsert(draft, LOAD_LOG_TABLE, entries, ["file_name"], _merge_log_entries)

    create_if_missing(store, LOAD_LOG_TABLE, _LOAD_LOG_SCHEMA.schema)
    return start(
        LOAD_LOG_TABLE,
        parse_records(lines_df, GL_LAYOUT),
        store,
        process_batch,
        trigger,
    )


def _build_log_entries(
    rejected_df: DataFrame, quarantined_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    outcomes_df = loaded_df.select(
        "file_name", F.lit("loaded").alias("outcome"), "amount_dr", "amount_cr"
    )
    for outcome, df in (("rejected", rejected_df), ("quarantined", quarantined_df)):
        invalid_df = df.select("file_name", F.lit(outcome).alias("outcome"))
        outcomes_df = outcomes_df.unionByName(invalid_df, allowMissingColumns=True)
    return outcomes_df.groupBy("file_name").agg(
        F.count("*").alias("records"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in _OUTCOMES
        ],
        *debit_credit_totals(),
    )


def _merge_log_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in _COUNTS],
        *[total(name).alias(name) for name in _TOTALS],
    )
