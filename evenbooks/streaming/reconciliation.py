"""Streaming reconciliation of two sources that arrive independently.

Both jobs aggregate over the union of their sources. This avoids a stream-stream join and makes the result
independent of which source arrives first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenbooks.concurrency import run_in_parallel
from evenbooks.operators import bank, cleansing, deposits, movements
from evenbooks.plans.layers import QUARANTINE, RECON
from evenbooks.scratch import materialize
from evenbooks.settings import Settings
from evenbooks.sources.store import Draft, TableStore
from evenbooks.sources.upsert import upsert
from evenbooks.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    create_if_missing,
    start,
)

OPEN_ITEMS_TABLE = "open_bank_items"
REJECTED_LINES_TABLE = "refused_bank_lines"

_ITEM_KEY = ("posting_date", "account", "reference", "amount")
_OPEN_COUNT_COLUMNS = ("open_statement_lines", "open_gl_lines")


def stream_recon_deposits(
    raw_journal_df: DataFrame,
    raw_subledger_df: DataFrame,
    store: TableStore,
    settings: Settings,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain `recon_deposits` from two raw streams. Rejected journal lines go to `gl_quarantine`."""
    is_rejected = F.isnotnull("reason")
    journal_df = (
        cleansing.cleanse_journal_with_rejects(raw_journal_df, settings)
        .filter(is_rejected | cleansing.is_deposit_line(settings))
        .withColumn(
            "refused", F.when(is_rejected, F.struct(*raw_journal_df.columns, "reason"))
        )
    )
    subledger_df = movements.align_movements(
        cleansing.silver_sl(raw_subledger_df, settings), movements.SL
    )
    movements_df = movements.align_movements(
        journal_df, movements.GL, "refused"
    ).unionByName(subledger_df, allowMissingColumns=True)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        changes_df = deposits.aggregate_side_totals(
            batch_df.filter(F.isnull("refused"))
        )
        run_in_parallel(
            store.spark,
            lambda: upsert(
                draft, RECON, changes_df, deposits.RECON_KEY, _merge_side_totals
            ),
            lambda: draft.append(
                QUARANTINE,
                batch_df.dropna(subset="refused").select("refused.*").hint("rebalance"),
            ),
        )

    create_if_missing(store, RECON, deposits.recon_deposits(movements_df).schema)
    return start(RECON, movements_df, store, process_batch, trigger)


def stream_bank_matching(
    statements_df: DataFrame,
    raw_journal_df: DataFrame,
    accounts_df: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain `open_bank_items`, the statement and ledger lines that are still unmatched.

    Lines are matched one-to-one on account, date, reference and amount, regardless of arrival time.
    Matched items are deleted, so the table size depends only on the open items. Invalid lines from either
    source go to `refused_bank_lines` as a `statement_line` or `journal_line` struct with the rejection reason.
    """
    ledger_df = bank.gl_bank_lines(
        cleansing.filter_valid_lines(raw_journal_df), accounts_df
    )
    lines_df = (
        bank.prepare_statement_lines(statements_df)
        .select(*_ITEM_KEY, F.lit(1), F.lit(0))
        .union(ledger_df.select(*_ITEM_KEY, F.lit(0), F.lit(1)))
        .toDF(*_ITEM_KEY, *_OPEN_COUNT_COLUMNS)
    )
    rejects_by_column = {
        "statement_line": bank.statement_quarantine(statements_df),
        "journal_line": cleansing.gl_quarantine(raw_journal_df),
    }
    for name, rejected_df in rejects_by_column.items():
        lines_df = lines_df.unionByName(
            rejected_df.select(F.struct("*").alias(name)), allowMissingColumns=True
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df, is_valid = materialize(batch_df), F.isnotnull("amount")
        run_in_parallel(
            store.spark,
            lambda: upsert(
                draft,
                OPEN_ITEMS_TABLE,
                _merge_open_items(batch_df.filter(is_valid)),
                _ITEM_KEY,
                _merge_open_items,
            ),
            lambda: draft.append(
                REJECTED_LINES_TABLE,
                batch_df.filter(~is_valid).select(*rejects_by_column).hint("rebalance"),
            ),
        )

    create_if_missing(store, OPEN_ITEMS_TABLE, _merge_open_items(lines_df).schema)
    return start(OPEN_ITEMS_TABLE, lines_df, store, process_batch, trigger)


def _merge_side_totals(rows: DataFrame) -> DataFrame:
    return deposits.with_variances(
        rows.groupBy(*deposits.RECON_KEY).agg(*deposits.side_total_sums())
    )


def _merge_open_items(items: DataFrame) -> DataFrame:
    matched_count = F.when(F.isnull("reference"), 0).otherwise(
        F.least(*map(F.sum, _OPEN_COUNT_COLUMNS))
    )
    return (
        items.groupBy("account", "posting_date", "reference", "amount")
        .agg(
            *[(F.sum(name) - matched_count).alias(name) for name in _OPEN_COUNT_COLUMNS]
        )
        .filter(F.greatest(*_OPEN_COUNT_COLUMNS) > 0)
    )
