"""Incremental jobs that process only the deliveries received since their last run.

The log of applied deliveries is committed atomically with the tables. The two therefore stay
consistent if a run is interrupted, and the next run picks up the remaining work.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.errors import ControlError
from evenbooks.functions.logic import any_of
from evenbooks.functions.text import lookup_label
from evenbooks.operators import cleansing, deposits, movements
from evenbooks.plans.layers import JOURNAL, RECON
from evenbooks.schemas import TIME
from evenbooks.settings import Settings
from evenbooks.sources.landing import Delivery, Landing
from evenbooks.sources.layouts import GL_LAYOUT, SL_LAYOUT, Layout
from evenbooks.sources.records import (
    get_valid_records,
    parse_records,
    rejects_table_name,
    store_records,
)
from evenbooks.sources.store import Draft, TableStore
from evenbooks.sources.upsert import upsert

DELIVERY_CONTRIBUTIONS = "delivery_shares"

_MEASURE_COLUMNS = (*deposits.COUNT_COLUMNS, *deposits.AMOUNT_COLUMNS)


def incremental_load(
    store: TableStore, landing: Landing, max_reject_share: float = 1.0
) -> DataFrame:
    """Load pending ledger deliveries into the journal table and return it.

    Lines have no primary key, so a delivery overwrites its month's partition and leaves the others untouched.
    If a delivery's reject rate exceeds `max_reject_share`, the run raises `ControlError` and commits nothing.
    """
    with store.transaction() as txn:
        pending = _pending(txn, landing.current(GL_LAYOUT))
        if pending or JOURNAL not in txn.tables:
            months = [delivery.file_month.isoformat() for delivery in pending]
            records = parse_records(landing.read(pending), GL_LAYOUT)
            columns = ["file_month", "delivered_at", *GL_LAYOUT.fields.columns]
            store_records(
                txn,
                JOURNAL,
                records,
                columns,
                part=F.col("file_month"),
                replacing=months,
            )
            _check_reject_rate(txn, months, max_reject_share)
            _record_deliveries(txn, pending)
    return txn.read(JOURNAL)


def recon_incremental_refresh(
    store: TableStore, landing: Landing, settings: Settings
) -> DataFrame:
    """Apply pending deliveries to the deposits reconciliation table and return it.

    The reconciliation is a sum over deliveries, and each delivery's contribution is stored. A new delivery
    adds its contribution and retracts that of the delivery it supersedes, without rereading old files.
    All pending deliveries are processed in one pass, and `last_changed_at` is set as if each had been
    applied on arrival.
    """
    with store.transaction() as txn:
        pending = _pending(
            txn, landing.deliveries(GL_LAYOUT) + landing.deliveries(SL_LAYOUT)
        )
        if pending or RECON not in txn.tables:
            contributions = _shares(landing, pending, settings)
            txn.split(
                contributions,
                F.lit(DELIVERY_CONTRIBUTIONS),
                {DELIVERY_CONTRIBUTIONS: contributions.columns},
                part=F.col("delivery"),
                replacing=(),
            )
            added_at = {delivery.label: delivery.delivered_at for delivery in pending}
            retracted_at = _record_deliveries(txn, pending)
            deltas = _compute_deltas(
                txn.read(DELIVERY_CONTRIBUTIONS, added_at | retracted_at),
                added_at,
                retracted_at,
            )
            upsert(txn, RECON, deltas, deposits.RECON_KEY, _apply_changes)
    return txn.read(RECON)


def _pending(txn: Draft, deliveries: Sequence[Delivery]) -> list[Delivery]:
    """Return the deliveries newer than the last one applied for their layout and month."""
    applied = txn.notes.get("deliveries", {})
    return [
        delivery
        for delivery in deliveries
        if delivery.label > max(applied.get(delivery.series, [""]))
    ]


def _record_deliveries(
    txn: Draft, deliveries: Sequence[Delivery]
) -> dict[str, datetime]:
    """Mark the deliveries as applied and return when each superseded delivery was replaced, keyed by label."""
    superseded_at = {}
    for delivery in deliveries:
        history = txn.notes.setdefault("deliveries", {}).setdefault(delivery.series, [])
        if history:
            superseded_at[history[-1]] = delivery.delivered_at
        history.append(delivery.label)
    return superseded_at


def _check_reject_rate(
    txn: Draft, months: Sequence[str], max_reject_rate: float
) -> None:
    if max_reject_rate >= 1:
        return
    for month in months:
        loaded, rejected = (
            txn.read(table, [month]).count()
            for table in (JOURNAL, rejects_table_name(JOURNAL))
        )
        if rejected > max_reject_rate * (loaded + rejected):
            raise ControlError(
                f"the delivery for {month} has {rejected} bad records among {loaded + rejected}"
            )


def _shares(
    landing: Landing, deliveries: Sequence[Delivery], settings: Settings
) -> DataFrame:
    """Compute each delivery's contribution per day and transaction code."""

    def read_valid_records(layout: Layout) -> DataFrame:
        lines = landing.read(
            [delivery for delivery in deliveries if delivery.layout == layout.name]
        )
        return get_valid_records(lines, layout, "delivery")

    journal = cleansing.silver_gl(read_valid_records(GL_LAYOUT), settings)
    subledger = cleansing.silver_sl(read_valid_records(SL_LAYOUT), settings)
    return deposits.aggregate_side_totals(
        movements.fact_deposits_movement(journal, subledger, settings, "delivery"),
        "delivery",
    )


def _compute_deltas(
    contributions: DataFrame,
    added_at: dict[str, datetime],
    retracted_at: dict[str, datetime],
) -> DataFrame:
    """Compute the net change in each measure and the last change timestamp, per day and transaction code."""

    def build_change_event(timestamps: dict[str, datetime], sign: int) -> Column:
        event_time = lookup_label(
            F.col("delivery"),
            {label: str(timestamp) for label, timestamp in timestamps.items()},
        )
        return F.struct(event_time.cast(TIME).alias("at"), F.lit(sign).alias("sign"))

    return (
        contributions.select(
            "*",
            F.inline(
                F.array(
                    build_change_event(added_at, 1),
                    build_change_event(retracted_at, -1),
                )
            ),
        )
        .dropna(subset="at")
        .withColumns({name: F.col(name) * F.col("sign") for name in _MEASURE_COLUMNS})
        .groupBy(*deposits.RECON_KEY, "at")
        .agg(*deposits.side_total_sums())
        .filter(any_of(F.col(name) != 0 for name in _MEASURE_COLUMNS))
        .groupBy(*deposits.RECON_KEY)
        .agg(*deposits.side_total_sums(), F.max("at").alias("last_changed_at"))
    )


def _apply_changes(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy(*deposits.RECON_KEY).agg(
        *deposits.side_total_sums(), F.max("last_changed_at").alias("at")
    )
    recon = deposits.with_variances(
        totals.filter(F.col("gl_rows") + F.col("sl_rows") > 0)
    )
    return recon.withColumn("last_changed_at", F.col("at")).drop("at")
