"""Streaming jobs for the row-level subledger feed, which contains duplicates, corrections and out-of-order rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenbooks.functions.dates import hour_of, seconds_between
from evenbooks.functions.money import total, sum_if
from evenbooks.functions.text import fold
from evenbooks.operators.feed import get_latest_versions
from evenbooks.operators.subledger import WIDE_KEY, wide_totals
from evenbooks.schemas import DATE
from evenbooks.scratch import materialize
from evenbooks.sources.store import Draft, TableStore
from evenbooks.sources.upsert import Merge, upsert
from evenbooks.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    create_if_missing,
    start,
)

POSTINGS_TABLE = "sl_postings"
COUNTED_POSTINGS_TABLE = "counted_postings"
DAILY_TOTALS_TABLE = "sl_daily_totals"
SEEN_VERSIONS_TABLE = "seen_versions"
LATENESS_TABLE = "feed_lateness"

_POSTING_KEY = ["posting_id"]
_VERSION_KEY = ["posting_id", "updated_at"]


def stream_feed_upsert(
    feed_df: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert the latest version of each posting into `sl_postings`, regardless of arrival order."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        Merge(
            draft, POSTINGS_TABLE, get_latest_versions(batch_df), _POSTING_KEY
        ).keep_newest("updated_at")

    create_if_missing(store, POSTINGS_TABLE, feed_df.schema)
    return start(POSTINGS_TABLE, feed_df, store, process_batch, trigger)


def stream_feed_daily_totals(
    feed_df: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain `sl_daily_totals`, the wide-format subledger, from the latest version of each posting.

    A correction retracts the posting's previous contribution, even if it was to a different date or code.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        merge = Merge(
            draft, COUNTED_POSTINGS_TABLE, get_latest_versions(batch_df), _POSTING_KEY
        )
        deltas_df = _compute_daily_deltas(
            merge.changes, withdrawn=merge.keep_newest("updated_at")
        )
        upsert(draft, DAILY_TOTALS_TABLE, deltas_df, WIDE_KEY, _merge_daily_totals)

    create_if_missing(
        store,
        DAILY_TOTALS_TABLE,
        _compute_daily_deltas(feed_df, withdrawn=feed_df).schema,
    )
    return start(
        DAILY_TOTALS_TABLE,
        feed_df.drop("transaction_reference", "booked_at"),
        store,
        process_batch,
        trigger,
    )


def stream_feed_lateness(
    feed_df: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain `feed_lateness` metrics per booking hour. A version is late if updated after its booking date."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        deduped_df = materialize(batch_df.dropDuplicates(_VERSION_KEY))
        redelivered_df = Merge(
            draft, SEEN_VERSIONS_TABLE, deduped_df.select(*_VERSION_KEY), _VERSION_KEY
        ).keep_newest("updated_at")
        metrics_df = _compute_hourly_lateness(
            deduped_df.join(redelivered_df, _VERSION_KEY, "left_anti")
        )
        upsert(
            draft, LATENESS_TABLE, metrics_df, ["hour_start"], _merge_hourly_lateness
        )

    versions_df = feed_df.dropna(subset="booked_at").select(
        *_VERSION_KEY, "booked_at", "transaction_amount"
    )
    create_if_missing(
        store, LATENESS_TABLE, _compute_hourly_lateness(versions_df).schema
    )
    return start(LATENESS_TABLE, versions_df, store, process_batch, trigger)


def _compute_daily_deltas(added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    weighted_df = added.withColumn("weight", F.lit(1)).unionByName(
        withdrawn.withColumn("weight", F.lit(-1))
    )
    deltas_df = weighted_df.withColumns(
        {
            "transaction_code": fold("transaction_type_code"),
            "change": F.col("transaction_amount") * F.col("weight"),
        }
    )
    return deltas_df.groupBy(*WIDE_KEY).agg(
        *[
            sum_if(condition, "change").alias(name)
            for name, condition in wide_totals().items()
        ],
        F.sum("weight").alias("postings"),
    )


def _merge_daily_totals(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy(*WIDE_KEY).agg(
        *[total(name).alias(name) for name in wide_totals()],
        F.sum("postings").alias("postings"),
    )
    return totals_df.filter(F.col("postings") > 0)


def _compute_hourly_lateness(versions_df: DataFrame) -> DataFrame:
    booked_at = F.col("booked_at")
    updated_at = F.col("updated_at")
    is_late = updated_at.cast(DATE) > booked_at.cast(DATE)
    return versions_df.groupBy(hour_of(booked_at).alias("hour_start")).agg(
        F.count("*").alias("versions"),
        F.count_if(is_late).alias("late_versions"),
        sum_if(is_late, "transaction_amount").alias("late_amount"),
        F.max(seconds_between(booked_at, updated_at)).alias("max_delay_seconds"),
    )


def _merge_hourly_lateness(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start").agg(
        F.sum("versions").alias("versions"),
        F.sum("late_versions").alias("late_versions"),
        total("late_amount").alias("late_amount"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
