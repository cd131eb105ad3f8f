"""The export archive: a table that retains every line of every delivered file."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.dates import time_literal
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.sources.layouts import Layout
from evenbooks.sources.lines import drop_empty_lines

_DELIVERY_KEYS = ["layout", "file_month", "delivered_at"]


def archived_lines(archive: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return archived lines, optionally filtered by layout. Like `read_lines`, skip headers and empty lines."""
    if layout:
        archive = archive.filter(F.col("layout") == layout.name)
    return drop_empty_lines(archive.filter(F.col("line_no") != 1))


def archived_deliveries(archive: DataFrame) -> DataFrame:
    return archive.select(*_DELIVERY_KEYS).distinct()


def current_files(archive: DataFrame) -> DataFrame:
    """Return rows from the latest delivery for each layout and month."""
    latest_deliveries = archive.groupBy("layout", "file_month").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    return archive.join(
        broadcast_if_small(latest_deliveries), _DELIVERY_KEYS, "left_semi"
    )


def versioned_files(archive: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows from the latest delivery before `cutoff` and the latest overall, per layout and month.

    The boolean columns `before` and `after` flag these two versions. A row can belong to both.
    """
    delivered_at = F.col("delivered_at")
    latest_deliveries = archive.groupBy("layout", "file_month").agg(
        F.max(F.when(delivered_at < time_literal(cutoff), delivered_at)).alias(
            "before"
        ),
        F.max(delivered_at).alias("after"),
    )
    return (
        archive.join(broadcast_if_small(latest_deliveries), ["layout", "file_month"])
        .withColumns(
            {
                version: delivered_at.eqNullSafe(F.col(version))
                for version in ("before", "after")
            }
        )
        .filter(F.col("before") | F.col("after"))
    )
