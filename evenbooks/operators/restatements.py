"""Detect changes introduced by later file deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.logic import first_matching_label
from evenbooks.operators.deposits import (
    RECON_KEY,
    aggregate_side_totals,
    with_variances,
)
from evenbooks.operators.skew import broadcast_if_small

_MONTH_KEYS = ["layout", "file_month"]
_DELIVERY_KEYS = [*_MONTH_KEYS, "delivered_at"]


def delivery_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the lines whose occurrence count differs between consecutive deliveries.

    `deliveries` must have one row per delivery, including empty deliveries. A line counts as "after"
    for its own delivery and as "before" for the next, so a single aggregation covers every comparison.
    """
    delivery_window = Window.partitionBy(*_MONTH_KEYS).orderBy("delivered_at")
    has_previous = F.row_number().over(delivery_window) > 1
    comparison_times = F.array(
        F.lead("delivered_at").over(delivery_window),
        F.when(has_previous, F.col("delivered_at")),
    )
    comparisons = (
        deliveries.withColumn("roles", comparison_times)
        .select(*_DELIVERY_KEYS, F.posexplode("roles").alias("is_after", "compared_at"))
        .dropna(subset="compared_at")
    )
    return (
        lines.join(broadcast_if_small(comparisons), _DELIVERY_KEYS)
        .groupBy(*_MONTH_KEYS, F.col("compared_at").alias("delivered_at"), "line_text")
        .agg(
            F.count_if(F.col("is_after") == 0).alias("copies_before"),
            F.count_if(F.col("is_after") == 1).alias("copies_after"),
        )
        .filter(F.col("copies_before") != F.col("copies_after"))
    )


def recon_restatement(fact: DataFrame) -> DataFrame:
    """Return the reconciliation rows that were added, removed or changed between two versions of the fact table.

    The boolean `before` and `after` columns flag which versions each fact row belongs to, so rows
    common to both are read only once.
    """
    version_labels = F.array(
        *[F.when(F.col(version), version) for version in ("before", "after")]
    )
    versioned_fact = fact.withColumn("version", F.explode(version_labels)).dropna(
        subset="version"
    )
    recon = with_variances(aggregate_side_totals(versioned_fact, "version"))
    value_struct = F.struct(*recon.drop(*RECON_KEY, "version").columns)
    pivoted = recon.groupBy(*RECON_KEY).agg(
        *[
            F.max(F.when(F.col("version") == version, value_struct)).alias(version)
            for version in ("before", "after")
        ]
    )
    change_type = first_matching_label(
        {"ADDED": F.isnull("before"), "REMOVED": F.isnull("after")}, otherwise="CHANGED"
    )
    return pivoted.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        *RECON_KEY,
        change_type.alias("change_type"),
        *[
            F.col(version)[field].alias(f"{field}_{version}")
            for field in ("status", "variance")
            for version in ("before", "after")
        ],
    )
