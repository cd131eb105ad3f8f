"""Bidirectional as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.operators.skew import Running, Scan, apply_per_group
from evenbooks.scratch import materialize_and_measure


def nearest_on_each_side(
    probes: DataFrame, targets: DataFrame, join_keys: Sequence[str], order_column: str
) -> DataFrame:
    """Join each probe row to its nearest targets by `order_column` among those with the same `join_keys`.

    Returns up to two rows per probe: one for the last target at or below it and one for the first
    above. The target's non-key columns are returned in the `nearest` struct; ties go to the target with
    the lowest values in those columns. Probes and targets are unioned and sorted to avoid a pairwise join.
    """
    target_struct = F.struct(
        order_column, *targets.drop(*join_keys, order_column).columns
    )
    deduplicated_targets = targets.groupBy(*join_keys, order_column).agg(
        F.min(target_struct).alias("target")
    )
    is_probe = F.isnull("target")

    def add_nearest_targets(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan(
            df,
            join_keys,
            [order_column, is_probe],
            {"below": Running(F.max, F.col("target"))},
        )
        return scan(
            df,
            join_keys,
            [F.desc(order_column), ~is_probe],
            {"above": Running(F.min, F.col("target"))},
        )

    combined_df, row_count = materialize_and_measure(
        probes.unionByName(deduplicated_targets, allowMissingColumns=True), F.count("*")
    )
    return (
        apply_per_group(combined_df, join_keys, add_nearest_targets, row_count)
        .filter(is_probe)
        .select(*probes.columns, F.explode(F.array("below", "above")).alias("nearest"))
        .filter(F.isnotnull("nearest"))
    )
