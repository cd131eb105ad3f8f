"""Skew-tolerant window operations and joins.

A window processes each group in a single task. That is cheapest for normal groups but fails on a hot
key, such as a recurring payment reference. `apply_per_group` therefore applies the same transform in
two ways: with a window for normal groups, and with `scan_in_slices` for hot groups, which computes
the same result across many tasks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.scratch import materialize, materialize_and_measure

# Session config keys and their defaults: the maximum rows of one group to sort in a single task,
# the maximum size of a broadcast lookup table, and the maximum full rows to hold per task.
HOT_GROUP_ROWS = "spark.evenbooks.hotGroupRows"
BROADCAST_BYTES = "spark.evenbooks.broadcastBytes"
TASK_ROWS = "spark.evenbooks.taskRows"
_DEFAULTS = {
    HOT_GROUP_ROWS: 200_000,
    BROADCAST_BYTES: 32 * 1024 * 1024,
    TASK_ROWS: 300_000,
}

_SAMPLED_ROWS_PER_HOT_GROUP = 200


class Running(NamedTuple):
    """An aggregate of `value` over a group's preceding rows, or null if there are none.

    `combine` is `F.sum`, `F.min` or `F.max`.
    """

    combine: Callable[[str], Column]
    value: Column


Scan = Callable[
    [DataFrame, Sequence[str], Sequence[Column | str], Mapping[str, Running]], DataFrame
]


def get_threshold(rows: DataFrame, config_key: str) -> int:
    """Return `HOT_GROUP_ROWS`, `BROADCAST_BYTES` or `TASK_ROWS` from the session config of `rows`."""
    return int(rows.sparkSession.conf.get(config_key, str(_DEFAULTS[config_key])))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def scan_in_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Running],
) -> DataFrame:
    """Add the `running` aggregates, partitioned by `keys` and sorted by `order`. Each group runs in one task."""
    values_df = rows.withColumns({name: agg.value for name, agg in running.items()})
    return _window_scan(values_df, keys, order, running)


def scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Running],
) -> DataFrame:
    """Compute the same result as `scan_in_window` for a few arbitrarily large groups.

    Rows are range-partitioned into slices of roughly equal size. Each slice is aggregated to one row,
    and the aggregate of all preceding slices is prepended to it as its initial value.
    """
    values_df = rows.withColumns({name: agg.value for name, agg in running.items()})
    # The row ID allows tied rows to be split across partitions. IDs and range boundaries could
    # change on a task retry, so materialize both before anything depends on them.
    indexed_df = materialize(
        values_df.withColumn("_row", F.monotonically_increasing_id())
    )
    num_slices = get_shuffle_partitions(rows)
    partitioned_df = indexed_df.repartitionByRange(num_slices, *keys, *order, "_row")
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))

    slice_aggregates = sliced_df.groupBy(*keys, "_slice").agg(
        *[agg.combine(name).alias(name) for name, agg in running.items()]
    )
    # Each group has one aggregate row per slice, so this window stays small even without partition keys.
    initial_values = _window_scan(slice_aggregates, keys, ["_slice"], running)
    is_data_row = F.isnotnull("_row")
    seeded_df = sliced_df.unionByName(
        initial_values, allowMissingColumns=True
    ).repartitionById(num_slices, "_slice")
    scanned_df = _window_scan(
        seeded_df, ["_slice", *keys], [is_data_row, *order], running
    )
    return scanned_df.filter(is_data_row).drop("_row", "_slice")


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
    scan: Scan,
) -> DataFrame:
    """Add a zero-based row number within each group."""
    numbered_df = scan(rows, keys, order, {output_column: Running(F.sum, F.lit(1))})
    return numbered_df.withColumn(output_column, F.coalesce(output_column, F.lit(0)))


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
    row_count: int | None = None,
) -> DataFrame:
    """Apply `transform` with the scan strategy suited to each group's size.

    `transform` must process each group of `keys` independently. Normal groups are shuffled once,
    regardless of how many scans and aggregations it performs within them. `rows` is read more than
    once, so materialize it first if it is expensive to compute. Pass `row_count` to skip hot group
    detection when the input is too small to contain any.
    """
    is_small = row_count is not None and row_count <= get_threshold(
        rows, HOT_GROUP_ROWS
    )
    hot_group_hashes = [] if is_small else _find_hot_groups(rows, keys)
    if not hot_group_hashes:
        return transform(rows.repartition(*keys), scan_in_window)
    is_hot = F.xxhash64(*keys).isin(hot_group_hashes)
    non_skewed_df = transform(rows.filter(~is_hot).repartition(*keys), scan_in_window)
    return non_skewed_df.unionByName(transform(rows.filter(is_hot), scan_in_slices))


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with the `order` columns and `value_columns` of the group's preceding row, if any.

    This is a skew-tolerant `lag`. `order` must be unique within each group.
    """
    lag_aggregate = {"previous": Running(F.max, F.struct(*order, *value_columns))}
    return apply_per_group(
        rows, keys, lambda df, scan: scan(df, keys, order, lag_aggregate)
    )


def rank_descending(rows: DataFrame, value_column: str, rank_column: str) -> DataFrame:
    """Rank and sort all rows by a non-null `value_column`, descending. Ties share a rank and leave a gap."""
    # The materialized ID lets the final sort distribute a large set of tied rows across many tasks.
    rows = materialize(rows.withColumn("_tie", F.monotonically_increasing_id()))
    value_counts = rows.groupBy(value_column).count()
    preceding_counts = scan_in_slices(
        value_counts,
        [],
        [F.desc(value_column)],
        {"ahead": Running(F.sum, F.col("count"))},
    )
    ranks = preceding_counts.select(
        value_column, (F.coalesce("ahead", F.lit(0)) + 1).alias(rank_column)
    )
    return (
        rows.join(broadcast_if_small(ranks), value_column)
        .select(rank_column, *rows.columns)
        .orderBy(rank_column, "_tie")
        .drop("_tie")
    )


def repartition_by_group_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign dedicated partitions to each of a few groups, such as months, one per `TASK_ROWS` rows.

    Adaptive query execution (AQE) sizes partitions by compressed bytes and cannot split a single map
    task's output for one group. `rows` is read twice; the first pass reads only `keys`.
    """
    group_hash = F.xxhash64(*keys)
    num_partitions = 0
    map_entries = []
    for key, row_count in sorted(
        rows.groupBy(group_hash).count().collect(), key=lambda row: -row["count"]
    ):
        group_partitions = math.ceil(row_count / get_threshold(rows, TASK_ROWS))
        map_entries += [F.lit(key), F.lit([num_partitions, group_partitions])]
        num_partitions += group_partitions
    if not num_partitions:
        return rows
    partition_range = F.try_element_at(F.create_map(*map_entries), group_hash)
    return rows.repartitionById(
        num_partitions,
        partition_range[0] + F.pmod(F.hash(*rows.columns), partition_range[1]),
    )


def count_copies(rows: DataFrame, count_column: str) -> DataFrame:
    """Return each distinct row with its count. Optimized for tables with few duplicates.

    Map-side aggregation would hold a whole input split in memory without reducing the shuffle. Rows are
    therefore repartitioned first, about `TASK_ROWS` per task, except for heavily duplicated ones.
    `rows` is read more than once.
    """
    row_count = rows.count()
    num_partitions = max(
        get_shuffle_partitions(rows),
        math.ceil(row_count / get_threshold(rows, TASK_ROWS)),
    )

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*rows.columns).agg(F.count("*").alias(count_column))

    hot_row_hashes = (
        _find_hot_groups(rows, rows.columns)
        if row_count > get_threshold(rows, TASK_ROWS)
        else []
    )
    if not hot_row_hashes:
        return count_occurrences(rows.repartition(num_partitions, *rows.columns))
    is_hot = F.xxhash64(*rows.columns).isin(hot_row_hashes)
    return count_occurrences(
        rows.filter(~is_hot).repartition(num_partitions, *rows.columns)
    ).union(count_occurrences(rows.filter(is_hot)))


def broadcast_if_small(
    rows: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize `rows` and add a size-based hint for a join to a larger, possibly skewed table.

    A small input is broadcast, which avoids shuffling the large table. Otherwise both sides are
    shuffled for a sort-merge join and AQE splits the skewed partitions, which it cannot do while
    one side is still the direct output of an aggregation.
    """
    materialized_df, size_bytes = materialize_and_measure(
        rows, F.sum(_estimate_row_bytes(rows)), materialize_fn
    )
    return materialized_df.hint(
        "broadcast" if size_bytes <= get_threshold(rows, BROADCAST_BYTES) else "merge"
    )


def _window_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Running],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: agg.combine(name).over(preceding_window)
            for name, agg in running.items()
        }
    )


def _find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the key hashes of groups too large for one task, estimated from a sample.

    The estimate only selects an execution strategy; both strategies are exact for any group. The list is
    capped at n, the shuffle partition count, as any group outside the n largest has under 1/n of the rows.
    """
    threshold = get_threshold(rows, HOT_GROUP_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    sample_counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("group"))
        .count()
    )
    hot_groups = sample_counts.filter(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    return [row.group for row in hot_groups.take(get_shuffle_partitions(rows))]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes, assuming primitive columns and arrays of small elements."""
    variable_sizes = [
        F.octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    variable_sizes += [
        64 * F.array_size(name)
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    return sum(
        (F.nvl(size, F.lit(0)) for size in variable_sizes),
        F.lit(16 * len(rows.columns)),
    )
