"""Upsert into a stored table by key, at a cost that scales with the changes rather than the table size.

The table is range-partitioned by key, and each partition is labelled with its lower bound, so the changes
alone determine which partitions to read and rewrite. Keys start with a date or an increasing ID, so recent
changes affect only the last few partitions, and a correction to an old row affects one more.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.scratch import materialize_and_measure
from evenbooks.sources.store import Draft

# Session config: the row count above which a partition of a small table is split.
PART_ROWS = "spark.evenbooks.partRows"
_DEFAULT_PART_ROWS = 50_000

_MIN_LONG = -(2**63)
_SUPERSEDED_COLUMN = "superseded"

CombineFn = Callable[[DataFrame], DataFrame]


def upsert(
    draft: Draft,
    table: str,
    changes_df: DataFrame,
    keys: Sequence[str],
    combine_fn: CombineFn,
) -> None:
    """Insert, update and delete rows in a table with one row per key. Key matching is null-safe.

    `changes_df` must have at most one row per key. `combine_fn` receives the union of the stored rows and the
    changes, with the columns of `changes_df`, and returns one row per key. Keys that it omits are deleted.
    """
    Merge(draft, table, changes_df, keys).apply(combine_fn)


class Merge:
    """A merge of `changes` (at most one per key) into the `stored` rows of the affected partitions."""

    def __init__(
        self, draft: Draft, table: str, changes_df: DataFrame, keys: Sequence[str]
    ):
        self._draft = draft
        self._table = table
        self._keys = keys
        self._position = _position(changes_df, keys)
        self.changes, change_count = materialize_and_measure(changes_df, F.count("*"))

        # Estimated row count of each partition, keyed by lower bound.
        ranges = draft.tables.get(table, {}).get("ranges", {str(_MIN_LONG): 0})
        self._sizes = {int(bound): size for bound, size in ranges.items()}
        self._touched = (
            {_MIN_LONG: change_count}
            if len(ranges) == 1
            else self._rows_per_part(self.changes)
        )
        # A table not last written by a merge has no range metadata and is rewritten in full.
        self._unranged = draft.parts(table).keys() - ranges.keys()
        self._replaced = self._unranged | {str(bound) for bound in self._touched}
        self.stored = self.changes.limit(0)
        if draft.parts(table):
            self.stored = draft.read(table, self._replaced).select(*changes_df.columns)

    def apply(self, combine_fn: CombineFn) -> None:
        """Rewrite the affected partitions by applying `combine_fn` to the union of their rows and the changes."""
        union_df = self.stored.union(self.changes)
        self._split_full_parts(union_df)
        self._rewrite(
            combine_fn(union_df).withColumn("part", self._part()).repartition("part")
        )

    def keep_newest(self, version_column: str) -> DataFrame:
        """Keep the latest row per key by `version_column` and return the superseded rows. Ties keep the stored row.

        The net change to the table is the changes minus the returned rows. These are saved by the same write
        that rewrites the partitions, so jobs that maintain aggregates need no separate lookup of the old rows.
        """
        changes_df = self.changes.withColumn("is_change", F.lit(True))
        union_df = self.stored.withColumn("is_change", F.lit(False)).union(changes_df)
        self._split_full_parts(union_df)
        partitioned_df = union_df.withColumn(
            "part", self._part().cast("string")
        ).repartition("part")
        key_window = Window.partitionBy("part", *self._keys).orderBy(
            F.desc(version_column), "is_change"
        )
        target_partition = F.when(
            F.row_number().over(key_window) == 1, F.col("part")
        ).otherwise(_SUPERSEDED_COLUMN)
        return self._rewrite(
            partitioned_df.withColumn("part", target_partition).drop("is_change")
        )

    def _rewrite(self, df: DataFrame) -> DataFrame:
        """Replace the affected partitions and return the rows marked as superseded."""
        draft = self._draft
        table = self._table
        schema = df.drop("part").schema
        new_partitions = draft.parts_in(
            draft.write(table, df.sortWithinPartitions("part", *self._keys), "part")
        )
        superseded_paths = (
            [new_partitions.pop(_SUPERSEDED_COLUMN)]
            if _SUPERSEDED_COLUMN in new_partitions
            else []
        )
        retained_partitions = {
            label: path
            for label, path in draft.parts(table).items()
            if label not in self._replaced
        }
        draft.set_parts(table, schema, retained_partitions | new_partitions)
        draft.tables[table]["ranges"] = {
            str(bound): size for bound, size in self._sizes.items()
        }
        return draft.store.read_folders(superseded_paths, schema)

    def _split_full_parts(self, df: DataFrame) -> None:
        self._sizes |= {
            bound: self._sizes[bound] + change_count
            for bound, change_count in self._touched.items()
        }
        # Scale the threshold with the square root of the table size to limit both partition size and count.
        min_threshold = int(
            df.sparkSession.conf.get(PART_ROWS, str(_DEFAULT_PART_ROWS))
        )
        threshold = max(
            min_threshold, math.isqrt(min_threshold * sum(self._sizes.values()))
        )
        to_split = [
            bound
            for bound in self._touched
            if self._unranged or self._sizes[bound] > threshold
        ]
        if not to_split:
            return
        to_split_df = df.filter(self._part().isin(to_split))
        row_count = (
            to_split_df.count()
            if self._draft.parts(self._table)
            else sum(self._touched.values())
        )
        num_ranges = math.ceil(
            2 * row_count / max(threshold, math.isqrt(min_threshold * row_count))
        )
        quantiles = (
            [i / num_ranges for i in range(1, num_ranges)]
            if num_ranges > len(to_split)
            else []
        )
        new_bounds = (
            quantiles
            and to_split_df.agg(
                F.percentile_approx(self._position, quantiles, 100 * num_ranges)
            ).first()[0]
        )
        self._sizes |= dict.fromkeys(
            [*to_split, *new_bounds], row_count // max(num_ranges, len(to_split))
        )

    def _rows_per_part(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._part()).count().collect())

    def _part(self) -> Column:
        """Find each row's partition by binary search for the greatest lower bound at or below its position."""
        bounds = F.lit(np.array(sorted(self._sizes), np.int64))
        last_index = len(self._sizes) - 1

        def advance_index(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step) <= self._position, index + step
            ).otherwise(index)

        steps = F.lit(
            [1 << power for power in reversed(range(last_index.bit_length()))]
        ).cast("array<int>")
        return F.get(bounds, F.aggregate(steps, F.lit(0), advance_index))


def _position(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a numeric range key that co-locates adjacent IDs and dates but lets a high-volume date be split."""
    first_key = F.col(keys[0])
    key_type = dict(df.dtypes)[keys[0]]
    if key_type in ("int", "bigint"):
        return F.coalesce(first_key.cast("long"), F.lit(_MIN_LONG))
    if key_type in ("date", "timestamp_ntz"):
        epoch_day = F.coalesce(F.unix_date(first_key.cast("date")), F.lit(0))
        return epoch_day * F.lit(2**32) + F.pmod(F.xxhash64(*keys), F.lit(2**32))
    return F.xxhash64(*keys)
