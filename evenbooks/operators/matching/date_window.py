"""Match equal amounts within a date window, nearest dates first.

The result is equivalent to greedy matching: sort all candidate pairs by date distance, line id, ledger date
and ledger order, then accept each pair whose lines are both unmatched. Enumerating candidates would be
quadratic for a common amount, so distances are processed in turn. Same-day lines match by rank. Each day's
surplus statement lines are capped at the spare ledger capacity of nearby days. The dates are then split into
runs with no candidate pairs between them. If only one day in a run has surplus lines, they also match by
rank. If several days compete, a single sweep over the run matches them, however far displacements cascade.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.operators.skew import (
    broadcast_if_small,
    with_row_number,
    apply_per_group,
)
from evenbooks.scratch import materialize

_GROUP_KEYS = ["amount", "account"]
_DAY_KEYS = [*_GROUP_KEYS, "posting_date"]
_RUN_KEYS = [*_GROUP_KEYS, "run"]
_PAIR_TYPE = pa.struct(
    [("line_id", pa.int64()), ("gl_day", pa.int32()), ("gl_place", pa.int64())]
)
_PAIRS_PER_BATCH = 10_000


def bank_match_date_window(
    statement: DataFrame, ledger: DataFrame, max_days: int = 3
) -> DataFrame:
    """Match unmatched lines one-to-one on account and amount, with dates at most `max_days` apart."""
    return pair_nearest_dates(statement, ledger, ["document_number"], max_days).select(
        "line_id",
        "account",
        "amount",
        "statement_date",
        "gl_date",
        "document_number",
        "days_apart",
    )


def pair_nearest_dates(
    statement: DataFrame, ledger: DataFrame, ledger_order: list[str], max_days: int
) -> DataFrame:
    """Return one row per matched pair. `ledger_order` breaks ties between ledger rows on the same day."""
    statement_lines = statement.select(*_DAY_KEYS, "line_id")
    ledger_lines = ledger.select(*_DAY_KEYS, *ledger_order)
    days = broadcast_if_small(
        _with_runs(_daily_counts(statement_lines, ledger_lines, max_days), max_days)
    )
    position = F.col("place")
    ledger_count = F.col("offered")
    candidates = materialize(
        _with_day_position(statement_lines, ["line_id"])
        .join(days, _DAY_KEYS)
        .filter(position < ledger_count + F.col("room_nearby"))
    )

    surplus = candidates.filter(position >= ledger_count)
    spare_capacity = days.filter("offered > asked")
    is_uncontested = F.col("asking_days") == 1
    is_contested = F.col("asking_days") > 1
    rank_matches = _match_surplus_by_rank(
        surplus.filter(is_uncontested), spare_capacity.filter(is_uncontested)
    )
    cross_day_matches = rank_matches.unionByName(
        _match_surplus_by_sweep(
            surplus.filter(is_contested), spare_capacity.filter(is_contested), max_days
        )
    )

    assignments = candidates.join(cross_day_matches, "line_id", "left").select(
        "line_id",
        *_GROUP_KEYS,
        F.col("posting_date").alias("statement_date"),
        F.coalesce(F.date_from_unix_date("gl_day"), "posting_date").alias(
            "posting_date"
        ),
        F.coalesce("gl_place", position).alias("place"),
    )
    pairs = assignments.join(
        _with_day_position(ledger_lines, ledger_order), [*_DAY_KEYS, "place"]
    ).withColumnRenamed("posting_date", "gl_date")
    return pairs.drop("place").withColumn(
        "days_apart", F.abs(F.datediff("gl_date", "statement_date"))
    )


def _with_day_position(lines: DataFrame, order: list[str]) -> DataFrame:
    return apply_per_group(
        lines,
        _DAY_KEYS,
        lambda df, scan: with_row_number(df, _DAY_KEYS, order, "place", scan),
    )


def _daily_counts(statement: DataFrame, ledger: DataFrame, max_days: int) -> DataFrame:
    """Count each day's statement lines (`asked`), ledger lines (`offered`) and nearby spare capacity (`room_nearby`).

    Only days with both statement and ledger lines within `max_days` are returned.
    """
    combined_df = statement.select(*_DAY_KEYS, F.lit(1).alias("asks")).union(
        ledger.select(*_DAY_KEYS, F.lit(0))
    )
    days = combined_df.groupBy(*_DAY_KEYS).agg(
        F.sum("asks").alias("asked"), F.sum(1 - F.col("asks")).alias("offered")
    )
    # Each group has one row per day here, which bounds the window size.
    date_window = (
        Window.partitionBy(*_GROUP_KEYS)
        .orderBy(F.unix_date("posting_date"))
        .rangeBetween(-max_days, max_days)
    )
    nearby_capacity = F.sum(
        F.greatest(F.col("offered") - F.col("asked"), F.lit(0))
    ).over(date_window)
    has_both_sides = (
        F.least(F.max("asked").over(date_window), F.max("offered").over(date_window))
        > 0
    )
    return (
        days.withColumns({"room_nearby": nearby_capacity, "is_live": has_both_sides})
        .filter("is_live")
        .drop("is_live")
    )


def _with_runs(days: DataFrame, max_days: int) -> DataFrame:
    """Add a `run` id, the run's count of days with surplus lines (`asking_days`) and the earliest (`first_asking`).

    A new run starts at each boundary that no candidate pair of surplus statement and spare ledger lines crosses.
    """
    day = F.unix_date("posting_date")
    surplus_day = F.when(F.col("asked") > F.col("offered"), day)
    spare_day = F.when(F.col("offered") > F.col("asked"), day)
    date_window = Window.partitionBy(*_GROUP_KEYS).orderBy(day)
    run_window = Window.partitionBy(*_RUN_KEYS)

    def spans_boundary(earlier: Column, later: Column) -> Column:
        prev_day = F.max(earlier).over(
            date_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            F.min(later).over(date_window.rangeBetween(0, max_days)) - prev_day
            <= max_days
        )

    return (
        days.withColumn(
            "run",
            F.when(
                spans_boundary(surplus_day, spare_day)
                | spans_boundary(spare_day, surplus_day),
                0,
            ).otherwise(1),
        )
        .withColumn("run", F.sum("run").over(date_window))
        .withColumns(
            {
                "asking_days": F.count(surplus_day).over(run_window),
                "first_asking": F.min(surplus_day).over(run_window),
            }
        )
    )


def _match_surplus_by_rank(surplus: DataFrame, spare_capacity: DataFrame) -> DataFrame:
    """Match runs with one surplus day by rank, using the nearest spare ledger lines first and earlier days on ties."""
    day = F.unix_date("posting_date")
    spare_count = F.col("offered") - F.col("asked")
    end_rank = F.sum(spare_count).over(
        Window.partitionBy(*_RUN_KEYS).orderBy(F.abs(day - F.col("first_asking")), day)
    )
    rank_ranges = spare_capacity.withColumns(
        {
            "gl_day": day,
            "first_free": F.col("asked"),
            "start": end_rank - spare_count,
            "stop": end_rank,
        }
    )
    rank = F.col("place") - F.col("offered")
    return (
        surplus.join(
            broadcast_if_small(
                rank_ranges.select(*_RUN_KEYS, "gl_day", "first_free", "start", "stop")
            ),
            _RUN_KEYS,
        )
        .filter((rank >= F.col("start")) & (rank < F.col("stop")))
        .select(
            "line_id",
            "gl_day",
            (F.col("first_free") + rank - F.col("start")).alias("gl_place"),
        )
    )


def _match_surplus_by_sweep(
    surplus: DataFrame, spare_capacity: DataFrame, max_days: int
) -> DataFrame:
    """Match each run with several surplus days in one task, since a day's matches depend on other days' line ids."""
    combined_df = surplus.unionByName(spare_capacity, allowMissingColumns=True)
    sweep_input = combined_df.select(
        *_RUN_KEYS,
        F.unix_date("posting_date").alias("day"),
        "line_id",
        "asked",
        "offered",
    )
    sorted_df = sweep_input.repartition(*_RUN_KEYS).sortWithinPartitions(
        *_RUN_KEYS, "day", "line_id"
    )
    return sorted_df.mapInArrow(
        partial(_sweep, max_days=max_days), "line_id long, gl_day int, gl_place long"
    )


class _DayState(NamedTuple):
    """One day's unmatched statement line ids, unmatched ledger positions and matches to its ledger lines."""

    number: int
    line_ids: deque
    places: Iterator[int]
    pairs: list[tuple[int, int, int]]


def _sweep(
    batches: Iterator[pa.RecordBatch], max_days: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    runs = (
        _iter_day_states(run_rows)
        for _, run_rows in groupby(rows, itemgetter(*_RUN_KEYS))
    )
    pairs = (
        pair
        for days in runs
        for day in reduce(_match_at_distance, range(1, max_days + 1), days)
        for pair in day.pairs
    )
    while batch_pairs := list(islice(pairs, _PAIRS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_pairs, _PAIR_TYPE))


def _iter_day_states(rows: Iterable[dict]) -> Iterator[_DayState]:
    for (epoch_day, statement_count, ledger_count), lines in groupby(
        rows, itemgetter("day", "asked", "offered")
    ):
        line_ids = deque(
            line["line_id"] for line in lines if statement_count > ledger_count
        )
        yield _DayState(
            epoch_day, line_ids, iter(range(statement_count, ledger_count)), []
        )


def _match_at_distance(days: Iterable[_DayState], distance: int) -> Iterator[_DayState]:
    """Match lines exactly `distance` days apart, yielding each day once no further match can involve it.

    Ledger days are processed in date order, so a statement line tries the earlier day before the later one.
    """
    buffered_days, pending_days = {}, deque()
    for day in chain(days, [_DayState(math.inf, deque(), iter(()), [])]):
        while pending_days and pending_days[0].number + distance < day.number:
            ledger_day = pending_days.popleft()
            queues = [
                buffered_days[epoch_day].line_ids
                for epoch_day in (
                    ledger_day.number - distance,
                    ledger_day.number + distance,
                )
                if epoch_day in buffered_days
            ]
            while (
                any(queues) and (position := next(ledger_day.places, None)) is not None
            ):
                ledger_day.pairs.append(
                    (
                        min(filter(None, queues), key=itemgetter(0)).popleft(),
                        ledger_day.number,
                        position,
                    )
                )
        while (
            buffered_days
            and (oldest_day := next(iter(buffered_days))) + 2 * distance < day.number
        ):
            yield buffered_days.pop(oldest_day)
        buffered_days[day.number] = day
        pending_days.append(day)
