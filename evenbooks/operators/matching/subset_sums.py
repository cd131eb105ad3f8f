"""Exhaustive subset-sum matching for statement lines with few ledger lines in their date window."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.operators.skew import broadcast_if_small
from evenbooks.scratch import materialize


def match_subset_sums(
    statement: DataFrame, gl_lines: DataFrame, max_days: int
) -> DataFrame:
    """Greedily match each statement line to the smallest subset of unmatched ledger lines that sums to it.

    Returns `line_id` and `gl_line` pairs. Statement dates are bucketed into periods long enough that
    non-adjacent periods share no candidate ledger lines. Even periods are searched in parallel first,
    then odd periods against the remaining ledger lines.
    """
    statement = statement.withColumn(
        "period", F.floor(F.unix_date("statement_date") / (2 * max_days + 1))
    )
    gl_date = F.explode(
        F.sequence(
            F.date_sub("statement_date", max_days),
            F.date_add("statement_date", max_days),
        )
    )
    period_dates = broadcast_if_small(
        statement.select("account", "period", gl_date.alias("gl_date")).distinct()
    )

    def match_periods(parity: int, unmatched_gl: DataFrame) -> DataFrame:
        candidates = unmatched_gl.join(period_dates, ["account", "gl_date"]).drop(
            "document_number", "je_text"
        )
        df = candidates.unionByName(statement, allowMissingColumns=True).filter(
            F.pmod("period", F.lit(2)) == parity
        )
        sorted_df = df.repartition("account", "period").sortWithinPartitions(
            "account", "period", "line_id", "gl_line"
        )
        return materialize(
            sorted_df.mapInArrow(
                partial(_search_batches, max_days=max_days),
                "line_id long, gl_line long",
            )
        )

    even_matches = match_periods(0, gl_lines)
    return even_matches.union(
        match_periods(1, gl_lines.join(even_matches, "gl_line", "left_anti"))
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], max_days: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, period_rows in groupby(rows, itemgetter("account", "period")):
        if matches := list(_match_sequentially(period_rows, max_days)):
            yield pa.RecordBatch.from_pylist(matches)


def _match_sequentially(rows: Iterable[dict], max_days: int) -> Iterator[dict]:
    """Match one period's statement lines in order.

    Ledger lines must come first. They are few enough to buffer, while statement lines are streamed.
    """
    unmatched_gl = []
    for row in rows:
        if row["line_id"] is None:
            unmatched_gl.append(row)
            continue
        candidates = [
            line
            for line in unmatched_gl
            if abs((line["gl_date"] - row["statement_date"]).days) <= max_days
        ]
        for line in _find_smallest_subset(candidates, int(row["amount"] * 100)):
            unmatched_gl.remove(line)
            yield {"line_id": row["line_id"], "gl_line": line["gl_line"]}


def _find_smallest_subset(lines: list[dict], target_cents: int) -> list[dict]:
    """Return the smallest subset of `lines` that sums to `target_cents`, or an empty list if there is none.

    A valid subset has at least two lines, and they must not all share one reference.
    Uses meet-in-the-middle search (Horowitz and Sahni, 1974).
    """
    cents = [int(line["gl_amount"] * 100) for line in lines]
    mid = len(lines) // 2
    complements = target_cents - _all_subset_sums(cents[:mid])
    high_sums = _all_subset_sums(cents[mid:])
    matching_low_masks = np.flatnonzero(np.isin(complements, high_sums, kind="sort"))
    if not matching_low_masks.size:
        return []
    match_indices, high_masks = np.nonzero(
        complements[matching_low_masks, None] == high_sums
    )
    low_masks = matching_low_masks[match_indices]
    bit_counts = _all_subset_sums([1] * (len(lines) - mid))
    masks = low_masks | high_masks << mid
    sizes = bit_counts[low_masks] + bit_counts[high_masks]
    # Duplicate amounts can produce a large number of matching subsets, so the filtering is vectorized.
    is_valid = sizes > 1
    for reference_mask in _reference_bitmasks(lines):
        is_valid &= masks & ~reference_mask != 0
    for mask in masks[is_valid][np.argsort(sizes[is_valid], kind="stable")]:
        member_indices = [index for index in range(len(lines)) if mask >> index & 1]
        # Recheck with Python integers because the int64 sums can overflow.
        if sum(cents[index] for index in member_indices) == target_cents:
            return [lines[index] for index in member_indices]
    return []


def _reference_bitmasks(lines: list[dict]) -> Iterable[int]:
    """Return one bitmask per non-null reference, marking the lines with that reference."""
    masks_by_reference = defaultdict(int)
    for index, line in enumerate(lines):
        if line["gl_reference"] is not None:
            masks_by_reference[line["gl_reference"]] |= 1 << index
    return masks_by_reference.values()


def _all_subset_sums(cents: list[int]) -> np.ndarray:
    """Return the sum of every subset, indexed by the subset's bitmask."""
    sums = np.zeros(1, np.int64)
    for amount in cents:
        sums = np.append(sums, sums + amount)
    return sums
