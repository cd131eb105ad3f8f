"""Pack tokenized documents into training sequences with few splits and little padding."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import lengths_to_offsets
from evenbooks.llm.packing_plan import Pattern, plan_patterns
from evenbooks.llm.tokens import TOKEN_ID_DTYPE
from evenbooks.operators.skew import Running, broadcast_if_small, scan_in_slices
from evenbooks.scratch import materialize, materialize_as_table

_RUN_KEY = ["file", "length"]
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "pieces",
    "first_place",
    "per_step",
    "step",
)


def pack(tokens: DataFrame, window: int = 1024, max_padding: float = 0.01) -> DataFrame:
    """Assign every token in `tokens` (`doc_id` and `ids`; see `tokenize`) to a sequence.

    Each document is split into full windows and a shorter tail. Non-negative least squares determines
    how often each combination of tail lengths fills a window, and tails left over after rounding are
    packed greedily. Tails whose sequence would still exceed `max_padding` are instead concatenated and
    split at sequence boundaries, so only the last sequence can exceed that limit.

    Returns one row per piece with `doc_id`, `start` within the document, `length`, `ids`, `doc_tokens`,
    `sequence_id` (contiguous from 0) and `offset` within the sequence. Only the length histogram is
    collected to the driver.

    Every row is treated as a document, even if its id is null or duplicated. Tails of equal length are
    placed in read order. Documents are never truncated. Documents without tokens and empty inputs
    produce no pieces. Other columns are ignored.
    """
    pieces = _materialize_pieces(tokens, window)
    # Pieces of equal length form a contiguous run in each file, so ranking the runs ranks all pieces.
    runs = materialize(
        pieces.groupBy(*_RUN_KEY, "task").agg(
            F.count("*").alias("size"), F.min("row").alias("first_row")
        )
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in runs.groupBy("length").sum("size").collect():
        histogram[length] = count
    full_window_pattern = Pattern(Counter([window]), int(histogram[window]))
    patterns = [full_window_pattern, *plan_patterns(np.append(histogram[:window], 0))]
    slots = tokens.sparkSession.createDataFrame(
        _slots(patterns, lengths_to_offsets(histogram), window, max_padding)
    )

    ranked_runs = scan_in_slices(
        runs, [], ["length", "task", "file"], {"before": Running(F.sum, F.col("size"))}
    )
    rank_offsets = materialize(
        ranked_runs.select(
            *_RUN_KEY,
            (F.coalesce("before", F.lit(0)) - F.col("first_row")).alias("shift")
        )
    )
    # Full windows hold most tokens but have only one run per file, so joining them separately usually avoids a shuffle.
    predicates = [F.col("length") == window, F.col("length") < window]
    joined = DataFrame.union(
        *[
            pieces.filter(predicate).join(
                broadcast_if_small(rank_offsets.filter(predicate)), _RUN_KEY
            )
            for predicate in predicates
        ]
    )
    return _place_pieces(
        joined.withColumn("rank", F.col("row") + F.col("shift")), slots, window
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack` into rows of `sequence_id`, padded `ids` and piece `lengths`.

    A sequence whose length is a power of two is left unpadded.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("filled")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    pad_length = (
        F.when(F.bit_count("filled") == 1, 0)
        .otherwise(window - F.col("filled"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    return sequences.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _materialize_pieces(tokens: DataFrame, window: int) -> DataFrame:
    """Materialize full windows and tails, sorted by length within each file, with their `file` and `row` index."""
    # The generator references the ids, so Spark fetches them once per document instead of once per piece.
    token_count = _div(F.octet_length("ids"), F.lit(TOKEN_ID_DTYPE.itemsize))
    starts = tokens.filter(token_count > 0).select(
        "doc_id",
        "ids",
        token_count.alias("doc_tokens"),
        F.explode(F.sequence(F.lit(0), token_count - 1, F.lit(window))).alias("start"),
    )
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(window))
    pieces = starts.withColumns(
        {"length": length, "ids": _slice_ids(F.col("start"), length)}
    )
    pieces = pieces.withColumn("task", F.spark_partition_id())
    materialized = materialize_as_table(
        pieces.sortWithinPartitions("length"), compression="zstd"
    )
    return materialized.withColumns(
        {"file": F.xxhash64("_metadata.file_name"), "row": F.col("_metadata.row_index")}
    )


def _slots(
    patterns: list[Pattern], first_ranks: np.ndarray, window: int, max_padding: float
) -> pa.Table:
    """Assign ranges of piece ranks to the patterns. Positions are global token offsets across all sequences.

    Starting at position `first_place`, a slot holds `per_step` adjacent pieces every `step` positions.
    """
    slots = []
    next_rank = first_ranks.copy()
    leftover_counts = Counter()

    def add_slot(
        length: int, piece_count: int, start_position: int, per_step: int, step: int
    ) -> None:
        slots.append(
            (length, next_rank[length], piece_count, start_position, per_step, step)
        )
        next_rank[length] += piece_count

    position = 0
    for pattern in patterns:
        if pattern.filled < window * (1 - max_padding):
            leftover_counts.update(
                {
                    length: count * pattern.repeats
                    for length, count in pattern.lengths.items()
                }
            )
            continue
        offset = 0
        for length, count in pattern.lengths.items():
            add_slot(length, count * pattern.repeats, position + offset, count, window)
            offset += length * count
        position += pattern.repeats * window
    for length, piece_count in leftover_counts.items():
        add_slot(length, piece_count, position, 1, length)
        position += length * piece_count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _place_pieces(pieces: DataFrame, slots: DataFrame, window: int) -> DataFrame:
    """Position each piece using the slot for its `rank`, splitting pieces that cross a sequence boundary."""
    index = F.col("rank") - F.col("first_rank")
    length = F.col("length")
    in_slot = (
        (length == F.col("slot_length")) & (index >= 0) & (index < F.col("pieces"))
    )
    position = (
        F.col("first_place")
        + _div(index, "per_step") * F.col("step")
        + index % F.col("per_step") * length
    )
    head_length = F.least(length, window - position % window)
    parts = F.array(
        F.struct(F.lit(0).alias("skipped"), head_length.alias("taken")),
        F.struct(head_length.alias("skipped"), (length - head_length).alias("taken")),
    )
    part_offset = F.col("skipped")
    part_length = F.col("taken")
    # The slots are safe to broadcast: the window size alone bounds the number of patterns and slots.
    return (
        pieces.join(F.broadcast(slots), in_slot)
        .select("*", F.inline(parts))
        .filter(part_length > 0)
        .select(
            "doc_id",
            (F.col("start") + part_offset).alias("start"),
            part_length.alias("length"),
            _slice_ids(part_offset, part_length).alias("ids"),
            "doc_tokens",
            _div(position + part_offset, F.lit(window)).alias("sequence_id"),
            ((position + part_offset) % window).alias("offset"),
        )
    )


def _slice_ids(start: Column, length: Column) -> Column:
    return F.substring(
        "ids", start * TOKEN_ID_DTYPE.itemsize + 1, length * TOKEN_ID_DTYPE.itemsize
    )


def _div(dividend: Column | str, divisor: Column | str) -> Column:
    return F.call_function("div", dividend, divisor)
