"""Exact substring deduplication: remove all long repeated substrings using a sharded suffix array.

Only suffixes that start with the same byte window need to be compared, so suffixes are partitioned by
their window's anchor and each shard is sorted with the difference-cover algorithm. A single global
suffix array would give the same result, but would shuffle many times the corpus size at every level.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from evenbooks.llm.arrays import (
    Batches,
    distinct,
    flatten_bytes,
    concat_ranges,
    run_bounds,
    slice_batches,
    align_batches_to_groups,
)
from evenbooks.llm.rows import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    limit_arrow_batch_size,
    text_bytes,
)
from evenbooks.llm.suffix_array import anchor_runs, repeated_windows
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.scratch import materialize_as_table, temporary_tables

_ANCHOR_BYTES = 64
# Both limits keep a task's arrays within the CPU cache.
_SLICE_BYTES = 48 << 10
_SHARD_BYTES = 48 << 10

# A passage is a slice of a document that represents all windows fully contained in it. It occurs
# `copies` times; its document key and offset are only meaningful when `copies` is 1.
_PASSAGE_SCHEMA = (
    "doc_id long, text_hash long, start int, copies long, anchor long, text binary"
)
_RANGE_SCHEMA = "doc_id long, text_hash long, start int, stop int"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_REMOVAL_TYPE = pa.struct([("spans", _SPANS_TYPE), ("kept", pa.binary())])


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 200,
    whole_characters: bool = False,
    anchor_passages: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Matches may overlap within a document, but never cross document
    boundaries. Duplicates are detected on the original input, and all occurrences are removed. With
    `whole_characters`, partially covered characters are kept. `anchor_passages` caps the passages per
    anchor to bound the shard size, and does not affect the result.

    Adds `spans`, the maximal removed ranges as `start` and `stop` byte offsets, and `kept`, the remaining
    bytes. Existing columns with these two names are replaced; all others pass through.

    Null text is treated as empty, and texts shorter than the window are unchanged. Ids may be null or
    duplicated; a duplicate row counts as another occurrence of its text. Empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(*document_key(), text_bytes())
    width = min(_ANCHOR_BYTES, (window + 1) // 2)
    n_windows = F.greatest(F.octet_length("text") - window + 1, F.lit(0))

    def complement_ranges(bounds_col: str) -> Column:
        """Return the alternating starts and stops of the window ranges not covered by `bounds_col`."""
        return F.concat(
            F.array(F.lit(0)), F.coalesce(bounds_col, F.array()), F.array(n_windows)
        )

    with temporary_tables() as materialize_result:
        known_unique = materialize_as_table(
            _merge_range_bounds(_ranges_with_unique_anchors(texts, window, width))
        )
        candidates = _extract_passages(
            join_results(texts, known_unique).withColumn(
                "edges", complement_ranges("edges")
            ),
            window,
        )
        passages = _assign_anchors(candidates, window, width, anchor_passages)
        shards = _deduplicate_passages(
            passages.repartition("anchor")
        ).sortWithinPartitions("anchor")
        unique = _merge_range_bounds(
            shards.mapInArrow(partial(_unique_ranges, window=window), _RANGE_SCHEMA)
        ).union(known_unique)
        merged = materialize_result(
            unique.groupBy(*DOCUMENT_KEY).agg(
                F.sort_array(F.flatten(F.collect_list("edges"))).alias("spans")
            )
        )
    is_unchanged = F.equal_null("spans", F.array(F.lit(0), n_windows)) | (
        n_windows == 0
    )
    annotated = join_results(docs, merged).withColumn(
        "spans", F.when(~is_unchanged, complement_ranges("spans"))
    )

    def remove_spans(texts: pa.Array, range_bounds: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), range_bounds.to_pylist())
        return pa.array(
            [
                bounds
                and _remove_repeated_spans(text, bounds, window, whole_characters)
                for text, bounds in rows
            ],
            _REMOVAL_TYPE,
        )

    remove_spans_udf = F.arrow_udf(
        remove_spans, from_arrow_type(_REMOVAL_TYPE)
    ).asNondeterministic()
    return annotated.withColumn(
        "spans", remove_spans_udf(F.when(F.isnotnull("spans"), text_bytes()), "spans")
    ).withColumns(
        {
            "spans": F.coalesce("spans.spans", F.array()),
            "kept": F.coalesce("spans.kept", text_bytes()),
        }
    )


def _ranges_with_unique_anchors(texts: DataFrame, window: int, width: int) -> DataFrame:
    """Return the window ranges whose anchor occurs only once. These are unique and need no suffix sorting."""

    def find_runs(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            for runs in anchor_runs(*flatten_bytes(batch["text"]), window, width):
                bounds = {
                    "start": runs.start.astype(np.int32),
                    "stop": runs.stop.astype(np.int32),
                }
                keys = {name: batch[name].take(runs.text) for name in DOCUMENT_KEY}
                yield pa.record_batch({**keys, **bounds, "anchor": runs.anchor})

    runs = texts.mapInArrow(find_runs, f"{_RANGE_SCHEMA}, anchor long")
    location_aggs = [
        F.max(name).alias(name) for name in (*DOCUMENT_KEY, "start", "stop")
    ]
    return (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("runs"), *location_aggs)
        .filter("runs = 1")
    )


def _merge_range_bounds(window_ranges: DataFrame) -> DataFrame:
    """Merge adjacent ranges and return the sorted starts and stops for each document."""
    starts = F.collect_list("start")
    stops = F.collect_list("stop")
    bounds = F.sort_array(
        F.concat(F.array_except(starts, stops), F.array_except(stops, starts))
    )
    # A document's ranges are spread across all tasks, so map-side aggregation would only enlarge the shuffle.
    return (
        window_ranges.select(*DOCUMENT_KEY, "start", "stop")
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(bounds.alias("edges"))
    )


def _extract_passages(texts: DataFrame, window: int) -> DataFrame:
    """Extract the passages that cover the window ranges in the `edges` column."""
    starts, stops = (
        F.filter("edges", lambda _, index: index % 2 == parity) for parity in range(2)
    )
    passage_text = F.substring(
        "text", F.col("start") + 1, F.col("stop") - F.col("start") + window - 1
    )
    # Referencing the text in the generator makes Spark fetch it once per document instead of once per range.
    exploded_ranges = F.inline(
        F.when(F.octet_length("text") >= window, F.col("ranges"))
    )
    return (
        texts.withColumn("ranges", F.arrays_zip(starts, stops))
        .select(*DOCUMENT_KEY, "text", exploded_ranges.alias("start", "stop"))
        .filter("start < stop")
        .withColumns({"text": passage_text, "copies": F.lit(1), "anchor": F.lit(0)})
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages and sum their `copies`, so that duplicates cannot skew a shard."""
    location_aggs = [F.max(name).alias(name) for name in (*DOCUMENT_KEY, "start")]
    return passages.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _assign_anchors(
    passages: DataFrame, window: int, width: int, max_passages: int
) -> DataFrame:
    """Split passages until each has a single anchor, shared by at most `max_passages` passages.

    Passages with a skewed anchor are split again using wider anchors. In the worst case, this ends when
    the anchor spans the whole window and all its passages are identical.
    """
    assigned = []
    while True:
        deduplicated = materialize_as_table(_deduplicate_passages(passages))
        splits = deduplicated.mapInArrow(
            partial(_split_by_anchor, window=window, width=width), _PASSAGE_SCHEMA
        )
        if width == window:
            return reduce(
                DataFrame.unionByName, assigned, _deduplicate_passages(splits)
            )
        skewed_anchors = broadcast_if_small(
            splits.groupBy("anchor")
            .count()
            .filter(F.col("count") > max_passages)
            .select("anchor")
        )
        if skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, assigned, splits)
        assigned.append(splits.join(skewed_anchors, "anchor", "left_anti"))
        passages = splits.join(skewed_anchors, "anchor", "left_semi")
        width = window - (window - width) // 12


def _split_by_anchor(batches: Batches, window: int, width: int) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        buffer = data.tobytes()
        for runs in anchor_runs(data, offsets, window, width):
            bounds = np.stack([runs.start, runs.stop + window - 1]) + offsets[runs.text]
            passages = pa.array(
                [buffer[start:stop] for start, stop in bounds.T.tolist()], pa.binary()
            )
            # Deduplicate early: periodic text yields a passage every few bytes, nearly all of them identical.
            unique_indices, inverse = distinct(passages)
            copies = np.bincount(inverse, batch["copies"].to_numpy()[runs.text])
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(runs.text[unique_indices])
                        for name in DOCUMENT_KEY
                    },
                    "start": (batch["start"].to_numpy()[runs.text] + runs.start)[
                        unique_indices
                    ].astype(np.int32),
                    "copies": copies.astype(np.int64),
                    "anchor": runs.anchor[unique_indices],
                    "text": passages.take(unique_indices),
                }
            )


def _unique_ranges(batches: Batches, window: int) -> Batches:
    """Sort each shard's suffixes and yield the ranges of windows that occur only once."""
    candidates = map(
        _drop_fully_duplicated_anchors, align_batches_to_groups(batches, ["anchor"])
    )
    for shard in align_batches_to_groups(
        slice_batches(candidates, "text", _SHARD_BYTES), ["anchor"]
    ):
        data, offsets = flatten_bytes(shard["text"])
        is_start = np.zeros(len(data), bool)
        is_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
        is_single_copy = np.repeat(shard["copies"].to_numpy() == 1, np.diff(offsets))
        unique_starts = np.flatnonzero(
            is_start & is_single_copy & ~repeated_windows(data, is_start, window)
        )

        passage_ids = np.searchsorted(offsets, unique_starts, side="right") - 1
        bounds = run_bounds(passage_ids, unique_starts - np.arange(len(unique_starts)))
        passage_ids = passage_ids[bounds[:-1]]
        start = (
            shard["start"].to_numpy()[passage_ids]
            + unique_starts[bounds[:-1]]
            - offsets[passage_ids]
        )
        ranges = {
            "start": start.astype(np.int32),
            "stop": (start + np.diff(bounds)).astype(np.int32),
        }
        yield pa.record_batch(
            {name: shard[name].take(passage_ids) for name in DOCUMENT_KEY} | ranges
        )


def _drop_fully_duplicated_anchors(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Drop anchors whose passages are all duplicated, since none of their windows can be unique."""
    bounds = run_bounds(passages["anchor"].to_numpy())
    has_unique_passage = (
        np.minimum.reduceat(passages["copies"].to_numpy(), bounds[:-1]) == 1
    )
    return passages.filter(np.repeat(has_unique_passage, np.diff(bounds)))


def _remove_repeated_spans(
    text: bytes, bounds: list[int], window: int, whole_characters: bool
) -> dict:
    """Return the spans covered by a text's repeated windows, and the bytes left after removing them."""

    def align_to_char_boundary(position: int, direction: int) -> int:
        while (
            whole_characters
            and 0 < position < len(text)
            and text[position] & 0xC0 == 0x80
        ):
            position += direction
        return position

    merged: list[list[int]] = []
    for start, stop in zip(bounds[::2], bounds[1::2]):
        if start < stop and merged and start <= merged[-1][1]:
            merged[-1][1] = stop + window - 1
        elif start < stop:
            merged.append([start, stop + window - 1])
    spans = [
        (align_to_char_boundary(start, 1), align_to_char_boundary(stop, -1))
        for start, stop in merged
    ]
    spans = [(start, stop) for start, stop in spans if start < stop]
    kept_bounds = [0, *[position for span in spans for position in span], len(text)]
    return {
        "spans": spans,
        "kept": b"".join(
            text[start:stop] for start, stop in zip(kept_bounds[::2], kept_bounds[1::2])
        ),
    }
