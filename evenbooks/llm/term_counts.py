"""Document frequencies for selected unigrams and bigrams, without shuffling the full vocabulary."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import Batches, slice_batches
from evenbooks.llm.rows import broadcast, limit_arrow_batch_size, text_bytes
from evenbooks.llm.shingles import shingle_sets
from evenbooks.scratch import materialize_as_table

_SLICE_BYTES = 512 << 10
_PENDING_HASHES = 4_000_000
# The bitmap filter uses about 32 bits per term, up to 32 MiB. A fuller filter only adds false positives.
_TERMS_PER_CELL = 2
_MOST_CELLS = 1 << 22


def document_frequencies(terms: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each distinct `term` (unigram or bigram) with the `count` of `docs` rows whose `text` contains it.

    Terms and texts must be lower-case words separated by single spaces, and are compared as 64-bit hashes.
    Tasks prefilter each text's terms with a bitmap of the target terms, and a join drops the false positives.
    """
    limit_arrow_batch_size(docs.sparkSession)
    target_terms = materialize_as_table(
        terms.select("term")
        .distinct()
        .mapInArrow(_hash_terms, "term string, hash long")
    )
    count_partition = partial(
        _count_filtered_terms,
        sieve=broadcast(docs.sparkSession, _build_bitmap_filter(target_terms)),
    )
    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_partition, "hash long, count long"
    )
    # Counts are already aggregated per task, so a map-side aggregation before the shuffle would only waste memory.
    counts = (
        partial_counts.repartition("hash")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    return target_terms.join(counts.hint("merge"), "hash", "left").select(
        "term", F.nvl("count", F.lit(0)).alias("count")
    )


def _hash_terms(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "term", _SLICE_BYTES):
        is_bigram = pc.match_substring(batch["term"], " ")
        for ngram_size, terms in enumerate(
            [batch.filter(pc.invert(is_bigram)), batch.filter(is_bigram)], 1
        ):
            if terms.num_rows:
                yield terms.append_column(
                    "hash",
                    pa.array(shingle_sets(terms["term"], ngram_size)[0].view(np.int64)),
                )


def _build_bitmap_filter(target_terms: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit cells. The low six bits of each `hash` select the bit to set, the rest its cell."""
    bitmap = np.zeros(
        min(target_terms.count() // _TERMS_PER_CELL + 1, _MOST_CELLS), np.int64
    )
    cell_idx = (
        F.pmod(F.shiftright("hash", 6), F.lit(len(bitmap))).cast("int").alias("cell")
    )
    cells = (
        target_terms.groupBy(cell_idx)
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _count_filtered_terms(batches: Batches, sieve: Broadcast) -> Batches:
    def count_hashes(hash_arrays: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(hash_arrays), return_counts=True)),
            ["hash", "count"],
        )

    bitmap, pending = sieve.value, []
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        for ngram_size in (1, 2):
            hashes = shingle_sets(batch["text"], ngram_size)[0].view(np.int64)
            pending.append(
                hashes[(bitmap[(hashes >> 6) % len(bitmap)] >> (hashes & 63)) & 1 == 1]
            )
        if sum(map(len, pending)) > _PENDING_HASHES:
            yield count_hashes(pending)
            pending = []
    if pending:
        yield count_hashes(pending)
