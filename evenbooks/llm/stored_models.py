"""Score texts with table-backed Kneser-Ney models that are too large for a task's memory.

The surprisal, in bits, of the most frequent n-grams is broadcast. All other n-grams are looked up with
joins, so scores match those of the full in-memory models.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    Batches,
    binary_array,
    flatten_bytes,
    list_array,
    to_padded_matrix,
    slice_batches,
)
from evenbooks.llm.kneser_ney import (
    CODE_POINT_DTYPE,
    CharacterNgrams,
    HashArray,
    extract_character_ngrams,
    hash_rows,
)
from evenbooks.llm.rows import broadcast
from evenbooks.operators.skew import broadcast_if_small, with_row_number, scan_in_slices
from evenbooks.scratch import materialize_as_table, temporary_tables

_SLICE_BYTES = 8 << 20
_PIECE_SCHEMA = "digest string, length long, bits array<double>, rare array<struct<gram: binary, count: long>>"


class StoredModels:
    """Table-backed models for `languages`, built from rows of `lang`, `gram`, `occurrences` and `discounted`.

    `materialize` persists the two backing tables. Each task holds at most `capacity` surprisal values.
    """

    def __init__(
        self,
        ngrams: DataFrame,
        languages: list[str],
        order: int,
        alphabet_size: int,
        capacity: int,
        materialize: Callable[[DataFrame], DataFrame],
    ):
        def collect_by_language(value_col: str) -> Column:
            return F.map_from_entries(
                F.collect_list(F.struct("lang", value_col))
            ).alias(value_col)

        self.names = languages
        self.order = order
        self.alphabet = alphabet_size
        backoff_weight = F.greatest(1 - F.sum("discounted"), F.lit(np.finfo(float).eps))
        contexts = ngrams.groupBy("lang", _ngram_context().alias("context")).agg(
            backoff_weight.alias("held_back")
        )
        self._held_back = materialize(
            contexts.groupBy("context").agg(collect_by_language("held_back"))
        )
        self._discounted = materialize(
            ngrams.groupBy("gram").agg(
                collect_by_language("discounted"), F.sum("occurrences").alias("n")
            )
        )

        highest_order = _filter_by_length(self._discounted, "gram", order).select(
            "gram", "n"
        )
        ranked = with_row_number(
            highest_order, [], [F.desc("n"), "gram"], "rank", scan_in_slices
        )
        frequent = self.bits_of(
            ranked.filter(F.col("rank") < capacity // len(languages))
        ).toArrow()
        hashes = hash_rows(
            flatten_bytes(frequent["gram"].combine_chunks())[0]
            .view(CODE_POINT_DTYPE)
            .reshape(-1, order)
        )
        rows = np.argsort(hashes)
        # Row 0 is an all-zero sentinel for missing n-grams, so they contribute nothing to a sum.
        bits = np.pad(
            to_padded_matrix(frequent["bits"].combine_chunks(), len(languages)),
            ((1, 0), (0, 0)),
        )
        self.frequent = HashArray(hashes[rows], rows + 1), bits

    def bits_of(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct full-order `gram`, seen or unseen, with its last character's `bits` per language."""
        probabilities = self._probabilities(
            materialize_as_table(ngrams.select("gram").distinct()), self.order
        )
        return probabilities.select(
            "gram", F.transform("probabilities", lambda p: -F.log2(p)).alias("bits")
        )

    def with_cross_entropies(
        self, docs: DataFrame, text: Column, languages: Sequence[str]
    ) -> DataFrame:
        """Add `cross_entropy`: the bits per character of binary `text` in each of `languages`, or null if unscored."""
        texts = docs.select(F.md5(text).alias("digest"), text.alias("text"))
        score_batches = partial(
            _score_pieces,
            frequent=broadcast(docs.sparkSession, self.frequent),
            order=self.order,
        )
        means = [
            F.sum(F.get("bits", self.names.index(lang)) * F.col("count"))
            / F.sum("length")
            for lang in languages
        ]
        with temporary_tables() as materialize_result:
            chunks = materialize_as_table(
                texts.mapInArrow(score_batches, _PIECE_SCHEMA)
            )
            rare = chunks.select("digest", F.inline("rare"))
            rare_scores = rare.join(
                broadcast_if_small(self.bits_of(rare), materialize_as_table), "gram"
            )
            partial_scores = chunks.withColumn("count", F.lit(1)).unionByName(
                rare_scores, allowMissingColumns=True
            )
            scores = broadcast_if_small(
                partial_scores.groupBy("digest").agg(F.array(*means).alias("bits")),
                materialize_result,
            )
        keyed = docs.withColumn("cross_entropy", F.md5(text))
        joined = keyed.join(scores, keyed["cross_entropy"] == scores["digest"], "left")
        return joined.withColumn("cross_entropy", scores["bits"]).drop(
            scores["digest"], scores["bits"]
        )

    def _probabilities(self, ngrams: DataFrame, length: int) -> DataFrame:
        """Interpolate probabilities from the shortest suffix up. The alphabet size bounds the n-grams per join key."""
        suffix = F.substr("gram", F.lit(CODE_POINT_DTYPE.itemsize + 1))
        if length == 1:
            ngrams = ngrams.withColumn(
                "lower", F.array_repeat(F.lit(1 / self.alphabet), len(self.names))
            )
        else:
            lower_order = self._probabilities(
                ngrams.select(suffix.alias("gram")).distinct(), length - 1
            )
            ngrams = ngrams.withColumn("ending", suffix).join(
                lower_order.toDF("ending", "lower").hint("merge"), "ending"
            )

        def interpolate(lang: Column, lower_order_prob: Column) -> Column:
            backoff_weight, discounted = (
                F.try_element_at(map_col, lang)
                for map_col in ("held_back", "discounted")
            )
            return lower_order_prob * F.coalesce(
                backoff_weight, F.lit(1.0)
            ) + F.coalesce(discounted, F.lit(0.0))

        return (
            ngrams.withColumn("context", _ngram_context())
            .join(
                _filter_by_length(self._held_back, "context", length - 1).hint("merge"),
                "context",
                "left",
            )
            .join(
                _filter_by_length(self._discounted, "gram", length).hint("merge"),
                "gram",
                "left",
            )
            .select(
                "gram",
                F.zip_with(F.lit(self.names), "lower", interpolate).alias(
                    "probabilities"
                ),
            )
        )


def _ngram_context() -> Column:
    return F.substring("gram", 1, F.octet_length("gram") - CODE_POINT_DTYPE.itemsize)


def _filter_by_length(df: DataFrame, column: str, length: int) -> DataFrame:
    return df.filter(F.octet_length(column) == length * CODE_POINT_DTYPE.itemsize)


def _score_pieces(batches: Batches, frequent: Broadcast, order: int) -> Batches:
    """Yield each text chunk's `length`, the total `bits` of its frequent n-grams, and its `rare` n-gram counts."""
    index, bits = frequent.value
    for batch in slice_batches(
        (batch.drop_null() for batch in batches), "text", _SLICE_BYTES
    ):
        for ngrams in extract_character_ngrams(batch["text"].to_pylist(), order):
            rows = index.get(hash_rows(ngrams.grams), 0)
            sums = np.stack([ngrams.sums(values) for values in bits[rows].T], axis=1)
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(ngrams.owners),
                    "length": ngrams.stops - ngrams.starts,
                    "bits": list_array(
                        sums.ravel(), np.arange(len(sums) + 1) * sums.shape[1]
                    ),
                    "rare": _counts_by_piece(ngrams, rows == 0),
                }
            )


def _counts_by_piece(ngrams: CharacterNgrams, mask: np.ndarray) -> pa.Array:
    positions = np.flatnonzero(mask[ngrams.numbers])
    chunk_ids = np.searchsorted(ngrams.starts, positions, side="right") - 1
    pairs = (chunk_ids * len(ngrams.grams) + ngrams.numbers[positions])[
        positions < ngrams.stops[chunk_ids]
    ]
    pairs, counts = np.unique(pairs, return_counts=True)
    chunk_ids, ngram_ids = np.divmod(pairs, len(ngrams.grams))
    ngram_bytes = binary_array(
        ngrams.grams[ngram_ids].ravel(),
        np.arange(len(ngram_ids) + 1) * ngrams.grams.shape[1],
    )
    entries = pa.StructArray.from_arrays(
        [ngram_bytes, pa.array(counts)], ["gram", "count"]
    )
    return list_array(
        entries, np.searchsorted(chunk_ids, np.arange(len(ngrams.starts) + 1))
    )
