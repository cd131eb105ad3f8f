"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored in sorted hash arrays."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    combine_hashes,
    distinct,
    lengths_to_offsets,
    run_bounds,
)
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.scratch import materialize_as_table

# Tables store each n-gram as a binary value of little-endian unsigned 32-bit code points.
CODE_POINT_DTYPE = np.dtype("<u4")

_CHARACTERS_AT_ONCE = 1 << 20
# Fallback discount for when there are too few rare n-grams to estimate one.
_DEFAULT_DISCOUNT = 0.75


class CharacterNgrams(NamedTuple):
    """N-grams for a batch of text chunks: one per character, including its preceding context.

    `grams` holds the distinct n-grams as rows of code points. Chunk i comes from text `owners[i]`, and
    `numbers[starts[i] : stops[i]]` gives its n-grams as row indices into `grams`.
    """

    grams: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray

    def counts(self) -> np.ndarray:
        ngram_indices = [
            self.numbers[start:stop] for start, stop in zip(self.starts, self.stops)
        ]
        return np.bincount(np.concatenate(ngram_indices), minlength=len(self.grams))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per distinct n-gram, over the n-grams of each chunk."""
        return np.add.reduceat(
            values.take(self.numbers),
            np.stack([self.starts, self.stops], axis=1).ravel(),
        )[::2]


def extract_character_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[CharacterNgrams]:
    """Yield n-grams in bounded batches, after lowercasing each text and left-padding it with newlines."""
    context_len, text_ids, chunks = order - 1, [], []
    for text_id, text in enumerate(texts):
        padded = "\n" * context_len + text.decode(errors="replace").lower()
        for start in range(0, len(padded) - context_len, _CHARACTERS_AT_ONCE):
            text_ids.append(text_id)
            chunks.append(padded[start : start + _CHARACTERS_AT_ONCE + context_len])
    offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
    for first, end in pairwise(run_bounds(offsets[:-1] // _CHARACTERS_AT_ONCE)):
        code_points = np.frombuffer(
            "".join([*chunks[first:end], "\n" * order]).encode("utf-32-le"),
            CODE_POINT_DTYPE,
        )
        windows = sliding_window_view(code_points, order)
        unique_indices, inverse = distinct(hash_rows(windows))
        bounds = offsets[first : end + 1] - offsets[first]
        yield CharacterNgrams(
            windows[unique_indices],
            inverse,
            bounds[:-1],
            bounds[1:] - context_len,
            np.array(text_ids[first:end]),
        )


def estimate_discounted_ngrams(
    ngram_counts: DataFrame, count_cols: Sequence[str], order: int
) -> DataFrame:
    """Estimate one model per `lang` and column in `count_cols` from all n-grams of length `order`.

    Returns each `lang` and `gram` of every order, with `occurrences` based on the first count column. Each
    count column is replaced by the discounted probability of the n-gram's last character given its context,
    or null if the count was zero. Lower orders use continuation counts (distinct preceding characters).
    """
    levels = [
        ngram_counts.select(
            "lang", "gram", F.col(count_cols[0]).alias("occurrences"), *count_cols
        )
    ]
    continuation_counts = [
        F.count_if(F.col(name) > 0).alias(name) for name in count_cols
    ]
    for _ in range(order - 1):
        by_suffix = levels[-1].groupBy(
            "lang", F.substr("gram", F.lit(CODE_POINT_DTYPE.itemsize + 1)).alias("gram")
        )
        levels.append(
            by_suffix.agg(
                F.sum("occurrences").alias("occurrences"), *continuation_counts
            )
        )
    ngrams = materialize_as_table(
        reduce(DataFrame.union, levels).withColumn("width", F.octet_length("gram"))
    )

    def discount(name: str) -> Column:
        n1, n2 = (
            F.nullif(F.count_if(F.col(name) == frequency), F.lit(0))
            for frequency in (1, 2)
        )
        return F.coalesce(n1 / (n1 + 2 * n2), F.lit(_DEFAULT_DISCOUNT)).alias(
            f"{name}_discount"
        )

    # A context has at most one n-gram per character, which bounds the window partition size.
    context_window = Window.partitionBy(
        "lang", F.substring("gram", 1, F.col("width") - CODE_POINT_DTYPE.itemsize)
    )

    def probability(name: str) -> Column:
        discounted = F.nullif(name, F.lit(0)) - F.col(f"{name}_discount")
        return F.try_divide(discounted, F.sum(name).over(context_window)).alias(name)

    discounts = broadcast_if_small(
        ngrams.groupBy("lang", "width").agg(*map(discount, count_cols))
    )
    return ngrams.join(discounts, ["lang", "width"]).select(
        "lang", "gram", "occurrences", *map(probability, count_cols)
    )


class HashArray(NamedTuple):
    """A lookup table keyed by sorted 64-bit hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not self.hashes.size:
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class KneserNey:
    """A character model built from `estimate_discounted_ngrams` output: code points and probabilities per order.

    `levels` starts at unigrams. Any probability mass that a context does not assign to its n-grams becomes
    its backoff weight, so n-grams can be pruned and the probabilities still sum to one. The base
    distribution is uniform over `alphabet_size` characters, one of which represents all unseen characters.
    """

    def __init__(
        self, levels: Sequence[tuple[np.ndarray, np.ndarray]], alphabet_size: int
    ):
        self.alphabet = alphabet_size
        self.levels = [
            _build_ngram_level(ngrams, discounted) for ngrams, discounted in levels
        ]


def probabilities(models: Sequence[KneserNey], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, under each model."""
    probs = np.array([np.full(len(ngrams), 1 / model.alphabet) for model in models])
    for level in range(ngrams.shape[1]):
        suffixes = ngrams[:, -1 - level :]
        # Lookups are several times faster with sorted hashes, and one sort serves all models.
        hashes, ngram_indices = np.unique(hash_rows(suffixes), return_inverse=True)
        contexts, context_indices = np.unique(
            hash_rows(suffixes[:, :-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            discounted, backoff_weights = model.levels[level]
            model_probs *= backoff_weights.get(contexts, 1.0)[context_indices]
            model_probs += discounted.get(hashes, 0.0)[ngram_indices]
    return probs


def cross_entropies(models: Sequence[KneserNey], texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's cross-entropy under each model, in bits per character. Texts must be non-empty."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts))
    for batch in extract_character_ngrams(texts, len(models[0].levels)):
        bits_per_model = [
            batch.sums(row) for row in -np.log2(probabilities(models, batch.grams))
        ]
        np.add.at(bits, batch.owners, np.stack(bits_per_model, axis=1))
        np.add.at(lengths, batch.owners, batch.stops - batch.starts)
    return bits / lengths[:, None]


def hash_rows(code_points: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(code_points), np.uint64)
    for index, column in enumerate(code_points.T):
        hashes = combine_hashes(hashes, column) if index else column.astype(np.uint64)
    return hashes


def _build_ngram_level(
    ngrams: np.ndarray, discounted: np.ndarray
) -> tuple[HashArray, HashArray]:
    """Build lookup tables for each n-gram's discounted probability and each context's backoff weight."""
    contexts, context_indices = np.unique(
        hash_rows(ngrams[:, :-1]), return_inverse=True
    )
    backoff_weights = np.maximum(
        1 - np.bincount(context_indices, discounted), np.finfo(float).eps
    )
    hashes = hash_rows(ngrams)
    order = np.argsort(hashes)
    return HashArray(hashes[order], discounted[order]), HashArray(
        contexts, backoff_weights
    )
