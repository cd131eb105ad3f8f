"""Word shingling, min-max hash signatures, and exact Jaccard similarity checks."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from evenbooks.llm.arrays import (
    distinct,
    sliding_uint64,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    splitmix64_finalize,
)

_MAX_VECTORIZED_WORD_BYTES = 64
_COLUMNS_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets.

    A text with fewer than `shingle_words` words produces a single shingle containing all of them.
    """
    hashes, word_offsets = _word_hashes(texts)
    word_counts = np.diff(word_offsets)
    padded = np.insert(hashes, np.repeat(word_offsets[1:], shingle_words - 1), 0)
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        shingles = splitmix64_finalize(
            shingles + padded[position : position + len(shingles)]
        )

    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingles = shingles[
        concat_ranges(
            word_offsets[:-1] + np.arange(len(word_counts)) * (shingle_words - 1), sizes
        )
    ]
    offsets = lengths_to_offsets(sizes)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    unique_indices = run_bounds(shingles, np.repeat(np.arange(len(sizes)), sizes))[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def min_max_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_permutations: int, seed: int
) -> np.ndarray:
    """Compute one signature column per non-empty set: its minimum under each permutation, then its maxima.

    Two sets share a minimum (or maximum) with probability equal to their Jaccard similarity, so each
    permutation gives two unbiased estimates (Ji et al., "Min-max hash for Jaccard similarity", 2013).
    """
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((2, n_permutations, len(starts)), np.uint32)
    factors = splitmix64_finalize(
        np.arange(n_permutations, dtype=np.uint64)
        + np.uint64(seed * n_permutations + 1)
    )
    for index, factor in enumerate(factors.astype(np.uint32) | 1):
        np.multiply(values, factor, out=permuted)
        signatures[0, index] = np.minimum.reduceat(permuted, starts)
        signatures[1, index] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(starts))


def band_buckets(
    signatures: np.ndarray, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Hash each signature to one LSH bucket per band of `rows_per_band` consecutive values."""
    buckets = splitmix64_finalize(np.arange(1, n_bands + 1, dtype=np.uint64))[:, None]
    for row in range(rows_per_band):
        buckets = splitmix64_finalize(
            buckets + signatures[row : n_bands * rows_per_band : rows_per_band]
        )
    return buckets.T.astype(np.int64)


def pairwise_jaccard_matches(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking which pairs of the concatenated sets meet the Jaccard threshold."""
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    columns = distinct(shingles)[1]
    is_shared = np.bincount(columns)[columns] > 1
    # Prune sets with too many unshared shingles: they cannot match, even if they contain a common passage.
    n_shared = np.bincount(set_ids[is_shared], minlength=len(sizes))
    candidates = np.flatnonzero(
        is_shared
        & (n_shared * threshold.denominator >= sizes * threshold.numerator)[set_ids]
    )

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    block_ids, columns = np.divmod(
        distinct(columns[candidates])[1], _COLUMNS_PER_PRODUCT
    )
    order = np.argsort(block_ids, kind="stable")
    for start, stop in pairwise(run_bounds(block_ids[order])):
        block_set_ids, rows = np.unique(
            set_ids[candidates[order[start:stop]]], return_inverse=True
        )
        block_columns = columns[order[start:stop]]
        incidence = np.zeros((len(block_set_ids), block_columns.max() + 1), np.float32)
        incidence[rows, block_columns] = 1
        overlaps[np.ix_(block_set_ids, block_set_ids)] += (
            incidence @ incidence.T
        ).astype(np.int64)
    return (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word after ASCII lowercasing, and return the hashes with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets, ord(" "))
    data |= (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
    is_space = (data == ord(" ")) | (data - np.uint8(0x09) < 5)
    starts, stops = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = stops - starts
    chunks = sliding_uint64(data)

    hashes = splitmix64_finalize(lengths.astype(np.uint64))
    pending = np.arange(len(starts))
    for byte_offset in range(0, _MAX_VECTORIZED_WORD_BYTES, 8):
        excess_bits = (np.maximum(byte_offset + 8 - lengths[pending], 0) * 8).astype(
            np.uint64
        )
        hashes[pending] = splitmix64_finalize(
            hashes[pending] + (chunks[starts[pending] + byte_offset] << excess_bits)
        )
        pending = pending[lengths[pending] > byte_offset + 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : stops[word_index]]
        )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
