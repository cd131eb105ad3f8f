"""NumPy routines for substring deduplication: anchor hashes for sharding a corpus, and suffix arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from evenbooks.llm.arrays import combine_hashes, sliding_uint64, run_bounds

_WINDOW_BATCH_SIZE = 128 << 10


class AnchorRuns(NamedTuple):
    """Runs of window positions [`start`, `stop`) that share an `anchor`, within the text at index `text`."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, width: int
) -> Iterator[AnchorRuns]:
    """Yield runs of windows that share an anchor, the hash of a window's leftmost `width`-byte minimizer.

    Uses winnowing (Schleimer, Wilkerson and Aiken, 2003). An anchor depends only on the window's
    content, so identical windows share an anchor, as do most adjacent ones.
    Long texts are processed in batches, which at worst splits one run into two.
    """
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        bounds, anchors = _find_minimizers(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1],
            window,
            width,
        )
        bounds += batch_start
        splits = np.union1d(
            bounds, offsets[(offsets > batch_start) & (offsets < bounds[-1])]
        )
        text_idx = np.searchsorted(offsets, splits[:-1], side="right") - 1
        start = splits[:-1]
        stop = np.minimum(splits[1:], offsets[text_idx + 1] - window + 1)
        anchor = anchors[np.searchsorted(bounds, start, side="right") - 1]
        yield AnchorRuns(
            *np.stack(
                [text_idx, start - offsets[text_idx], stop - offsets[text_idx], anchor]
            )[:, start < stop]
        )


def _find_minimizers(
    data: np.ndarray, window: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of each run of windows that share a minimizer, and that minimizer's hash."""
    initial_width = min(width, 8)
    hashes = sliding_uint64(data)[: len(data) - initial_width + 1] & np.uint64(
        256**initial_width - 1
    )
    for step in _doubling_steps(initial_width, width):
        hashes = combine_hashes(hashes[:-step], hashes[step:] * np.uint64(2 * step + 1))

    position_mask = np.uint64(0xFFFFFFFF)
    min_keys = hashes * np.uint64(0xD6E8FEB86659FD93)
    min_keys &= ~position_mask
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    for step in _doubling_steps(1, window - width + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    bounds = run_bounds(min_keys)
    return bounds, hashes[min_keys[bounds[:-1]] & position_mask].view(np.int64)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive integers.

    Uses the DC3 difference-cover algorithm (Karkkainen, Sanders and Burkhardt, 2006).
    """
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.append(symbols, np.zeros(3, np.int64))
    base = max(int(text.max()), length) + 1
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort and rank the triples at positions 1 and 2 modulo 3. The mod-1 group must end in a padded
    # triple, so that suffix comparisons on the ranks never run into the mod-2 group.
    sample = np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])
    triples = pairs.take(sample) * base + text[2:].take(sample)
    order = np.argsort(triples)
    triple_ranks = np.empty_like(order)
    triple_ranks[order] = np.cumsum(np.diff(triples.take(order), prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(triple_ranks):
        order = suffix_array(triple_ranks)
    is_mod1 = order < (length + 2) // 3
    sample = sample.take(order)
    rank = np.zeros(length + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Advancing a mod-0 suffix and a sampled suffix by one or two symbols puts both in the sample.
    mod1_keys = text[:-1] * base + rank[1:]
    mod2_keys = pairs[:-1] * base + rank[2:]
    mod0_suffixes = np.argsort(mod1_keys[:length:3]) * 3
    merge_positions = np.arange(len(mod0_suffixes))
    merge_positions += np.searchsorted(
        mod1_keys.take(sample.compress(is_mod1)), mod1_keys.take(mod0_suffixes)
    )
    merge_positions += np.searchsorted(
        mod2_keys.take(sample.compress(~is_mod1)), mod2_keys.take(mod0_suffixes)
    )
    merged = np.full(len(sample) + len(mod0_suffixes), -1)
    merged[merge_positions] = mod0_suffixes
    merged[np.flatnonzero(merged < 0)] = sample
    return merged[len(merged) - length :]


def repeated_windows(data: np.ndarray, is_start: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the start positions whose `window` bytes also occur at another start position.

    Such suffixes are adjacent in the suffix array, so comparing adjacent prefixes finds all duplicates.
    """
    suffixes = suffix_array(data.astype(np.int64) + 1)
    starts = suffixes.compress(is_start.take(suffixes))
    prefixes = np.ndarray(
        len(data) - window + 1, f"S{window}", np.ascontiguousarray(data), strides=1
    )
    # Comparing the last byte rules out most adjacent pairs without copying their windows.
    last_bytes = data.take(starts + window - 1)
    pairs = np.flatnonzero(last_bytes[1:] == last_bytes[:-1])
    pairs = pairs[prefixes[starts[pairs]] == prefixes[starts[pairs + 1]]]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts[pairs]] = is_repeated[starts[pairs + 1]] = True
    return is_repeated


def _doubling_steps(span: int, width: int) -> list[int]:
    """Return the shifts that grow a range of `span` positions to `width`, at most doubling it each step."""
    steps = []
    while span < width:
        steps.append(min(span, width - span))
        span += steps[-1]
    return steps
