"""Plan sequence packing from a histogram of chunk lengths.

Follows Krell et al., "Efficient sequence packing without cross-contamination" (2021). The cost
depends on the context window size, not on the number of documents.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A packing pattern: `repeats` sequences, each containing `lengths[n]` chunks of length n."""

    lengths: Counter
    repeats: int

    @property
    def filled(self) -> int:
        return sum(length * count for length, count in self.lengths.items())


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that pack all `histogram[n]` chunks of each length n. The last index is the window size."""
    combinations = full_combinations(histogram)
    repeats = nonnegative_least_squares(combinations, histogram.astype(float))
    remaining = histogram.copy()
    patterns = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        lengths = Counter(int(length) for length in combinations[:, index] if length)
        patterns.append(_apply_pattern(remaining, lengths, round(repeats[index])))
    while remaining.any():
        patterns.append(
            _apply_pattern(
                remaining, _fill_longest_first(remaining), int(remaining.max())
            )
        )
    return [pattern for pattern in patterns if pattern.repeats]


def full_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return one zero-padded column per combination of up to three observed lengths that fills the window."""
    window = len(histogram) - 1
    usable = histogram > 0
    usable[0] = True
    short, middle = np.triu_indices(window // 3 + 1, m=window // 2 + 1)
    combinations = np.stack([short, middle, window - short - middle])
    return np.ascontiguousarray(
        combinations[:, (combinations[2] >= middle) & usable[combinations].all(axis=0)]
    )


def nonnegative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit the histogram.

    The Lawson-Hanson active-set method selects no more combinations than there are lengths, which keeps
    the rounding loss small. Each selected combination occupies one slot of the normal equations.
    """
    size = len(histogram)
    selected = np.zeros(size, int)
    repeats = np.zeros(size)
    in_use = np.zeros(size, bool)
    inverse = _SymmetricMatrix(size)

    def build_histogram(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        lengths = combinations[:, indices]
        return np.bincount(lengths.ravel(), (counts * (lengths > 0)).ravel(), size)

    for _ in range(10 * size if combinations.size else 0):
        gradient = (
            (histogram - build_histogram(selected, repeats))
            .take(combinations)
            .sum(axis=0)
        )
        best = gradient.argmax(keepdims=True)
        column = build_histogram(best, np.ones(1))
        inner_products = column[combinations[:, selected]].sum(axis=0) * in_use
        direction = inverse.times(inner_products) * in_use
        schur_complement = column @ column - inner_products @ direction
        if gradient[best] <= 1e-7 * histogram.max() or schur_complement < 1e-9:
            break
        slot = in_use.argmin()
        selected[slot], in_use[slot], direction[slot] = best[0], True, -1
        inverse.add_outer(direction, 1 / schur_complement)
        optimum = repeats - direction * gradient[best] / schur_complement

        # Step towards the unconstrained optimum, dropping each combination whose count reaches zero.
        while (negative := np.flatnonzero(optimum < 0)).size:
            steps = repeats[negative] / (repeats[negative] - optimum[negative])
            slot = negative[steps.argmin()]
            repeats = np.maximum(repeats + steps.min() * (optimum - repeats), 0)
            direction = inverse.times(np.arange(size) == slot) * in_use
            inverse.add_outer(direction, -1 / direction[slot])
            in_use[slot] = False
            optimum = (optimum - direction * optimum[slot] / direction[slot]) * in_use
        repeats = optimum
    return np.bincount(selected[in_use], repeats[in_use], combinations.shape[1])


class _SymmetricMatrix:
    """A sum of scaled outer products. Rank-one updates are applied in batches, which is much faster."""

    def __init__(self, size: int, batch_size: int = 64):
        self._sum = np.zeros((size, size))
        self._vectors = np.zeros((batch_size, size))
        self._scales = np.zeros(batch_size)
        self._pending = 0

    def add_outer(self, vector: np.ndarray, scale: float) -> None:
        if self._pending == len(self._scales):
            self._sum += (self._vectors.T * self._scales) @ self._vectors
            self._scales[:], self._pending = 0, 0
        self._vectors[self._pending], self._scales[self._pending] = vector, scale
        self._pending += 1

    def times(self, sparse_vector: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(sparse_vector)
        return (
            sparse_vector[nonzero] @ self._sum[nonzero]
            + (self._vectors[:, nonzero] @ sparse_vector[nonzero] * self._scales)
            @ self._vectors
        )


def _fill_longest_first(remaining: np.ndarray) -> Counter:
    """Greedily fill one window, always taking the longest remaining chunk that fits."""
    lengths = Counter()
    free_space = max_length = len(remaining) - 1
    while (
        candidates := np.flatnonzero(remaining[: min(free_space, max_length) + 1])
    ).size:
        length = int(candidates[-1])
        lengths[length] = min(int(remaining[length]), free_space // length)
        free_space = free_space - length * lengths[length]
        max_length = length - 1
    return lengths


def _apply_pattern(
    remaining: np.ndarray, lengths: Counter, max_repeats: int
) -> Pattern:
    """Apply a pattern up to `max_repeats` times, subtracting its chunks from `remaining` in place."""
    repeats = min(
        max_repeats,
        *[int(remaining[length]) // count for length, count in lengths.items()],
    )
    for length, count in lengths.items():
        remaining[length] -= count * repeats
    return Pattern(lengths, repeats)
