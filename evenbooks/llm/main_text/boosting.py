"""Gradient-boosted trees that score a batch of DOM nodes in the same task that parsed them.

Spark MLlib's trees would require one row per node and a shuffle to reassemble the pages.
"""

from typing import NamedTuple

import numpy as np

_BINS = 32
_ROWS_PER_TREE = 12_000
_LEARNING_RATE = 0.4


class BoostedTrees(NamedTuple):
    """Symmetric (oblivious) trees: each level shares one split, so the outcomes form the bits of the leaf index."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, seed: int
    ) -> "BoostedTrees":
        """Fit the trees by minimising logistic loss with Newton steps. `values` has one row per feature."""
        bin_edges = np.quantile(
            values, np.linspace(0, 0.999, _BINS - 1), axis=1, method="lower"
        ).T
        bins = np.array(
            [np.searchsorted(edges, row) for edges, row in zip(bin_edges, values)],
            np.uint8,
        )
        log_odds = np.zeros(len(labels))
        rng = np.random.default_rng(seed)
        trees = []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            gradient = labels - probs
            hessian = probs * (1 - probs)
            # Choose splits on a gradient-weighted sample, which favours rows with large residuals.
            sample_probs = np.minimum(
                1, _ROWS_PER_TREE * np.abs(gradient) / np.abs(gradient).sum()
            )
            rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            features, split_bins = _find_best_splits(
                bins[:, rows],
                gradient[rows] / sample_probs[rows],
                hessian[rows] / sample_probs[rows],
                depth,
            )
            leaf_ids = _leaf_indices(bins, features, split_bins)
            newton_steps = np.bincount(leaf_ids, gradient, 1 << depth) / (
                np.bincount(leaf_ids, hessian, 1 << depth) + 1
            )
            log_odds += _LEARNING_RATE * newton_steps[leaf_ids]
            trees.append(
                (
                    features,
                    bin_edges[features, split_bins],
                    _LEARNING_RATE * newton_steps,
                )
            )
        return cls(*map(np.array, zip(*trees)))

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        return sum(
            leaves.take(_leaf_indices(values, *splits))
            for *splits, leaves in zip(*self)
        )


def _leaf_indices(
    values: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_ids = np.zeros(values.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_ids = 2 * leaf_ids + (values[feature] > threshold)
    return leaf_ids


def _find_best_splits(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Greedily select, for each level, the feature and bin with the highest split gain summed over all leaves."""
    splits = np.zeros((2, 0), int)
    for level in range(depth):
        histogram_indices = _leaf_indices(bins, *splits).astype(np.intp) * _BINS + bins
        histograms = [
            [np.bincount(row, weights, _BINS << level) for row in histogram_indices]
            for weights in (gradient, hessian)
        ]
        left = np.reshape(histograms, (2, len(bins), -1, _BINS)).cumsum(axis=3)
        right = left[..., -1:] - left
        gains = (left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)).sum(
            axis=1
        )[:, :-1]
        splits = np.column_stack(
            [splits, np.unravel_index(gains.argmax(), gains.shape)]
        )
    return splits
