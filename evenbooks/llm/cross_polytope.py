"""Cross-polytope hashing (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

A vector is rotated by three rounds of sign flips and fast Hadamard transforms, and hashed to the
nearest signed axis. In each table, the first few hashes identify its cell and the last one its bucket
within that cell. The next nearest axes of the last hash are also probed. Those buckets are in the same
cell, so probing them requires no extra shuffle.
"""

import math

import numpy as np

_VECTORS_PER_CELL = 512
_MIN_WIDTH = 32
_TRIAL_PAIRS, _TRIAL_TABLES = 500, 8


class CrossPolytopeTables:
    """LSH tables for vectors of up to `dimension` components. Each table has 2 ** `cell_bits` cells."""

    def __init__(
        self, dimension: int, tables: int, cell_bits: int, probes: int, seed: int
    ):
        self.width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        self.tables, self.cell_bits, self.probes = (
            tables,
            cell_bits,
            min(probes, self.width),
        )
        num_full_hashes, remaining_bits = divmod(cell_bits, self.width.bit_length())
        # The last cell hash uses only as many axes as the remaining bits can encode.
        self._cell_axes = [self.width] * num_full_hashes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )
        shape = (3, self.width, tables, len(self._cell_axes) + 1, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    @classmethod
    def tuned(
        cls,
        dimension: int,
        num_vectors: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeTables":
        """Tune for a few hundred vectors per cell and the target `recall` on trial pairs of similarity `cosine`."""
        cell_bits = (max(num_vectors - 1, 0) // _VECTORS_PER_CELL).bit_length()
        trial = cls(dimension, _TRIAL_TABLES, cell_bits, probes, seed)
        first, noise = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, trial.width)
        )
        first = normalize_rows(first)
        orthogonal = normalize_rows(
            noise - first * (first * noise).sum(axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        collisions = collide(*trial.hashes(first), *trial.hashes(second))
        miss_rate = (collisions.size - collisions.sum() + 1) / (collisions.size + 2)
        return cls(
            dimension,
            math.ceil(math.log(1 - recall) / math.log(miss_rate)),
            cell_bits,
            probes,
            seed,
        )

    def cells(
        self, unit_vectors: np.ndarray, tables: slice = slice(None)
    ) -> np.ndarray:
        """Return cell ids with shape (tables, vectors). The high bits of each id hold the table index."""
        cells = np.arange(self.tables)[tables, None].repeat(len(unit_vectors), axis=1)
        for index, num_axes in enumerate(self._cell_axes):
            cells = (
                cells * 2 * num_axes
                + _nearest_axes(
                    self._rotated(unit_vectors, tables, index)[:num_axes], 1
                )[0]
            )
        return cells

    def probed(
        self, unit_vectors: np.ndarray, tables: slice = slice(None)
    ) -> np.ndarray:
        """Return in-cell bucket ids with shape (probes, tables, vectors). Probe 0 is the vector's own bucket."""
        return _nearest_axes(self._rotated(unit_vectors, tables, -1), self.probes)

    def hashes(
        self, unit_vectors: np.ndarray, tables: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.cells(unit_vectors, tables), self.probed(unit_vectors, tables)

    def _rotated(
        self, unit_vectors: np.ndarray, tables: slice, index: int
    ) -> np.ndarray:
        rotated = np.ascontiguousarray(unit_vectors.T, np.float32)[:, None, :]
        for signs in self._signs[:, :, tables, index]:
            rotated = hadamard_transform(rotated * signs)
        return rotated


def collide(
    cells: np.ndarray,
    probed: np.ndarray,
    other_cells: np.ndarray,
    other_probed: np.ndarray,
) -> np.ndarray:
    """Check whether two vectors share a cell and either one probes the other's bucket."""
    return (cells == other_cells) & (
        (probed == other_probed[0]) | (other_probed == probed[0])
    ).any(axis=0)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    values = np.array(values, order="C")
    for level in range(len(values).bit_length() - 1):
        low, high = values.reshape(1 << level, 2, values.size >> (level + 1)).swapaxes(
            0, 1
        )
        difference = low - high
        low += high
        high[:] = difference
    return values


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _nearest_axes(rotated: np.ndarray, top_k: int) -> np.ndarray:
    magnitudes = np.abs(rotated)
    if top_k == 1:
        axes = magnitudes.argmax(axis=0, keepdims=True)
    else:
        axes = np.argsort(-magnitudes, axis=0, kind="stable")[:top_k]
    return (2 * axes + (np.take_along_axis(rotated, axes, axis=0) < 0)).astype(np.int32)
