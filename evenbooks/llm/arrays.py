"""Helpers for converting between Arrow batches and NumPy arrays within a task, in bounded chunks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches at row boundaries into slices with about `target_bytes` of a string or binary column."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            run_bounds(lengths_to_offsets(lengths)[:-1] // target_bytes)
        ):
            yield batch.slice(start, stop - start)


def iter_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Yield one batch per group. The partition must be sorted by `keys`, which must be numeric and non-null."""
    for batch in align_batches_to_groups(batches, keys):
        for start, stop in pairwise(
            run_bounds(*[batch[key].to_numpy() for key in keys])
        ):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Batches:
    """Rebatch input sorted by `keys` so that no group spans a batch boundary."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_bounds(*[batch[key].to_numpy() for key in keys])[-2]
            pending = [batch.slice(last_group_start)]
            if last_group_start:
                yield batch.slice(0, last_group_start)
    yield from pending


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to `width`. The input must not contain nulls."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < lengths[:, None]] = components
    return matrix


def distinct(keys: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key and the inverse indices, without sorting."""
    encoded = pc.dictionary_encode(keys)
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[inverse] = np.arange(len(keys))
    return unique_indices, inverse


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a fast 64-bit hash of each ordered pair of unsigned values."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight-byte window at each offset as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
