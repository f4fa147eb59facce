"""NumPy helpers for ragged arrays, stored as a flat values array and segment offsets."""

import numpy as np
import pyarrow as pa


def offsets_from_lengths(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sums[nonempty_indices] = np.add.reduceat(values, offsets[nonempty_indices])
    return sums


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` in input order."""
    offsets = offsets_from_lengths(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def add_tallies(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(values, counts)`` pairs, summing the counts for each distinct value."""
    values, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(values, kind="stable")
    offsets = run_offsets(values[order])
    return values[order[offsets[:-1]]], segment_sums(counts[order], offsets)


def find_sorted_indices(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or ``len(sorted_values)`` if not found."""
    if not len(sorted_values):
        return np.zeros(len(keys), np.int64)
    indices = np.searchsorted(sorted_values, keys)
    return np.where(
        sorted_values.take(indices, mode="clip") == keys, indices, len(sorted_values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each segment as an Arrow binary value without copying the data.

    Spark transfers binary values faster than arrays.
    """
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    segments: list[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary segments into a flat values array and segment offsets."""
    byte_offsets = offsets_from_lengths(
        np.fromiter(map(len, segments), np.int64, len(segments))
    )
    return (
        np.frombuffer(b"".join(segments), dtype),
        byte_offsets // np.dtype(dtype).itemsize,
    )
