"""Task-local helpers for ragged arrays, stored as a flat NumPy array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's zero-based dense rank, and the index of one occurrence per distinct hash.

    ``sort`` is several times faster than ``argsort``, so indices are packed into the low bits.
    A fallback sort fixes the order in the rare case that hashes differ only in those bits.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    order = (np.sort(packed) & (1 << index_bits) - 1).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    offsets = run_offsets(sorted_hashes)
    codes = np.empty(len(hashes), np.int32)
    codes[order] = offsets_to_row_indices(offsets)
    return codes, order[offsets[:-1]]


def iter_row_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group rows into slices of about ``target_size`` elements. A row is never split."""
    total = max(1, offsets[-1])
    slice_ids = offsets[:-1] * max(1, round(total / target_size)) // (total + 1)
    return (
        slice(start, end) for start, end in pairwise(run_offsets(slice_ids).tolist())
    )


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """Pack each row into a binary value, which Spark transfers as opaque bytes.

    Without ``offsets``, all values are packed into a single row.
    """
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat values and offsets. It must not contain nulls."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    array = array.cast(pa.large_binary())
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds roughly ``target_bytes`` or less in each.

    Workers are reused across tasks, so unused memory in Arrow's pool is released at the end.
    """
    for batch in batches:
        for row_slice in iter_row_slices(
            from_binary_array(batch[column])[1], target_bytes
        ):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()
