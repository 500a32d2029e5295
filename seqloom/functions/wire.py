"""Vectorized encoding and decoding of the protobuf wire format for batches of messages."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Wire types and their fixed payload sizes in bytes (0 if the type has no fixed-size payload).
VARINT, FIXED64, DELIMITED, GROUP_START, GROUP_END, FIXED32 = range(6)
FIXED_SIZES = np.array([0, 8, 0, 0, 0, 4, 0, 0])
MAX_VARINT_BYTES = 10


class Fields(NamedTuple):
    """Parsed fields in wire order, each with its parent message index and value byte range."""

    parent: np.ndarray
    number: np.ndarray
    wire: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> Fields:
        return self._make(column[mask] for column in self)

    def delimited(self, *numbers: int) -> Fields:
        return self.where((self.wire == DELIMITED) & np.isin(self.number, numbers))


def unpack(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return np.frombuffer(data, np.uint8), offsets


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges into a binary array. Ranges must be ascending and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    return pack(data, offsets).take(np.arange(0, len(offsets) - 1, 2))


def joined(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate binary arrays and byte literals element-wise."""
    args = [
        pa.scalar(p, pa.large_binary()) if isinstance(p, bytes) else p
        for p in (*parts, b"")
    ]
    return pc.binary_join_element_wise(*args)


def read_varints(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varints at ``starts`` and return their signed values and end offsets.

    An overlong varint gets an end offset past the end of ``data``.
    """
    raw_bytes = data.take(starts, mode="clip")
    values = (raw_bytes & 0x7F).astype(np.int64)
    ends = starts + 1
    pending = np.flatnonzero(raw_bytes >= 0x80)
    for byte_index in range(1, MAX_VARINT_BYTES):
        if not len(pending):
            break
        raw_bytes = data.take(ends[pending], mode="clip")
        values[pending] |= (raw_bytes & 0x7F).astype(np.int64) << 7 * byte_index
        ends[pending] += 1
        pending = pending[raw_bytes >= 0x80]
    ends[pending] = len(data) + 1
    return values, ends


def write_varints(values: np.ndarray) -> pa.Array:
    """Encode signed integers as a binary array of varints."""
    values = values.astype(np.int64).view(np.uint64)
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    shifted = values[:, None] >> np.arange(0, 7 * width, 7, dtype=np.uint64)
    used = (shifted > 0) | (np.arange(width) == 0)
    encoded = (shifted & 0x7F).astype(np.uint8) | (shifted > 0x7F).view(np.uint8) << 7
    return pack(encoded[used], np.append(0, used.sum(axis=1).cumsum()))


def write_field(number: int, payloads: pa.Array) -> pa.Array:
    """Encode each payload as a length-delimited field. The field number must be below 16."""
    lengths = write_varints(np.diff(unpack(payloads)[1]))
    return joined(bytes([number << 3 | DELIMITED]), lengths, payloads)


def read_fields(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[Fields, np.ndarray]:
    """Parse messages from ascending byte ranges into fields and a mask of malformed messages.

    Each iteration reads the next field of every message that still has one.
    """
    malformed = np.zeros(len(starts), bool)
    chunks = [np.empty((5, 0), np.int64)]
    parent = np.flatnonzero(starts < ends)
    cursor = starts[parent]
    while len(parent):
        tag, start = read_varints(data, cursor)
        number = tag >> 3
        wire = tag & 7
        limit = ends[parent]
        value, varint_end = read_varints(data, np.where(wire & 5 == 0, start, cursor))
        length = np.where(value < 0, limit, np.minimum(value, limit))
        start = np.where(wire == DELIMITED, varint_end, start)
        end = np.where(
            wire == DELIMITED, varint_end + length, start + FIXED_SIZES[wire]
        )
        end = np.where(wire == VARINT, varint_end, end)
        valid = (end <= limit) & (wire <= FIXED32) & (number > 0) & (number < 2**29)
        malformed[parent[~valid]] = True
        chunks.append(
            np.stack([parent, number, wire, start, end]).compress(valid, axis=1)
        )
        has_more = valid & (end < limit)
        parent, cursor = parent[has_more], end[has_more]
    parsed = np.hstack(chunks)
    fields = Fields(*parsed.take(np.argsort(parsed[0], kind="stable"), axis=1))
    return _skip_groups(fields, malformed), malformed


def _skip_groups(fields: Fields, malformed: np.ndarray) -> Fields:
    """Drop groups, which examples never use, and flag messages with unbalanced group tags."""
    tag_indices = np.flatnonzero(
        (fields.wire == GROUP_START) | (fields.wire == GROUP_END)
    )
    keep_mask = np.ones(len(fields.wire), bool)
    unclosed = []
    for index in tag_indices:
        if fields.wire[index] == GROUP_START:
            unclosed.append(index)
        elif unclosed and all(
            column[unclosed[-1]] == column[index] for column in fields[:2]
        ):
            keep_mask[unclosed.pop() : index + 1] = False
        else:
            malformed[fields.parent[index]] = True
    malformed[fields.parent[unclosed]] = True
    return fields.where(keep_mask) if len(tag_indices) else fields
