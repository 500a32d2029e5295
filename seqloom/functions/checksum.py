"""Masked CRC-32C checksums for record file frames.

A CRC is linear: each block contributes independently, shifted by the number of bytes after it.
This allows vectorizing over all blocks of all slices, even when slice lengths are skewed.
"""

from __future__ import annotations

import numpy as np

# The reflected Castagnoli polynomial, and the constant that the record format adds to a checksum.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

BLOCK = 128

# Sized so that a chunk fits in one CPU core's cache.
_BLOCKS_PER_CHUNK = 4096


def _xor_table_lookups(tables: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """XOR the lookup values for each row of bytes, using one table per byte position."""
    crcs = np.zeros(len(rows), np.uint32)
    for table, column in zip(tables, rows.T, strict=True):
        crcs ^= table.take(column)
    return crcs


def _registers_to_bytes(registers: np.ndarray) -> np.ndarray:
    return registers.astype("<u4").view(np.uint8).reshape(-1, 4)


def _build_shift_tables() -> list[np.ndarray]:
    """Build ``[power][position, byte]`` tables that advance a register by 2**power zero bytes."""
    registers = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        registers = (registers >> 1) ^ ((registers & 1) * np.uint32(POLYNOMIAL))
    tables = [registers]
    for _ in range(40):
        tables.append(
            _xor_table_lookups(tables[-1], _registers_to_bytes(tables[-1])).reshape(
                4, 256
            )
        )
    return tables


_SHIFT_TABLES = _build_shift_tables()


def _shift_registers(registers: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Advance each CRC register by the corresponding number of zero bytes."""
    registers = registers.astype(np.uint32)
    for power in range(int(byte_counts.max(initial=0)).bit_length()):
        active = np.flatnonzero((byte_counts & 1 << power) > 0)
        registers[active] = _xor_table_lookups(
            _SHIFT_TABLES[power], _registers_to_bytes(registers[active])
        )
    return registers


# ``[position][byte]``: the contribution of a byte at that position to the CRC at the block's end.
_BLOCK_TABLES = _shift_registers(
    np.tile(np.arange(256), BLOCK), np.arange(BLOCK, 0, -1).repeat(256)
)
_BLOCK_TABLES = _BLOCK_TABLES.reshape(BLOCK, 256)


def _compute_block_crcs(
    data: np.ndarray, ends: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the raw CRC of the ``sizes`` bytes before each end. Leading zero padding has no effect."""
    width = int(sizes.max(initial=1))
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (width, 0)), width)
    masks = np.tri(width + 1, width, -1, np.uint8)[:, ::-1] * np.uint8(0xFF)
    crcs = np.empty(len(ends), np.uint32)
    for start in range(0, len(ends), _BLOCKS_PER_CHUNK):
        chunk = slice(start, start + _BLOCKS_PER_CHUNK)
        crcs[chunk] = _xor_table_lookups(
            _BLOCK_TABLES[-width:], windows[ends[chunk]] & masks[sizes[chunk]]
        )
    return crcs


def crc32c(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the CRC-32C of each slice of a byte array."""
    block_counts = np.maximum(1, -(-lengths // BLOCK))
    block_offsets = block_counts.cumsum() - block_counts
    trailing_bytes = BLOCK * (
        np.arange(block_counts.sum()) - block_offsets.repeat(block_counts)
    )
    block_ends = lengths.repeat(block_counts) - trailing_bytes
    crcs = _compute_block_crcs(
        data, starts.repeat(block_counts) + block_ends, np.minimum(block_ends, BLOCK)
    )
    initial = _shift_registers(np.full(len(lengths), 0xFFFFFFFF), lengths)
    return ~(
        initial
        ^ np.bitwise_xor.reduceat(_shift_registers(crcs, trailing_bytes), block_offsets)
    )


def masked_crc32c(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the masked checksums stored in frames: rotated right by 15 bits, plus a constant."""
    crcs = crc32c(data, starts, lengths)
    return ((crcs >> 15) | (crcs << 17)) + np.uint32(MASK_DELTA)
