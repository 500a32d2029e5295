"""FarmHash Fingerprint64, the stable hash used for the holdout split.

The algorithm relies on wrapping multiplication, which raises an overflow error in Spark's ANSI
mode. It runs in NumPy instead, vectorized over all strings of the same byte length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

# The primes and the seed of the published algorithm.
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)
SEED = np.uint64(81)


def _load_word(text: np.ndarray, start: int, size: int = 8) -> np.ndarray:
    word = np.ascontiguousarray(text[:, start : start + size]).view(f"<u{size}")
    return word[:, 0].astype(np.uint64)


def _rotate(value: np.ndarray, bits: int) -> np.ndarray:
    return (value >> bits) | (value << (64 - bits))


def _shift_mix(value: np.ndarray) -> np.ndarray:
    return value ^ (value >> 47)


def _mix(u: np.ndarray, v: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return _shift_mix((v ^ _shift_mix((u ^ v) * factor)) * factor) * factor


def _hash_up_to_16(text: np.ndarray) -> np.ndarray:
    num_rows, n = text.shape
    factor = K2 + 2 * n
    if n >= 8:
        a = _load_word(text, 0) + K2
        b = _load_word(text, n - 8)
        return _mix(_rotate(b, 37) * factor + a, (_rotate(a, 25) + b) * factor, factor)
    if n >= 4:
        return _mix(
            n + (_load_word(text, 0, 4) << 3), _load_word(text, n - 4, 4), factor
        )
    if n >= 1:
        y = _load_word(text, 0, 1) + (_load_word(text, n // 2, 1) << 8)
        z = n + (_load_word(text, n - 1, 1) << 2)
        return _shift_mix(y * K2 ^ z * K0) * K2
    return np.full(num_rows, K2)


def _hash_up_to_64(text: np.ndarray) -> np.ndarray:
    n = text.shape[1]
    factor = K2 + 2 * n
    a = _load_word(text, 0) * (K1 if n <= 32 else K2)
    b = _load_word(text, 8)
    c = _load_word(text, n - 8) * factor
    d = _load_word(text, n - 16) * K2
    y = _rotate(a + b, 43) + _rotate(c, 30) + d
    z = _mix(y, a + _rotate(b + K2, 18) + c, factor)
    if n <= 32:
        return z
    e = _load_word(text, 16) * factor
    f = _load_word(text, 24)
    g = (y + _load_word(text, n - 32)) * factor
    h = (z + _load_word(text, n - 24)) * factor
    return _mix(
        _rotate(e + f, 43) + _rotate(g, 30) + h, e + _rotate(f + a, 18) + g, factor
    )


def _weak_hash_32_with_seeds(
    block: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first = a + _load_word(block, 0)
    last = _load_word(block, 24)
    partial_sum = first + _load_word(block, 8) + _load_word(block, 16)
    return (
        partial_sum + last,
        _rotate(b + first + last, 21) + _rotate(partial_sum, 44) + first,
    )


def _update_state(
    state: tuple, block: np.ndarray, factor: np.ndarray, weight: int
) -> tuple:
    x, y, z, v, w = state
    x = _rotate(x + y + v[0] + _load_word(block, 8), 37) * factor ^ w[1] * weight
    y = (
        _rotate(y + v[1] + _load_word(block, 48), 42) * factor
        + v[0] * weight
        + _load_word(block, 40)
    )
    z = _rotate(z + w[0], 33) * factor
    v = _weak_hash_32_with_seeds(block[:, :32], v[1] * factor, x + w[0])
    w = _weak_hash_32_with_seeds(block[:, 32:], z + w[1], y + _load_word(block, 16))
    return z, y, x, v, w


def _hash_long(text: np.ndarray) -> np.ndarray:
    num_blocks, remainder = divmod(text.shape[1] - 1, 64)
    y = SEED * K1 + 113
    zeros = (np.uint64(0), np.uint64(0))
    state = (
        SEED * K2 + _load_word(text, 0),
        y,
        _shift_mix(y * K2 + 113) * K2,
        zeros,
        zeros,
    )
    for start in range(0, num_blocks * 64, 64):
        state = _update_state(state, text[:, start : start + 64], K1, 1)
    x, y, z, v, w = state
    factor = K1 + ((z & 0xFF) << 1)
    v = (v[0] + w[0] + remainder, v[1])
    w = (v[0] + w[0] + remainder, w[1])
    x, y, z, v, w = _update_state((x, y, z, v, w), text[:, -64:], factor, 9)
    low = _mix(v[0], w[0], factor) + _shift_mix(y) * K0 + z
    return _mix(low, _mix(v[1], w[1], factor) + x, factor)


@arrow_udf(LongType())
def _farm_fingerprint(texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary())
    lengths = pc.binary_length(encoded).fill_null(-1).to_numpy()
    hashes = np.zeros(len(texts), np.uint64)
    for length in np.unique(lengths[lengths >= 0]).tolist():
        row_indices = np.flatnonzero(lengths == length)
        buffer = b"".join(encoded.take(row_indices).to_pylist())
        text = np.frombuffer(buffer, np.uint8).reshape(len(row_indices), length)
        hash_func = (
            _hash_up_to_16
            if length <= 16
            else _hash_up_to_64 if length <= 64 else _hash_long
        )
        with np.errstate(over="ignore"):
            hashes[row_indices] = hash_func(text)
    return pa.array(hashes.view(np.int64), mask=lengths < 0)


def fingerprint64(text: Column | str) -> Column:
    """Hash the text's UTF-8 bytes to a signed 64-bit fingerprint. Null input returns null."""
    return _farm_fingerprint(text)


def register_fingerprint(spark: SparkSession) -> None:
    """Register the hash as the SQL function ``farm_fingerprint(text)``."""
    if not spark.catalog.functionExists("farm_fingerprint"):
        spark.udf.register("farm_fingerprint", _farm_fingerprint)
