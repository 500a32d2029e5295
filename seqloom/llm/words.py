"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from seqloom.llm.vectors import (
    GOLDEN,
    from_binary_array,
    mix64,
    factorize_hashes,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)

# Separator sets are ASCII-only, so splitting on bytes never breaks a UTF-8 character.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Hashing is vectorized up to this length, 8 bytes at a time; longer words are hashed individually.
_MAX_SHORT_WORD_BYTES = 64
_CACHED_WORDS = 1 << 15


class Words:
    """A tokenized batch of texts, where a word is a maximal run of non-separator bytes.

    ``hashes`` identifies each word by a 64-bit hash that is deterministic across tasks.
    ``offsets`` holds the index at which each text's words start.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        content, text_offsets = from_binary_array(texts)
        content = content.tobytes()
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(
            b"\0" + content.translate(word_byte_table) + b"\0", bool
        )
        is_boundary = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_offsets] = True
        self._content = np.frombuffer(content + bytes(8), np.uint8)
        self._starts = np.flatnonzero(is_boundary & is_word_byte[1:])
        self._lengths = np.flatnonzero(is_boundary & is_word_byte[:-1]) - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.hashes = self._lengths.view(np.uint64) * GOLDEN
        for start in range(0, len(self.hashes), _CACHED_WORDS):
            self._hash(slice(start, start + _CACHED_WORDS))

    @property
    def numbers(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._numbered[0]

    @property
    def distinct_hashes(self) -> np.ndarray:
        return self.hashes[self._numbered[1]]

    @cached_property
    def vocabulary(self) -> pa.StringArray:
        """The distinct words."""
        starts = self._starts[self._numbered[1]]
        lengths = self._lengths[self._numbered[1]]
        word_bytes = self._content[concat_ranges(starts, lengths)]
        return to_binary_array(word_bytes, lengths_to_offsets(lengths)).view(
            pa.string()
        )

    @cached_property
    def _numbered(self) -> tuple[np.ndarray, np.ndarray]:
        return factorize_hashes(self.hashes)

    def _hash(self, word_slice: slice) -> None:
        uint64_windows = np.ndarray(
            len(self._content) - 7, "<u8", self._content, strides=(1,)
        )
        starts = self._starts[word_slice]
        lengths = self._lengths[word_slice]
        hashes = self.hashes[word_slice]
        pending = np.arange(len(hashes))
        for byte_offset in range(0, _MAX_SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            blocks = uint64_windows[starts[pending] + byte_offset] << excess_bits
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = pending.compress(remaining_bytes > 8)
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._content[starts[i] :][: lengths[i]]
            )
