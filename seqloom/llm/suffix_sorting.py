"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The sample suffixes, which start at the cover's residues, are ranked first. For any two suffixes,
some shift of less than one period moves both to sample positions. Comparing them therefore takes at
most one period of bytes and two ranks, regardless of the length of their common prefix. The suffix
array is then built one bucket at a time and is never fully materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np

from seqloom.llm.vectors import run_offsets

# A difference cover: every number modulo the period is the difference of two of these residues.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 1 << 14


def _build_sample_offsets() -> np.ndarray:
    """Build the lookup table of sample offsets for every pair of residues.

    Entry ``[i, j]`` is the index of the sample that ``i`` reaches after the smallest shift that
    moves both residues into the cover, counted from the start of the period containing ``i``.
    """
    residues = np.arange(PERIOD)
    is_sample = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    is_sample_at_shift = is_sample[residues[:, None] + residues]
    shifts = np.argmax(
        is_sample_at_shift[:, None] & is_sample_at_shift[None, :], axis=2
    )
    return (np.cumsum(is_sample) - 1)[residues[:, None] + shifts]


_SAMPLE_OFFSETS = _build_sample_offsets()


class SuffixSorter:
    """Suffix sorter for a single text. Stores the text plus nine ranks per 64 bytes."""

    def __init__(self, text: np.ndarray) -> None:
        n_periods = len(text) // PERIOD + 2
        self._text = np.zeros((n_periods + 2) * PERIOD, np.uint8)
        self._text[: len(text)] = text
        self._ranks = self._sample_ranks(n_periods)

    def buckets(
        self, starts: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield ``starts``, which must be distinct, in suffix order, at most ``size`` at a time."""
        rng = np.random.default_rng(0)
        pending = self._by_first_bytes(starts, size)[::-1]
        while pending:
            bucket = pending.pop()
            if len(bucket) > size:
                splitter = rng.choice(bucket)
                chunks = np.split(bucket, range(size, len(bucket), size))
                is_smaller = np.concatenate(
                    [self._precede(chunk, splitter) for chunk in chunks]
                )
                pending += [bucket[~is_smaller], bucket[is_smaller]]
            elif len(bucket):
                yield self._sorted(bucket, rng)

    def agree(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix shares its first ``length`` bytes with the next one.

        Every suffix must be at least ``length`` bytes long.
        """
        itemsize = math.gcd(length, 8)
        prefixes = (
            self._items(f"V{length}")[starts]
            .view(f"u{itemsize}")
            .reshape(len(starts), -1)
        )
        return (prefixes[1:] == prefixes[:-1]).all(axis=1)

    def _items(self, dtype: str) -> np.ndarray:
        """Return a strided view of the text with one ``dtype`` item at every byte offset."""
        count = len(self._text) - np.dtype(dtype).itemsize + 1
        return np.ndarray(count, dtype, self._text, strides=(1,))

    def _by_first_bytes(self, starts: np.ndarray, size: int) -> list[np.ndarray]:
        """Range-partition suffixes by two-byte prefix. Most buckets need no further splitting."""
        prefixes = self._items(">u2")[starts].astype(np.uint16)
        ends = np.cumsum(np.bincount(prefixes))
        split_points = ends[run_offsets(2 * ends // size)[1:-1] - 1]
        return np.split(starts[np.argsort(prefixes, kind="stable")], split_points)

    def _by_head(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by the first ``PERIOD`` bytes and a mask of tie-group starts."""
        order = np.arange(len(starts))
        is_group_start = np.arange(len(starts)) == 0
        words = self._items(">u8")
        for depth in range(0, PERIOD, 8):
            _break_ties(
                order,
                is_group_start,
                lambda tied, _, depth=depth: words[starts[tied] + depth],
            )
        return order, is_group_start

    def _sample_ranks(self, n_periods: int) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling from one period until no ties remain."""
        order, is_group_start = self._by_head(
            (np.arange(n_periods)[:, None] * PERIOD + COVER).ravel()
        )
        n_samples, step = len(order), len(COVER)
        ranks = np.empty(n_samples, np.int64)

        def get_next_ranks(tied: np.ndarray, _: np.ndarray) -> np.ndarray:
            # Keys decrease past the end of the text so that shorter suffixes sort first.
            next_idx = tied + step
            return np.where(
                next_idx < n_samples,
                ranks.take(next_idx, mode="clip"),
                n_samples - next_idx,
            )

        while True:
            ranks[order] = np.cumsum(is_group_start)
            if not _break_ties(order, is_group_start, get_next_ranks):
                return ranks.astype(np.int32)
            step *= 2

    def _rank_difference(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare suffixes whose first ``PERIOD`` bytes match; negative if ``left`` is smaller."""
        (left_period, left_residue), (right_period, right_residue) = divmod(
            left, PERIOD
        ), divmod(right, PERIOD)
        return (
            self._ranks[
                left_period * len(COVER) + _SAMPLE_OFFSETS[left_residue, right_residue]
            ]
            - self._ranks[
                right_period * len(COVER) + _SAMPLE_OFFSETS[right_residue, left_residue]
            ]
        )

    def _precede(self, starts: np.ndarray, splitter: int) -> np.ndarray:
        prefixes = self._items(f"S{PERIOD}")
        left = prefixes[starts]
        right = prefixes[[splitter]]
        return np.where(
            left == right, self._rank_difference(starts, splitter) < 0, left < right
        )

    def _sorted(self, starts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all ties at once by sample rank."""

        def compare_to_pivot(tied: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
            pivots = tied[rng.integers(group_offsets[:-1], group_offsets[1:])]
            return np.sign(
                self._rank_difference(tied, np.repeat(pivots, np.diff(group_offsets)))
            )

        order, is_group_start = self._by_head(starts)
        suffixes = starts[order]
        while _break_ties(suffixes, is_group_start, compare_to_pivot):
            pass
        return suffixes


def _break_ties(
    items: np.ndarray,
    is_group_start: np.ndarray,
    key: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> bool:
    """Sort each group of tied items in place by a secondary key and return whether any were tied.

    ``is_group_start`` marks the first item of each group and is also updated in place. ``key`` is
    called with the tied items and their group offsets.
    """
    tied_idx = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    if not len(tied_idx):
        return False
    tied = items[tied_idx]
    is_first = is_group_start[tied_idx]
    group_offsets = np.append(np.flatnonzero(is_first), len(tied))
    keys = key(tied, group_offsets)
    key_changes = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_first[1:])
    group_ids = np.cumsum(is_first)
    needs_sort = np.zeros(len(group_offsets), bool)
    needs_sort[group_ids[key_changes]] = True
    target_idx = np.flatnonzero(needs_sort[group_ids])
    key_order = target_idx[np.argsort(keys[target_idx])]
    source_idx = key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(target_idx))) & 0xFFFFFFFF
    ]
    items[tied_idx[target_idx]] = tied[source_idx]
    is_group_start[tied_idx[target_idx[1:]]] |= (
        keys[source_idx[1:]] != keys[source_idx[:-1]]
    )
    return True
