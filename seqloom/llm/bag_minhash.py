"""BagMinHash signatures for bags (multisets) of word shingles (Ertl, 2018).

Every element has one Poisson process of rate 1 per unit of weight, and each point is assigned to a
random signature slot. A slot holds its minimum point. Two bags match in a slot if and only if that
point comes from a shared unit, so the collision probability is their weighted Jaccard similarity.

Units are not simulated individually. Each power-of-two weight interval is one higher-rate process,
which is split repeatedly to find the unit that generated its point, and is pruned as soon as that
point exceeds every slot's value. The computation is vectorized over all processes in a batch.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqloom.llm.vectors import (
    GOLDEN,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from seqloom.llm.words import WHITE_SPACE, Words

# When few processes remain, each draws several points per round. These cap the total number of
# such points and the number per process.
_POINTS_PER_ROUND, _MAX_BURST = 1 << 15, 128


class Bags(NamedTuple):
    """A batch of multisets, stored as distinct elements with positive integer weights."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the bags into sets with the same overlap, using one member per unit of weight.

        Returns the flattened members and the offsets of each set.
        """
        units = concat_ranges(0, self.weights).view(np.uint64)
        members = np.repeat(self.elements, self.weights) + units * GOLDEN
        return members.view(np.int64), lengths_to_offsets(self.weights)[self.offsets]


class _PoissonProcesses(NamedTuple):
    """Poisson processes that each span ``width`` units of weight.

    The element's weight covers the first ``min(held, width)`` of those units.
    """

    bag: np.ndarray
    held: np.ndarray
    width: np.ndarray
    state: np.ndarray
    point: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        return (
            self if mask.all() else self._make(values.compress(mask) for values in self)
        )


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Build each text's bag of hashed, lowercased ``width``-word shingles, weighted by frequency.

    A text with fewer words, even an empty one, produces a single shingle of all its words.
    """
    words = Words(pc.utf8_lower(texts), WHITE_SPACE)
    padding = np.maximum(width - np.diff(words.offsets), 0)
    hashes = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    bounds = words.offsets + lengths_to_offsets(padding)
    windows = np.zeros(len(hashes) - width + 1, np.uint64)
    for shift in range(width):
        windows *= GOLDEN
        windows += hashes[shift : shift + len(windows)]
    counts = np.diff(bounds) - width + 1
    shingles = windows[concat_ranges(bounds[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    run_starts = np.flatnonzero(is_boundary)
    return Bags(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` values per bag, independent of the other bags."""
    signature = np.full((len(bags.offsets) - 1, n_slots), np.inf)
    pending = _init_processes(bags)
    leaves = pending.where(pending.width < 1)
    while len(pending.bag) or len(leaves.bag):
        covered = pending.where(pending.held >= pending.width)
        _update_signature(signature, covered.bag, mix64(covered.state), covered.point)
        max_point = signature.max(axis=1)
        pending = pending.where(pending.point < max_point[pending.bag])
        leaves = _concat_processes(
            leaves.where(leaves.point < max_point[leaves.bag]),
            pending.where(pending.width == 1),
        )
        leaves = _advance_processes(leaves, signature)
        pending = _split_processes(pending.where(pending.width > 1))
    return signature


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH key per bag and band.

    Values are rounded to float32 because a logarithm's last bits can differ across machines.
    """
    values = (
        signature.astype(np.float32)
        .view(np.uint32)
        .reshape(len(signature), n_bands, -1)
    )
    keys = np.arange(n_bands, dtype=np.uint64) << 32
    for row in np.moveaxis(values, 2, 0):
        keys = mix64(keys + row)
    return keys.view(np.int64)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the 40 high bits of each random draw to an exponential sample with rate 1."""
    return -np.log(((draws >> 24).view(np.int64) + 0.5) * 2.0**-40)


def _update_signature(
    signature: np.ndarray, bag: np.ndarray, draws: np.ndarray, points: np.ndarray
) -> None:
    """Update slot minimums in place. The 24 low bits of each point's draw select its slot."""
    n_slots = signature.shape[1]
    flat_indices = bag * n_slots + ((draws & 0xFFFFFF).view(np.int64) * n_slots >> 24)
    np.minimum.at(signature.ravel(), flat_indices.ravel(), points.ravel())


def _concat_processes(*parts: _PoissonProcesses) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*parts, strict=True)))


def _init_processes(bags: Bags) -> _PoissonProcesses:
    """Draw the first points for each element's weight intervals (0, 1], (1, 2], (2, 4], etc."""
    n_intervals = np.frexp(bags.weights - 1)[1] + 1
    element = np.repeat(np.arange(len(n_intervals)), n_intervals)
    upper = 1 << concat_ranges(0, n_intervals)
    lower = upper >> 1
    state = mix64(bags.elements[element]) + upper.view(np.uint64)
    point = _to_exponential(mix64(state)) / (upper - lower)
    remaining_weight = bags.weights[element] - lower
    return _PoissonProcesses(
        offsets_to_row_indices(bags.offsets)[element],
        remaining_weight,
        upper - lower,
        state,
        point,
    )


def _split_processes(parents: _PoissonProcesses) -> _PoissonProcesses:
    """Split each process in two, assigning its current point to a randomly chosen half.

    Poisson processes are memoryless, so the other half restarts from that point.
    """
    half = parents.width >> 1
    state = mix64(mix64(parents.state) + parents.width.view(np.uint64))
    in_upper = (state & 1).view(np.int64)
    selected = _PoissonProcesses(
        parents.bag, parents.held - in_upper * half, half, parents.state, parents.point
    )
    next_point = parents.point + _to_exponential(mix64(state)) / half
    children = _concat_processes(
        selected,
        _PoissonProcesses(
            parents.bag, parents.held - (1 - in_upper) * half, half, state, next_point
        ),
    )
    return children.where(children.held > 0)


def _advance_processes(
    leaves: _PoissonProcesses, signature: np.ndarray
) -> _PoissonProcesses:
    """Draw the next points of the leaf (single-unit) processes and update the signature."""
    burst = np.clip(_POINTS_PER_ROUND // max(1, len(leaves.bag)), 1, _MAX_BURST)
    states = leaves.state + GOLDEN * np.arange(1, burst + 1, dtype=np.uint64)[:, None]
    draws = mix64(states)
    points = _to_exponential(draws)
    for current, previous in zip(points, [leaves.point, *points], strict=False):
        current += previous
    _update_signature(signature, leaves.bag, draws, points)
    return leaves._replace(state=states[-1], point=points[-1])
