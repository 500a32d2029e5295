"""Working through an Arrow batch a megabyte at a time.

Spark hands a task thousands of rows at once, and vectorised code makes many copies of what it is
given. Python workers outlive their tasks and keep that memory, so the copies should be small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

MAX_CHUNK_BYTES = 2**20


def iter_chunks(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """The rows in order, copied into portions of at most ``PORTION_BYTES`` or of a single row."""
    half = len(columns[0]) // 2
    if half and sum(column.nbytes for column in columns) > MAX_CHUNK_BYTES:
        yield from iter_chunks(*(column[:half] for column in columns))
        yield from iter_chunks(*(column[half:] for column in columns))
    else:
        yield [pa.concat_arrays([column]) for column in columns]


def by_portions(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Let a function that gives a value for each row see only one portion of them at a time."""

    def portioned(*columns: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [function(*portion) for portion in iter_chunks(*columns)]
        )
        pa.default_memory_pool().release_unused()
        return values

    portioned.__name__ = function.__name__
    return portioned
