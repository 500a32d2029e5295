"""Packing pieces of tokenized documents into fixed-length sequences.

Documents are randomly partitioned into groups, and each group is packed independently by first-fit
decreasing. A random group has the same length distribution as the corpus, so packing it alone costs
little efficiency, and no source or run of duplicates can skew the group sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    shiftleft,
    struct,
    when,
)
from pyspark.sql.types import StructType

from seqloom.llm.vectors import from_binary_array
from seqloom.operators.ordering import random_key

DOCUMENTS_PER_GROUP = 1024


class CapacityTree:
    """A tournament tree over bins. Each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << (n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it; return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if not 0 <= length <= remaining[node]:
            raise ValueError(f"no bin has room for a length of {length}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Place items in the given order and return their bins and offsets, in O(log n) per item."""
    tree = CapacityTree(len(lengths), capacity)
    return [tree.place(length) for length in lengths]


def estimate_group_count(
    documents: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of groups needed for about ``documents_per_group`` documents each."""
    return max(1, round(documents.count() / documents_per_group))


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    A sequence holds at most ``capacity`` token ids, contiguous from offset 0. Its id is the group
    index times 2**32 plus its index within the group. To avoid skew, the pieces of a long document
    are assigned to groups independently, as are rows that share an id but differ in ``salt``. Ties
    in length are broken by ``doc_id`` (nulls last), ``start`` and ``salt``, so the result depends on
    the seed but not on partitioning. Duplicate pieces are each placed. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    key_columns = ["doc_id", "start", *({"salt"} & set(pieces.columns))]

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), *((key, "ascending") for key in key_columns)]
        )
        bins, offsets = np.array(first_fit(group["length"].to_pylist(), capacity)).T
        sequence_ids = group["sequence_id"].to_numpy() + bins
        return pa.table([*group.columns[:-1], sequence_ids, offsets], schema.names)

    base_sequence_id = shiftleft(pmod(random_key(seed, *key_columns), lit(groups)), 32)
    assigned_pieces = pieces.withColumn("sequence_id", base_sequence_id)
    return assigned_pieces.groupBy("sequence_id").applyInArrow(pack_group, schema)


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Build one training-ready row per sequence from packed pieces that still have ``ids``.

    ``input_ids`` is padded to ``capacity`` unless its length is a power of two. ``doc_ids`` and
    ``offsets`` list the pieces in order, for attention masks.
    """

    @arrow_udf("array<int>")
    def decode_ids(encoded_ids: pa.Array) -> pa.Array:
        ids, offsets = from_binary_array(encoded_ids, "<i4")
        return pa.ListArray.from_arrays(offsets, ids)

    piece = struct("offset", "doc_id", "ids")
    sequences = (
        packed_pieces.withColumn("ids", decode_ids("ids"))
        .groupBy("sequence_id")
        .agg(
            array_sort(collect_list(piece)).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
    )
    n_tokens = col("n_tokens").cast("int")
    pad_length = when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    padded_ids = concat(flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
