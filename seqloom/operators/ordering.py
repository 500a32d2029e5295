"""Assign row indices within groups of any size without moving a group to a single partition.

Each method splits the sort order into consecutive ranges, indexes each range independently, and
offsets it by the row count of the preceding ranges. Only those counts, one row per range, are
processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from seqloom.session import checkpoint, shuffle_partitions

RANGES_PER_TASK = 16
BROADCAST_RANGES = 100_000


def random_key(seed: int, *id_cols: Column | str) -> Column:
    """Hash the seed and ``id_cols`` to a uniform 64-bit key that is stable across retries."""
    return xxhash64(lit(seed).cast("bigint"), *id_cols)


def number_sorted(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row index per ``within`` group, sorted by ``order``.

    Spark samples the range boundaries, so the sorted rows are checkpointed: counts and indices
    must come from the same ranges even if an executor is lost in between. Rows that tie on
    ``order`` share a partition and are indexed arbitrarily, so end ``order`` with a unique column.
    """
    sort_keys = [*within, *order]
    index_cols = {
        "_range": _range(spark_partition_id(), within),
        "_serial": monotonically_increasing_id(),
    }
    ranged_df = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(index_cols)
    )
    ranged_df = checkpoint(ranged_df)
    sizes_df = ranged_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("base")
    )
    return _add_offsets(
        ranged_df, _broadcast_if_small(_offsets(sizes_df, within)), name
    )


def with_shuffled_index(
    rows: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row index per ``within`` group, in deterministic random order.

    The order depends only on the seed, the group and ``id_cols``. Ranges use the leading bits of
    a hash, so they are balanced regardless of data skew and need no sampling or checkpoint.
    """
    range_bits = (
        RANGES_PER_TASK * shuffle_partitions(rows.sparkSession) - 1
    ).bit_length()
    sort_key = random_key(seed, *within, *id_cols)
    ranged_df = rows.withColumn(
        "_range", _range(shiftright(sort_key, 64 - range_bits), within)
    )
    sizes_df = ranged_df.groupBy("_range").agg(
        count("*").alias("size"), lit(1).alias("base")
    )
    row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(sort_key, *id_cols)
    )
    return _add_offsets(
        ranged_df.withColumn("_serial", row_number), _offsets(sizes_df, within), name
    )


def with_file_order_index(
    source_df: DataFrame, within: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a zero-based row index per ``within`` directory, ordering its Parquet files by name.

    ``source_df`` must come directly from the reader. Its file metadata is used to avoid a sort.
    """
    index_cols = {
        "_range": _range(col("_metadata.file_name"), within),
        "_serial": col("_metadata.row_index"),
    }
    ranged_df = source_df.withColumns(index_cols)
    sizes_df = ranged_df.groupBy("_range").agg(
        count("*").alias("size"), lit(0).alias("base")
    )
    return _add_offsets(
        ranged_df, _broadcast_if_small(_offsets(sizes_df, within)), name
    )


def _range(index: Column, within: Sequence[str]) -> Column:
    """Build a range's join key. Using a struct keeps the join null-safe for the group columns."""
    return struct(index.alias("_index"), *within)


def _offsets(sizes_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute per-range offsets that map ``_serial``, starting at ``base``, to the final index."""
    window = Window.partitionBy(*(f"_range.{key}" for key in within)).orderBy(
        "_range._index"
    )
    offset = F.sum("size").over(window) - expr("size + base")
    return sizes_df.select("_range", offset.alias("_offset"))


def _broadcast_if_small(offsets_df: DataFrame) -> DataFrame:
    """Broadcast a small offsets table to avoid shuffling a few large ranges.

    With many ranges, a shuffle join distributes the rows evenly.
    """
    arrow_table = offsets_df.limit(BROADCAST_RANGES + 1).toArrow()
    if len(arrow_table) > BROADCAST_RANGES:
        return offsets_df
    return broadcast(
        offsets_df.sparkSession.createDataFrame(arrow_table, offsets_df.schema)
    )


def _add_offsets(ranged_df: DataFrame, offsets_df: DataFrame, name: str) -> DataFrame:
    indexed_df = ranged_df.join(offsets_df, "_range").withColumn(
        name, expr("_serial + _offset")
    )
    return indexed_df.drop("_range", "_serial", "_offset")
