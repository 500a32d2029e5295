"""Read-order strategies for the records of a stored dataset.

Records are located by ``file_name`` and ``file_pos``. Each strategy adds ``position``, the
zero-based read index within the group defined by ``group_cols``, such as a dataset or an epoch.
All input columns go through the shuffle, so compute the order on rows without the feature arrays.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, to_json

from seqloom.operators.ordering import with_shuffled_index, number_sorted, random_key

RECORDS_PER_BLOCK = 16_384


def record_position_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a record in its dataset and define the storage order."""
    return ["file_name", "file_pos", *({"record_id"} & set(df.columns))]


def repeat(df: DataFrame, epochs: range) -> DataFrame:
    """Replicate each record once per epoch, adding an ``epoch`` column."""
    epochs_expr = f"sequence({epochs[0]}, {epochs[-1]}, {epochs.step})"
    return df.selectExpr(f"explode({epochs_expr}) AS epoch", "*")


def order_by_file(
    df: DataFrame, group_cols: Sequence[str] = (), file_seed: int | None = None
) -> DataFrame:
    """Order records file by file, sorting files by name, or randomly if ``file_seed`` is set."""
    position_cols = record_position_columns(df)
    sort_keys = (
        position_cols
        if file_seed is None
        else [random_key(file_seed, *group_cols, "file_name"), *position_cols]
    )
    return number_sorted(df, sort_keys, group_cols)


def order_randomly(
    df: DataFrame, seed: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Order records uniformly at random, with a different permutation for each group."""
    return with_shuffled_index(df, record_position_columns(df), seed, group_cols)


def order_interleaved(lanes_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Order records round-robin across the lanes from :func:`assign_interleave_lanes`."""
    return number_sorted(lanes_df, ["turn", "lane"], group_cols)


def assign_interleave_lanes(
    df: DataFrame,
    width: int,
    group_cols: Sequence[str] = (),
    file_seed: int | None = None,
) -> DataFrame:
    """Assign files to ``width`` round-robin lanes, each opening the next queued file at EOF.

    Adds ``lane``, ``turn`` and ``file_rank``, the file's index in the queue. Files are queued by
    name, or randomly if ``file_seed`` is set. Detecting EOF consumes one of the lane's turns.

    A file's lane depends on the sizes of all preceding files, so scheduling is sequential within
    each group. It streams over one row per block of records and keeps only O(``width``) state.
    Record turns are then computed per block, so a very large file does not become a hot key.
    """
    df = df.withColumn("_block", expr(f"file_pos DIV {RECORDS_PER_BLOCK}"))
    file_key = [*group_cols, "file_name"]
    block_key = [*group_cols, "file_name", "_block"]
    file_order = (
        col("file_name") if file_seed is None else random_key(file_seed, *file_key)
    )
    sizes_df = df.groupBy(*block_key).agg(count("*").alias("_size"))
    queues_df = sizes_df.withColumn("_group", to_json(struct(*group_cols))).repartition(
        "_group"
    )
    schedule_schema = sizes_df.selectExpr(
        *block_key, "0 AS file_rank", "0 AS lane", "0L AS turn"
    ).schema
    schedule_df = queues_df.sortWithinPartitions(
        "_group", file_order, "file_name", "_block"
    ).mapInArrow(partial(_schedule_files, width), schedule_schema)
    row_number = F.row_number().over(
        Window.partitionBy(*block_key).orderBy(*record_position_columns(df)[1:])
    )
    return (
        df.join(schedule_df, block_key)
        .withColumn("turn", col("turn") + row_number - 1)
        .drop("_block")
    )


def _schedule_files(
    width: int, sizes: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each file to the earliest available lane and compute each block's starting turn."""
    current_group = current_file = None
    for chunk in sizes:
        assignments = []
        columns = (chunk[name].to_pylist() for name in ("_group", "file_name", "_size"))
        for group, file, size in zip(*columns, strict=True):
            if group != current_group:
                file_rank = 0
                lane_heap = [[0, lane] for lane in range(width)]
            elif file != current_file:
                file_rank += 1
                heapq.heapreplace(lane_heap, [lane_heap[0][0] + 1, lane_heap[0][1]])
            current_group, current_file, (turn, lane) = group, file, lane_heap[0]
            lane_heap[0][0] += size
            assignments.append((file_rank, lane, turn))
        struct_type = pa.struct(
            {"file_rank": pa.int32(), "lane": pa.int32(), "turn": pa.int64()}
        )
        block_keys = chunk.drop_columns(["_size", "_group"])
        yield pa.record_batch(
            [*block_keys.columns, *pa.array(assignments, struct_type).flatten()],
            [*block_keys.column_names, *struct_type.names],
        )
