"""Aggregating rows of a long-format table into ordered, aligned arrays.

Each sequence becomes one row, but its source rows are never shuffled to a single task. They are
first pre-aggregated by key, time and value, which collapses duplicates into one row with a
``copies`` count. However often a station reports, the rows collected and sorted per station-year
are bounded by days times distinct values. Only the final arrays are expanded to full length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lag,
    sort_array,
    struct,
    when,
)

from seqloom.functions.arrays import Distance, days_between, time_deltas

COPIES_PER_BLOCK = 4096


def count_occurrences(df: DataFrame, *columns: str) -> DataFrame:
    """Count the rows for each distinct combination of ``columns``, as ``copies``."""
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def collect_sorted(
    counts_df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Collect each key's counts into ``tallies``, an array of structs sorted by ``sort_cols``.

    Partial aggregation cannot shrink the counts further, so they are shuffled as rows rather than
    as partial arrays.
    """
    structs = sort_array(collect_list(struct(*sort_cols, "copies")))
    return (
        counts_df.repartition(*keys)
        .groupBy(*keys)
        .agg(structs.alias("tallies"), *extra_aggs)
    )


def collect_sorted_in_chunks(
    counts_df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    chunk_key: Column,
) -> DataFrame:
    """Like :func:`collect_sorted`, for timestamps too granular to pre-aggregate a hot key.

    ``chunk_key`` is a coarser time bucket, such as the day. A key's chunks are sorted in separate
    tasks, so the final task only has to concatenate them.
    """
    chunks_df = collect_sorted(
        counts_df.withColumn("_piece", chunk_key), [*keys, "_piece"], sort_cols
    )
    sorted_chunks = sort_array(collect_list(struct("_piece", "tallies")))
    return chunks_df.groupBy(*keys).agg(
        flatten(sorted_chunks["tallies"]).alias("tallies")
    )


def expand_to_sequences(
    df: DataFrame,
    time_col: str,
    value_cols: Sequence[str],
    distance_fn: Distance = days_between,
) -> DataFrame:
    """Expand the run-length encoded ``tallies`` into arrays with one element per source row.

    Adds ``time_col`` (the earliest time), ``duration`` (the time since the previous step, 0 for the
    first) and one array for each of ``value_cols``. Nulls are preserved, so the arrays align.
    """

    def expand_field(name: str) -> Column:
        return expr(
            f"flatten(transform(tallies, t -> array_repeat(t.`{name}`, int(t.copies))))"
        )

    arrays_df = df.withColumns(
        {name: expand_field(name) for name in [time_col, *value_cols]}
    )
    return arrays_df.withColumns(
        {
            time_col: get(time_col, 0),
            "duration": time_deltas(col(time_col), distance_fn),
        }
    )


def build_sequences(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    distance_fn: Distance = days_between,
    chunk_key: Column | None = None,
) -> DataFrame:
    """Build one row of :func:`expand_to_sequences` arrays per key, ordered by time, then values."""
    sort_cols = [time_col, *value_cols]
    counts_df = count_occurrences(df, *keys, *sort_cols)
    if chunk_key is None:
        collected_df = collect_sorted(counts_df, keys, sort_cols)
    else:
        collected_df = collect_sorted_in_chunks(counts_df, keys, sort_cols, chunk_key)
    return expand_to_sequences(collected_df, time_col, value_cols, distance_fn).drop(
        "tallies"
    )


def explode_to_steps(
    counts_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Explode counts into rows with a zero-based ``step`` and the prior step's time, ``previous``.

    The per-key window sees only one count per timestamp, and ``lookup_df`` is inner-joined to those
    counts on the first key. Rows are numbered within each timestamp, then split into bounded blocks
    and repartitioned, so sorting and exploding a hot key is distributed across many tasks.
    """
    time_keys = [*keys, time_col]
    time_window = Window.partitionBy(*keys).orderBy(time_col)
    times_df = counts_df.groupBy(*time_keys).agg(F.sum("copies").alias("_size"))
    if lookup_df is not None:
        times_df = times_df.join(lookup_df, keys[0])
    offset = F.sum("_size").over(time_window) - col("_size")
    times_df = times_df.withColumns(
        {"_end": offset, "_before": lag(time_col).over(time_window)}
    ).drop("_size")
    value_window = Window.partitionBy(*time_keys).orderBy(time_col, *value_cols)
    running_count = F.sum("copies").over(value_window)
    lag_time = when(running_count == col("copies"), col("_before")).otherwise(
        col(time_col)
    )
    offsets_df = counts_df.join(times_df, time_keys)
    offsets_df = offsets_df.withColumns(
        {"_end": col("_end") + running_count, "_before": lag_time}
    )
    blocks_df = offsets_df.selectExpr(
        "*", f"explode(sequence(_end - copies, _end - 1, {COPIES_PER_BLOCK})) AS _start"
    ).repartition(*keys, "_start")
    steps_df = blocks_df.selectExpr(
        "*",
        f"explode(sequence(_start, least(_start + {COPIES_PER_BLOCK}, _end) - 1)) AS step",
    )
    prev_time = expr(f"if(step = _end - copies, _before, `{time_col}`)")
    return steps_df.withColumn("previous", prev_time).drop(
        "copies", "_end", "_before", "_start"
    )
