"""Temporary staging tables for multi-pass operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from seqloom.operators.joins import BROADCAST_ROW_THRESHOLD
from seqloom.session import materialize, overriding, get_checkpoint_folder, store

Stage = Callable[[DataFrame], DataFrame]

SETTINGS = {
    # Each pass writes its output to a table, so later passes do not need its shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows can be several megabytes; small row groups limit how much writers and readers buffer.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def computed(df: DataFrame) -> DataFrame:
    """Materialize the result of a single pass, applying ``SETTINGS`` to limit memory use."""
    with overriding(df.sparkSession, SETTINGS):
        return materialize(df)


@contextmanager
def workspace(like: DataFrame) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to a staging table and reads it back.

    Tables are stored in the shared checkpoint folder, so losing an executor only affects its
    running tasks. They are deleted on exit, so any result needed afterwards must be materialized
    inside the ``with`` block.
    """
    spark = like.sparkSession
    table_ids = itertools.count()
    with overriding(spark, SETTINGS), get_checkpoint_folder(spark).scratch() as folder:
        yield lambda df: store(df, folder / f"table-{next(table_ids)}")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``BROADCAST_ROW_THRESHOLD``.

    Expects a materialized DataFrame with narrow rows. Larger inputs get a sort-merge join hint,
    leaving adaptive query execution to handle skewed keys.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROW_THRESHOLD else df.hint("merge")
