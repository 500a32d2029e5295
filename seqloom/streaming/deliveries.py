"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seqloom.session import overriding
from seqloom.sources.location import Location
from seqloom.sources.tables import SCHEMAS

SUMMARY_PARTITIONS = 4


def read_file_stream(
    source: Location, table: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``source``, using the table's declared schema.

    ``max_bytes`` limits the size of each micro-batch, which keeps a large backlog manageable.
    """
    reader = source.spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # By default, Spark ignores files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(source.path)


def start(
    writer: DataStreamWriter, output: Location, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing under ``output`` so that it resumes on restart.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=(output / "_progress").path
    )


def start_summary_query(
    summary: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: Location,
    interval: str | None,
) -> StreamingQuery:
    """Start a low-cardinality aggregation, passing its full result to ``write_batch`` each batch.

    A streaming query commits one state store per shuffle partition and never coalesces them. Input
    is partially aggregated before the shuffle, so a few partitions suffice regardless of the
    cluster's setting.
    """
    writer = summary.writeStream.outputMode("complete").foreachBatch(write_batch)
    with overriding(
        output.spark, {"spark.sql.shuffle.partitions": str(SUMMARY_PARTITIONS)}
    ):
        return start(writer, output, interval)
