"""Streaming jobs for measurements. None uses a watermark, because late data is always accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_diff, to_date, when
from pyspark.sql.streaming import StreamingQuery

from seqloom.jobs.example_table import ExampleTable
from seqloom.operators.joins import join_lookup
from seqloom.operators.readings import (
    SUMMER_MAXIMA,
    select_readings,
    get_station_coordinates,
)
from seqloom.session import materialize
from seqloom.sources.location import Location
from seqloom.sources.versioned_table import VersionedTable
from seqloom.streaming.deliveries import start, start_summary_query

READING_DDL = (
    "id string, date date, latitude double, longitude double, temperature double, "
    "loaded_at timestamp_ntz"
)
LOAD_DDL = (
    "load_day date, row_count bigint, flagged bigint, readings bigint, late_readings bigint, "
    "longest_delay int"
)
LATE_AFTER_DAYS = 7


def append_readings(
    measurements: DataFrame,
    stations: DataFrame,
    output: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Join valid summer maxima to station coordinates and append them to a table exactly once."""
    coordinates = materialize(get_station_coordinates(stations))
    readings = join_lookup(select_readings(measurements), coordinates, "id")
    output_df = readings.select(
        "id", "date", "latitude", "longitude", "temperature", "loaded_at"
    )
    writer = output_df.writeStream.format("parquet").option(
        "path", (output / "readings").path
    )
    return start(writer, output, interval)


def stored_readings(output: Location) -> DataFrame:
    """Read the table that :func:`append_readings` maintains in ``output``."""
    return output.spark.read.schema(READING_DDL).parquet((output / "readings").path)


def upsert_examples(
    measurements: DataFrame, examples: ExampleTable, interval: str | None = None
) -> StreamingQuery:
    """Rebuild and upsert the station-year examples affected by each micro-batch.

    All state is stored in the table. It records the last committed batch ID, so a micro-batch
    replayed after a restart is not applied twice.
    """
    readings = measurements.where(examples.selection.accepts())
    writer = readings.writeStream.foreachBatch(examples.add_delivery)
    return start(writer, examples.table.location, interval)


def aggregate_daily_loads(measurements: DataFrame) -> DataFrame:
    """Count rows, quality-flagged rows, readings and late readings per load date.

    Also reports the longest delay in days. A late reading would change an already built example.
    """
    load_day = to_date("loaded_at")
    delay = when(SUMMER_MAXIMA.accepts(), date_diff(load_day, "date"))
    df = measurements.select(load_day.alias("load_day"), "qflag", delay.alias("delay"))
    return df.groupBy("load_day").agg(
        count("*").alias("row_count"),
        count("qflag").alias("flagged"),
        count("delay").alias("readings"),
        count_if(col("delay") > LATE_AFTER_DAYS).alias("late_readings"),
        F.max("delay").alias("longest_delay"),
    )


def daily_loads_table(output: Location) -> VersionedTable:
    """Return the table that :func:`monitor_loads` maintains in ``output``."""
    return VersionedTable(output, LOAD_DDL)


def monitor_loads(
    measurements: DataFrame, output: Location, interval: str | None = None
) -> StreamingQuery:
    """Write the result of :func:`aggregate_daily_loads` after each micro-batch.

    The state holds one row per calendar day.
    """
    return start_summary_query(
        aggregate_daily_loads(measurements),
        daily_loads_table(output).replace,
        output,
        interval,
    )
