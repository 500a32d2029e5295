"""Incrementally update stored measurements and examples with revisions and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seqloom.jobs.example_table import ExampleTable
from seqloom.jobs.measurement_table import MeasurementTable
from seqloom.operators.readings import build_station_lookup
from seqloom.operators.revisions import MEASUREMENT_KEY, rebuild_changed_sequences
from seqloom.session import get_work_folder
from seqloom.sources.tables import read_table


def merge_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the source's upserts and deletes into the stored measurements.

    Rerunning on the same ``output`` is idempotent, even after an interruption.
    """
    table = MeasurementTable(get_work_folder(spark, "measurements", output))
    table.create(read_table(spark, data_dir, "measurements"))
    table.merge(read_table(spark, data_dir, "revisions"))
    return table.read().select(*MEASUREMENT_KEY, "value", "qflag", "revision_id")


def revised_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sequences of station-years whose readings are changed by revisions."""
    measurements = read_table(spark, data_dir, "measurements")
    return rebuild_changed_sequences(
        measurements, read_table(spark, data_dir, "revisions")
    )


def refresh_examples_late_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_ends: str = "2018-07-15 00:00:00",
) -> DataFrame:
    """Store the examples as of ``first_load_ends``, then upsert those affected by later loads.

    The result matches a full rebuild; ``outcome`` records how the refresh affected each example.
    """
    measurements = read_table(spark, data_dir, "measurements")
    station_lookup = build_station_lookup(read_table(spark, data_dir, "stations"))
    table = ExampleTable(get_work_folder(spark, "examples", output))
    cutoff = lit(first_load_ends).cast("timestamp_ntz")
    if not table.table.current().number:
        table.refresh(measurements.where(col("loaded_at") < cutoff))
    table.refresh(measurements)
    return table.changes_since(cutoff, station_lookup).drop("mode")
