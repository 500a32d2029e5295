"""Table of station-year examples, updated incrementally as readings arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, shiftright, struct, when, xxhash64

from seqloom.operators.readings import (
    EXAMPLE_COLUMNS,
    STATION_YEAR_KEY,
    SUMMER_MAXIMA,
    ReadingFilter,
    join_stations_and_label,
    select_readings,
)
from seqloom.operators.sequences import collect_sorted, expand_to_sequences
from seqloom.operators.splits import Split
from seqloom.session import staged
from seqloom.sources.location import Location
from seqloom.sources.versioned_table import VersionedTable

STORED_DDL = (
    "id string, year int, date date, duration array<int>, temperature array<double>, "
    "tallies array<struct<date: date, temperature: double, copies: bigint>>, "
    "readings bigint, checksum bigint, first_load timestamp_ntz, last_load timestamp_ntz"
)
STEP_COLUMNS = ["date", "temperature"]
LOAD_COLUMNS = ["first_load", "last_load"]


def _load_range_aggregates() -> list[Column]:
    return [
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    ]


def _checksum_aggregates() -> list[Column]:
    """Return the count, checksum and load time range aggregates for a station-year.

    They give the same result over raw readings and over pre-aggregated ``tallies``.
    """
    checksum = F.sum(shiftright(xxhash64(*STEP_COLUMNS), 32) * col("copies"))
    return [
        F.sum("copies").alias("readings"),
        checksum.alias("checksum"),
        *_load_range_aggregates(),
    ]


def _build_sequences(readings: DataFrame) -> DataFrame:
    """Build table rows from raw or pre-aggregated readings, summing the counts of duplicates."""
    copies = F.sum("copies").alias("copies")
    counts = readings.groupBy(*STATION_YEAR_KEY, *STEP_COLUMNS).agg(
        copies, *_load_range_aggregates()
    )
    return expand_to_sequences(
        collect_sorted(counts, STATION_YEAR_KEY, STEP_COLUMNS, *_checksum_aggregates()),
        "date",
        ["temperature"],
    )


class ExampleTable:
    """Stores each station-year's sequence, with the counts and a checksum of its readings.

    Sequences are stored whether or not their station is registered. Coordinates and labels are
    added at read time, so registering or moving a station later does not require a rebuild.
    """

    def __init__(
        self,
        location: Location,
        selection: ReadingFilter = SUMMER_MAXIMA,
        split: Split = Split(),
    ) -> None:
        self.table = VersionedTable(
            location, STORED_DDL, STATION_YEAR_KEY, cluster_by=["year"]
        )
        self.selection = selection
        self.split = split

    def read(self, stations: DataFrame) -> DataFrame:
        """Return the current examples, equivalent to a full rebuild from all readings."""
        return self._examples(stations).select(*EXAMPLE_COLUMNS, "mode")

    def changes_since(self, since: Column, stations: DataFrame) -> DataFrame:
        """Return the examples with their change type (``outcome``) for loads from ``since`` on."""
        outcome = (
            when(col("last_load") < since, "kept")
            .when(col("first_load") < since, "updated")
            .otherwise("inserted")
        )
        return self._examples(stations).select(
            *EXAMPLE_COLUMNS, "mode", outcome.alias("outcome")
        )

    def refresh(self, measurements: DataFrame) -> None:
        """Reconcile the table with the full source, regardless of when its rows were loaded.

        Each station-year's count and checksum, partially aggregated before the shuffle, are
        compared with the stored values. Only station-years that differ are rebuilt, so a repeated
        refresh writes nothing.
        """
        readings = self._readings(measurements)
        if not self.table.current().number:
            self.table.replace(_build_sequences(readings))
            return
        source_stats = readings.groupBy(*STATION_YEAR_KEY).agg(
            struct(*_checksum_aggregates()).alias("wanted")
        )
        stored_stats = struct("readings", "checksum", *LOAD_COLUMNS).alias("held")
        joined = source_stats.join(
            self._stored().select(*STATION_YEAR_KEY, stored_stats),
            STATION_YEAR_KEY,
            "full",
        )
        with staged(joined.where("NOT wanted <=> held")) as stale:
            if not stale.isEmpty():
                rebuilt = _build_sequences(
                    readings.join(stale, STATION_YEAR_KEY, "semi")
                )
                tombstones = stale.where("wanted IS NULL").select(*STATION_YEAR_KEY)
                self.table.upsert(
                    rebuilt.unionByName(tombstones, allowMissingColumns=True)
                )

    def add_delivery(self, measurements: DataFrame, delivery_number: int) -> None:
        """Ingest a numbered delivery of measurements, skipping it if it was already applied.

        Its readings are added to the stored counts, so earlier deliveries are never reread.
        """
        if not self.table.has_reached(delivery_number):
            with staged(self._readings(measurements)) as incoming:
                stored = self.table.lookup(
                    incoming.select(*STATION_YEAR_KEY).distinct()
                )
                existing = stored.select(
                    *STATION_YEAR_KEY, inline("tallies"), *LOAD_COLUMNS
                )
                self.table.upsert(
                    _build_sequences(existing.unionByName(incoming)), delivery_number
                )

    def _readings(self, measurements: DataFrame) -> DataFrame:
        load_columns = [col("loaded_at").alias(name) for name in LOAD_COLUMNS]
        readings = select_readings(measurements, self.selection)
        return readings.select(
            *STATION_YEAR_KEY, *STEP_COLUMNS, lit(1).alias("copies"), *load_columns
        )

    def _stored(self) -> DataFrame:
        """Read the table without tombstones: null rows for station-years with no readings left."""
        return self.table.read().where("readings IS NOT NULL")

    def _examples(self, stations: DataFrame) -> DataFrame:
        return join_stations_and_label(self._stored(), stations, self.split)
