"""Build station-year examples from daily measurements and station metadata."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_diff,
    lit,
    make_date,
    month,
    struct,
)

from seqloom.functions.arrays import time_deltas
from seqloom.functions.day_sets import collect_day_set, days_in
from seqloom.functions.numeric import is_finite
from seqloom.operators.sequences import build_sequences
from seqloom.operators.splits import Split, hash_bucket

STATION_YEAR_KEY = ["id", "year"]
EXAMPLE_COLUMNS = [
    *STATION_YEAR_KEY,
    "date",
    "latitude",
    "longitude",
    "duration",
    "temperature",
]


def tenths_to_units(tenths: Column | str = "value") -> Column:
    """Convert a measurement from tenths, as stored in the source, to its base unit."""
    return (col(tenths) if isinstance(tenths, str) else tenths) / 10


def quality_rules() -> dict[str, Column]:
    """Return the data quality predicates. A null quality flag means all checks passed."""
    return {"quality": col("qflag").isNull(), "value": is_finite("value")}


def filter_valid_measurements(measurements_df: DataFrame) -> DataFrame:
    """Keep rows with non-null keys that pass the quality rules, in any shard, season or element."""
    non_null_df = measurements_df.where(
        "id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL"
    )
    return non_null_df.where(reduce(operator.and_, quality_rules().values()))


@dataclass(frozen=True)
class ReadingFilter:
    """Criteria for selecting readings from measurements. Defaults to 2010-2019 summer maxima."""

    first_shard: int = 2010
    last_shard: int = 2019
    first_month: int = 6
    last_month: int = 8
    elements: tuple[str, ...] = ("TMAX",)

    def key_rules(self) -> dict[str, Column]:
        """Return the predicates that depend only on the measurement's key columns."""
        shards = [str(year) for year in range(self.first_shard, self.last_shard + 1)]
        return {
            "shard": col("shard").isin(shards),
            "season": month("date").isin(*range(self.first_month, self.last_month + 1)),
            "element": col("element").isin(*self.elements),
        }

    def rules(self) -> dict[str, Column]:
        """Return all predicates by name, in the order used to assign a rejection reason."""
        return {**self.key_rules(), **quality_rules()}

    def covers(self) -> Column:
        """Return a predicate for rows that match the key rules, regardless of value or flags."""
        return reduce(operator.and_, self.key_rules().values())

    def accepts(self) -> Column:
        """Return a predicate combining all rules, reversed so the cheaper checks run first."""
        return reduce(operator.and_, reversed(self.rules().values()))

    def season_start(self, year: Column) -> Column:
        """Return the first day of the season in the given year."""
        return make_date(year, lit(self.first_month), lit(1))

    def season_days(self, year: Column) -> Column:
        """Return the number of days in the season in the given year."""
        start = self.season_start(year)
        return date_diff(
            add_months(start, self.last_month - self.first_month + 1), start
        )


SUMMER_MAXIMA = ReadingFilter()


def select_readings(
    measurements_df: DataFrame, reading_filter: ReadingFilter = SUMMER_MAXIMA
) -> DataFrame:
    """Select matching measurements with a non-null station ID; add ``year`` and ``temperature``."""
    readings_df = measurements_df.where(
        reading_filter.accepts() & col("id").isNotNull()
    )
    return readings_df.withColumns(
        {"year": F.year("date"), "temperature": tenths_to_units()}
    )


def summarize_seasons(readings_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``first_date``, ``last_date``, ``gaps`` and ``aggregates`` per station-year.

    ``gaps`` has one time delta for each day with a reading. Individual readings are not collected,
    so high-volume stations do not skew the shuffle.
    """
    date_bounds = F.min("date").alias("first_date"), F.max("date").alias("last_date")
    seasons_df = readings_df.groupBy(*STATION_YEAR_KEY).agg(
        collect_day_set("date").alias("_set"), *date_bounds, *aggregates
    )
    days = days_in(col("_set"), col("first_date"), col("last_date"))
    return seasons_df.withColumn("gaps", time_deltas(days, operator.sub)).drop("_set")


def has_coordinates() -> Column:
    """Return a predicate for stations with a finite latitude and longitude."""
    return is_finite("latitude") & is_finite("longitude")


def geolocated_station_ids(stations: DataFrame) -> DataFrame:
    """Return the distinct IDs of stations with valid coordinates."""
    return stations.where(has_coordinates()).select("id").distinct()


def get_station_coordinates(stations: DataFrame) -> DataFrame:
    """Deduplicate stations to their smallest finite coordinate pair to prevent join fan-out."""
    min_coords = F.min(struct("latitude", "longitude")).alias("position")
    return (
        stations.where(has_coordinates())
        .groupBy("id")
        .agg(min_coords)
        .select("id", "position.*")
    )


def build_station_lookup(stations: DataFrame) -> DataFrame:
    """Return coordinates and a hash ``bucket``, computed once per geolocated station."""
    return get_station_coordinates(stations).withColumn("bucket", hash_bucket("id"))


def join_stations_and_label(
    sequences_df: DataFrame, lookup_df: DataFrame, split: Split
) -> DataFrame:
    """Join station-year sequences to the station lookup and label each with its dataset split.

    Stations without coordinates are dropped. Joining after aggregation avoids skew from
    high-volume stations.
    """
    output_cols = {
        "duration": col("duration").cast("array<bigint>"),
        "mode": split.label(col("year"), col("bucket")),
    }
    return sequences_df.join(lookup_df, "id").withColumns(output_cols).drop("bucket")


def build_examples(
    measurements_df: DataFrame,
    stations: DataFrame,
    reading_filter: ReadingFilter = SUMMER_MAXIMA,
    split: Split = Split(),
) -> DataFrame:
    """Build one labelled example per station-year, with readings sorted by date, then value."""
    readings_df = select_readings(measurements_df, reading_filter)
    sequences_df = build_sequences(
        readings_df, STATION_YEAR_KEY, "date", ["temperature"]
    )
    examples_df = join_stations_and_label(
        sequences_df, build_station_lookup(stations), split
    )
    return examples_df.select(*EXAMPLE_COLUMNS, "mode")
