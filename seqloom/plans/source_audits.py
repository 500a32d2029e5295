"""Data quality reports on the measurements that the selection rules retain or drop."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    size,
    translate,
    trim,
    when,
)

from seqloom.operators.readings import (
    STATION_YEAR_KEY,
    SUMMER_MAXIMA,
    has_coordinates,
    tenths_to_units,
    geolocated_station_ids,
    select_readings,
    summarize_seasons,
)
from seqloom.operators.sequences import count_occurrences
from seqloom.sources.tables import read_table

LONGEST_STREAK = """
    aggregate(
        gaps,
        struct(0 AS now, 0 AS best),
        (streak, gap) -> struct(
            if(gap = 1, streak.now + 1, 1) AS now, greatest(streak.best, streak.now) AS best
        ),
        streak -> greatest(streak.best, streak.now)
    )
"""


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements per shard by outcome: the first rule they fail, or 'kept'.

    Rows are aggregated before the station join, so the join sees each station once per shard.
    """
    failures = [
        when(~rule.eqNullSafe(True), name)
        for name, rule in SUMMER_MAXIMA.rules().items()
    ]
    counts = (
        read_table(spark, data_dir, "measurements")
        .withColumn("rule", coalesce(*failures))
        .groupBy("shard", "rule", expr("if(rule IS NULL, id, NULL) AS id"))
        .count()
    )
    geolocated_ids = geolocated_station_ids(read_table(spark, data_dir, "stations"))
    return (
        counts.join(geolocated_ids.withColumn("placed", lit(True)), "id", "left")
        .groupBy(
            "shard", expr("coalesce(rule, if(placed, 'kept', 'station')) AS outcome")
        )
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "share", expr("row_count / sum(row_count) OVER (PARTITION BY shard)")
        )
    )


def unmatched_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station ids whose measurements are dropped for missing coordinates, with a reason.

    The reason is 'no_position' if the id is in the stations table, 'misspelt' if it matches only
    after trimming and uppercasing, and 'unlisted' otherwise.
    """
    measurement_stats = (
        read_table(spark, data_dir, "measurements")
        .where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    stations = read_table(spark, data_dir, "stations")
    known_ids = stations.groupBy("id").agg(
        (count_if(has_coordinates()) > 0).alias("placed")
    )
    unmatched = measurement_stats.join(known_ids, "id", "left").where(
        "placed IS NOT TRUE"
    )
    normalized_id = translate(
        trim("id"), string.ascii_lowercase, string.ascii_uppercase
    )
    id_lookup = known_ids.selectExpr("id AS spelling")
    reason = (
        when(isnotnull("placed"), "no_position")
        .when(isnotnull("spelling"), "misspelt")
        .otherwise("unlisted")
    )
    return unmatched.join(id_lookup, normalized_id == col("spelling"), "left").select(
        "id", reason.alias("reason"), "row_count", "first_date", "last_date"
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-days with multiple readings, flagging those whose values conflict."""
    readings = select_readings(read_table(spark, data_dir, "measurements"))
    return (
        count_occurrences(readings, "id", "date", "value")
        .groupBy("id", "date")
        .agg(
            F.sum("copies").alias("readings"),
            count("*").alias("distinct_values"),
            tenths_to_units(F.min("value")).alias("lowest"),
            tenths_to_units(F.max("value")).alias("highest"),
        )
        .where("readings > 1")
        .withColumn("conflicting", col("distinct_values") > 1)
    )


def sequence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summer coverage per station-year: days covered, longest gap and longest streak."""
    readings = select_readings(read_table(spark, data_dir, "measurements"))
    geolocated_ids = geolocated_station_ids(read_table(spark, data_dir, "stations"))
    summers = summarize_seasons(readings, count("*").alias("steps")).join(
        geolocated_ids, "id"
    )
    return summers.select(
        *STATION_YEAR_KEY,
        "steps",
        size("gaps").alias("days"),
        "first_date",
        "last_date",
        (size("gaps") / SUMMER_MAXIMA.season_days(col("year"))).alias("coverage"),
        array_max("gaps").alias("longest_gap"),
        expr(LONGEST_STREAK).alias("longest_streak"),
    )
