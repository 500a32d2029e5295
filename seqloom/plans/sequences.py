"""Transform raw measurements into readings, sequences and examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_diff,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from seqloom.functions.arrays import to_dense
from seqloom.operators.readings import (
    STATION_YEAR_KEY,
    SUMMER_MAXIMA,
    ReadingFilter,
    build_examples,
    tenths_to_units,
    select_readings,
    get_station_coordinates,
    filter_valid_measurements,
)
from seqloom.operators.sequences import (
    build_sequences,
    collect_sorted,
    explode_to_steps,
    count_occurrences,
    expand_to_sequences,
)
from seqloom.schema import Feature
from seqloom.session import create_small_dataframe, store, get_work_folder
from seqloom.sources.shards import scan_shards, write_shards
from seqloom.sources.tables import read_table


def station_year_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate summer maximum temperatures into one labelled example per station and year.

    Each example contains the station coordinates, the temperatures in date order, and the days
    between consecutive readings. Its label lists the datasets it belongs to.
    """
    measurements = read_table(spark, data_dir, "measurements")
    return build_examples(measurements, read_table(spark, data_dir, "stations"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summer maximum with station coordinates and days since the previous reading."""
    readings = select_readings(read_table(spark, data_dir, "measurements"))
    coordinates = get_station_coordinates(read_table(spark, data_dir, "stations"))
    reading_counts = count_occurrences(
        readings, *STATION_YEAR_KEY, "date", "temperature"
    )
    return explode_to_steps(
        reading_counts, STATION_YEAR_KEY, "date", ["temperature"], coordinates
    ).selectExpr(
        *STATION_YEAR_KEY,
        "int(step) AS step",
        "date",
        "previous AS date_last",
        "coalesce(date_diff(date, previous), 0) AS duration",
        "latitude",
        "longitude",
        "temperature",
    )


def yearly_shard_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the measurements as yearly shards and summarize the shards for 2010-2019.

    Folders that match only the year prefix are reported as not accepted and are never read.
    ``misfiled`` counts rows whose date falls outside their shard's year.
    """
    root = get_work_folder(spark, "shards", output)
    write_shards(read_table(spark, data_dir, "measurements"), root)
    scan = scan_shards(root, prefix="201", suffixes=range(10))
    accepted = scan.rows.groupBy("shard").agg(
        lit(True).alias("accepted"),
        count("*").alias("row_count"),
        count_distinct("id").alias("stations"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        expr("count_if(year(date) != int(shard)) AS misfiled"),
    )
    skipped_rows = [(name, False) for name in scan.passed_over]
    skipped = create_small_dataframe(
        spark, skipped_rows, "shard string, accepted boolean"
    )
    return accepted.unionByName(skipped, allowMissingColumns=True)


def dense_season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense array of daily summer temperatures per station-year, with -1 for missing days.

    Each day uses its maximum reading. ``false_holes`` counts days whose actual value is -1.
    """
    fill_value = Feature("temperature").missing
    year = col("year")
    daily_maxima = (
        select_readings(read_table(spark, data_dir, "measurements"))
        .groupBy(*STATION_YEAR_KEY, "date")
        .agg(F.max("temperature").cast("float").alias("highest"))
        .withColumn("day", date_diff("date", SUMMER_MAXIMA.season_start(year)))
    )
    seasons = daily_maxima.groupBy(*STATION_YEAR_KEY).agg(
        sort_array(collect_list(struct("day", "highest"))).alias("days"),
        count_if(col("highest") == fill_value).cast("int").alias("false_holes"),
    )
    season_length = SUMMER_MAXIMA.season_days(year)
    return seasons.select(
        *STATION_YEAR_KEY,
        to_dense(col("days.day"), col("days.highest"), season_length, fill_value).alias(
            "temperature"
        ),
        size("days").alias("days_present"),
        "false_holes",
    )


def multi_element_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples with maximum and minimum temperature and precipitation aligned by date.

    Each step is a day with any of the three elements and holds each one's maximum, or -1 if missing.
    """
    elements = {"tmax": "TMAX", "tmin": "TMIN", "prcp": "PRCP"}
    reading_filter = ReadingFilter(elements=tuple(elements.values()))
    readings = select_readings(
        read_table(spark, data_dir, "measurements"), reading_filter
    )
    max_exprs = [
        coalesce(
            F.max(when(col("element") == element, tenths_to_units())), lit(-1.0)
        ).alias(name)
        for name, element in elements.items()
    ]
    daily_maxima = readings.groupBy(*STATION_YEAR_KEY, "date").agg(
        *max_exprs, lit(1).alias("copies")
    )
    sequences = expand_to_sequences(
        collect_sorted(daily_maxima, STATION_YEAR_KEY, ["date", *elements]),
        "date",
        list(elements),
    )
    coordinates = get_station_coordinates(read_table(spark, data_dir, "stations"))
    return sequences.join(coordinates, "id").select(
        *STATION_YEAR_KEY, "date", "latitude", "longitude", "duration", *elements
    )


def all_element_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full archive as one untruncated sequence per station, element and year."""
    measurements = filter_valid_measurements(
        read_table(spark, data_dir, "measurements")
    )
    readings = measurements.where(col("shard").rlike(r"\A[0-9]{4}\z")).withColumns(
        {"year": F.year("date"), "amount": tenths_to_units()}
    )
    group_keys = ["id", "element", "year"]
    sequences = build_sequences(readings, group_keys, "date", ["amount"]).selectExpr(
        *group_keys, "date", "size(amount) AS steps", "duration", "amount"
    )
    return store(sequences, get_work_folder(spark, "sequences", output))
