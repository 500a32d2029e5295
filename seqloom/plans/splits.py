"""Assign, summarize and audit the training, validation and testing splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    when,
    year,
)

from seqloom.functions.fingerprint import fingerprint64
from seqloom.operators.batching import BATCH_SIZE
from seqloom.operators.readings import (
    STATION_YEAR_KEY,
    geolocated_station_ids,
    select_readings,
)
from seqloom.operators.splits import (
    ALL_MODES,
    DATASET_MODES,
    TRAINING,
    Split,
    fingerprint_to_bucket,
    hash_bucket,
    in_mode,
    matching_modes,
)
from seqloom.sources.tables import read_table

EARLIER_CUTOFF = Split(cutoff_year=2018, validation_percent=70)


def station_holdout_split(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Deterministically assign each station to validation or testing by hashing only its id."""
    station_ids = read_table(spark, data_dir, "stations").select("id").distinct()
    return (
        station_ids.withColumn("fingerprint", fingerprint64("id"))
        .withColumn("bucket", fingerprint_to_bucket(col("fingerprint")))
        .withColumn("holdout", split.holdout(col("bucket")))
    )


def relabel_examples(
    spark: SparkSession, data_dir: str, split: Split = EARLIER_CUTOFF
) -> DataFrame:
    """Relabel the input examples using ``split``, without reading their sequence columns."""
    examples = read_table(spark, data_dir, "examples").withColumn(
        "bucket", hash_bucket("id")
    )
    label = split.label(year("date"), col("bucket"))
    return examples.select(
        "example_id", "bucket", col("mode").alias("old_mode"), label.alias("mode")
    )


def mode_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modes that each example is routed to by its label, or 'none'.

    ``listed`` is true for strict matches, and false for substring-only matches and 'none'.
    """
    labels = read_table(spark, data_dir, "examples").selectExpr(
        "example_id", "mode AS label"
    )
    routed = labels.withColumn(
        "name", explode_outer(matching_modes(ALL_MODES, "label"))
    )
    is_exact = in_mode(col("name"), strict=True, label="label").eqNullSafe(True)
    return routed.select(
        "example_id",
        expr("coalesce(name, 'none') AS mode"),
        "label",
        is_exact.alias("listed"),
    )


def split_summary(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Compute split sizes from measurement counts, without building the sequences.

    ``unseen_stations`` counts the stations in a split that have no training example.
    """
    readings = select_readings(read_table(spark, data_dir, "measurements"))
    lengths = readings.groupBy(*STATION_YEAR_KEY).agg(count("*").alias("length"))
    station_ids = geolocated_station_ids(read_table(spark, data_dir, "stations"))
    is_training = split.trains_on(col("year"))
    examples = lengths.join(
        station_ids.withColumn("bucket", hash_bucket("id")), "id"
    ).withColumns(
        {
            "mode": when(is_training, TRAINING).otherwise(split.holdout(col("bucket"))),
            "seen": F.max(is_training).over(Window.partitionBy("id")),
        }
    )
    station_stats = examples.groupBy("id", "mode", "seen").agg(
        count("*").alias("examples"),
        F.sum("length").alias("readings"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    return station_stats.groupBy("mode").agg(
        F.sum("examples").alias("examples"),
        count("*").alias("stations"),
        F.sum("readings").alias("readings"),
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
        ceil(F.sum("examples") / BATCH_SIZE).alias("batches"),
        count_if(~col("seen")).alias("unseen_stations"),
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations whose input examples leak across splits.

    A station is flagged if it appears in both holdout sets, has training and holdout examples in
    the same year, or has a training year later than one of its holdout years.
    """
    yearly_counts = (
        read_table(spark, data_dir, "examples")
        .where("id IS NOT NULL AND date IS NOT NULL")
        .groupBy("id", year("date").alias("year"))
        .agg(*(count_if(in_mode(mode)).alias(mode) for mode in DATASET_MODES))
        .selectExpr(
            "*", "training > 0 AS trained", "validation + testing > 0 AS held_out"
        )
    )
    station_stats = yearly_counts.groupBy("id").agg(
        *(F.sum(mode).alias(mode) for mode in DATASET_MODES),
        expr("int(count_if(trained AND held_out)) AS shared_years"),
        expr("max(year) FILTER (WHERE trained) AS last_trained"),
        expr("min(year) FILTER (WHERE held_out) AS first_held_out"),
    )
    return station_stats.selectExpr(
        "id",
        *DATASET_MODES,
        "validation > 0 AND testing > 0 AS both_held_out",
        "shared_years",
        "(last_trained > first_held_out) IS TRUE AS future_training",
    ).where("both_held_out OR future_training OR shared_years > 0")
