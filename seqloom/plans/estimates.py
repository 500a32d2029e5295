"""Approximate data profiling using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    size,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from seqloom.operators.readings import select_readings, filter_valid_measurements
from seqloom.operators.scaling import aggregate_features
from seqloom.operators.splits import DATASET_MODES, explode_modes, with_mode_bitmask
from seqloom.operators.validation import Validator
from seqloom.schema import WEATHER_FEATURES, Feature
from seqloom.sources.tables import read_table

PERCENTS = (1, 25, 50, 75, 99)

# Quantiles are exact up to this many values. Above that, the rank error is below 0.1%.
QUANTILE_SKETCH_SIZE = 4_000

# Distinct counts are exact up to 2 ** 14. Above that, the standard error is 0.8%.
DISTINCT_SKETCH_BITS = 14

# This many counters keep the sequence length error below 0.025% of the total reading count.
TRACKED_SEQUENCES = 10_000

# Each task emits one sketch per group. These are merged into this many buckets before a final merge.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def _quantile_sketch(feature: Feature, value: Column) -> list[Column]:
    sketch = kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)
    return [kll_sketch_get_n_double(sketch).alias("n"), sketch.alias("sketch")]


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each feature and of the sequence length in every split."""
    examples = Validator(WEATHER_FEATURES).accepted(
        read_table(spark, data_dir, "examples")
    )
    labelled = with_mode_bitmask(examples, DATASET_MODES).select(
        "*", size("temperature").alias("length"), _merge_group()
    )
    features = [*WEATHER_FEATURES, Feature("length")]
    partial_aggs = aggregate_features(
        labelled, features, _quantile_sketch, ["mode_set", "merge_group"]
    )
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    ranks = lit([percent / 100 for percent in PERCENTS])
    return (
        explode_modes(partial_aggs.where("n > 0"), DATASET_MODES)
        .groupBy("mode", "feature")
        .agg(
            F.sum("n").alias("n"),
            lit(list(PERCENTS)).alias("percent"),
            kll_sketch_get_quantile_double(merged_sketch, ranks).alias("estimate"),
        )
        .select("mode", "feature", "n", inline(arrays_zip("percent", "estimate")))
        .select("mode", "feature", "percent", "n", "estimate")
    )


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and station-day counts per shard and element.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect estimates.
    """
    hashed_keys = {"stations": xxhash64("id"), "station_days": xxhash64("id", "date")}
    sketches = [
        theta_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
        for name, key in hashed_keys.items()
    ]
    partial_aggs = (
        filter_valid_measurements(read_table(spark, data_dir, "measurements"))
        .groupBy("shard", "element", _merge_group())
        .agg(count("*").alias("row_count"), *sketches)
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(name)
        for name in hashed_keys
    ]
    return partial_aggs.groupBy("shard", "element").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def approx_heavy_sequences(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Find station-years estimated to account for at least ``share`` of all readings.

    These sequences cause data skew and inflate every padded batch that contains them. A
    frequent-items sketch finds them in one pass, without a shuffle by station.
    """
    sketch_expr = f"approx_top_k_accumulate(concat(year, ' ', id), {TRACKED_SEQUENCES})"
    partial_aggs = (
        select_readings(read_table(spark, data_dir, "measurements"))
        .groupBy(_merge_group())
        .agg(count("*").alias("readings"), expr(sketch_expr).alias("sketch"))
    )
    # Spark cannot combine zero sketches, so group by a constant to get no rows on empty input.
    merged = partial_aggs.groupBy(lit("all")).agg(
        F.sum("readings").alias("total"),
        expr(f"approx_top_k_combine(sketch, {TRACKED_SEQUENCES})").alias("sketch"),
    )
    return (
        merged.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {TRACKED_SEQUENCES}))"
        )
        .where(col("count") >= share * col("total"))
        .selectExpr(
            "substring(item, instr(item, ' ') + 1) AS id",
            "int(substring_index(item, ' ', 1)) AS year",
            "count AS length_estimate",
            "total",
        )
    )
