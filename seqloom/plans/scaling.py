"""Fit and apply scaling transforms, and measure feature drift across splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, lit

from seqloom.config import BUNDLED_CONFIG_DIR, DatasetSpec
from seqloom.operators.readings import (
    select_readings,
    get_station_coordinates,
    summarize_seasons,
)
from seqloom.operators.scaling import (
    STATISTICS_DDL,
    Transform,
    aggregate_features,
    fit,
    moment_aggregates,
    merge_moments,
)
from seqloom.operators.splits import (
    ANALYSIS,
    TESTING,
    VALIDATION,
    in_mode,
    explode_modes,
    with_mode_bitmask,
)
from seqloom.operators.validation import Validator
from seqloom.plans.defaults import new_run
from seqloom.schema import WEATHER_FEATURES, Feature
from seqloom.session import create_small_dataframe
from seqloom.sources.archive import Archive
from seqloom.sources.tables import read_table


def _fit_on_analysis(examples: DataFrame, validator: Validator) -> Transform:
    return fit(validator.accepted(examples.where(in_mode(ANALYSIS))), validator.schema)


def zscore_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit each feature's mean and variance on the analysis split, then save and reload them."""
    examples = read_table(spark, data_dir, "examples")
    transform = _fit_on_analysis(examples, Validator(WEATHER_FEATURES))
    run = new_run(spark, output)
    run.write_transform(ANALYSIS, transform)
    run.finish({"modes": [ANALYSIS]})
    return run.transform(ANALYSIS, WEATHER_FEATURES).to_frame(spark)


def _station_year_moments(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute feature moments per station-year without materializing the feature arrays.

    Additional readings on the same day have a duration of 0, so the distinct dates and the
    reading count fully determine the duration moments.
    """
    season_stats = (
        summarize_seasons(
            select_readings(measurements), *moment_aggregates("temperature")
        )
        .join(get_station_coordinates(stations), "id")
        .selectExpr(
            "*",
            "date_diff(last_date, first_date) / n AS gap",
            "aggregate(gaps, 0D, (total, gap) -> total + gap * gap) / n AS squared_gap",
        )
    )
    return season_stats.selectExpr(
        "year",
        """stack(4,
            'latitude', 1L, latitude, 0D,
            'longitude', 1L, longitude, 0D,
            'duration', n, gap, squared_gap - gap * gap,
            'temperature', n, mean, variance
        ) AS (feature, n, mean, variance)""",
    )


def cutoff_year_fits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[int] = range(2015, 2020),
) -> DataFrame:
    """Fit one transform per cutoff year on prior years only, to avoid leakage in backtests.

    All cutoffs are fitted in one pass. Those with examples are saved as ``analysis_<cutoff>``.
    """
    moments = _station_year_moments(
        read_table(spark, data_dir, "measurements"),
        read_table(spark, data_dir, "stations"),
    )
    before_cutoff = moments.withColumn("cutoff", explode(lit(list(cutoffs)))).where(
        "year < cutoff"
    )
    cutoff_stats = [
        row.asDict()
        for row in merge_moments(before_cutoff, ["cutoff", "feature"]).collect()
    ]

    run = new_run(spark, output)
    transform_names = []
    rows = []
    for cutoff in cutoffs:
        transform = Transform.from_records(
            row for row in cutoff_stats if row["cutoff"] == cutoff
        )
        if transform.moments:
            transform_names.append(f"{ANALYSIS}_{cutoff}")
            run.write_transform(transform_names[-1], transform)
        for name in WEATHER_FEATURES.names:
            rows.append((cutoff, name, *transform.moments.get(name, (0, None, None))))
    run.finish({"modes": transform_names})
    return create_small_dataframe(spark, rows, f"cutoff int, {STATISTICS_DDL}")


def apply_stored_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale new examples with the latest stored transform, without refitting.

    Nulls, NaNs and infinities pass through unchanged.
    """
    run = Archive(spark, data_dir).latest_fitted_run()
    examples = read_table(spark, data_dir, "examples").withColumn("run", lit(run.name))
    transform = run.transform(ANALYSIS, WEATHER_FEATURES)
    return transform.apply(examples, WEATHER_FEATURES, "example_id", "run")


def per_column_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a schema of integer, string and float features, only some of which are scaled."""
    schema = DatasetSpec.load(BUNDLED_CONFIG_DIR / "mixed_kinds.json").schema
    examples = read_table(spark, data_dir, "examples")
    validator = Validator(schema)
    return _fit_on_analysis(examples, validator).apply(
        validator.accepted(examples), schema
    )


def scaled_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the scaled features between the analysis split and the held-out splits.

    Without drift, ``z_mean`` is near 0, ``z_variance`` is near 1, and ``beyond_three`` is small.
    """
    examples = read_table(spark, data_dir, "examples")
    validator = Validator(WEATHER_FEATURES)
    transform = _fit_on_analysis(examples, validator)

    def build_drift_aggregates(feature: Feature, value: Column) -> list[Column]:
        z_score = transform.scale_of(feature).standardize(value)
        return [
            *moment_aggregates(z_score),
            count_if(F.abs(z_score) > 3).alias("outliers"),
        ]

    modes = [VALIDATION, TESTING]
    held_out = validator.accepted(with_mode_bitmask(examples, modes))
    partial_aggs = aggregate_features(
        held_out, WEATHER_FEATURES.features, build_drift_aggregates, ["mode_set"]
    )
    outlier_count = F.sum("outliers").alias("beyond_three")
    pooled = merge_moments(
        explode_modes(partial_aggs.where("n > 0"), modes),
        ["mode", "feature"],
        outlier_count,
    )
    return pooled.withColumnsRenamed({"mean": "z_mean", "variance": "z_variance"})
