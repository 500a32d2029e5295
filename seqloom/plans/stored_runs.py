"""Jobs and reports across all archived runs, each of which has its own transform."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)

from seqloom.functions.numeric import is_finite
from seqloom.operators.joins import join_lookup
from seqloom.operators.scaling import (
    aggregate_features,
    scaling_stddev,
    moment_aggregates,
    merge_moments,
)
from seqloom.operators.splits import (
    ANALYSIS,
    DATASET_MODES,
    TESTING,
    TRAINING,
    VALIDATION,
)
from seqloom.plans.defaults import new_run
from seqloom.schema import WEATHER_FEATURES, Feature
from seqloom.sources.archive import Archive, per_run_scale

log = logging.getLogger(__name__)


def _is_stored_unscaled() -> Column:
    return col("mode") == TESTING


def _with_run_scales(archive: Archive) -> DataFrame:
    """Join records to their run's scaling parameters; ``complete`` is false if any are missing."""
    joined = join_lookup(
        archive.records, archive.scales_by_run(WEATHER_FEATURES), "run", "left"
    )
    return joined.fillna({"complete": False})


def _scale_on_read(feature: Feature) -> Column:
    return when(_is_stored_unscaled(), per_run_scale(feature).apply(feature)).otherwise(
        col(feature.name)
    )


def run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's dataset sizes and transform status, flagging those resolved as latest.

    The latest data and the latest transform may belong to different runs.
    """
    archive = Archive(spark, data_dir)
    dataset_counts = archive.records.groupBy("run").agg(
        count_distinct("mode", "file_name").alias("files"),
        *(count_if(col("mode") == mode).alias(mode) for mode in DATASET_MODES),
    )
    fitted = archive.scales_by_run(WEATHER_FEATURES).selectExpr(
        "run", "complete AS has_transform"
    )
    runs = dataset_counts.join(fitted, "run", "full").fillna(0).fillna(False)
    return runs.withColumns(
        {
            "complete": col("has_transform") & (least(*DATASET_MODES) > 0),
            "latest_data": col("run").eqNullSafe(
                archive.records.agg(F.max("run")).scalar()
            ),
            "latest_transform": col("run").eqNullSafe(
                fitted.agg(F.max("run")).scalar()
            ),
        }
    )


def transform_on_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every run's datasets in scaled form, applying the run's transform to unscaled ones.

    Unscaled datasets whose run has no complete transform are skipped, with one warning each.
    """
    records = _with_run_scales(Archive(spark, data_dir))
    is_readable = col("complete") | ~_is_stored_unscaled()
    for run, mode, count in (
        records.where(~is_readable).groupBy("run", "mode").count().collect()
    ):
        log.warning(
            "left out %s/%s (%d records): the run has no full transform",
            run,
            mode,
            count,
        )
    return records.where(is_readable).select(
        "record_id",
        "run",
        "mode",
        _is_stored_unscaled().alias("scaled_on_read"),
        *(_scale_on_read(feature).alias(feature.name) for feature in WEATHER_FEATURES),
    )


def rescale_runs_to_latest_transform(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescale all runs' scaled datasets with the latest transform and write them as one new run.

    Each value is inverse-transformed with its source run's transform, then standardized again.
    """
    archive = Archive(spark, data_dir)
    fitted_run = archive.latest_fitted_run()
    latest_transform = fitted_run.transform(ANALYSIS, WEATHER_FEATURES)

    def rescale(feature: Feature) -> Column:
        old_scale = per_run_scale(feature)
        new_scale = latest_transform.scale_of(feature)
        return feature.map(
            lambda z: new_scale.standardize(old_scale.restore(z)).cast("float")
        )

    records = _with_run_scales(archive).where("complete")
    rescaled = records.withColumns(
        {feature.name: rescale(feature) for feature in WEATHER_FEATURES}
    )
    schema = WEATHER_FEATURES.carrying(record_id="bigint", run="string")
    run = new_run(spark, output)
    modes = [TRAINING, VALIDATION]
    run.write_transform(ANALYSIS, latest_transform)
    datasets = {
        mode: schema.project(rescaled.where(col("mode") == mode)) for mode in modes
    }
    run.write_together(datasets, schema)
    run.finish({"modes": [ANALYSIS, *modes], "transform_from": fitted_run.name})
    return run.datasets(modes, schema).select("record_id", "run", "mode", *schema.names)


def run_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's feature statistics in original units, with the previous run's mean.

    Scaling is linear, so the aggregated moments are inverse-transformed instead of every value.
    """
    archive = Archive(spark, data_dir)
    stored_moments = aggregate_features(
        archive.records.withColumn("raw", _is_stored_unscaled()),
        WEATHER_FEATURES.features,
        lambda _, value: moment_aggregates(when(is_finite(value), value)),
        ["run", "raw"],
    )
    fitted_runs = archive.scales_by_run(WEATHER_FEATURES).where("complete")
    mean = col("mean").alias("shift")
    stddev = scaling_stddev(col("variance")).alias("unit")
    transforms = archive.transforms.where(col("name") == ANALYSIS)
    scales = transforms.join(fitted_runs, "run", "semi").select(
        "run", "feature", mean, stddev
    )
    unscaled_cols = {
        "mean": expr("if(raw, mean, mean * unit + shift)"),
        "variance": expr("if(raw, variance, variance * unit * unit)"),
    }
    stats = stored_moments.where("n > 0").join(scales, ["run", "feature"])
    run_window = Window.partitionBy("feature").orderBy("run")
    lag_cols = {
        f"previous_{name}": lag(name).over(run_window) for name in ("run", "mean")
    }
    return merge_moments(
        stats.withColumns(unscaled_cols), ["run", "feature"]
    ).withColumns(lag_cols)


def sentinel_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid values that collide with the missing-value sentinel or the padding value.

    Sparse batches would drop values equal to the sentinel. Unscaled sequences whose run has no
    scaling parameters for the feature cannot be fed to a model, so they are excluded.
    """

    def count_sentinels(feature: Feature) -> Column:
        size = F.size(feature.name)
        return struct(
            lit(feature.name).alias("feature"),
            (per_run_scale(feature).mean.isNotNull() | ~_is_stored_unscaled()).alias(
                "usable"
            ),
            size.alias("elements"),
            (size - F.size(array_remove(feature.name, feature.missing))).alias("lost"),
            (size - F.size(array_remove(feature.name, feature.padding))).alias("zeros"),
        )

    sequence_features = WEATHER_FEATURES.sequential
    return (
        _with_run_scales(Archive(spark, data_dir))
        .withColumns(
            {feature.name: _scale_on_read(feature) for feature in sequence_features}
        )
        .select("run", "mode", inline(array(*map(count_sentinels, sequence_features))))
        .where("usable")
        .groupBy("run", "mode", "feature")
        .agg(
            *(F.sum(name).alias(name) for name in ("elements", "lost", "zeros")),
            count_if(col("lost") > 0).alias("records_hit"),
        )
    )
