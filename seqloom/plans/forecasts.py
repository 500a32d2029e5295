"""Next-temperature forecasting: persistence baseline, linear models and a recurrent network."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from seqloom.errors import TrainingError
from seqloom.functions.numeric import is_finite
from seqloom.models.cases import (
    build_forecast_cases,
    filter_forecastable,
    with_running_means,
)
from seqloom.models.descent import train_by_epochs
from seqloom.models.least_squares import CaseSummary, LinearModel, summarize_cases
from seqloom.models.network import train_network
from seqloom.operators.splits import (
    DATASET_MODES,
    TESTING,
    TRAINING,
    VALIDATION,
    in_mode,
    explode_modes,
    with_mode_bitmask,
)
from seqloom.plans.batches import archive_feed
from seqloom.session import run_concurrently, create_small_dataframe, get_work_folder
from seqloom.sources.tables import read_table

BASE_PREDICTORS = ["previous", "earlier_mean", "duration", "latitude", "longitude"]

# Temperatures revert to the summer mean, and the effect is stronger over longer gaps.
MEAN_REVERSION_PREDICTORS = {
    "previous": "previous",
    "earlier_mean": "earlier_mean",
    "same_day_anomaly": "if(duration > 0, 0, previous - earlier_mean)",
    "fading_anomaly": "if(duration > 0, (previous - earlier_mean) / duration, 0)",
}

# Early in the season, latitude predicts better than the running mean. Trends differ by hemisphere.
SEASONAL_PREDICTORS = {
    "early": "if(duration > 0, 1 / (step + 4), 0)",
    "early_mean": "if(duration > 0, earlier_mean / (step + 4), 0)",
    "early_latitude": "if(duration > 0, abs(latitude) / (step + 4), 0)",
    "hemisphere": "if(duration > 0, latitude, 0)",
    "hemisphere_trend": "if(duration > 0, latitude * least(step, 92) / 92, 0)",
}


def _prepare_examples(examples: DataFrame, mode: str) -> DataFrame:
    split_examples = examples.where(in_mode(mode)).drop("id", "date", "mode")
    return with_running_means(filter_forecastable(split_examples))


def _build_cases(examples: DataFrame, mode: str) -> DataFrame:
    return build_forecast_cases(_prepare_examples(examples, mode))


def _training_summary(examples: DataFrame, predictors: dict[str, str]) -> CaseSummary:
    summary = summarize_cases(_build_cases(examples, TRAINING), predictors)
    if summary is None:
        raise TrainingError("no usable training example has two or more steps")
    return summary


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline, which uses the previous temperature as the forecast."""
    examples = with_mode_bitmask(
        filter_forecastable(read_table(spark, data_dir, "examples")), DATASET_MODES
    )
    error_sums = (
        build_forecast_cases(examples)
        .groupBy("mode_set", expr("least(greatest(duration, 0), 2) AS days"))
        .agg(
            count("*").alias("cases"),
            expr("sum((previous - target) * (previous - target)) AS squared"),
            expr("sum(abs(previous - target)) AS absolute"),
        )
    )
    gap_label = expr("elt(int(days) + 1, 'same_day', 'next_day', 'later') AS gap")
    return (
        explode_modes(error_sums, DATASET_MODES)
        .groupBy("mode", gap_label)
        .agg(
            F.sum("cases").alias("cases"),
            expr("sqrt(sum(squared) / sum(cases)) AS rmse"),
            expr("sum(absolute) / sum(cases) AS mae"),
        )
    )


def linear_forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear model on the training examples and return its weights."""
    examples = read_table(spark, data_dir, "examples")
    summary = _training_summary(examples, {name: name for name in BASE_PREDICTORS})
    model = summary.fit()
    terms = {"intercept": model.intercept, **model.weights}
    rows = [
        (term, weight, summary.cases, summary.rmse(model))
        for term, weight in terms.items()
    ]
    return create_small_dataframe(
        spark, rows, "term string, weight double, cases bigint, rmse double"
    )


def epoch_trained_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, max_epochs: int = 100
) -> DataFrame:
    """Train the linear model iteratively and report the validation error after each epoch.

    Rerunning with the same ``output`` resumes from the last checkpointed epoch.
    """
    examples = read_table(spark, data_dir, "examples")
    training = _prepare_examples(examples, TRAINING)
    validation = _prepare_examples(examples, VALIDATION)
    checkpoint_dir = get_work_folder(spark, "linear-epochs", output)
    history = train_by_epochs(
        training, validation, BASE_PREDICTORS, checkpoint_dir, max_epochs
    )
    return create_small_dataframe(
        spark,
        [(e.epoch, e.weights, e.training_rmse, e.validation_rmse) for e in history],
        "epoch int, weights array<double>, training_rmse double, validation_rmse double",
    )


def next_temperature_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a model on the training split, save it, and forecast every step of the testing split.

    Compares three predictor sets and selects the one with the lowest validation RMSE.
    """
    examples = read_table(spark, data_dir, "examples")
    predictors = {**MEAN_REVERSION_PREDICTORS, **SEASONAL_PREDICTORS}
    summary_jobs = [
        partial(_training_summary, examples, predictors),
        partial(summarize_cases, _build_cases(examples, VALIDATION), predictors),
    ]
    training, validation = run_concurrently(spark, summary_jobs)
    predictor_sets = (
        ["previous", "earlier_mean"],
        MEAN_REVERSION_PREDICTORS,
        predictors,
    )
    model_path = get_work_folder(spark, "forecast", output) / "model.json"
    min(
        map(training.fit, predictor_sets), key=(validation or training).rmse
    ).rounded().save(model_path)

    forecasts = _build_cases(examples, TESTING).withColumn(
        "forecast", LinearModel.load(model_path).forecast()
    )
    finite_forecast = when(is_finite("forecast"), col("forecast")).otherwise(
        col("previous")
    )
    return forecasts.select(
        "example_id",
        "step",
        col("target").alias("actual"),
        finite_forecast.alias("forecast"),
    )


def station_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lag-1 temperature regression per station and evaluate it on held-out cases.

    The coefficients and RMSE both derive from means and covariances, so a single aggregation
    with a map-side combine is enough, regardless of how many cases a station has.
    """
    split_flags = {
        "trained": in_mode(TRAINING),
        "held": in_mode(VALIDATION) | in_mode(TESTING),
    }
    examples = filter_forecastable(read_table(spark, data_dir, "examples")).withColumns(
        split_flags
    )
    cases = build_forecast_cases(examples.where("id IS NOT NULL AND (trained OR held)"))
    station_stats = cases.groupBy("id").agg(
        expr("count_if(trained) AS training_cases"),
        expr("min(previous) FILTER (WHERE trained) AS lowest"),
        expr("max(previous) FILTER (WHERE trained) AS highest"),
        expr("regr_intercept(target, previous) FILTER (WHERE trained) AS intercept"),
        expr("regr_slope(target, previous) FILTER (WHERE trained) AS slope"),
        expr("count_if(held) AS held_out_cases"),
        expr("avg(previous) FILTER (WHERE held) AS x"),
        expr("avg(target) FILTER (WHERE held) AS y"),
        expr("var_pop(previous) FILTER (WHERE held) AS xx"),
        expr("var_pop(target) FILTER (WHERE held) AS yy"),
        expr("covar_pop(previous, target) FILTER (WHERE held) AS xy"),
    )
    residual_stats = station_stats.where("lowest < highest").selectExpr(
        "*",
        "intercept + slope * x - y AS bias",
        "slope * slope * xx - 2 * slope * xy + yy AS spread",
    )
    # Residual variance this small relative to the target's is cancellation error; treat it as zero.
    rmse_expr = (
        "sqrt(bias * bias + if(spread > 1e-13 * yy, spread, 0)) AS held_out_rmse"
    )
    return residual_stats.selectExpr(
        "id", "training_cases", "intercept", "slope", "held_out_cases", rmse_expr
    )


def sequence_network_training(
    spark: SparkSession, data_dir: str, output: str | None = None, epochs: int = 4
) -> DataFrame:
    """Train a recurrent network across the cluster on the latest run's shuffled, padded batches.

    Returns a training and a validation row per epoch, plus a testing row for the best epoch.
    Errors are reported in degrees, alongside those of the persistence baseline.
    """
    feed = archive_feed(spark, data_dir)
    return train_network(
        feed, get_work_folder(spark, "network", output), epochs
    ).report(spark)
