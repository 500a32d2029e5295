"""Tests for the forecasts, using NumPy reference implementations and held-out error."""

import math
from pathlib import Path

import numpy as np
import pytest

from seqloom.errors import TrainingError
from seqloom.models import recurrent
from seqloom.models.least_squares import LinearModel
from seqloom.models.network import TrainingSchedule
from seqloom.plans import forecasts
from seqloom.session import overriding
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.tables import (
    make_example,
    get_data_dir,
    make_record,
    read_rows,
    snapshot_mtimes,
    transform,
    write_tables,
)

TERMS = ["intercept", *forecasts.BASE_PREDICTORS]


def is_usable(row):
    values = [row["latitude"], row["longitude"], *row["duration"], *row["temperature"]]
    all_finite = all(value is not None and math.isfinite(value) for value in values)
    return all_finite and len(row["duration"]) == len(row["temperature"])


def build_design_matrix(data_dir, mode):
    """Return the design matrix, with columns in ``TERMS`` order, and the target vector."""
    samples = [
        [
            1,
            t[i - 1],
            sum(t[:i]) / i,
            row["duration"][i],
            row["latitude"],
            row["longitude"],
            t[i],
        ]
        for row in read_rows(data_dir, "examples")
        if mode in (row["mode"] or "") and is_usable(row) and (t := row["temperature"])
        for i in range(1, len(t))
    ]
    return np.array(samples)[:, :-1], np.array(samples)[:, -1]


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


@pytest.fixture(params=["data_dir", "rough_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_linear_fit_matches_numpy_least_squares(spark, tables):
    features, targets = build_design_matrix(tables, "training")
    weights = np.linalg.lstsq(features, targets)[0]
    expected_rmse = pytest.approx(rmse(features @ weights - targets))
    assert collect_sorted_tuples(
        forecasts.linear_forecast_fit(spark, tables)
    ) == sorted(
        (term, pytest.approx(weight), len(targets), expected_rmse)
        for term, weight in zip(TERMS, weights)
    )


def test_linear_fit_uses_low_variance_predictor_with_large_mean(spark, tmp_path):
    noise = np.random.default_rng(0).normal(size=(200, 3))
    examples = [
        make_example(
            n, (20 + 5 * (n % 2) + noise[n]).tolist(), latitude=50 + n % 2 / 10_000
        )
        for n in range(200)
    ]
    data_dir = write_tables(tmp_path, examples=examples)
    features, targets = build_design_matrix(data_dir, "training")
    optimal_rmse = rmse(features @ np.linalg.lstsq(features, targets)[0] - targets)
    assert forecasts.linear_forecast_fit(spark, data_dir).first().rmse == pytest.approx(
        optimal_rmse
    )


def test_fit_handles_constant_and_collinear_predictors(spark, tmp_path):
    examples = [make_example(n, [n / 3, 2 * n / 3 + 1], latitude=0.1) for n in range(5)]
    data_dir = write_tables(tmp_path, examples=examples)
    features, targets = build_design_matrix(data_dir, "training")
    weights_by_term = dict(
        collect_sorted_tuples(
            forecasts.linear_forecast_fit(spark, data_dir), "term", "weight"
        )
    )
    assert features @ [weights_by_term[term] for term in TERMS] == pytest.approx(
        targets
    )
    *_, (_, weights, _, validation_rmse) = collect_sorted_tuples(
        forecasts.epoch_trained_forecast(spark, data_dir)
    )
    assert features @ weights == pytest.approx(targets)
    assert validation_rmse is None


@pytest.mark.parametrize(
    "job", [forecasts.linear_forecast_fit, forecasts.next_temperature_forecast]
)
def test_fit_raises_without_training_samples(spark, tmp_path, job):
    examples = [
        make_example(0, [1.0]),
        make_example(1, [1.0, 2.0], duration=[0]),
        make_example(2, [1.0, None]),
    ]
    with pytest.raises(TrainingError):
        job(spark, write_tables(tmp_path, examples=examples))


def test_epoch_training_converges_and_reports_correct_rmse(spark, tables):
    splits = [build_design_matrix(tables, mode) for mode in ("training", "validation")]
    epochs = collect_sorted_tuples(forecasts.epoch_trained_forecast(spark, tables))
    assert [epoch for epoch, *_ in epochs] == list(range(len(epochs)))
    assert epochs[0][1] == [0] * len(TERMS)
    for _, weights, *errors in epochs:
        assert errors == pytest.approx(
            [rmse(x @ weights - y) for x, y in splits], rel=1e-9
        )
    features, targets = splits[0]
    assert epochs[-1][2] <= 1.001 * rmse(
        features @ np.linalg.lstsq(features, targets)[0] - targets
    )


def test_training_resumes_from_latest_checkpoint(spark, rough_dir, folder):
    assert (
        forecasts.epoch_trained_forecast(spark, rough_dir, folder.path, 2).count() == 3
    )
    mtimes_before = snapshot_mtimes(folder)
    resumed = collect_sorted_tuples(
        forecasts.epoch_trained_forecast(spark, rough_dir, folder.path)
    )
    assert mtimes_before.items() < snapshot_mtimes(folder).items()
    assert resumed == collect_sorted_tuples(
        forecasts.epoch_trained_forecast(spark, rough_dir)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_saved_model_beats_persistence_baseline_on_test_set(spark, folder, scale):
    rows = collect_dicts(
        forecasts.next_temperature_forecast(spark, get_data_dir(scale), folder.path)
    )
    features, targets = build_design_matrix(get_data_dir(scale), "testing")
    assert sorted(row["actual"] for row in rows) == sorted(targets)
    persistence_rmse = rmse(features[:, TERMS.index("previous")] - targets)
    assert (
        rmse([row["forecast"] - row["actual"] for row in rows])
        <= 0.96 * persistence_rmse
    )
    assert "previous" in LinearModel.load(folder / "model.json").weights


def test_forecast_does_not_leak_future_values(spark, rough_dir, tmp_path):
    def run_forecast(name, future_value):
        steps = {
            "duration": [0, 1, 1, int(future_value)],
            "temperature": [20.0, 22.0, future_value, future_value],
        }
        examples = [
            *read_rows(rough_dir, "examples"),
            make_example(-1, [], "testing") | steps,
        ]
        data_dir = write_tables(tmp_path / name, examples=examples)
        forecasts_df = forecasts.next_temperature_forecast(spark, data_dir)
        return collect_sorted_tuples(
            forecasts_df.where("example_id >= 0 OR step <= 2").drop("actual")
        )

    assert run_forecast("cold", 2.0) == run_forecast("hot", 40.0)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    padded = [rng.normal(size=shape) for shape in [(4, 2), (4, 6), (4, 6)]]
    steps = recurrent.PackedSteps.from_padded(*padded, lengths=np.array([3, 6, 0, 2]))
    weights = rng.normal(0, 0.3, len(recurrent.initial_weights(0)))

    def loss(params):
        return np.mean(recurrent.compute_errors(params, steps) ** 2)

    numerical_grad = [
        (loss(weights + d) - loss(weights - d)) / 2e-6
        for d in 1e-6 * np.eye(len(weights))
    ]
    assert len(steps.changes) == 2 + 5 + 1
    assert recurrent.compute_errors_and_gradient(weights, steps)[1] == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_weight_averaging_preserves_accuracy_after_thousands_of_steps_per_worker():
    rng = np.random.default_rng(0)
    schedule = TrainingSchedule(workers=3)
    local_steps = schedule.round_batches(3 * 4000) // 3

    def make_batch(size):
        context, duration, noise = (
            rng.normal(size=(size, width)) for width in (2, 8, 8)
        )
        return recurrent.PackedSteps.from_padded(
            context, duration, noise, np.full(size, 8)
        )

    def train_locally(weights):
        optimizer = recurrent.Adam(schedule.rate)
        for _ in range(local_steps):
            weights = weights - optimizer.step(
                recurrent.compute_errors_and_gradient(weights, make_batch(16))[1]
            )
        return weights

    averaged_weights, held_out = np.array(recurrent.initial_weights(0)), make_batch(
        2000
    )
    for _ in range(4000 // local_steps):
        worker_weights = [train_locally(averaged_weights) for _ in range(3)]
        averaged_weights = np.mean(worker_weights, axis=0)
    worker_rmses = [
        rmse(recurrent.compute_errors(weights, held_out)) for weights in worker_weights
    ]
    assert rmse(recurrent.compute_errors(averaged_weights, held_out)) <= 1.01 * max(
        worker_rmses
    )


def test_network_training_is_independent_of_shuffle_partition_count(
    spark, data_dir, many_tasks
):
    def train_and_score(num_partitions):
        with overriding(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            return forecasts.sequence_network_training(
                spark, data_dir, epochs=2
            ).toArrow()

    assert_same_rows(train_and_score("1"), train_and_score("32"))


def test_network_beats_persistence_baseline_on_full_test_set(spark, many_tasks):
    scores = collect_dicts(
        forecasts.sequence_network_training(spark, get_data_dir("sf0.1"))
    )
    records = read_rows(get_data_dir("sf0.1"), "records")
    latest_run = max(row["run"] for row in records)
    usable_records = [
        row for row in records if row["run"] == latest_run and is_usable(row)
    ]
    for score in scores:
        lengths = [
            len(row["duration"])
            for row in usable_records
            if row["mode"] == score["mode"]
        ]
        assert score["cases"] == sum(max(length - 1, 0) for length in lengths)
    validation_rmses = {
        row["epoch"]: row["rmse"] for row in scores if row["mode"] == "validation"
    }
    (test_score,) = [score for score in scores if score["mode"] == "testing"]
    assert test_score["epoch"] == min(validation_rmses, key=validation_rmses.get)
    assert test_score["rmse"] <= 0.96 * test_score["persistence_rmse"]


def test_network_training_resumes_and_skips_unusable_records(spark, tmp_path, folder):
    records = [
        make_record(0, [0.0, 1.0, 0.5]),
        make_record(1, [0.0, math.nan]),
        make_record(2, [0.0, 1.0], duration=[0, 1, 1, 1, 1]),
        make_record(3, [0.0, 0.5], "validation"),
    ]
    data_dir = write_tables(
        tmp_path, records=records, transforms=transform(variance=4.0)
    )
    forecasts.sequence_network_training(spark, data_dir, folder.path, epochs=1)
    mtimes_before = snapshot_mtimes(folder)
    scores_df = forecasts.sequence_network_training(
        spark, data_dir, folder.path, epochs=2
    )
    assert mtimes_before.items() < snapshot_mtimes(folder).items()
    assert len(list(Path(folder.path).glob("epoch-*"))) == 2
    assert collect_sorted_tuples(
        scores_df.select("mode", "cases", "persistence_rmse").distinct()
    ) == [
        ("testing", 0, None),
        ("training", 2, pytest.approx(2 * rmse([1, 0.5]))),
        ("validation", 1, 1),
    ]
