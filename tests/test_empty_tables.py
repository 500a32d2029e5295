"""Test that jobs return no rows or raise a descriptive error when input tables are empty."""

import pytest

from seqloom.errors import RunNotFoundError, TrainingError, TransformError
from seqloom.plans.catalog import BATCH_JOBS
from tests.tables import write_tables

EXPECTED_ERRORS = {
    "preprocessing_job": TransformError,
    "mode_datasets_job": TransformError,
    "backtest_datasets": TransformError,
    "measurements_to_test_batches": TransformError,
    "event_sequence_datasets": TransformError,
    "record_file_datasets": TransformError,
    "zscore_fit": TransformError,
    "per_column_transforms": TransformError,
    "scaled_feature_drift": TransformError,
    "apply_stored_transform": RunNotFoundError,
    "rescale_runs_to_latest_transform": RunNotFoundError,
    "training_batches": RunNotFoundError,
    "validation_batches": RunNotFoundError,
    "refilled_validation_batches": RunNotFoundError,
    "record_file_batches": RunNotFoundError,
    "testing_batches": RunNotFoundError,
    "testing_batches_on_latest_transform": RunNotFoundError,
    "sparse_testing_batches": RunNotFoundError,
    "record_file_export": RunNotFoundError,
    "sequence_network_training": RunNotFoundError,
    "linear_forecast_fit": TrainingError,
    "next_temperature_forecast": TrainingError,
}

# Regardless of input, these jobs emit a row per cutoff and feature, or for the untrained epoch.
FIXED_ROW_COUNTS = {"cutoff_year_fits": 20, "epoch_trained_forecast": 1}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", EXPECTED_ERRORS)
def test_job_requiring_data_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(EXPECTED_ERRORS[name]):
        BATCH_JOBS[name](spark, empty_dir)


@pytest.mark.parametrize("name", sorted(BATCH_JOBS.keys() - EXPECTED_ERRORS.keys()))
def test_job_returns_zero_or_fixed_row_count_on_empty_input(spark, empty_dir, name):
    assert len(BATCH_JOBS[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
