"""Tests for the dataset writer, run folders, and the checkpoint folder."""

import math
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from seqloom.config import DatasetSpec, Mode
from seqloom.errors import ConfigError, RunNotFoundError, SchemaError, TransformError
from seqloom.jobs.preprocessing import run_preprocessing
from seqloom.jobs.writer import write_run
from seqloom.operators.splits import DATASET_MODES
from seqloom.plans.datasets import preprocessing_job
from seqloom.plans.datasets_sql import MODE_DATASETS
from seqloom.plans.defaults import dataset_spec, preprocessing_config
from seqloom.schema import Feature, FeatureSchema
from seqloom.session import get_checkpoint_folder, staged
from seqloom.sources.runs import RUN_NAME_FORMAT, RunFolder, latest_run, start_run
from seqloom.sources.tables import read_table
from tests.comparing import (
    assert_same_rows,
    rank_correlation,
    run_sql,
    collect_sorted_tuples,
)
from tests.sessions import SimulatedCrash, fail_first_attempt
from tests.tables import (
    make_example,
    make_measurement,
    snapshot_mtimes,
    make_station,
    write_tables,
)

SPEC = dataset_spec(example_id="bigint")


class RunCrashingOnValidation(RunFolder):
    def write_files(self, examples, schema, folder):
        super().write_files(examples, schema, folder)
        if folder.parent.name == "validation":
            raise SimulatedCrash


def make_examples_df(spark, tmp_path, *examples):
    return read_table(spark, write_tables(tmp_path, examples=examples), "examples")


def test_run_writes_transform_datasets_and_rejected_rows(spark, tmp_path, folder):
    examples = [
        make_example(0, [1.0, 3.0]),
        make_example(1, [5.0], "testing"),
        make_example(2, [math.nan]),
    ]
    run = RunFolder(folder)
    write_run(make_examples_df(spark, tmp_path, *examples), SPEC, run)
    subdirs = {
        str(path.relative_to(folder.path)) for path in Path(folder.path).glob("*/*/")
    }
    assert subdirs == {
        "analysis/transform",
        *(f"{mode}/examples" for mode in DATASET_MODES),
    }
    assert collect_sorted_tuples(run.datasets(DATASET_MODES, SPEC.schema)) == [
        ("testing", 1, 59, 18, [0], [5]),
        ("training", 0, 0, 0, [-1, 1], [-1, 1]),
    ]
    assert spark.read.parquet(f"{folder}/training/examples").columns == list(
        SPEC.schema.types
    )
    assert run.report()["rejected"] == 1
    rejected_df = spark.read.parquet(run.rejected_folder().path)
    assert collect_sorted_tuples(rejected_df, "example_id", "verdict") == [
        (2, "not_finite")
    ]


def test_each_mode_applies_its_configured_transform(spark, tmp_path, folder):
    schema = FeatureSchema(
        (Feature("duration", "int64", sequential=True, transform="z"),)
    )
    modes = (
        Mode("old"),
        Mode("new"),
        Mode("a", "old"),
        Mode("b", "new"),
        Mode("c", "identity"),
    )
    durations = {"old": [0, 2], "new": [0, 4], "a,b,c": [6], "bold": [99]}
    examples = [
        make_example(0, [], label, duration=days) for label, days in durations.items()
    ]
    spec = DatasetSpec(schema, modes, strict_labels=True)
    write_run(make_examples_df(spark, tmp_path, *examples), spec, RunFolder(folder))
    actual = [
        collect_sorted_tuples(spark.read.parquet(f"{folder}/{mode}/examples"))
        for mode in "abc"
    ]
    assert repr(actual) == "[[([5.0],)], [([2.0],)], [([6],)]]"


def test_shuffles_only_training_and_preserves_rows_on_retry(spark, data_dir, folder):
    run = RunFolder(folder)
    write_run(fail_first_attempt(read_table(spark, data_dir, "examples")), SPEC, run)
    assert_same_rows(
        run.datasets(DATASET_MODES, SPEC.schema), run_sql(MODE_DATASETS, data_dir)
    )

    def read_example_ids(mode):
        rows = collect_sorted_tuples(
            run.examples(mode, SPEC.schema), "file_name", "file_pos", "example_id"
        )
        return [example_id for _, _, example_id in rows]

    training_ids = read_example_ids("training")
    validation_ids = read_example_ids("validation")
    assert abs(rank_correlation(training_ids, sorted(training_ids))) < 0.2
    assert validation_ids == sorted(validation_ids)


def test_interrupted_run_resumes_without_rewriting_files(spark, rough_dir, folder):
    examples_df = read_table(spark, rough_dir, "examples")
    run = RunFolder(folder / "run")
    with pytest.raises(SimulatedCrash):
        write_run(examples_df, SPEC, RunCrashingOnValidation(run.location))
    with pytest.raises(RunNotFoundError):
        latest_run(folder / "*")
    with pytest.raises(RunNotFoundError):
        run.examples("validation", SPEC.schema)

    mtimes_after_crash = snapshot_mtimes(folder)
    with pytest.raises(ConfigError, match="begun with other settings"):
        write_run(examples_df, dataset_spec(), run)
    write_run(examples_df, SPEC, run)
    mtimes_after_resume = snapshot_mtimes(folder)
    assert mtimes_after_crash.items() < mtimes_after_resume.items()
    assert_same_rows(
        run.datasets(DATASET_MODES, SPEC.schema), run_sql(MODE_DATASETS, rough_dir)
    )

    write_run(examples_df, SPEC, latest_run(folder / "*"))
    assert snapshot_mtimes(folder) == mtimes_after_resume


def test_run_folder_and_job_name_share_start_timestamp(folder):
    first, second = (
        start_run(folder / RUN_NAME_FORMAT, f"job-{RUN_NAME_FORMAT}") for _ in "12"
    )
    assert first.name < second.name
    assert second.job_name() == f"job-{second.name}"


def test_start_run_does_not_overwrite_existing_folder(folder):
    start_run(folder / "fixed")
    mtimes_before = snapshot_mtimes(folder)
    with pytest.raises(FileExistsError):
        start_run(folder / "fixed")
    assert snapshot_mtimes(folder) == mtimes_before


def test_query_schema_mismatch_does_not_create_run_folder(spark, data_dir, folder):
    config = replace(
        preprocessing_config(data_dir, folder), query="SELECT * FROM {stations}"
    )
    with pytest.raises(SchemaError, match="duration, temperature"):
        run_preprocessing(spark, config)
    assert not folder.exists()


def test_preprocessing_fails_without_training_years(spark, tmp_path):
    tables = {
        "measurements": [make_measurement("2019-07-01", 10)],
        "stations": [make_station()],
    }
    with pytest.raises(TransformError, match="no values"):
        preprocessing_job(spark, write_tables(tmp_path, **tables))


def test_staged_table_uses_checkpoint_folder_and_is_deleted_on_exit(spark):
    with pytest.raises(SimulatedCrash), staged(spark.range(5)) as staged_df:
        file_uri, *_ = staged_df.inputFiles()
        assert staged_df.count() == 5
        raise SimulatedCrash
    assert get_checkpoint_folder(spark).path.removeprefix("file:") in file_uri
    assert not Path(file_uri.removeprefix("file:")).exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.configure_mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_folder(mock_spark).path == "hdfs:///shared"
