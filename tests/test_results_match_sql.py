"""Tests that compare the built-in jobs with independent DuckDB reference queries."""

import pytest

from seqloom.plans import batches, datasets
from seqloom.session import overriding
from tests.comparing import assert_same_rows, run_sql
from tests.stated import REFERENCE_SQL

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, data_dir, job):
    expected = run_sql(REFERENCE_SQL[job], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir), expected)


@parametrize_jobs
def test_matches_sql_on_dirty_data_with_many_partitions(
    spark, rough_dir, many_tasks, job
):
    expected = run_sql(REFERENCE_SQL[job], rough_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, rough_dir), expected)


@pytest.mark.parametrize(
    "job",
    [batches.testing_batches, datasets.mode_datasets_job],
    ids=lambda job: job.__name__,
)
def test_matches_sql_without_adaptive_execution_or_ansi_mode(spark, rough_dir, job):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
    }
    with overriding(spark, conf_overrides):
        assert_same_rows(job(spark, rough_dir), run_sql(REFERENCE_SQL[job], rough_dir))
