"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from seqloom.plans import batches, scaling, sequences, splits
from seqloom.plans.catalog import BATCH_JOBS

REPORT_JOBS = [
    job for job in BATCH_JOBS.values() if "output" not in job.__annotations__
]
WRITER_JOBS = [job for job in BATCH_JOBS.values() if job not in REPORT_JOBS]


@pytest.fixture
def plan_of(spark, rough_dir, many_tasks, capsys):
    def explain_job(job):
        job(spark, rough_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def find_shuffles(plan):
    return re.findall(
        r"Arguments: (hashpartitioning|rangepartitioning|SinglePartition)(.*)", plan
    )


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda job: job.__name__)
def test_report_jobs_avoid_cross_joins_and_row_at_a_time_udfs(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(job)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(sequences.station_year_examples)
    for predicate in ("EqualTo(element,TMAX)", "IsNull(qflag)", "In(shard, [2010,"):
        assert predicate in plan
    assert not re.search("mflag|sflag|obs_time|loaded_at|elevation", plan)


def test_readings_are_preaggregated_and_station_table_is_not_broadcast(plan_of):
    plan = plan_of(sequences.station_year_examples)
    assert re.match(r"\(id\S+ year\S+ date\S+ temperature", find_shuffles(plan)[0][1])
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "job",
    [scaling.apply_stored_transform, splits.relabel_examples, splits.mode_routing],
)
def test_per_example_jobs_do_not_shuffle(plan_of, job):
    assert not find_shuffles(plan_of(job))


@pytest.mark.parametrize(
    "job",
    [batches.shuffle_records, splits.relabel_examples, splits.split_leakage_audit],
)
def test_unused_array_columns_are_pruned(plan_of, job):
    assert "temperature" not in plan_of(job)


def test_records_are_not_broadcast_even_if_their_file_is_small(
    spark, rough_dir, capsys
):
    batches.testing_batches(spark, rough_dir).explain()
    assert re.search(r"SortMergeJoin \[record_id", capsys.readouterr().out)


@pytest.mark.parametrize(
    "job", [batches.training_batches, batches.testing_batches, batches.model_inputs]
)
def test_feed_shuffles_array_columns_once(plan_of, job):
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(job))
    assert sum("temperature#" in columns for columns in exchange_inputs) == 1


def test_readings_are_partitioned_by_day_not_by_station_alone(plan_of):
    plan = plan_of(sequences.reading_gaps)
    exchanges = re.findall(r"\) Exchange\nInput(.*)\nArguments: (.*)", plan)
    partition_keys = [keys for columns, keys in exchanges if "temperature#" in columns]
    assert partition_keys and all(
        re.search("date#|_start#", keys) for keys in partition_keys
    )


@pytest.mark.parametrize("job", WRITER_JOBS, ids=lambda job: job.__name__)
def test_writer_jobs_avoid_cross_joins_and_row_at_a_time_udfs(
    plan_of, monkeypatch, spark, job
):
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(job)
    )


@pytest.mark.parametrize("job", [batches.training_batches, batches.shuffle_records])
def test_random_ordering_uses_only_hash_partitioning(plan_of, job):
    assert {partitioning for partitioning, _ in find_shuffles(plan_of(job))} == {
        "hashpartitioning"
    }
