"""Tests that streaming job output is independent of micro-batch boundaries, restarts and replays."""

import math
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from seqloom.errors import TransformError
from seqloom.jobs.feed import Feed
from seqloom.operators.scaling import Transform
from seqloom.plans import streams, streams_sql
from seqloom.plans.defaults import dataset_spec, feed_config
from seqloom.session import overriding, shuffle_partitions
from seqloom.sources.location import Location
from seqloom.sources.runs import RECORDS, RunFolder
from seqloom.streaming.deliveries import SUMMARY_PARTITIONS
from seqloom.streaming.examples import append_datasets
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.tables import (
    make_example,
    make_measurement,
    read_rows,
    transform,
    write_rows,
    write_tables,
)

EXPECTED_RESULT_SQL = {
    streams.summer_readings: streams_sql.SUMMER_READINGS,
    streams.current_examples: streams_sql.CURRENT_EXAMPLES,
    streams.load_monitor: streams_sql.DAILY_LOADS,
    streams.mode_statistics: streams_sql.MODE_STATISTICS,
    streams.mode_datasets: streams_sql.APPENDED_DATASETS,
    streams.latest_revisions: streams_sql.LATEST_REVISIONS,
}


@pytest.fixture
def inbox(spark, tmp_path):
    return Location(spark, tmp_path / "inbox")


def ingest_file(job, inbox, file_index, rows):
    """Write a file to the source directory and run the job until all available input is processed."""
    write_rows(Path(inbox.path, f"{file_index}.parquet"), job.table, rows)
    job.follow(inbox).awaitTermination()


def remove_checkpoint_commit(output, batch_id):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(output.path, "_progress", "commits", name).unlink()


@pytest.mark.parametrize(
    "wire", EXPECTED_RESULT_SQL, ids=lambda job_factory: job_factory.__name__
)
def test_output_is_exactly_once_across_restarts_and_replay(
    spark, rough_dir, inbox, folder, wire
):
    rows = read_rows(rough_dir, wire(rough_dir, folder).table)
    ingest_file(wire(rough_dir, folder), inbox, 0, [])
    ingest_file(wire(rough_dir, folder), inbox, 1, rows[::2])
    remove_checkpoint_commit(folder, 1)
    ingest_file(wire(rough_dir, folder), inbox, 2, rows[1::2])
    assert_same_rows(
        wire(rough_dir, folder).result(), run_sql(EXPECTED_RESULT_SQL[wire], rough_dir)
    )


def test_statistics_update_incrementally_without_rereading_input(
    tmp_path, inbox, folder
):
    job = streams.mode_statistics(write_tables(tmp_path), folder)

    def get_temperature_stats():
        return collect_sorted_tuples(
            job.result().where("feature = 'temperature'").drop("feature")
        )

    ingest_file(job, inbox, 0, [make_example(0, [1.0, 3.0], "testing")])
    assert get_temperature_stats() == [("testing", 2, 2, 1)]
    Path(inbox.path, "0.parquet").write_text(
        "made up, so that reading it again would fail"
    )
    ingest_file(job, inbox, 1, [make_example(1, [5.0, 7.0], "validation,testing")])
    assert get_temperature_stats() == [("testing", 4, 4, 5), ("validation", 2, 6, 1)]


def test_summary_limits_state_stores_with_many_shuffle_partitions(
    spark, tmp_path, inbox, folder
):
    with overriding(spark, {"spark.sql.shuffle.partitions": "5000"}):
        ingest_file(
            streams.mode_statistics(write_tables(tmp_path), folder),
            inbox,
            0,
            [make_example(0, [])],
        )
        assert shuffle_partitions(spark) == 5000
    assert (
        len(list(Path(folder.path).glob("_progress/state/0/[0-9]*")))
        == SUMMARY_PARTITIONS
    )


def test_datasets_reuse_initial_transform_and_quarantine_invalid_examples(
    spark, tmp_path, inbox, folder
):
    first_dir = write_tables(tmp_path / "first", transforms=transform("1", mean=1.0))
    later_dir = write_tables(tmp_path / "later", transforms=transform("2", mean=100.0))
    ingest_file(
        streams.mode_datasets(first_dir, folder),
        inbox,
        0,
        [make_example(0, [2.0]), make_example(1, [None])],
    )
    job = streams.mode_datasets(later_dir, folder)
    ingest_file(
        job, inbox, 1, [make_example(2, [3.0]), make_example(3, [math.inf], "testing")]
    )
    assert collect_sorted_tuples(job.result(), "example_id", "temperature") == [
        (0, [1]),
        (2, [2]),
    ]
    rejected_df = spark.read.parquet(f"{folder}/rejected", recursiveFileLookup=True)
    assert collect_sorted_tuples(rejected_df, "example_id", "verdict") == [
        (1, "null_element"),
        (3, "not_finite"),
    ]


def test_feed_reads_record_files_appended_across_micro_batches(inbox, folder):
    spec = dataset_spec()
    run = RunFolder(folder, RECORDS)
    run.write_transform("analysis", Transform.from_records(transform()))
    job = streams.StreamJob(
        "examples", partial(append_datasets, spec=spec, run=run), None
    )
    for index in range(2):
        ingest_file(
            job, inbox, index, [make_example(index, [5.0] * (index + 1), "testing")]
        )
    config = replace(feed_config(folder.parent), file_format=RECORDS)
    batches_df = Feed.of_latest_run(folder.spark, config).batches("testing")
    assert collect_sorted_tuples(batches_df, "slot", "temperature") == [
        (0, [5, 0]),
        (1, [5, 5]),
    ]


def test_datasets_require_complete_transform(tmp_path, folder):
    with pytest.raises(TransformError, match="temperature"):
        streams.mode_datasets(
            write_tables(tmp_path, transforms=transform()[:3]), folder
        )


def test_running_monitor_counts_readings_over_a_week_old_as_late(
    tmp_path, inbox, folder
):
    job = streams.load_monitor(write_tables(tmp_path), folder)
    inbox.make_folder()
    query = job.follow(inbox, interval="0 seconds")
    try:
        for day, flag in [
            ("2015-07-03", None),
            ("2015-07-02", None),
            ("2015-06-01", ""),
        ]:
            row = make_measurement(
                day, 1, qflag=flag, loaded_at=datetime(2015, 7, 10, 23, 59)
            )
            write_rows(tmp_path / "arriving", job.table, [row])
            (tmp_path / "arriving").rename(f"{inbox}/{day}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result()) == [(date(2015, 7, 10), 3, 1, 2, 1, 8)]
