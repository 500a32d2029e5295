"""Tests for incremental table merges and refreshes, including idempotency and crash recovery."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from seqloom.jobs.example_table import ExampleTable
from seqloom.jobs.measurement_table import MeasurementTable
from seqloom.operators.readings import build_examples, build_station_lookup
from seqloom.plans import upkeep, upkeep_sql
from seqloom.sources import versioned_table
from seqloom.sources.location import Location
from seqloom.sources.tables import read_table
from seqloom.sources.versioned_table import VersionedTable
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.sessions import SimulatedCrash, measuring
from tests.tables import (
    STATION,
    make_measurement,
    make_revision,
    snapshot_mtimes,
    make_station,
    write_tables,
)

MEASUREMENTS = [
    make_measurement("2010-06-01", 10),
    make_measurement("2010-06-01", 11),
    make_measurement("2011-06-01", 20),
    make_measurement("2012-06-01", 30),
    make_measurement("2012-06-02", 31, id=None),
]
REVISIONS = [
    make_revision(1, "2010-06-01", 12, issued_at=datetime(2021, 2, 1)),
    make_revision(2, "2010-06-01", 13),
    make_revision(3, "2011-06-01", 21),
    make_revision(4, "2011-06-01", change="delete"),
    make_revision(5, "2012-06-01", 30),
    make_revision(6, "2013-06-01", 40),
    make_revision(7, "2012-06-02", change="delete", id=None),
    make_revision(8, "2012-06-01", change="DELETE"),
]
EXPECTED_MERGED = [(12, 1), (30, 5), (31, None), (40, 6)]
NUMBERS = "id bigint, value int"
NIGHT = "timestamp_ntz'2016-06-02'"


@pytest.fixture
def small_dir(tmp_path):
    return write_tables(tmp_path, measurements=MEASUREMENTS, revisions=REVISIONS * 2)


def crash_before_version_commit(version):
    """Return a patch that simulates a crash between writing a version's data files and committing it."""
    original_write_json = Location.write_json

    def write_or_crash(file, content):
        if file.name == f"{version:010d}.json":
            raise SimulatedCrash
        original_write_json(file, content)

    return patch.object(Location, "write_json", write_or_crash)


def numbers(spark, id_range, value):
    return spark.range(id_range.start, id_range.stop).withColumn("value", lit(value))


def test_latest_delta_wins_per_key_before_and_after_compaction(spark, folder):
    table = VersionedTable(folder, NUMBERS, ["id"], ["id % 3"])
    table.replace(numbers(spark, range(4), 0))
    old_snapshot_df = table.read()
    base_mtimes = snapshot_mtimes(folder / "data")
    table.upsert(numbers(spark, range(2, 5), 1))
    table.upsert(numbers(spark, range(3, 4), 2), 7)
    expected = [(0, 0), (1, 0), (2, 1), (3, 2), (4, 1)]
    assert (
        collect_sorted_tuples(VersionedTable(folder, NUMBERS, ["id"]).read())
        == expected
    )
    assert base_mtimes.items() < snapshot_mtimes(folder / "data").items()
    assert (table.superseded(), old_snapshot_df.count()) == ([], 4)
    table.compact()
    assert table.has_reached(7) and not table.has_reached(8)
    VersionedTable(folder, NUMBERS).remove_superseded()
    assert len(table.superseded()) == 3
    table.remove_superseded()
    assert (table.superseded(), collect_sorted_tuples(table.read())) == ([], expected)


@pytest.mark.parametrize("base_rows, deltas_left", [(100, 1), (4, 0)])
def test_deltas_are_compacted_automatically(
    spark, folder, monkeypatch, base_rows, deltas_left
):
    monkeypatch.setattr(versioned_table, "MAX_DELTAS", 2)
    table = VersionedTable(folder, NUMBERS, ["id"])
    table.replace(numbers(spark, range(base_rows), 0))
    for value in (1, 2):
        table.upsert(numbers(spark, range(value, 3), value))
    assert len(table.current().deltas) == deltas_left
    assert collect_sorted_tuples(table.read().where("id < 4")) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 0),
    ]


def test_reopened_table_keeps_original_partitioning(spark, folder):
    VersionedTable(folder, "id bigint", ["id"], ["id % 3"]).replace(spark.range(6))
    reopened = VersionedTable(folder, "id bigint", ["id"], ["id"])
    updates_df = spark.range(4, 8)
    assert collect_sorted_tuples(reopened.lookup(updates_df)) == [(4,), (5,)]
    reopened.upsert(updates_df)
    assert collect_sorted_tuples(reopened.read()) == collect_sorted_tuples(
        spark.range(8)
    )


def test_merge_writes_only_revised_rows_and_is_idempotent(spark, data_dir, folder):
    revisions_df = (
        read_table(spark, data_dir, "revisions")
        .orderBy(F.hash("revision_id"))
        .limit(100)
    )
    table = MeasurementTable(folder)

    def count_rows_on_disk():
        return spark.read.parquet(f"{folder}/data", recursiveFileLookup=True).count()

    table.create(read_table(spark, data_dir, "measurements"))
    initial_count = count_rows_on_disk()
    table.merge(revisions_df)
    merged_count = count_rows_on_disk()
    table.merge(revisions_df)
    assert initial_count < merged_count == count_rows_on_disk() <= initial_count + 100


def test_replace_does_not_sort_or_shuffle(spark, folder):
    table = VersionedTable(folder, NUMBERS, ["id"], ["id % 13"])
    with measuring(spark) as metrics:
        table.replace(numbers(spark, range(1000), 0))
    assert (metrics["memory"], metrics["shuffled_rows"]) == (0, 0)
    assert_same_rows(table.read(), numbers(spark, range(1000), 0))


@pytest.mark.parametrize("changes", [1000, 110_000])
def test_read_shuffles_few_unchanged_rows(spark, folder, many_tasks, changes):
    table = VersionedTable(folder, NUMBERS, ["id"])
    num_rows = 2_000_000
    table.replace(numbers(spark, range(num_rows), 0))
    table.upsert(numbers(spark, range(changes), 1))
    with measuring(spark) as metrics:
        counts = dict(table.read().groupBy("value").count().collect())
    assert counts == {0: num_rows - changes, 1: changes}
    assert metrics["shuffled_rows"] < 4 * changes


@pytest.mark.parametrize("keys_per_word", [1, 1000], ids=["sparse", "overfull"])
def test_changed_key_filter_does_not_drop_rows(
    spark, folder, monkeypatch, keys_per_word
):
    monkeypatch.setattr("seqloom.operators.joins.BROADCAST_KEYS", 0)
    monkeypatch.setattr("seqloom.operators.joins.KEYS_PER_WORD", keys_per_word)
    table = VersionedTable(folder, "value int, id bigint, kind string", ["kind", "id"])
    key_exprs = "nullif(id % 9000, 3) AS id", "nullif(string(id % 5), '4') AS kind"
    base_df = spark.range(18_000).selectExpr("0 AS value", *key_exprs)
    changed_keys_df = spark.range(0, 12_000, 2).selectExpr(
        "id", "string(id % 5) AS kind"
    )
    table.replace(base_df)
    for value in (1, 2):
        updates_df = changed_keys_df.withColumn("value", lit(value))
        table.upsert(updates_df)
    expected_df = updates_df.unionByName(
        base_df.join(changed_keys_df, table.key, "anti")
    )
    assert_same_rows(table.read(), expected_df.select(*base_df.columns))


def test_uncommitted_version_is_not_visible_or_eligible_for_cleanup(spark, folder):
    table = VersionedTable(folder, "id bigint")
    table.replace(spark.range(1))
    with crash_before_version_commit(2), pytest.raises(SimulatedCrash):
        table.replace(spark.range(5))
    assert (table.read().count(), table.superseded()) == (1, [])


def test_merge_applies_latest_issued_revision_and_quarantines_invalid_revisions(
    spark, small_dir, folder
):
    for _ in range(2):
        merged_df = upkeep.merge_revisions(spark, small_dir, folder.path)
        assert (
            collect_sorted_tuples(merged_df, "value", "revision_id") == EXPECTED_MERGED
        )
    quarantined_df = spark.read.parquet(
        f"{folder}/quarantine", recursiveFileLookup=True
    )
    expected_faults = [(7, "incomplete_key"), (8, "unknown_change")]
    assert (
        collect_sorted_tuples(quarantined_df, "revision_id", "fault") == expected_faults
    )


def test_later_merge_ignores_stale_revisions(spark, small_dir, folder):
    table = MeasurementTable(folder)
    revisions_df = read_table(spark, small_dir, "revisions")
    table.create(read_table(spark, small_dir, "measurements"))
    table.merge(revisions_df.where("revision_id NOT IN (2, 3)"))
    table.merge(revisions_df.where("revision_id IN (2, 3)"))
    assert (
        collect_sorted_tuples(table.read(), "value", "revision_id") == EXPECTED_MERGED
    )


def test_revised_examples_excludes_no_op_revisions(spark, small_dir):
    assert collect_sorted_tuples(upkeep.revised_examples(spark, small_dir)) == [
        (STATION, 2010, 2, 1, [0], [1.2]),
        (STATION, 2011, 1, 0, [], []),
        (STATION, 2013, 0, 1, [0], [4]),
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (upkeep.merge_revisions, upkeep_sql.MERGED_MEASUREMENTS),
        (upkeep.refresh_examples_late_rows, upkeep_sql.REFRESHED_EXAMPLES),
    ],
    ids=["merge", "refresh"],
)
def test_job_recovers_from_crash_and_is_idempotent(spark, rough_dir, folder, job, sql):
    with crash_before_version_commit(2), pytest.raises(SimulatedCrash):
        job(spark, rough_dir, folder.path)
    for _ in range(2):
        assert_same_rows(job(spark, rough_dir, folder.path), run_sql(sql, rough_dir))


def test_late_reading_is_merged_in_order_without_rewriting_other_years(
    spark, tmp_path, folder
):
    late_row = make_measurement("2010-06-03", 20, loaded_at=datetime(2020, 1, 1))
    on_time_rows = [
        make_measurement(day, 10) for day in ("2010-06-01", "2010-06-08", "2011-06-01")
    ]
    data_dir = write_tables(
        tmp_path, measurements=[*on_time_rows, late_row], stations=[make_station()]
    )
    measurements_df = read_table(spark, data_dir, "measurements")
    table = ExampleTable(folder)
    station_lookup = build_station_lookup(read_table(spark, data_dir, "stations"))

    table.refresh(measurements_df.where("value = 10"))
    table.refresh(measurements_df)
    assert collect_sorted_tuples(
        table.read(station_lookup), "year", "duration", "temperature"
    ) == [
        (2010, [0, 2, 5], [1, 2, 1]),
        (2011, [0], [1]),
    ]
    assert table.table.current().delta_rows == 1

    mtimes_after_refresh = snapshot_mtimes(folder)
    table.refresh(measurements_df)
    assert snapshot_mtimes(folder) == mtimes_after_refresh


@pytest.mark.parametrize(
    "earlier, later",
    [
        ("shard != '2015'", "true"),
        (f"loaded_at < {NIGHT} OR loaded_at = {NIGHT} AND value = 1", "true"),
        ("value != 2", "shard != '2015' AND value != 1"),
    ],
    ids=[
        "backfilled shard",
        "one load in two refreshes",
        "withdrawn and exchanged readings",
    ],
)
def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, folder, earlier, later
):
    values_by_day = {
        "2014-06-01": [5],
        "2015-06-01": [6],
        "2016-06-01": [7],
        "2016-06-02": [1, 2],
    }
    rows = [
        make_measurement(day, value)
        for day, values in values_by_day.items()
        for value in values
    ]
    data_dir = write_tables(tmp_path, measurements=rows, stations=[make_station()])
    measurements_df, stations_df = (
        read_table(spark, data_dir, name) for name in ("measurements", "stations")
    )
    table = ExampleTable(folder)
    table.refresh(measurements_df.where(earlier))
    table.refresh(measurements_df.where(later))
    expected_df = build_examples(measurements_df.where(later), stations_df)
    assert_same_rows(table.read(build_station_lookup(stations_df)), expected_df)
    assert table.table.current().delta_rows == (1 if later == "true" else 2)


def test_late_registered_or_relocated_station_keeps_all_readings(
    spark, data_dir, folder
):
    measurements_df, stations_df = (
        read_table(spark, data_dir, name) for name in ("measurements", "stations")
    )
    table = ExampleTable(folder)
    old_stations_df = stations_df.withColumn("latitude", lit(0.0)).limit(50)
    table.refresh(measurements_df.where("shard < '2018'"))
    assert (
        table.read(build_station_lookup(old_stations_df))
        .where("latitude != 0")
        .isEmpty()
    )
    table.refresh(measurements_df)
    assert_same_rows(
        table.read(build_station_lookup(stations_df)),
        build_examples(measurements_df, stations_df),
    )


def test_counts_of_identical_readings_are_summed_across_batches(
    spark, small_dir, folder
):
    table = ExampleTable(folder)
    measurements_df = read_table(spark, small_dir, "measurements")
    for batch_id in (0, 1, 1):
        table.add_delivery(measurements_df.where("value = 20"), batch_id)
    assert collect_sorted_tuples(table.table.read(), "tallies") == [
        ([(date(2011, 6, 1), 2, 2)],)
    ]
