"""Tests for building examples from measurements, using small, hand-verifiable inputs."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import size, spark_partition_id

from seqloom.jobs.preprocessing import select_examples
from seqloom.operators.readings import ReadingFilter, build_examples
from seqloom.operators.sequences import (
    COPIES_PER_BLOCK,
    build_sequences,
    collect_sorted,
    explode_to_steps,
    count_occurrences,
)
from seqloom.operators.splits import Split
from seqloom.plans import sequences, source_audits
from seqloom.plans.datasets import event_sequence_datasets
from seqloom.plans.defaults import preprocessing_config
from seqloom.session import create_small_dataframe
from seqloom.sources.shards import scan_shards, write_shards
from seqloom.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.sessions import measuring
from tests.tables import STATION, make_measurement, make_station, write_tables

HOLDOUT_STATION_ID = "BBB00000001"


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    measurements = [
        make_measurement("2010-06-03", 260),
        make_measurement("2010-06-01", 250),
        make_measurement("2010-06-03", 240),
        make_measurement("2010-06-03", 240),
        make_measurement("2011-07-10", 300, shard="2010"),
        make_measurement("2019-06-10", -10, id=HOLDOUT_STATION_ID),
        make_measurement("2019-08-31", 0, id=HOLDOUT_STATION_ID),
        make_measurement("2010-06-02", 1, shard="2016_old"),
        make_measurement("2010-06-02", 1, shard="2010\n"),
        make_measurement("2010-09-01", 2),
        make_measurement("2010-06-02", 3, element="TMAX "),
        make_measurement("2010-06-02", 4, qflag=""),
        make_measurement("2010-06-02", math.nan),
        make_measurement("2010-06-02", None),
        make_measurement("2010-06-02", 5, id=" aaa00000001"),
        make_measurement("2010-06-02", 6, id="CCC00000001"),
        make_measurement("2010-06-02", 7, id="DDD00000001"),
    ]
    stations = [
        make_station(latitude=60.0, longitude=1.0),
        make_station(),
        make_station(),
        make_station(latitude=-math.inf),
        make_station(HOLDOUT_STATION_ID, -10.0, 20.0),
        make_station("CCC00000001", None),
    ]
    folder = tmp_path_factory.mktemp("small")
    return write_tables(folder, measurements=measurements, stations=stations)


def test_examples_contain_only_valid_readings_sorted_by_date_and_value(
    spark, small_dir
):
    training_modes = "analysis,training"
    assert collect_sorted_tuples(sequences.station_year_examples(spark, small_dir)) == [
        (
            STATION,
            2010,
            date(2010, 6, 1),
            59,
            18,
            [0, 2, 0, 0],
            [25, 24, 24, 26],
            training_modes,
        ),
        (STATION, 2011, date(2011, 7, 10), 59, 18, [0], [30], training_modes),
        (
            HOLDOUT_STATION_ID,
            2019,
            date(2019, 6, 10),
            -10,
            20,
            [0, 82],
            [-1, 0],
            "testing",
        ),
    ]


@pytest.mark.parametrize("tables", ["small_dir", "rough_dir"])
def test_bundled_query_matches_station_year_examples(spark, folder, request, tables):
    data_dir = request.getfixturevalue(tables)
    selected_df = select_examples(spark, preprocessing_config(data_dir, folder))
    assert_same_rows(selected_df, sequences.station_year_examples(spark, data_dir))


def test_season_and_split_are_configurable(spark, small_dir):
    source_dfs = [
        read_table(spark, small_dir, name) for name in ("measurements", "stations")
    ]
    autumn_df = build_examples(
        *source_dfs, ReadingFilter(first_month=9, last_month=11), Split(2010, 100)
    )
    assert collect_sorted_tuples(autumn_df, "temperature", "mode") == [
        ([0.2], "validation")
    ]


def test_funnel_attributes_each_dropped_row_to_one_filter(spark, small_dir):
    funnel_df = source_audits.selection_funnel(spark, small_dir).where("shard = '2010'")
    expected = {
        "season": 1,
        "element": 1,
        "quality": 1,
        "value": 2,
        "station": 3,
        "kept": 5,
    }
    assert dict(collect_sorted_tuples(funnel_df, "outcome", "row_count")) == expected


def test_unmatched_station_ids_are_reported_with_reasons(spark, small_dir):
    assert collect_sorted_tuples(
        source_audits.unmatched_station_ids(spark, small_dir), "id", "reason"
    ) == [
        (" aaa00000001", "misspelt"),
        ("CCC00000001", "no_position"),
        ("DDD00000001", "unlisted"),
    ]


def test_dense_calendar_counts_readings_equal_to_missing_value_sentinel(
    spark, small_dir
):
    summer = (
        sequences.dense_season_calendar(spark, small_dir).where("year = 2019").first()
    )
    assert (summer.temperature, summer.days_present, summer.false_holes) == (
        [-1] * 91 + [0],
        2,
        1,
    )


def test_build_sequences_preserves_nulls_to_keep_arrays_aligned(spark):
    rows = [(None, date(2020, 1, 3), None, "c"), (None, date(2020, 1, 1), 1, None)]
    sequences_df = build_sequences(
        create_small_dataframe(spark, rows, "k int, day date, a int, b string"),
        ["k"],
        "day",
        "ab",
    )
    assert collect_sorted_tuples(sequences_df, "k", "duration", "a", "b") == [
        (None, [0, 2], [1, None], [None, "c"])
    ]


def test_hot_key_is_preaggregated_without_truncating_sequence(spark, many_tasks):
    num_rows = 300_000
    day_expr = "date_from_unix_date(int(id % 3)) AS day"
    df = spark.range(num_rows).selectExpr("0 AS k", day_expr, "id % 2 AS v")
    aggregated_df = collect_sorted(
        count_occurrences(df, "k", "day", "v"), ["k"], ["day", "v"]
    )
    assert aggregated_df.select(size("tallies")).first()[0] == 6
    sequence = build_sequences(df, ["k"], "day", ["v"]).first()
    assert sequence.v == ([0] * (num_rows // 6) + [1] * (num_rows // 6)) * 3
    assert [step for step, gap in enumerate(sequence.duration) if gap] == [
        num_rows // 3,
        2 * num_rows // 3,
    ]


def test_steps_are_numbered_across_blocks(spark, many_tasks):
    first_day = date(2020, 1, 1)
    second_day = date(2020, 1, 5)
    copies = 2 * COPIES_PER_BLOCK + 1
    rows = [(0, first_day, 2), (0, second_day, copies)]
    counts_df = create_small_dataframe(spark, rows, "k int, day date, copies bigint")
    steps = collect_sorted_tuples(
        explode_to_steps(counts_df, ["k"], "day", []), "step", "previous"
    )
    assert steps == list(
        enumerate([None, first_day, first_day] + [second_day] * (copies - 1))
    )


def test_single_station_year_with_distinct_values_is_numbered_across_partitions(
    spark, tmp_path, many_tasks
):
    rows = [
        make_measurement(f"2010-07-{1 + 2 * (n // 200):02d}", n + 0.5)
        for n in range(3000)
    ]
    data_dir = write_tables(
        tmp_path, measurements=rows[::-1], stations=[make_station()]
    )
    gaps_df = sequences.reading_gaps(spark, data_dir)
    assert collect_sorted_tuples(gaps_df, "step", "temperature", "duration") == [
        (n, (n + 0.5) / 10, 2 * (n > 0 and n % 200 == 0)) for n in range(3000)
    ]
    assert gaps_df.select(spark_partition_id()).distinct().count() == 4


def test_scan_prunes_out_of_range_shards(spark, small_dir, folder):
    write_shards(read_table(spark, small_dir, "measurements"), folder)
    for shard in ("2016_old", "2019"):
        Path(folder.path, f"shard={shard}", "part-x.parquet").write_text(
            "made up, not Parquet"
        )
    scan = scan_shards(folder, "201", range(9))
    assert collect_sorted_tuples(scan.rows.groupBy("shard").count()) == [("2010", 13)]
    assert scan.passed_over == ["2010\n", "2016_old", "2019"]
    assert scan_shards(folder, "199", range(10)).rows.count() == 0


def test_shards_are_written_without_sorting_or_shuffling(spark, folder):
    df = spark.range(1000).selectExpr(
        "string(id) AS id", "string(2010 + id % 10) AS shard"
    )
    with measuring(spark) as metrics:
        write_shards(df, folder)
    assert (metrics["memory"], metrics["shuffled_rows"]) == (0, 0)
    assert_same_rows(
        scan_shards(folder, "201", range(10)).rows.select("id", "shard"), df
    )


def test_writes_all_shards_when_count_exceeds_open_file_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("seqloom.session.OPEN_FILES", 3)
    df = spark.range(1000).selectExpr(
        "string(id) AS id", "string(2010 + id % 10) AS shard"
    )
    write_shards(df, folder)
    assert_same_rows(
        scan_shards(folder, "201", range(10)).rows.select("id", "shard"), df
    )


def test_event_weeks_start_on_monday_and_the_latest_is_held_out(spark, tmp_path):
    timestamps = [
        (2024, 1, 1, 0, 0, 0),
        (2024, 1, 7, 23, 59, 59),
        (2024, 1, 8, 0, 0, 0),
    ]
    events = [
        {"event_id": 0, "user_id": 1, "ts": datetime(*timestamp), "value": value}
        for timestamp, value in zip(timestamps, [3.0, 1.0, 7.0])
    ]
    assert collect_sorted_tuples(
        event_sequence_datasets(spark, write_tables(tmp_path, events=events))
    ) == [
        (1, date(2024, 1, 1), "training", [-1, 1], [1, -1]),
        (1, date(2024, 1, 8), "validation", [-1], [5]),
    ]
