"""Test jobs on small synthetic tables against hand-computed results."""

from datetime import date

import pytest

from seqloom.plans import (
    batches,
    datasets,
    forecasts,
    sequences,
    source_audits,
    splits,
    stored_runs,
)
from tests.comparing import collect_sorted_tuples
from tests.tables import (
    RUN,
    STATION,
    make_example,
    make_measurement,
    make_record,
    make_station,
    transform,
    write_tables,
)

FIRST, SECOND, SIXTH = (date(2010, 6, day) for day in (1, 2, 6))


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    measurements = [
        make_measurement("2010-06-01", 100, sflag="b"),
        make_measurement("2010-06-01", 120, sflag=None),
        *[make_measurement("2010-06-02", 130, sflag="a")] * 2,
        make_measurement("2010-06-06", 140, sflag=""),
        make_measurement("2010-06-02", 50, element="TMIN"),
        make_measurement("2010-06-04", 5, element="PRCP"),
        make_measurement("2010-06-01", 70, id="unplaced", sflag="c"),
    ]
    examples = [
        make_example(0, [1.0, 3.0, 7.0, 15.0], date=date(2017, 6, 1)),
        make_example(
            1, [2.0, 8.0], "validation,testing", date=date(2016, 6, 1), duration=[0, 3]
        ),
        make_example(2, [6.0], "validation", date=date(2018, 6, 1), id="other"),
    ]
    records = [
        make_record(0, [-1.0, 1.0], run="2021"),
        make_record(1, [0.0, 0.0, 0.0], "testing"),
        make_record(2, [4.0], "testing"),
        *(make_record(record_id, []) for record_id in range(3, 133)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        measurements=measurements,
        stations=[make_station()],
        examples=examples,
        records=records,
        transforms=transform("2021", mean=10.0, variance=4.0) + transform(),
    )


def test_multi_element_examples_are_aligned_by_date(spark, small_dir):
    expected_sequences = (
        [0, 1, 2, 2],
        [12, 13, -1, 14],
        [-1, 5, -1, -1],
        [-1, -1, 0.5, -1],
    )
    result_df = sequences.multi_element_examples(spark, small_dir)
    assert collect_sorted_tuples(result_df) == [
        (STATION, 2010, FIRST, 59, 18, *expected_sequences)
    ]


def test_builds_one_sequence_per_element(spark, small_dir):
    assert collect_sorted_tuples(
        sequences.all_element_sequences(spark, small_dir).drop("year", "date")
    ) == [
        (STATION, "PRCP", 1, [0], [0.5]),
        (STATION, "TMAX", 5, [0, 0, 1, 0, 4], [10, 12, 13, 13, 14]),
        (STATION, "TMIN", 1, [0], [5]),
        ("unplaced", "TMAX", 1, [0], [7]),
    ]


def test_duplicate_readings_are_not_conflicts(spark, small_dir):
    assert collect_sorted_tuples(
        source_audits.conflicting_readings(spark, small_dir)
    ) == [
        (STATION, FIRST, 2, 2, 10, 12, True),
        (STATION, SECOND, 2, 1, 13, 13, False),
    ]


def test_coverage_counts_distinct_days(spark, small_dir):
    result_df = source_audits.sequence_coverage(spark, small_dir)
    assert collect_sorted_tuples(result_df) == [
        (STATION, 2010, 5, 3, FIRST, SIXTH, 3 / 92, 4, 2)
    ]


def test_text_batches_pad_flags_and_drop_nulls(spark, small_dir):
    assert collect_sorted_tuples(batches.text_sequence_batches(spark, small_dir)) == [
        (STATION, 2010, 0, 0, 5, [1, 2, 3, 4], ["b", "a", "a", ""]),
        ("unplaced", 2010, 0, 1, 5, [0, 1, 2, 3, 4], ["c", "", "", "", ""]),
    ]


def test_leakage_audit_reports_only_leaking_station(spark, small_dir):
    result_df = splits.split_leakage_audit(spark, small_dir)
    assert collect_sorted_tuples(result_df) == [(STATION, 1, 1, 1, True, 0, True)]


def test_station_linear_model_is_evaluated_on_held_out_data(spark, small_dir):
    (row,) = collect_sorted_tuples(forecasts.station_forecast_models(spark, small_dir))
    assert row[0] == STATION and row[1:] == pytest.approx((3, 1, 2, 1, 3))


def test_persistence_errors_by_gap(spark, small_dir):
    assert collect_sorted_tuples(forecasts.persistence_baseline(spark, small_dir)) == [
        ("testing", "later", 1, 6, 6),
        ("training", "next_day", 3, pytest.approx(28**0.5), pytest.approx(14 / 3)),
        ("validation", "later", 1, 6, 6),
    ]


def test_backtest_scales_cutoff_year_with_statistics_from_prior_years(spark, small_dir):
    result_df = datasets.backtest_datasets(spark, small_dir, cutoffs=[2017])
    assert collect_sorted_tuples(result_df, "mode", "example_id", "temperature") == [
        ("training_2017", 1, [-1, 1]),
        ("validation_2017", 0, pytest.approx([-4 / 3, -2 / 3, 2 / 3, 10 / 3])),
    ]


def test_runs_are_compared_in_original_units(spark, small_dir):
    result_df = stored_runs.run_feature_comparison(spark, small_dir).where(
        "feature = 'temperature'"
    )
    assert collect_sorted_tuples(result_df.drop("feature")) == [
        ("2021", 2, 10, 4, None, None),
        (RUN, 4, 1, 3, "2021", 10),
    ]


def test_batch_shapes_report_padding(spark, small_dir):
    result_df = batches.batch_shapes(spark, small_dir).where(
        f"feature = 'duration' AND run = '{RUN}'"
    )
    assert collect_sorted_tuples(result_df.drop("run", "feature")) == [
        ("testing", 0, 2, 3, 4, 2, 1 / 3),
        ("training", 0, 128, 0, 0, 0, None),
        ("training", 1, 2, 0, 0, 0, None),
    ]


def test_progress_accumulates_across_epochs(spark, small_dir):
    result_df = batches.training_feed_progress(spark, small_dir, epochs=2)
    assert collect_sorted_tuples(result_df) == [
        (0, 0, 128, 128),
        (0, 1, 2, 130),
        (1, 0, 128, 258),
        (1, 1, 2, 260),
    ]
