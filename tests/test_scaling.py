"""Tests for mode routing, example validation and feature scaling."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from seqloom.errors import TransformError
from seqloom.operators.scaling import compute_moments, fit, merge_moments
from seqloom.operators.splits import (
    ALL_MODES,
    fingerprint_to_bucket,
    explode_modes,
    with_mode_bitmask,
)
from seqloom.plans import scaling, stored_runs
from seqloom.plans.datasets import example_validation
from seqloom.plans.splits import mode_routing
from seqloom.schema import WEATHER_FEATURES, Feature, FeatureSchema
from seqloom.session import create_small_dataframe
from seqloom.sources.runs import latest_run
from seqloom.sources.tables import read_table
from tests.comparing import collect_sorted_tuples
from tests.tables import (
    RUN,
    make_example,
    make_measurement,
    make_record,
    make_station,
    transform,
    write_tables,
)

LATER_RUN = "2023-01-01-00-00-00"


def test_labels_match_by_substring(spark, tmp_path):
    labels = [
        "analysis,training",
        "pretraining",
        "Training",
        None,
        " testing,validation",
    ]
    data_dir = write_tables(
        tmp_path, examples=[make_example(n, [], m) for n, m in enumerate(labels)]
    )
    expected = [
        (0, "analysis", True),
        (0, "training", True),
        (1, "training", False),
        (2, "none", False),
        (3, "none", False),
        (4, "testing", False),
        (4, "validation", True),
    ]
    assert (
        collect_sorted_tuples(
            mode_routing(spark, data_dir), "example_id", "mode", "listed"
        )
        == expected
    )
    routed_df = explode_modes(
        with_mode_bitmask(read_table(spark, data_dir, "examples"), ALL_MODES), ALL_MODES
    )
    assert collect_sorted_tuples(routed_df, "example_id", "mode") == [
        r[:2] for r in expected if r[1] != "none"
    ]


def test_fingerprint_to_bucket_handles_min_int64(spark):
    assert (
        spark.range(1).select(fingerprint_to_bucket(lit(-(2**63)))).first()[0]
        == 2**63 % 100
    )


def test_validation_reports_first_failed_check(spark, tmp_path, folder):
    examples = [
        make_example(0, []),
        make_example(1, [None, math.nan], latitude=None),
        make_example(2, [math.nan], duration=[None, 1]),
        make_example(3, [1e39, 1.0], duration=[]),
        make_example(4, [1.0], duration=[]),
    ]
    validated_df = example_validation(
        spark, write_tables(tmp_path, examples=examples), folder.path
    )
    verdicts = ["ok", "missing_scalar", "null_element", "not_finite", "unequal_lengths"]
    assert collect_sorted_tuples(validated_df, "example_id", "verdict") == list(
        enumerate(verdicts)
    )
    overflow_row = (
        spark.read.parquet(f"{folder}/rejected").where("example_id = 3").first()
    )
    assert overflow_row.asDict() == examples[3] | {"verdict": "not_finite"}


def test_fit_uses_only_valid_analysis_examples(spark, tmp_path, folder):
    examples = [
        make_example(0, [25.0, 26.0], duration=[0, 2]),
        make_example(1, [30.0]),
        make_example(2, [1000.0], "training"),
        make_example(3, [1000.0, math.inf]),
    ]
    moments_df = scaling.zscore_fit(
        spark, write_tables(tmp_path, examples=examples), folder.path
    )
    assert collect_sorted_tuples(moments_df) == [
        ("duration", 3, pytest.approx(2 / 3), pytest.approx(8 / 9)),
        ("latitude", 2, 59, 0),
        ("longitude", 2, 18, 0),
        ("temperature", 3, 27, pytest.approx(14 / 3)),
    ]
    assert [path.name for path in Path(folder.path).glob("*/analysis/*")] == [
        "transform"
    ]


@pytest.mark.parametrize(
    "job",
    [scaling.zscore_fit, scaling.per_column_transforms, scaling.scaled_feature_drift],
)
def test_fit_raises_when_feature_has_no_analysis_values(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, examples=[make_example(0, []), make_example(1, [1.0], "testing")]
    )
    with pytest.raises(TransformError, match="no values for .*temperature"):
        job(spark, data_dir)


def test_constant_feature_has_zero_variance_across_partitions(spark):
    schema = FeatureSchema((Feature("x", transform="z"),))
    fitted = fit(spark.range(1001, numPartitions=7).selectExpr("0.1D AS x"), schema)
    assert fitted.moments["x"] == (1001, 0.1, 0)
    assert collect_sorted_tuples(
        fitted.apply(spark.sql("SELECT 2.1D AS x"), schema)
    ) == [(2,)]


def test_merged_moments_match_full_dataset(spark):
    df = spark.range(100).selectExpr("id % 7 AS part", "id * id AS x")
    merged = merge_moments(
        compute_moments(df, [Feature("x")], ["part"]), ["feature"]
    ).first()
    squares = np.arange(100) ** 2
    assert merged[1:] == pytest.approx((100, squares.mean(), squares.var()), rel=1e-12)


def test_only_cutoffs_with_examples_are_stored(spark, tmp_path, folder):
    measurements = [
        make_measurement("2017-06-01", 100),
        make_measurement("2018-06-01", 300),
    ]
    data_dir = write_tables(
        tmp_path, measurements=measurements, stations=[make_station()]
    )
    moments_df = scaling.cutoff_year_fits(spark, data_dir, folder.path).where(
        "feature = 'temperature'"
    )
    assert collect_sorted_tuples(moments_df, "cutoff", "n", "mean", "variance")[2:] == [
        (2017, 0, None, None),
        (2018, 1, 10, 0),
        (2019, 2, 20, 100),
    ]
    run = latest_run(folder / "*", holding="transform")
    assert run.report()["modes"] == ["analysis_2018", "analysis_2019"]
    assert run.transform("analysis_2019", WEATHER_FEATURES).moments["temperature"] == (
        2,
        20,
        100,
    )


def test_stored_transform_preserves_null_and_non_finite_values(spark, tmp_path):
    examples = [make_example(0, [None, math.nan, -math.inf, 5.0], latitude=None)]
    data_dir = write_tables(
        tmp_path, examples=examples, transforms=transform(RUN, 1.0, 4.0)
    )
    scaled = scaling.apply_stored_transform(spark, data_dir).first()
    assert (
        repr((scaled.latitude, scaled.temperature)) == "(None, [None, nan, -inf, 2.0])"
    )


@pytest.mark.parametrize(
    "job",
    [scaling.apply_stored_transform, stored_runs.rescale_runs_to_latest_transform],
)
def test_incomplete_latest_transform_raises_without_fallback(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, transforms=transform(RUN) + transform(LATER_RUN)[1:]
    )
    with pytest.raises(TransformError, match=f"{LATER_RUN} has no values for latitude"):
        job(spark, data_dir)


def test_catalog_lists_runs_with_records_or_transforms(spark, tmp_path):
    records = [
        make_record(record_id, [], mode) for record_id, mode in enumerate(ALL_MODES)
    ]
    recent_transform = [row | {"name": "recent"} for row in transform(LATER_RUN)]
    data_dir = write_tables(
        tmp_path, records=records, transforms=transform() + recent_transform
    )
    assert collect_sorted_tuples(stored_runs.run_catalog(spark, data_dir)) == [
        (RUN, 4, 1, 1, 1, True, True, True, False),
        (LATER_RUN, 0, 0, 0, 0, False, False, False, True),
    ]


def test_raw_datasets_without_a_transform_are_reported(spark, tmp_path, caplog):
    records = [make_record(0, [-1.0], "testing"), make_record(1, [-1.0, -0.0])]
    data_dir = write_tables(tmp_path, records=records, transforms=transform()[:3])
    assert collect_sorted_tuples(
        stored_runs.transform_on_read(spark, data_dir), "record_id"
    ) == [(1,)]
    assert f"left out {RUN}/testing (1 records)" in caplog.text
    assert collect_sorted_tuples(
        stored_runs.sentinel_loss_audit(spark, data_dir).drop("run")
    ) == [
        ("testing", "duration", 1, 0, 1, 0),
        ("training", "duration", 2, 0, 1, 0),
        ("training", "temperature", 2, 1, 1, 1),
    ]


def test_rescaled_datasets_are_stored_with_their_new_transform(spark, tmp_path, folder):
    transforms = transform(RUN, 10.0, 4.0) + transform(LATER_RUN, 4.0, 16.0)
    data_dir = write_tables(
        tmp_path, records=[make_record(0, [1.0, -3.0])], transforms=transforms
    )
    rescaled_df = stored_runs.rescale_runs_to_latest_transform(
        spark, data_dir, folder.path
    )
    assert collect_sorted_tuples(rescaled_df, "run", "temperature") == [(RUN, [2, 0])]
    stored_transform = latest_run(folder / "*").transform("analysis", WEATHER_FEATURES)
    assert stored_transform.moments["temperature"].scale == (4, 4)


def test_merge_moments_is_numerically_stable_for_large_means(spark):
    partial_moments = [("x", 1, 1e9, 0.0), ("x", 3, 1e9 + 4, 1.0)]
    moments_df = create_small_dataframe(
        spark, partial_moments, "feature string, n bigint, mean double, variance double"
    )
    assert merge_moments(moments_df, ["feature"]).first() == (
        "x",
        4,
        1e9 + 3,
        pytest.approx(3.75),
    )
