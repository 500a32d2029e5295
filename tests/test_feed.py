"""Tests for padded and sparse batching, and the feed that builds batches from a stored run."""

from collections import defaultdict
from dataclasses import replace
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from seqloom.errors import ConfigError, SchemaError, TransformError
from seqloom.jobs.feed import Feed, create_dataset
from seqloom.jobs.writer import DatasetWriter, write_run
from seqloom.operators import batching
from seqloom.operators.scaling import Transform
from seqloom.plans import batches, scaling
from seqloom.plans.datasets import measurements_to_test_batches, mode_datasets_job
from seqloom.plans.datasets_sql import SCALED_TEST_EXAMPLES
from seqloom.plans.defaults import dataset_spec, feed_config
from seqloom.plans.serialized import record_file_batches
from seqloom.schema import WEATHER_FEATURES, Feature, FeatureSchema
from seqloom.session import create_small_dataframe
from seqloom.sources.runs import FILE_FORMATS, RunFolder
from seqloom.sources.tables import read_table
from tests.comparing import (
    assert_same_rows,
    rank_correlation,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.lanes import reference_interleave
from tests.tables import (
    RUN,
    make_example,
    get_data_dir,
    make_record,
    read_rows,
    transform,
    write_tables,
)
from tests.wire import frame, serialize

NUMERIC_SCHEMA = FeatureSchema((Feature("size"), Feature("x", sequential=True)))
TEXT_SCHEMA = FeatureSchema((Feature("x", "string", sequential=True),))


@pytest.fixture
def batched(spark):
    rows = [(0, 2, [1, -1]), (1, 3, [2, 3, 4]), (2, 0, [])]
    return batching.assign_batches(
        create_small_dataframe(spark, rows, f"position bigint, {NUMERIC_SCHEMA.ddl}"), 2
    )


def latest_records(data_dir, mode, table="records"):
    records = read_rows(data_dir, table)
    latest_run = max(row["run"] for row in records)
    selected = [
        row for row in records if (row["run"], row["mode"]) == (latest_run, mode)
    ]
    return sorted(selected, key=itemgetter("file_name", "file_pos", "record_id"))


def collect_verified_epochs(batches_df, records):
    """Assert that each epoch holds the records in padded batches and return its rows in order."""
    records_by_id = {row["record_id"]: row for row in records}
    epochs = defaultdict(list)
    for row in sorted(
        collect_dicts(batches_df), key=itemgetter("epoch", "batch", "slot")
    ):
        epochs[row["epoch"]].append(records_by_id[row["record_id"]] | row)
    assert list(epochs) == [0, 1]
    for rows in epochs.values():
        assert sorted(row["record_id"] for row in rows) == sorted(records_by_id)
        for position, row in enumerate(rows):
            assert (row["batch"], row["slot"]) == divmod(position, 128)
            batch = [
                records_by_id[other["record_id"]]
                for other in rows[position - row["slot"] :][:128]
            ]
            padded = dict(records_by_id[row["record_id"]])
            for name in ("duration", "temperature"):
                width = max(len(other[name]) for other in batch)
                padded[name] = (padded[name] + [0.0] * width)[:width]
            assert repr(row | padded) == repr(row)
    return list(epochs.values())


def test_sparse_entries_keep_padding_and_drop_sentinel_values(batched):
    entries_df = batching.sparse_entries(
        batching.pad_batches(batched, NUMERIC_SCHEMA), NUMERIC_SCHEMA.sequential
    )
    expected = [(0, 0, 1), (0, 2, 0), (1, 0, 2), (1, 1, 3), (1, 2, 4)]
    assert collect_sorted_tuples(entries_df, "slot", "step", "value") == expected


def test_exploded_elements_omit_padding_and_keep_all_values(batched):
    elements_df = batching.explode_list_elements(
        batching.with_batch_shapes(batched, NUMERIC_SCHEMA), NUMERIC_SCHEMA.sequential
    )
    expected = [(0, 0, 1), (0, 1, -1), (1, 0, 2), (1, 1, 3), (1, 2, 4)]
    assert collect_sorted_tuples(elements_df, "slot", "step", "value") == expected


def test_batches_round_trip_through_sparse_format(batched):
    sparse_df = batching.to_sparse_batches(
        batching.pad_batches(batched, NUMERIC_SCHEMA), NUMERIC_SCHEMA
    )
    assert collect_sorted_tuples(sparse_df) == [
        (0, [2, 3], ([0, 0, 1, 1, 1], [0, 2, 0, 1, 2], [1, 0, 2, 3, 4], [2, 3])),
        (1, [0], ([], [], [], [1, 0])),
    ]
    dense_df = batching.to_dense_batches(sparse_df, NUMERIC_SCHEMA)
    assert collect_sorted_tuples(dense_df, "batch", "x") == [
        (0, [[1, -1, 0], [2, 3, 4]]),
        (1, [[]]),
    ]


def test_string_features_are_padded_with_empty_strings(spark):
    rows = [(0, 0, ["-1", "a"]), (0, 1, ["b"])]
    batched_df = create_small_dataframe(
        spark, rows, f"batch int, slot int, {TEXT_SCHEMA.ddl}"
    )
    padded_df = batching.pad_batches(batched_df, TEXT_SCHEMA)
    matrix = batching.to_sparse_batches(padded_df, TEXT_SCHEMA).first().x
    assert matrix == ([0, 1, 1], [1, 0, 1], ["a", "b", ""], [2, 2])
    with pytest.raises(SchemaError, match="numeric"):
        batching.assemble_inputs(padded_df, TEXT_SCHEMA)


def test_model_inputs_are_sorted_by_feature_name(spark):
    sequence_features = Feature("z", sequential=True), Feature(
        "y", "int64", sequential=True
    )
    schema = FeatureSchema((Feature("b"), Feature("a"), *sequence_features))
    rows = [(0, 0, 1, 2, [-1], [4]), (0, 1, 5, 6, [], [])]
    batched_df = create_small_dataframe(
        spark, rows, f"batch int, slot int, {schema.ddl}"
    )
    assert collect_sorted_tuples(
        batching.assemble_inputs(batching.with_batch_shapes(batched_df, schema), schema)
    ) == [
        (0, 0, [2, 1], [[4, -1]], 1),
        (0, 1, [6, 5], [[0, 0]], 0),
    ]


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_training_records_are_reshuffled_each_epoch(
    spark, folder, many_tasks, request, tables
):
    data_dir = request.getfixturevalue(tables)
    records = latest_records(data_dir, "training")
    positions = {row["record_id"]: position for position, row in enumerate(records)}
    epochs = collect_verified_epochs(
        batches.training_batches(spark, data_dir, folder.path), records
    )
    first, second = ([positions[row["record_id"]] for row in rows] for rows in epochs)
    for pair in [(first, second), (first, sorted(first)), (second, sorted(first))]:
        assert abs(rank_correlation(*pair)) < 0.3
    restored_dirs = {file.parent for file in Path(folder.path).rglob("part-*")}
    assert restored_dirs == {
        Path(folder.path, records[0]["run"], "training", "examples")
    }


@pytest.mark.parametrize(
    "job, table, tables",
    [
        (batches.validation_batches, "records", "data_dir"),
        (batches.validation_batches, "records", "rough_dir"),
        (batches.refilled_validation_batches, "scattered_records", "data_dir"),
    ],
)
def test_validation_interleaves_shuffled_files(
    spark, many_tasks, request, job, table, tables
):
    data_dir = request.getfixturevalue(tables)
    records = latest_records(data_dir, "validation", table)
    file_orders = [sorted({row["file_name"] for row in records})]
    for rows in collect_verified_epochs(job(spark, data_dir), records):
        input_rows = sorted(rows, key=itemgetter("file_rank", "file_pos", "record_id"))
        for row, (record_id, lane) in zip(
            rows, reference_interleave(input_rows, 100), strict=True
        ):
            assert (row["record_id"], row.get("lane", lane)) == (record_id, lane)
        ranks, files = zip(
            *sorted({(row["file_rank"], row["file_name"]) for row in rows})
        )
        assert list(ranks) == list(range(len(file_orders[0])))
        assert list(files) not in file_orders
        file_orders.append(list(files))


@pytest.mark.parametrize("job", [batches.training_batches, batches.validation_batches])
def test_batches_are_independent_of_input_row_order(spark, rough_dir, tmp_path, job):
    reversed_dir = write_tables(tmp_path, records=read_rows(rough_dir, "records")[::-1])
    columns = "epoch", "record_id", "batch", "slot"
    assert collect_sorted_tuples(
        job(spark, reversed_dir), *columns
    ) == collect_sorted_tuples(job(spark, rough_dir), *columns)


@pytest.mark.parametrize("mode", ["training", "validation"])
def test_single_sparse_epoch_matches_order_in_multi_epoch_feed(spark, data_dir, mode):
    feed = batches.archive_feed(spark, data_dir)
    expected = collect_sorted_tuples(
        feed.batches(mode).where("epoch = 1"), "batch", "slot", "record_id"
    )
    single_epoch = collect_sorted_tuples(
        feed.sparse_batches(mode, range(1, 2)), "batch", "record_id"
    )
    assert [
        (batch, *slot) for batch, ids in single_epoch for slot in enumerate(ids)
    ] == expected


def test_densified_sparse_training_batches_match_padded_batches(spark, rough_dir):
    dense_rows = []
    for batch in collect_dicts(batches.sparse_training_batches(spark, rough_dir)):
        for name in ("duration", "temperature"):
            matrix = np.full(batch[f"{name}_shape"], -1.0)
            matrix[batch[f"{name}_slots"], batch[f"{name}_steps"]] = batch[
                f"{name}_values"
            ]
            assert -1 not in batch[f"{name}_values"]
            batch[name] = matrix.tolist()
        dense_rows += [
            batch
            | {name: batch[name][slot] for name in batches.ARCHIVE_SCHEMA.types}
            | {"slot": slot}
            for slot in range(len(batch["record_id"]))
        ]
    padded = batches.training_batches(spark, rough_dir).toArrow()
    assert_same_rows(pa.Table.from_pylist(dense_rows, padded.schema), padded)


def test_stage_config_determines_read_order(spark, tmp_path):
    locations = [("a", 0), ("b", 0), ("b", 1), ("b", 2), ("b", 3), ("c", 0)]
    records = [
        make_record(n, [], file_name=name, file_pos=pos)
        for n, (name, pos) in enumerate(locations)
    ]
    feed = batches.archive_feed(spark, write_tables(tmp_path, records=records))
    unshuffled_feed = feed.with_stages(
        "training", shuffle_files=False, shuffle_records=False, epochs=None
    )

    def get_read_order(**stages):
        batches_df = unshuffled_feed.with_stages("training", **stages).batches(
            "training"
        )
        return [
            record_id
            for _, record_id in collect_sorted_tuples(batches_df, "slot", "record_id")
        ]

    assert get_read_order(interleave=None) == [0, 1, 2, 3, 4, 5]
    assert get_read_order(interleave=3) == [0, 1, 5, 2, 3, 4]
    assert get_read_order(interleave=2) == [0, 1, 2, 5, 3, 4]
    with pytest.raises(ConfigError, match="cannot be read for 2 epochs"):
        unshuffled_feed.batches("training", 2)
    with pytest.raises(ConfigError, match="unknown mode"):
        unshuffled_feed.batches("tuning")


def test_misaligned_record_is_dropped_between_interleaving_and_batching(
    spark, tmp_path
):
    record_specs = [("a", 0, [0, 1]), ("a", 1, [0]), ("b", 0, [0])]
    records = [
        make_record(
            record_id,
            [1.0],
            "validation",
            file_name=name,
            file_pos=pos,
            duration=duration,
        )
        for record_id, (name, pos, duration) in enumerate(record_specs)
    ]
    inputs_df = batches.model_inputs(spark, write_tables(tmp_path, records=records))
    assert collect_sorted_tuples(inputs_df, "slot", "record_id") == [(0, 2), (1, 1)]


def test_infinite_repeat_requires_epoch_count(spark, tmp_path):
    feed = batches.archive_feed(
        spark, write_tables(tmp_path, records=[make_record(0, [1.0])])
    )
    repeating_feed = feed.with_stages("training", epochs=None, endless=True)
    with pytest.raises(ConfigError, match="repeats without a count"):
        repeating_feed.batches("training")
    assert repeating_feed.batches("training", 3).count() == 3


def test_incomplete_transform_raises_even_if_schema_declares_no_transforms(
    spark, tmp_path, folder
):
    unscaled_schema = FeatureSchema(
        tuple(replace(f, transform=None) for f in WEATHER_FEATURES)
    )
    written_run = DatasetWriter(dataset_spec(), RunFolder(folder)).run
    written_run.write_transform("analysis", Transform.from_records(transform()[:3]))
    data_dir = write_tables(
        tmp_path, records=[make_record(0, [30.0])], transforms=transform()[:3]
    )
    for run in (written_run, batches.archive_feed(spark, data_dir).run):
        with pytest.raises(TransformError, match="no values for temperature"):
            Feed(replace(feed_config(), schema=unscaled_schema), run).transform(
                "testing"
            )


def test_latest_run_skips_transform_only_runs(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path, examples=[make_example(0, [1.0, 3.0])])
    mode_datasets_job(spark, data_dir, folder.path)
    scaling.zscore_fit(spark, data_dir, folder.path)
    feed = Feed.of_latest_run(spark, feed_config(folder))
    assert collect_sorted_tuples(feed.records("training"), "temperature") == [
        ([-1, 1],)
    ]


def test_record_files_are_read_once_and_batches_match_reference(
    spark, data_dir, folder
):
    result = record_file_batches(spark, data_dir, folder.path)
    files = {
        path: path.read_bytes()
        for path in Path(folder.path).glob("*/*/examples/part-*")
    }
    for path in files:
        path.write_text("made up, so that reading it again would fail")
    result = sorted(collect_dicts(result), key=itemgetter("batch", "slot"))
    feature_stats = {
        (r["run"], r["name"], r["feature"]): r
        for r in read_rows(data_dir, "transforms")
    }

    def get_expected_values(row, name):
        stats = feature_stats[row["run"], "analysis", name]
        values = np.array(row[name], float)
        scaled = (values - stats["mean"]) / (stats["variance"] ** 0.5 or 1)
        return (scaled if row["mode"] == "testing" else values).astype(np.float32)

    for mode in ("training", "validation", "testing"):
        records_by_id = {
            r["record_id"]: r
            for r in latest_records(data_dir, mode, "scattered_records")
        }
        expected_files = defaultdict(bytes)
        for record_id, row in records_by_id.items():
            float_features = [
                (name, "floats", np.ravel(row[name])) for name in WEATHER_FEATURES.names
            ]
            path = Path(folder.path, row["run"], mode, "examples", row["file_name"])
            expected_files[path] += frame(
                serialize(("record_id", "integers", [record_id]), *float_features)
            )
        assert len(expected_files) > 100 and expected_files.items() <= files.items()

        for name in ("duration", "temperature"):
            rows = [
                row for row in result if (row["mode"], row["feature"]) == (mode, name)
            ]
            rows = [records_by_id[row["record_id"]] | row for row in rows]
            input_rows = sorted(rows, key=itemgetter("file_rank", "file_pos"))
            order = [row["record_id"] for row in rows]
            interleaved = [
                record_id for record_id, _ in reference_interleave(input_rows, 100)
            ]
            assert sorted(order) == sorted(records_by_id) and (
                order == interleaved
            ) == (mode != "training")
            assert ([r["record_id"] for r in input_rows] == list(records_by_id)) == (
                mode == "testing"
            )
            for position, row in enumerate(rows):
                assert (row["batch"], row["slot"]) == divmod(position, 128)
                assert row["width"] == max(
                    len(r[name]) for r in rows[position - row["slot"] :][:128]
                )
                padded = np.pad(
                    get_expected_values(row, name), (0, row["width"] - len(row[name]))
                )
                assert row["steps"] == np.flatnonzero(padded != -1).tolist()
                assert np.array_equal(
                    row["entries"], padded[padded != -1], equal_nan=True
                )
                latitude = get_expected_values(
                    records_by_id[row["record_id"]], "latitude"
                )
                assert np.array_equal(row["latitude"], latitude, equal_nan=True)


def test_feed_does_not_fall_back_to_older_run(spark, tmp_path):
    records = [make_record(0, [1.0]), make_record(1, [1.0], "testing", run="2023")]
    transforms = transform(RUN) + transform("2024")
    data_dir = write_tables(tmp_path, records=records, transforms=transforms)
    assert batches.training_batches(spark, data_dir).count() == 0
    assert batches.validation_batches(spark, data_dir).count() == 0
    with pytest.raises(TransformError, match="of run 2023"):
        batches.testing_batches(spark, data_dir)


def test_feed_uses_latest_completed_run_and_its_transform(spark, tmp_path, folder):
    for name, temperatures in {
        "fits/1": [0.0, 2.0],
        "runs/1": [0.0, 1.0],
        "runs/2": [0.0, 4.0],
    }.items():
        examples = [
            make_example(0, temperatures),
            make_example(1, [6.0], "validation,testing"),
        ]
        examples_df = read_table(
            spark, write_tables(tmp_path / name, examples=examples), "examples"
        )
        write_run(examples_df, dataset_spec(), RunFolder(folder / name))
    RunFolder(folder / "runs/3").start("still running")
    config = feed_config(folder / "runs")
    assert Feed.of_latest_run(spark, config).run.name == "2"
    for mode in ("validation", "testing"):
        assert create_dataset(spark, config, mode).first().temperature == [2]
    override_config = replace(config, transform_path=f"{folder}/fits/*")
    assert create_dataset(spark, override_config, "testing").first().temperature == [5]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_feed_infers_scaled_integer_features_from_run(spark, folder, file_format):
    features = (
        Feature("id", "string"),
        Feature("count", "int64"),
        Feature("days", "int64", True),
    )
    writer_schema = FeatureSchema((*features[:2], replace(features[2], transform="z")))
    rows = [("a", 7, [0, 2], "analysis,validation,testing")]
    run = RunFolder(folder, file_format)
    examples_df = create_small_dataframe(
        spark, rows, f"{writer_schema.ddl}, mode string"
    )
    write_run(examples_df, replace(dataset_spec(), schema=writer_schema), run)
    feed = Feed(replace(feed_config(), schema=FeatureSchema(features)), run)
    for mode in ("validation", "testing"):
        assert (
            repr(collect_sorted_tuples(feed.records(mode), *writer_schema.names))
            == "[('a', 7, [-1.0, 1.0])]"
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_measurements_are_converted_to_scaled_test_batches(spark, scale):
    actual = measurements_to_test_batches(spark, get_data_dir(scale)).toArrow()
    expected = run_sql(SCALED_TEST_EXAMPLES, get_data_dir(scale))
    assert_same_rows(actual.drop_columns(["batch", "width"]), expected)
    rows = actual.to_pylist()
    assert sorted(row["batch"] for row in rows) == [
        position // 128 for position in range(len(rows))
    ]
    for row in rows:
        lengths = (
            len(other["duration"]) for other in rows if other["batch"] == row["batch"]
        )
        assert row["width"] == max(lengths)
