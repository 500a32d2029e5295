"""Tests for row numbering, and for read orders against pure-Python reference implementations."""

from collections import defaultdict
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from seqloom.operators import joins, ordering, reading_order
from seqloom.operators.joins import join_lookup
from seqloom.operators.ordering import with_shuffled_index, number_sorted
from seqloom.plans.batches import interleave_files, shuffle_records
from seqloom.plans.datasets import shuffled_training_shards
from seqloom.session import overriding
from seqloom.sources.tables import read_table
from seqloom.streaming.deliveries import start
from tests.comparing import rank_correlation, collect_dicts, collect_sorted_tuples
from tests.lanes import reference_interleave
from tests.sessions import fail_first_attempt
from tests.tables import read_rows, write_tables

FILE_ORDER_KEY = itemgetter("file_name", "file_pos", "record_id")


def read_datasets(data_dir):
    datasets = defaultdict(list)
    for row in sorted(read_rows(data_dir, "records"), key=FILE_ORDER_KEY):
        datasets[row["run"], row["mode"]].append(row)
    return datasets


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr("if(id % 10 = 0, 'rare', NULL) AS k", "id")


@pytest.mark.parametrize(
    "bound", [1, 1000], ids=["shuffled offsets", "broadcast offsets"]
)
def test_sorted_index_is_correct_after_task_retries(
    skewed, many_tasks, monkeypatch, bound
):
    monkeypatch.setattr(ordering, "BROADCAST_RANGES", bound)
    indexed_df = fail_first_attempt(
        number_sorted(fail_first_attempt(skewed), [desc("id")], ["k"])
    )
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY k ORDER BY id DESC) - 1"
    )
    assert collect_sorted_tuples(indexed_df) == collect_sorted_tuples(expected_df)


def test_shuffled_index_depends_on_seed_not_partitioning_or_retries(
    spark, skewed, many_tasks
):
    baseline = collect_sorted_tuples(with_shuffled_index(skewed, ["id"], 1, ["k"]))
    assert sorted(position for k, _, position in baseline if k is None) == list(
        range(2700)
    )
    retried_df = fail_first_attempt(skewed.repartition(3))
    assert (
        collect_sorted_tuples(with_shuffled_index(retried_df, ["id"], 1, ["k"]))
        == baseline
    )
    assert (
        collect_sorted_tuples(with_shuffled_index(skewed, ["id"], 2, ["k"])) != baseline
    )


@pytest.mark.parametrize(
    "number", [number_sorted, lambda *args: with_shuffled_index(*args, seed=1)]
)
def test_single_group_is_indexed_across_multiple_partitions(skewed, many_tasks, number):
    assert (
        largest_partition_fraction(number(skewed, ["id"]).where("position >= 0")) < 0.6
    )


@pytest.mark.parametrize("how, size", [("inner", 2700), ("left", 3000)])
def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, many_tasks, how, size
):
    df = spark.range(3000, numPartitions=32).selectExpr(
        "if(id % 10 = 0, id, -1) AS k", "id"
    )
    lookup_df = spark.range(-5, 0).selectExpr("id AS k", "id * 2 AS found")
    salted_df = join_lookup(df, lookup_df, "k", how, broadcast_rows=4)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        join_lookup(df, lookup_df, "k", how)
    )
    assert salted_df.count() == size
    assert largest_partition_fraction(salted_df) < 0.6


def test_streaming_join_splits_hot_key_when_lookup_is_too_large_to_salt(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(joins, "SALTED_ROWS", 1)
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "if(id % 50 = 0, id, 0) AS k", "id"
    )
    df.write.parquet(f"{folder}/inbox")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{folder}/inbox")
    joined_df = join_lookup(stream_df, df.selectExpr("id AS k"), "k", broadcast_rows=0)
    thresholds = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with overriding(
        spark, {f"spark.sql.adaptive.{name}": "64k" for name in thresholds}
    ):
        writer = joined_df.writeStream.option("path", f"{folder}/joined")
        start(writer, folder, None).awaitTermination()
    file_counts_df = (
        spark.read.parquet(f"{folder}/joined").groupBy("_metadata.file_name").count()
    )
    sizes = [size for _, size in file_counts_df.collect()]
    assert sum(sizes) == 200_000
    assert max(sizes) < 0.4 * sum(sizes)


@pytest.mark.parametrize("tables, lanes", [("data_dir", 3), ("rough_dir", 100)])
def test_interleave_files_matches_round_robin_reference(
    spark, many_tasks, request, tables, lanes
):
    data_dir = request.getfixturevalue(tables)
    assert collect_sorted_tuples(interleave_files(spark, data_dir, lanes)) == sorted(
        (record_id, *dataset_key, lane, position)
        for dataset_key, records in read_datasets(data_dir).items()
        for position, (record_id, lane) in enumerate(
            reference_interleave(records, lanes)
        )
    )


def test_file_shuffle_keeps_records_contiguous_and_ordered(spark, data_dir, many_tasks):
    latest_run = max(read_datasets(data_dir))[0]
    records_df = read_table(spark, data_dir, "records").where(col("run") == latest_run)
    ordered_df = reading_order.order_by_file(
        records_df.where("mode = 'training'"), file_seed=1
    )
    locations = [
        row[1:]
        for row in collect_sorted_tuples(
            ordered_df, "position", "file_name", "file_pos"
        )
    ]
    files = list(dict.fromkeys(name for name, _ in locations))
    assert files != sorted(files)
    assert locations == sorted(locations, key=lambda loc: (files.index(loc[0]), loc[1]))


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_every_epoch_is_a_new_permutation(spark, many_tasks, request, tables):
    data_dir = request.getfixturevalue(tables)
    shuffled = collect_dicts(shuffle_records(spark, data_dir))
    positions = {(row["record_id"], row["epoch"]): row["position"] for row in shuffled}
    assert len(positions) == len(shuffled)
    for records in read_datasets(data_dir).values():
        orders = [list(range(len(records)))]
        for epoch in range(3):
            order = [positions[row["record_id"], epoch] for row in records]
            assert sorted(order) == orders[0]
            if len(records) >= 200:
                assert all(
                    abs(rank_correlation(order, other)) < 0.3 for other in orders
                )
            orders.append(order)


def test_dataset_shuffle_is_independent_of_row_order_and_other_datasets(
    spark, data_dir, tmp_path
):
    single_dataset_dir = write_tables(
        tmp_path, records=max(read_datasets(data_dir).values(), key=len)[::-1]
    )
    assert set(collect_sorted_tuples(shuffle_records(spark, single_dataset_dir))) < set(
        collect_sorted_tuples(shuffle_records(spark, data_dir))
    )


def test_training_shards_are_balanced_shuffled_and_written_in_order(
    spark, data_dir, folder, many_tasks
):
    assignments = collect_sorted_tuples(
        shuffled_training_shards(spark, data_dir, folder.path)
    )
    examples = [
        row
        for row in read_rows(data_dir, "examples")
        if "training" in (row["mode"] or "")
    ]
    ids, shards, positions = zip(*assignments)
    assert list(ids) == sorted(row["example_id"] for row in examples)
    assert (
        max(abs(rank_correlation(ids, shards)), abs(rank_correlation(ids, positions)))
        < 0.2
    )
    written, mean_shard_size = [], len(ids) / 16
    for shard in range(16):
        files = sorted(Path(folder.path).glob(f"shard={shard}/part-*"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert abs(len(rows) - mean_shard_size) <= 6 * mean_shard_size**0.5 + 1
        assert rows[0].keys() == examples[0].keys()
        written += [
            (row["example_id"], shard, position) for position, row in enumerate(rows)
        ]
    assert sorted(written) == assignments


def test_training_shards_are_independent_of_input_row_order(spark, rough_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path, examples=read_rows(rough_dir, "examples")[::-1]
    )
    assert collect_sorted_tuples(
        shuffled_training_shards(spark, reversed_dir)
    ) == collect_sorted_tuples(shuffled_training_shards(spark, rough_dir))
