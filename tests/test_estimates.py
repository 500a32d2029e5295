"""Compare sketch estimates with exact counts on tables that exceed sketch capacity."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from seqloom.plans import estimates, estimates_sql
from seqloom.sources.tables import read_table, table_path
from tests.comparing import collect_dicts, run_sql, collect_sorted_tuples
from tests.tables import get_data_dir, make_measurement, write_tables


@pytest.fixture(params=["large", "rough"])
def tables(request, rough_dir):
    return get_data_dir("sf0.1") if request.param == "large" else rough_dir


def index_by_key(rows, *key_columns):
    indexed = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def assert_heavy_sequences_found(spark, data_dir):
    approx = index_by_key(
        collect_dicts(estimates.approx_heavy_sequences(spark, data_dir)), "id", "year"
    )
    exact = index_by_key(
        run_sql(estimates_sql.SEQUENCE_LENGTHS, data_dir).to_pylist(), "id", "year"
    )
    total = sum(row["length"] for row in exact.values())
    assert approx.keys() >= {
        key for key, row in exact.items() if row["length"] >= 0.002 * total
    }
    assert approx
    for key, row in approx.items():
        assert row["total"] == total
        assert exact[key]["length"] >= 0.001 * total
        assert abs(row["length_estimate"] - exact[key]["length"]) <= 0.0005 * total


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    rows = collect_dicts(estimates.approx_feature_quantiles(spark, tables))
    approx = index_by_key(rows, "mode", "feature", "percent")
    exact = run_sql(estimates_sql.SORTED_FEATURE_VALUES, tables).to_pylist()
    assert len(approx) == len(exact) * len(estimates.PERCENTS)
    for group in exact:
        values = np.array(group["values"])
        previous_estimate = -np.inf
        for percent in estimates.PERCENTS:
            row = approx[group["mode"], group["feature"], percent]
            assert row["n"] == len(values)
            assert row["estimate"] in values and row["estimate"] >= previous_estimate
            assert 100 * np.mean(values < row["estimate"]) <= percent + 0.5
            assert 100 * np.mean(values <= row["estimate"]) >= percent - 0.5
            previous_estimate = row["estimate"]


def test_station_counts_are_within_five_percent(spark, tables):
    approx = index_by_key(
        collect_dicts(estimates.approx_station_counts(spark, tables)),
        "shard",
        "element",
    )
    exact = index_by_key(
        run_sql(estimates_sql.STATION_COUNTS, tables).to_pylist(), "shard", "element"
    )
    assert approx.keys() == exact.keys()
    for key, row in exact.items():
        assert approx[key]["row_count"] == row["row_count"]
        for name in ("stations", "station_days"):
            assert approx[key][name] == pytest.approx(row[name], rel=0.05)


def test_duplicate_rows_change_only_row_count(spark, tmp_path):
    df = read_table(spark, get_data_dir("sf0.1"), "measurements").where(
        "shard = '2019'"
    )
    df.union(df).repartition(7).write.parquet(table_path(str(tmp_path), "measurements"))
    baseline_df = estimates.approx_station_counts(spark, get_data_dir("sf0.1")).where(
        "shard = '2019'"
    )
    result_df = estimates.approx_station_counts(spark, str(tmp_path))
    assert (
        baseline_df.where(
            col("station_days") > 2**estimates.DISTINCT_SKETCH_BITS
        ).count()
        > 0
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        baseline_df.withColumn("row_count", 2 * col("row_count"))
    )


def test_finds_heavy_hitters(spark, tables):
    assert_heavy_sequences_found(spark, tables)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    ids = [f"light {n}" for n in range(5 * estimates.TRACKED_SEQUENCES)]
    ids[::450] = [" just heavy "] * len(ids[::450])
    ids[1::1100] = ["too light"] * len(ids[1::1100])
    rows = [make_measurement("2015-07-01", 1, id=station_id) for station_id in ids]
    assert_heavy_sequences_found(spark, write_tables(tmp_path, measurements=rows))
