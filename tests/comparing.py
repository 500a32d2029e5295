"""Comparing a DataFrame with what DuckDB makes of the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seqloom.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as database:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                database.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(database.sql(sql))


def _sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return (1, len(value), tuple(map(_sort_key, value)))
    if value is None or value != value:
        return (0, value is None)
    return (1, round(value, 3) if isinstance(value, float) else value)


def _sort_canonically(table: pa.Table) -> pa.Table:
    """Sorted by the exact columns if they tell rows apart, and otherwise by all columns."""
    exact = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    if exact and table.group_by(exact).aggregate([]).num_rows == table.num_rows:
        return table.sort_by([(name, "ascending") for name in exact])
    keys = [tuple(map(_sort_key, row.values())) for row in table.to_pylist()]
    return table.take(
        pa.array(sorted(range(len(keys)), key=keys.__getitem__), pa.int64())
    )


def _assert_same_column(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        lengths = pc.list_value_length(actual), pc.list_value_length(expected)
        _assert_same_column(*lengths, f"lengths of {name}")
        _assert_same_column(pc.list_flatten(actual), pc.list_flatten(expected), name)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        tolerance = 3e-7 if pa.types.is_float32(actual.type) else 1e-9
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=1e-10, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Same columns, types and rows in any order; floats may differ in their last digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        _assert_same_column(actual[name], expected[name], name)


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """The given columns, or all, sorted."""
    chosen = rows.select(*(columns or rows.columns))
    return [tuple(row) for row in chosen.orderBy(*chosen.columns).collect()]


def rank_correlation(first: list, second: list) -> float:
    return pd.Series(first).rank().corr(pd.Series(second).rank())
