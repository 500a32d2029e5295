"""Array column expressions. Each runs in time linear in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_remove,
    array_repeat,
    arrays_zip,
    concat,
    date_diff,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

Distance = Callable[[Column, Column], Column]


def days_between(later: Column, earlier: Column) -> Column:
    return date_diff(later, earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Return fractional seconds elapsed, using an interval to ignore the session time zone."""
    return (later - earlier).cast("decimal(18, 6)").cast("double")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a column expression into a lambda, where it would be re-evaluated for
    every element. Binding it as a lambda argument prevents this.
    """
    return transform(array(value), func)[0]


def time_deltas(times: Column, distance: Distance = days_between) -> Column:
    """Return the difference between each time and the previous one; the first delta is zero."""

    def compute_deltas(arr: Column) -> Column:
        return transform(arr, lambda t, i: distance(t, arr[greatest(i - 1, lit(0))]))

    return _evaluate_once(times, compute_deltas)


def pad(values: Column, width: Column, padding: Column) -> Column:
    """Right-pad ``values`` with ``padding`` to ``width`` elements."""
    return concat(values, array_repeat(padding, width - size(values)))


def non_missing_values(values: Column, missing: Column) -> Column:
    """Return the elements that differ from the ``missing`` sentinel."""
    return array_remove(values, missing)


def _places(count: Column) -> Column:
    return F.slice(sequence(lit(0), count), 1, count)


def non_missing_indices(values: Column, missing: Column) -> Column:
    """Return the zero-based indices of the elements that differ from the ``missing`` sentinel."""
    indices = transform(
        values, lambda value, i: when(value == missing, -1).otherwise(i)
    )
    filtered_indices = when(array_contains(values, missing), array_remove(indices, -1))
    return filtered_indices.otherwise(_places(size(values)))


def to_dense(indices: Column, values: Column, width: Column, missing: Column) -> Column:
    """Return ``width`` elements with ``values`` at sorted ``indices`` and ``missing`` elsewhere."""
    missing_indices = array_except(_places(width), indices)
    pairs = arrays_zip(
        concat(indices, missing_indices), pad(values, width, missing).alias("value")
    )
    return sort_array(pairs)["value"]


def to_rows(values: Column, num_rows: Column) -> Column:
    """Reshape a flat array into equal-length rows. ``num_rows`` must be positive."""

    def reshape(flat: Column) -> Column:
        width = (size(flat) / num_rows).cast("int")
        return transform(
            _places(num_rows), lambda row: F.slice(flat, row * width + 1, width)
        )

    return _evaluate_once(values, reshape)
