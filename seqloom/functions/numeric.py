"""Column predicates for detecting null, NaN and infinite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, isnotnull


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite. Null input returns null.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    value = col(value) if isinstance(value, str) else value
    return (value > -math.inf) & (value < math.inf)


def has_no_nulls(values: Column) -> Column:
    """Return whether an array of any type is non-null and contains no nulls."""
    return forall(values, isnotnull).eqNullSafe(True)


def all_finite(values: Column, sql_type: str = "double") -> Column:
    """Return whether an array is non-null and every element is finite when cast to ``sql_type``."""
    return forall(
        values, lambda value: F.abs(value.cast(sql_type)) < math.inf
    ).eqNullSafe(True)
