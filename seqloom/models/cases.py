"""Build forecast cases: one row per example step after the first, with its target and features."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, expr, posexplode
from pyspark.sql.types import ArrayType, DoubleType

from seqloom.operators.validation import Validator
from seqloom.schema import WEATHER_FEATURES


@arrow_udf(ArrayType(DoubleType()))
def running_mean(lists: pa.Array) -> pa.Array:
    """Compute the cumulative mean of each array.

    Spark has no cumulative sum for arrays, and a window function would shuffle and sort every step.
    """
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    offsets = np.concatenate([[0], lengths.cumsum()])
    sums = lists.flatten().to_numpy(zero_copy_only=False, writable=True)
    for start, end in pairwise(offsets.tolist()):
        sums[start:end].cumsum(out=sums[start:end])
    counts = np.arange(1, len(sums) + 1) - np.repeat(offsets[:-1], lengths)
    return pa.ListArray.from_arrays(offsets, sums / counts, mask=lists.is_null())


def filter_forecastable(examples: DataFrame) -> DataFrame:
    """Return the valid examples that have aligned arrays and at least two steps."""
    valid_examples = Validator(WEATHER_FEATURES, aligned=True).accepted(examples)
    return valid_examples.where("size(temperature) > 1")


def with_running_means(examples: DataFrame) -> DataFrame:
    """Add ``running_means``, which :func:`build_forecast_cases` uses to derive ``earlier_mean``."""
    return examples.withColumn("running_means", running_mean("temperature"))


def build_forecast_cases(examples: DataFrame) -> DataFrame:
    """Explode examples into one row per forecast case, keeping their scalar columns.

    Expects examples that pass :func:`filter_forecastable`. Each case has its ``step``, its
    temperature as ``target``, its ``duration`` and the ``previous`` temperature. If the input has
    ``running_means``, ``earlier_mean`` holds the mean of all preceding temperatures.
    """
    n_cases = expr("size(temperature) - 1")
    arrays = {
        "target": F.slice("temperature", 2, n_cases),
        "previous": F.slice("temperature", 1, n_cases),
        "duration": F.slice("duration", 2, n_cases),
    }
    if "running_means" in examples.columns:
        arrays["earlier_mean"] = F.slice("running_means", 1, n_cases)
    cases = arrays_zip(*(values.alias(name) for name, values in arrays.items()))
    scalar_cols = examples.drop("duration", "temperature", "running_means").columns
    exploded = examples.select(*scalar_cols, posexplode(cases).alias("_index", "_case"))
    return exploded.selectExpr(*scalar_cols, "_index + 1 AS step", "_case.*")
