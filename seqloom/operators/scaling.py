"""Z-score scaling: fitting means and variances, and applying them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from seqloom.errors import TransformError
from seqloom.schema import Feature, FeatureSchema
from seqloom.session import create_small_dataframe

STATISTICS_DDL = "feature string, n bigint, mean double, variance double"


class Scale(NamedTuple):
    """A feature's mean and standard deviation, as constants or as per-row columns."""

    mean: Column | float
    deviation: Column | float

    def standardize(self, value: Column) -> Column:
        """Convert a value to a z-score in double precision."""
        return (value.cast("double") - self.mean) / self.deviation

    def restore(self, z_score: Column) -> Column:
        """Convert a z-score back to the feature's original unit."""
        return z_score.cast("double") * self.deviation + self.mean

    def apply(self, feature: Feature) -> Column:
        """Standardize the feature in double precision, then cast it to float."""
        return feature.map(lambda value: self.standardize(value).cast("float"))


def scaling_stddev(variance: Column) -> Column:
    """Return the scaling divisor: the standard deviation, or 1 for a constant feature."""
    return when(variance == 0, 1.0).otherwise(sqrt(variance))


class Moments(NamedTuple):
    """Fitted statistics for one feature. ``n`` is None if a stored transform omits it."""

    n: int | None
    mean: float
    variance: float

    @property
    def scale(self) -> Scale:
        """The scaling parameters. A constant feature has a divisor of 1, so it is only centred."""
        return Scale(self.mean, math.sqrt(self.variance) or 1.0)


@dataclass(frozen=True)
class Transform:
    """A fitted scaler with three statistics per feature, embedded in query plans as literals."""

    moments: Mapping[str, Moments]

    @classmethod
    def from_records(cls, records: Iterable[Mapping[str, Any]]) -> Transform:
        return cls(
            {
                r["feature"]: Moments(r.get("n"), r["mean"], r["variance"])
                for r in records
            }
        )

    @classmethod
    def from_frame(cls, stats_df: DataFrame, feature_names: Sequence[str]) -> Transform:
        """Load the named features from a table with one row per feature."""
        rows = stats_df.where(col("feature").isin(*feature_names)).collect()
        return cls.from_records(row.asDict() for row in rows)

    def to_records(self) -> list[dict[str, Any]]:
        return [
            {"feature": name, **moments._asdict()}
            for name, moments in self.moments.items()
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per fitted feature."""
        rows = [(name, *moments) for name, moments in self.moments.items()]
        return create_small_dataframe(spark, rows, STATISTICS_DDL)

    def require(self, features: Iterable[Feature], source_name: str) -> Transform:
        """Return this transform, or raise ``TransformError`` if any of ``features`` is missing."""
        if missing := [
            feature.name for feature in features if feature.name not in self.moments
        ]:
            raise TransformError(
                f"{source_name} has no values for {', '.join(missing)}"
            )
        return self

    def scale_of(self, feature: Feature) -> Scale:
        return self.moments[feature.name].scale

    def output_schema(self, schema: FeatureSchema) -> FeatureSchema:
        """Return the schema of the rows produced by :meth:`apply`."""
        return schema.after_scaling(self.moments)

    def apply(
        self, examples: DataFrame, schema: FeatureSchema, *extra_cols: str
    ) -> DataFrame:
        """Scale the fitted features and project to the schema; other features pass through."""
        scaled_cols = {
            f.name: self.scale_of(f).apply(f) for f in schema if f.name in self.moments
        }
        return self.output_schema(schema).project(
            examples.withColumns(scaled_cols), *extra_cols
        )


IDENTITY_TRANSFORM = Transform({})


def aggregate_features(
    examples: DataFrame,
    features: Sequence[Feature],
    agg_fn: Callable[[Feature, Column], Sequence[Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each feature with ``agg_fn``, returning one row per ``keys`` and ``feature``.

    A scalar contributes one value per example and a list all its elements. Lists are zipped and
    exploded in a single pass, so ``agg_fn`` sees nulls where another feature has more values.
    """
    steps = inline(arrays_zip(*(f.as_list().alias(f.name) for f in features)))
    agg_exprs = [
        struct(lit(f.name).alias("feature"), *agg_fn(f, col(f.name).cast("double")))
        for f in features
    ]
    wide_df = (
        examples.select(*keys, steps)
        .groupBy(*keys)
        .agg(array(*agg_exprs).alias("results"))
    )
    return wide_df.select(*keys, inline("results"))


def moment_aggregates(value: Column | str) -> list[Column]:
    """Build aggregate expressions for ``n``, ``mean`` and population ``variance``.

    Merging partial aggregates can leave a constant column with a variance of 1e-30, giving a
    near-zero scaling divisor, so constant columns are detected by comparing min and max.
    """
    is_constant = F.min(value) == F.max(value)
    return [
        count(value).alias("n"),
        when(is_constant, F.min(value)).otherwise(avg(value)).alias("mean"),
        when(is_constant, 0.0).otherwise(var_pop(value)).alias("variance"),
    ]


def compute_moments(
    examples: DataFrame, features: Sequence[Feature], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute moments for each feature that has values; only partial aggregates are shuffled."""
    moments_df = aggregate_features(
        examples, features, lambda _, x: moment_aggregates(x), keys
    )
    return moments_df.where("n > 0")


def merge_moments(
    moments_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge the moments of disjoint sets of values into those of their union, grouped by ``keys``.

    The weighted between-group variance is derived from covariances, which Spark centres
    incrementally, to avoid catastrophic cancellation when the means are large.
    """
    means_equal = "min(mean) = max(mean)"
    weighted_mean = "try_divide(sum(n * mean), sum(n))"
    within_variance = "try_divide(sum(n * variance), sum(n))"
    weighted_dispersion = (
        f"covar_pop(n * mean, mean) - {weighted_mean} * covar_pop(n, mean)"
    )
    between_variance = f"greatest(try_divide({weighted_dispersion}, avg(n)), 0)"
    return moments_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        expr(f"if({means_equal}, min(mean), {weighted_mean})").alias("mean"),
        expr(f"{within_variance} + if({means_equal}, 0, {between_variance})").alias(
            "variance"
        ),
        *extra_aggs,
    )


def fit(
    examples: DataFrame, schema: FeatureSchema, source_name: str = "the analysis data"
) -> Transform:
    """Fit the features that the schema marks for scaling; fail if one has no values."""
    if not schema.scaled:
        return IDENTITY_TRANSFORM
    transform = Transform.from_frame(
        compute_moments(examples, schema.scaled), schema.names
    )
    return transform.require(schema.scaled, source_name)
