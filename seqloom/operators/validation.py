"""Row-level validation of examples against the declared schema."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from seqloom.functions.numeric import all_finite, is_finite, has_no_nulls
from seqloom.schema import Feature, FeatureSchema

OK = "ok"


def _all(conditions: list[Column]) -> Column:
    return reduce(operator.and_, conditions) if conditions else lit(True)


def list_lengths_match(schema: FeatureSchema) -> Column:
    """Return whether all sequential features of a row have the same length."""
    sizes = [F.size(feature.name) for feature in schema.sequential]
    return _all([size == sizes[0] for size in sizes[1:]])


@dataclass(frozen=True)
class Validator:
    """Separates valid examples from those with a missing or non-finite value.

    With ``aligned``, arrays must also have equal lengths. With ``rounded``, numbers are checked as
    32-bit floats, so a very large double overflows to infinity.
    """

    schema: FeatureSchema
    aligned: bool = False
    rounded: bool = False

    @cached_property
    def accepts(self) -> Column:
        """Whether an example is valid: true or false, never null."""
        return (
            self._is_whole & list_lengths_match(self.schema)
            if self.aligned
            else self._is_whole
        )

    @cached_property
    def verdict(self) -> Column:
        """'ok', or the first rejection reason, which is evaluated only for invalid examples."""
        scalar_cols = [col(feature.name) for feature in self.schema.contextual]
        array_cols = [col(feature.name) for feature in self.schema.sequential]
        return (
            when(self.accepts, OK)
            .when(
                ~_all([column.isNotNull() for column in scalar_cols]), "missing_scalar"
            )
            .when(~_all([column.isNotNull() for column in array_cols]), "missing_list")
            .when(
                ~_all([has_no_nulls(column) for column in array_cols]), "null_element"
            )
            .when(~self._is_whole, "not_finite")
            .otherwise("unequal_lengths")
        )

    def accepted(self, examples: DataFrame) -> DataFrame:
        """Return the valid examples. Fails if the columns do not match the schema.

        This scans every array element, so apply any cheaper filters first.
        """
        self.schema.check(examples)
        return examples.where(self.accepts)

    def rejected(self, examples: DataFrame) -> DataFrame:
        """Return the invalid examples unchanged, with the rejection reason in ``verdict``."""
        return examples.where(~self.accepts).withColumn("verdict", self.verdict)

    @cached_property
    def _is_whole(self) -> Column:
        return _all([self._has_usable_values(feature) for feature in self.schema])

    def _has_usable_values(self, feature: Feature) -> Column:
        column = col(feature.name)
        cast_type = "float" if self.rounded else "double"
        if feature.kind != "float32":
            return has_no_nulls(column) if feature.sequential else column.isNotNull()
        if feature.sequential:
            return all_finite(column, cast_type)
        return is_finite(column.cast(cast_type)).eqNullSafe(True)
