"""Assigning split labels to examples and routing examples to modes by label."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    lit,
    posexplode,
    split,
    when,
)

from seqloom.functions.fingerprint import fingerprint64

ANALYSIS = "analysis"
TRAINING = "training"
VALIDATION = "validation"
TESTING = "testing"
DATASET_MODES = (TRAINING, VALIDATION, TESTING)
ALL_MODES = (ANALYSIS, *DATASET_MODES)

# The scaler is fitted on the same examples that the model is trained on.
TRAINING_LABEL = "analysis,training"


def fingerprint_to_bucket(fingerprint: Column) -> Column:
    """Return ``abs(fingerprint) mod 100``, taking the remainder first to avoid overflow."""
    return F.abs(fingerprint % 100).cast("int")


def hash_bucket(key: Column | str) -> Column:
    """Return the key's deterministic hash bucket, from 0 to 99."""
    return fingerprint_to_bucket(fingerprint64(key))


@dataclass(frozen=True)
class Split:
    """Assigns the years before the cutoff to training and splits the rest by hash bucket."""

    cutoff_year: int = 2019
    validation_percent: int = 50

    def trains_on(self, year: Column) -> Column:
        return year < self.cutoff_year

    def holdout(self, bucket: Column) -> Column:
        """Return the holdout mode for a hash bucket; a null bucket maps to testing."""
        return when(bucket < self.validation_percent, VALIDATION).otherwise(TESTING)

    def label(self, year: Column, bucket: Column) -> Column:
        """Return an example's split label; a null year is never assigned to training."""
        return when(self.trains_on(year), TRAINING_LABEL).otherwise(
            self.holdout(bucket)
        )


def in_mode(mode: Column | str, *, strict: bool = False, label: str = "mode") -> Column:
    """Return whether an example's label matches ``mode``.

    By default this is a substring match, so 'pretraining' matches training. With ``strict``, the
    mode must equal one of the label's comma-separated tokens.
    """
    if strict:
        return array_contains(split(label, ","), mode)
    return col(label).contains(mode)


def matching_modes(modes: Iterable[str], label: str = "mode") -> Column:
    """Return an array of the ``modes`` that match an example's label."""
    return array_compact(
        array(*(when(in_mode(mode, label=label), mode) for mode in modes))
    )


def with_mode_bitmask(examples: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Add ``mode_set``, a bitmask of the matching ``modes``, and drop examples that match none.

    Grouping by the bitmask and then calling :func:`explode_modes` processes each example once,
    however many modes it matches, and avoids hashing a string for every array element.
    """
    bits = [
        when(in_mode(mode), 1 << bit).otherwise(0) for bit, mode in enumerate(modes)
    ]
    return examples.withColumn("mode_set", sum(bits)).where("mode_set > 0")


def explode_modes(df: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Emit one row per ``mode`` in ``mode_set``, which must be built from the same ``modes``."""
    exploded_df = df.drop("mode").select(
        posexplode(lit(list(modes))).alias("_bit", "mode"), "*"
    )
    return exploded_df.where("bit_get(mode_set, _bit) = 1").drop("_bit", "mode_set")
