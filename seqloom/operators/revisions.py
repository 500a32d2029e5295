"""Validate, deduplicate and apply revisions from the correction feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, year

from seqloom.operators.readings import (
    STATION_YEAR_KEY,
    SUMMER_MAXIMA,
    ReadingFilter,
    tenths_to_units,
)
from seqloom.operators.sequences import (
    collect_sorted,
    count_occurrences,
    expand_to_sequences,
)

MEASUREMENT_KEY = ["shard", "id", "date", "element"]
REVISION_COLUMNS = [
    *MEASUREMENT_KEY,
    "revision_id",
    "issued_at",
    "change",
    "value",
    "qflag",
]


def revision_rejection_reason() -> Column:
    """Return the reason a revision is rejected, or null if it is valid."""
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in MEASUREMENT_KEY))
    is_unknown_change = expr("(change IN ('upsert', 'delete')) IS NOT TRUE")
    return when(has_null_key, "incomplete_key").when(
        is_unknown_change, "unknown_change"
    )


def get_invalid_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the distinct invalid revisions, with the rejection reason in ``fault``."""
    return (
        revisions_df.withColumn("fault", revision_rejection_reason())
        .where("fault IS NOT NULL")
        .distinct()
    )


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest valid revision per measurement, breaking ties by highest ``revision_id``.

    Using ``max`` allows partial aggregation before the shuffle and is idempotent: duplicates have
    no effect, and earlier results can be merged with new revisions without changing the outcome.
    """
    latest = F.max(struct("issued_at", "revision_id", "change", "value", "qflag"))
    valid_df = revisions_df.where(revision_rejection_reason().isNull())
    latest_df = valid_df.groupBy(*MEASUREMENT_KEY).agg(latest.alias("winner"))
    return latest_df.select(*MEASUREMENT_KEY, "winner.*").select(*REVISION_COLUMNS)


def filter_newer_revisions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep incoming revisions whose measurement has an older stored revision, or none."""
    applied_version = struct("issued_at", "revision_id").alias("applied")
    applied_df = existing_df.where("revision_id IS NOT NULL").select(
        *MEASUREMENT_KEY, applied_version
    )
    joined_df = incoming_df.join(applied_df, MEASUREMENT_KEY, "left")
    return joined_df.where("((issued_at, revision_id) <= applied) IS NOT TRUE").drop(
        "applied"
    )


def rebuild_changed_sequences(
    measurements_df: DataFrame,
    revisions_df: DataFrame,
    reading_filter: ReadingFilter = SUMMER_MAXIMA,
) -> DataFrame:
    """Rebuild the station-year sequences whose readings are changed by the revisions.

    Each (date, value) pair is counted before and after applying the revisions. A station-year has
    changed if any pair's counts differ, and arrays are only materialized for those station-years.
    """
    latest_df = get_latest_revisions(revisions_df.where(reading_filter.covers()))
    existing_df = count_occurrences(
        measurements_df.where(reading_filter.accepts()), *MEASUREMENT_KEY, "value"
    )
    existing_counts_df = (
        existing_df.where("id IS NOT NULL")
        .join(latest_df.select(*MEASUREMENT_KEY, "change"), MEASUREMENT_KEY, "left")
        .selectExpr(
            "id",
            "date",
            "value",
            "copies AS old",
            "if(change IS NULL, copies, 0) AS new",
        )
    )
    upserts_df = latest_df.where(
        reading_filter.accepts() & (col("change") == "upsert")
    ).selectExpr("id", "date", "value", "0 AS old", "1 AS new")
    counts_df = (
        existing_counts_df.unionByName(upserts_df)
        .groupBy("id", "date", "value")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("copies"))
        .withColumns({"year": year("date"), "temperature": tenths_to_units()})
    )
    aggregated_df = collect_sorted(
        counts_df,
        STATION_YEAR_KEY,
        ["date", "temperature"],
        F.sum("old").alias("steps_before"),
        F.sum("copies").alias("steps_after"),
        expr("any(old != copies) AS changed"),
    )
    return expand_to_sequences(
        aggregated_df.where("changed"), "date", ["temperature"]
    ).selectExpr(
        *STATION_YEAR_KEY,
        "steps_before",
        "steps_after",
        "CAST(duration AS array<bigint>) AS duration",
        "temperature",
    )
