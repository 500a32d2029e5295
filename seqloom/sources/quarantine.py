"""Quarantine rows that a job cannot process."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from seqloom.sources.location import Location

log = logging.getLogger(__name__)


def quarantine(rows: DataFrame, folder: Location) -> int:
    """Write ``rows`` to ``folder`` unless a previous attempt did; return the stored row count."""
    if not folder.exists():
        with folder.publishing() as staging:
            rows.write.parquet(staging.path)
    count = folder.spark.read.schema(rows.schema).parquet(folder.path).count()
    if count:
        log.warning("%d rows were set aside in %s", count, folder)
    return count
