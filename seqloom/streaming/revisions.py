"""Streaming upserts from the measurement revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seqloom.operators.revisions import (
    MEASUREMENT_KEY,
    filter_newer_revisions,
    get_latest_revisions,
)
from seqloom.session import staged
from seqloom.sources.location import Location
from seqloom.sources.versioned_table import VersionedTable
from seqloom.streaming.deliveries import start

LATEST_REVISION_DDL = (
    "shard string, id string, date date, element string, revision_id bigint, "
    "issued_at timestamp_ntz, change string, value double, qflag string"
)


def latest_revisions_table(output: Location) -> VersionedTable:
    """Return the table that :func:`upsert_winners` maintains in ``output``."""
    return VersionedTable(
        output, LATEST_REVISION_DDL, MEASUREMENT_KEY, cluster_by=["shard"]
    )


def upsert_winners(
    revisions: DataFrame, winners: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest revision of each measurement into ``winners``, including withdrawals.

    Each micro-batch is deduplicated by measurement key and compared with the stored revisions, so
    late-arriving older revisions and redelivered duplicates are ignored.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if winners.has_reached(batch_id):
            return
        with staged(get_latest_revisions(batch_df)) as incoming:
            winners.upsert(
                filter_newer_revisions(incoming, winners.lookup(incoming)), batch_id
            )

    return start(
        revisions.writeStream.foreachBatch(upsert_batch), winners.location, interval
    )
