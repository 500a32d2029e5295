"""Table of measurements, updated by merging revisions from the source."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seqloom.operators.revisions import (
    MEASUREMENT_KEY,
    filter_newer_revisions,
    get_invalid_revisions,
    get_latest_revisions,
)
from seqloom.session import staged
from seqloom.sources.location import Location
from seqloom.sources.quarantine import quarantine
from seqloom.sources.tables import SCHEMAS
from seqloom.sources.versioned_table import VersionedTable

REVISION_DDL = "revision_id bigint, issued_at timestamp_ntz, change string"
STORED_DDL = f"{SCHEMAS['measurements']}, {REVISION_DDL}"


class MeasurementTable:
    """Stores measurements clustered by shard, with the latest revision for each revised key.

    Deletes are stored as tombstones and hidden from readers. This makes merges idempotent and
    order-independent: an older revision never overwrites the stored one, whenever it arrives.
    """

    def __init__(self, location: Location) -> None:
        self.table = VersionedTable(
            location, STORED_DDL, MEASUREMENT_KEY, cluster_by=["shard"]
        )
        self.quarantine = location / "quarantine"

    def create(self, measurements: DataFrame) -> None:
        """Create the table from ``measurements`` if it does not already exist."""
        if self.table.current().number == 0:
            self.table.replace(measurements)

    def read(self) -> DataFrame:
        """Return the current measurements; ``revision_id`` is set on rows written by a revision."""
        return (
            self.table.read()
            .where("NOT change <=> 'delete'")
            .drop("issued_at", "change")
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert each key's latest revision if newer than the stored row; quarantine invalid ones."""
        self._set_aside(get_invalid_revisions(revisions))
        with staged(get_latest_revisions(revisions)) as incoming:
            updates = filter_newer_revisions(incoming, self.table.lookup(incoming))
            self.table.upsert(updates.withColumn("loaded_at", col("issued_at")))

    def _set_aside(self, invalid_revisions: DataFrame) -> None:
        """Quarantine invalid revisions, skipping those quarantined by an earlier merge."""
        if self.quarantine.exists():
            reader = self.quarantine.spark.read.schema("revision_id bigint")
            quarantined_ids = reader.parquet(
                self.quarantine.path, recursiveFileLookup=True
            )
            invalid_revisions = invalid_revisions.join(
                quarantined_ids, "revision_id", "anti"
            )
        quarantine(invalid_revisions, self.quarantine / uuid.uuid4().hex)
