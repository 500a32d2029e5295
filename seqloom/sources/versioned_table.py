"""A keyed merge-on-read Parquet table with atomic, incremental updates.

    <table>/data/<write>/segment=<n>/   the base rows of one segment
    <table>/data/<write>/               a delta with one row per upserted key
    <table>/versions/<number>.json      a manifest listing the version's base folders and deltas

An update writes a delta and then commits the next version. On read, the latest delta row for a key
supersedes all its earlier rows. A job that fails before committing leaves the table unchanged, and
readers of older versions are unaffected. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number

from seqloom.operators.joins import bloom_anti_join
from seqloom.session import create_small_dataframe, write_partitioned
from seqloom.sources.location import Location, OwnedFolder

MAX_SEGMENTS = 1024

# At MAX_DELTAS, deltas are compacted into one delta, or into the base if their row count is at
# least MAX_DELTA_SHARE of the base row count.
MAX_DELTAS, MAX_DELTA_SHARE = 32, 0.25


class Version(NamedTuple):
    """Metadata for a table snapshot.

    ``position`` is the input offset that the writer had reached, ``layout`` is the SQL expression
    that assigns a row to a segment, and ``folders`` maps each segment to its base folder.
    """

    number: int
    position: int | None
    layout: str
    folders: dict[str, str]
    base_rows: int = 0
    deltas: Sequence[str] = ()
    delta_rows: int = 0


class VersionedTable:
    """A table hash-partitioned on ``cluster_by`` expressions into up to ``MAX_SEGMENTS`` segments.

    The ``key`` must determine the segment. Segments are only used to prune lookups. Rows are never
    shuffled by segment, so large segments are still written and read in parallel. An existing table
    keeps its stored layout, regardless of ``cluster_by``, until :meth:`replace` rewrites it.
    """

    def __init__(
        self,
        location: Location,
        ddl: str,
        key: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.location = location
        self.ddl = ddl
        self.key = list(key)
        self.layout = f"pmod(xxhash64({', '.join(cluster_by) or 0}), {MAX_SEGMENTS})"
        self._known = Version(0, None, self.layout, {})
        self._written: dict[str, OwnedFolder] = {}

    def current(self) -> Version:
        """Return the latest version.

        Version numbers are consecutive, so an exponential search avoids listing every manifest.
        """
        number, stride = self._known.number, 1
        while stride:
            if self._version_file(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number > self._known.number:
            self._known = Version(**self._version_file(number).read_json())
        return self._known

    def has_reached(self, position: int) -> bool:
        """Return whether the input up to ``position`` has already been committed."""
        committed_position = self.current().position
        return committed_position is not None and committed_position >= position

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none has been committed."""
        version = self.current()
        return self._resolved(version.folders.values(), version)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``df``, pruning all other segments.

        ``df`` should be materialized, since it may be evaluated twice.
        """
        version = self.current()
        keys = df.select(*self.key)
        folders = []
        if version.folders:
            segments = keys.selectExpr(f"string({version.layout})").distinct().collect()
            folders = [
                version.folders[name] for (name,) in segments if name in version.folders
            ]
        return self._resolved(folders, version).join(keys, self.key, "semi")

    def replace(self, df: DataFrame, position: int | None = None) -> None:
        """Overwrite the table by committing a new version that contains only ``df``."""
        data_dir, count = self._write(
            df.withColumn("segment", expr(self.layout)), "segment"
        )
        folders = {
            folder.name.removeprefix("segment="): f"{data_dir}/{folder.name}"
            for folder in (self.location / data_dir / "segment=*").matches()
        }
        self._publish(
            Version(self.current().number, position, self.layout, folders, count)
        )

    def upsert(self, df: DataFrame, position: int | None = None) -> None:
        """Upsert ``df``, replacing all stored rows for each key. Keys in ``df`` must be unique."""
        self._add_delta(df, self.current()._replace(position=position))
        version = self.current()
        if len(version.deltas) < MAX_DELTAS:
            return
        if version.delta_rows >= MAX_DELTA_SHARE * version.base_rows:
            self.compact()
        else:
            self._add_delta(
                self._latest(version.deltas), version._replace(deltas=(), delta_rows=0)
            )

    def compact(self) -> None:
        """Merge all deltas into a new base so that reads become a plain scan."""
        self.replace(self.read(), self.current().position)

    def superseded(self) -> list[Location]:
        """List the data folders that the current version no longer references, for manual cleanup.

        Folders that belong to an in-progress update are excluded.
        """
        version = self.current()
        active = {
            folder.split("/")[1]
            for folder in (*version.folders.values(), *version.deltas)
        }
        return [
            folder
            for folder in (self.location / "data" / "*").matches()
            if folder.name not in active
            and int(folder.name.split("-")[0]) <= version.number
        ]

    def remove_superseded(self) -> None:
        """Delete superseded folders this instance wrote. Readers of older versions will fail."""
        for folder in self.superseded():
            if folder.name in self._written:
                self._written.pop(folder.name).remove()

    def _version_file(self, number: int) -> Location:
        return self.location / "versions" / f"{number:010d}.json"

    def _scan(self, folders: Iterable[str], ddl: str) -> DataFrame:
        paths = [(self.location / folder).path for folder in folders]
        if not paths:
            return create_small_dataframe(self.location.spark, [], ddl)
        return self.location.spark.read.schema(ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _latest(self, deltas: Sequence[str]) -> DataFrame:
        df = self._scan(deltas, f"{self.ddl}, _version bigint")
        if len(deltas) > 1:
            version_window = Window.partitionBy(*self.key).orderBy(desc("_version"))
            df = df.withColumn("_version", row_number().over(version_window))
            df = df.where("_version = 1")
        return df.drop("_version")

    def _resolved(self, folders: Iterable[str], version: Version) -> DataFrame:
        base_df = self._scan(folders, self.ddl)
        if not version.deltas:
            return base_df
        changed_keys = self._scan(version.deltas, self.ddl).select(*self.key)
        unchanged_df = bloom_anti_join(base_df, changed_keys, version.delta_rows)
        return self._latest(version.deltas).unionByName(unchanged_df)

    def _write(self, df: DataFrame, partition_by: str | None = None) -> tuple[str, int]:
        """Write data for the next version and return its table-relative folder and row count."""
        folder = (self.location / "data").new_folder(
            f"{self.current().number + 1:010d}"
        )
        self._written[folder.name], observation = folder, Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        if partition_by:
            write_partitioned(df, folder, partition_by, "append")
        else:
            df.write.parquet(folder.path, "append")
        return f"data/{folder.name}", observation.get["rows"]

    def _add_delta(self, df: DataFrame, parent: Version) -> None:
        data_dir, count = self._write(
            df.withColumn("_version", lit(parent.number + 1).cast("long"))
        )
        deltas = [*parent.deltas, data_dir] if count else parent.deltas
        self._publish(
            parent._replace(deltas=deltas, delta_rows=parent.delta_rows + count)
        )

    def _publish(self, pending: Version) -> None:
        version = pending._replace(number=pending.number + 1)
        self._version_file(version.number).write_json(version._asdict())
