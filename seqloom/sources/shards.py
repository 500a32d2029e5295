"""Read and write measurements partitioned by yearly shard."""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame

from seqloom.session import create_small_dataframe, write_partitioned
from seqloom.sources.location import Location
from seqloom.sources.tables import SCHEMAS


class ShardScan(NamedTuple):
    """Rows from the selected shards, and names of skipped shards that matched only the prefix."""

    rows: DataFrame
    passed_over: list[str]


def write_shards(measurements: DataFrame, root: Location) -> None:
    """Write ``<root>/shard=<name>`` partitions without a shuffle, so skew causes no stragglers."""
    write_partitioned(measurements, root, "shard")


def scan_shards(root: Location, prefix: str, suffixes: range) -> ShardScan:
    """Read the shards named ``prefix`` followed by a number in ``suffixes``.

    Partitions are pruned by folder name before reading, so an unexpected one such as '2016_old'
    is skipped instead of failing a cast. The ``shard`` column comes from the folder name.
    """
    shard_paths = {
        unquote(folder.name.removeprefix("shard=")): folder.path
        for folder in (root / f"shard={prefix}*").matches()
    }
    requested_shards = {f"{prefix}{suffix}" for suffix in suffixes}
    selected_paths = [
        path for name, path in shard_paths.items() if name in requested_shards
    ]
    if selected_paths:
        reader = root.spark.read.schema(SCHEMAS["measurements"]).option(
            "basePath", root.path
        )
        df = reader.parquet(*selected_paths)
    else:
        df = create_small_dataframe(root.spark, [], SCHEMAS["measurements"])
    return ShardScan(df, sorted(shard_paths.keys() - requested_shards))
