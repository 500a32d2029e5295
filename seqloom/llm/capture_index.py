"""Sort web archive captures by URL key and time using an external merge sort.

Tasks sort their input into runs and store them. Sampled range bounds partition every run into the
same ranges, and one task per range merges its slices of all runs with a loser tree. A bound may
fall within one URL's history, so a hot URL is spread over several tasks instead of causing skew.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from seqloom.llm.vectors import concat_ranges, run_offsets
from seqloom.llm.workspace import broadcast_if_small, workspace
from seqloom.session import materialize, shuffle_partitions, create_small_dataframe

Item = TypeVar("Item")

CAPTURES_PER_RANGE = 250_000
SAMPLES_PER_RANGE = 16

_ADDED_COLUMNS = ("url_key", "position", "version", "_key", "_range")
_DEFAULT_PORTS = {"http": 80, "https": 443}


def url_key(url: str) -> str:
    """Return a SURT-style key that sorts a site's pages together, e.g. ``org,example)/a?x=1``.

    The key ignores the scheme, a leading www, a default port, case, the fragment and the order of
    query parameters. A URL that is invalid or has no host is only lowercased.
    """
    try:
        parts = urlsplit(url.lower())
        host, port = parts.hostname, parts.port
    except ValueError:
        host = None
    if not host:
        return url.lower()
    site = ",".join(reversed(re.sub(r"^www\d*\.", "", host.strip(".")).split(".")))
    port = "" if port in (None, _DEFAULT_PORTS.get(parts.scheme)) else f":{port}"
    query = "&".join(sorted(parts.query.split("&")))
    return f"{site}{port}){parts.path or '/'}{'?' if query else ''}{query}"


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """K-way merge sorted runs with a loser tree, using one comparison per item and tree level.

    Each internal node stores the run that lost the comparison there, so a new item is compared
    only along the path from its run's leaf to the root.
    """
    sources = [iter(run) for run in runs]
    k = len(runs)
    heads = [next(source, None) for source in sources]

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if k else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(sources[winner], None), k + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def build_capture_index(
    captures: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Sort the rows of :func:`seqloom.llm.warc.read_archives` and materialize them in that order.

    Adds ``url_key`` and the zero-based ``position`` (in the whole index) and ``version`` (within
    the URL key), replacing any existing columns with those names. Ties are broken by ``date``,
    ``page_id``, ``archive`` and ``offset``, with nulls first; a null URL gets an empty key.
    Duplicate rows get consecutive positions, and an empty input produces no rows.
    """
    captures = captures.drop(*_ADDED_COLUMNS)
    with workspace(captures) as stage:
        runs = stage(_build_sorted_runs(captures))
        merged = stage(_merge_ranges(runs, _sample_range_bounds(runs, range_captures)))
        version_offset = when(col("position") == col("version"), col("_key.versions"))
        global_indices = {
            "position": col("position") + col("_key.positions"),
            "version": col("version") + coalesce(version_offset, lit(0)),
        }
        index = merged.join(
            broadcast_if_small(_compute_range_offsets(merged)), "_range"
        ).withColumns(global_indices)
        return materialize(
            index.drop("_key", "_range").sortWithinPartitions("position")
        )


def _build_sorted_runs(captures: DataFrame) -> DataFrame:
    """Return one row per Arrow batch, holding its captures sorted by a byte-comparable key."""

    def to_sortable_hex(column: str) -> str:
        return f"nvl(lpad(hex(bigint({column}) ^ shiftleft(1L, 63)), 16, '0'), '')"

    fields = f"nvl(date, ''), {to_sortable_hex('page_id')}, nvl(archive, ''), {to_sortable_hex('offset')}"
    captures = captures.withColumn("_key", expr(f"concat_ws(char(0), {fields})"))
    entry_schema = StructType([*captures.schema.toNullable()]).add("url_key", "string")

    def sort_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = [url_key(url or "") for url in batch["url"].to_pylist()]
            keys = [
                f"{url}\0{suffix}"
                for url, suffix in zip(urls, batch["_key"], strict=True)
            ]
            run = pa.record_batch(
                [*batch.columns[:-1], keys, urls], entry_schema.names
            ).sort_by("_key")
            entries = pa.ListArray.from_arrays([0, len(run)], run.to_struct_array())
            yield pa.record_batch({"run": entries})

    return captures.mapInArrow(
        sort_batches, StructType().add("run", ArrayType(entry_schema))
    )


def _sample_range_bounds(runs: DataFrame, range_captures: int) -> list[str]:
    keys = runs.select(explode("run._key").alias("key"))
    total = keys.count()
    n_ranges = max(shuffle_partitions(runs.sparkSession), total // range_captures)
    stride = max(1, total // (n_ranges * SAMPLES_PER_RANGE))
    sample = keys.where(pmod(xxhash64("key"), lit(stride)) == 0).distinct()
    sample = sorted(sample.toArrow()["key"].to_pylist())
    step = max(1, len(sample) // n_ranges)
    return sample[step::step]


def _merge_ranges(runs: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Range-partition and merge the sorted runs, numbering the captures within each range."""
    entry_schema = runs.schema["run"].dataType.elementType
    schema = StructType(
        [*entry_schema, *StructType.fromDDL("position long, version long, _range long")]
    )

    def partition_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (scalar.values for batch in batches for scalar in batch["run"]):
            range_ids = np.array(
                [bisect_left(range_bounds, k) for k in run.field("_key").to_pylist()]
            )
            offsets = run_offsets(range_ids)
            slices = pa.ListArray.from_arrays(offsets, run)
            yield pa.record_batch({"run": slices, "range": range_ids[offsets[:-1]]})

    def merge_slices(slices: pa.Table) -> pa.Table:
        lists = slices["run"].combine_chunks()
        entries, bounds = lists.values, lists.offsets.to_pylist()
        keyed = [
            (key, row) for row, key in enumerate(entries.field("_key").to_pylist())
        ]
        order = merge_runs(
            [keyed[bounds[k] : bounds[k + 1]] for k in range(len(lists))]
        )
        entries = entries.take([row for _, row in order])
        version_counts = np.diff(run_offsets(np.asarray(entries.field("url_key"))))
        local_indices = [np.arange(len(entries)), concat_ranges(0, version_counts)]
        range_ids = pa.repeat(slices["range"][0], len(entries))
        return pa.table([*entries.flatten(), *local_indices, range_ids], schema.names)

    sliced = runs.mapInArrow(
        partition_runs, StructType([*runs.schema]).add("range", "long")
    )
    return sliced.groupBy("range").applyInArrow(merge_slices, schema).drop("_key")


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """For each range, count the preceding captures and how many share its first URL key."""
    range_stats = merged.groupBy("_range").agg(
        count("*"),
        F.min("url_key"),
        F.max("url_key"),
        max_by("version", "position") + 1,
    )
    rows = []
    positions = 0
    prev_key = None
    versions = 0
    for range_id, size, first_key, last_key, last_versions in sorted(
        range_stats.collect()
    ):
        rows.append((range_id, (positions, versions if first_key == prev_key else 0)))
        versions = last_versions + (versions if last_key == prev_key else 0)
        positions, prev_key = positions + size, last_key
    ddl = "_range bigint, _key struct<positions: bigint, versions: bigint>"
    return create_small_dataframe(merged.sparkSession, rows, ddl)
