"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by its hash. A bucket covers the keys that share a prefix, and the directory has
one slot per prefix at the global depth (the longest prefix length in use). An overflowing bucket is
split on its next bit, which doubles the directory if the global depth increases. Each bucket is
processed by a single task, which compares texts byte by byte and resolves collisions by chaining.

Each insert atomically publishes a new generation::

    <index>/generation-000001/directory   slot, bucket (its first key) and depth (its prefix length)
    <index>/generation-000001/pages       the inserted rows by key; each new text is stored once
    <index>/generation-000001/copies      duplicates of hot texts, each linked to its representative

Only DataFrame functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from seqloom.llm.tables import select_id_and_text
from seqloom.llm.workspace import Stage, broadcast_if_small, workspace
from seqloom.session import shuffle_partitions, create_small_dataframe, store
from seqloom.sources.location import Location

BUCKETS_PER_TASK = 4

# Extra bits of split depth allowed beyond what uniformly distributed keys would need.
_SPARE_DEPTH = 3

_TABLE_SCHEMAS = {
    "directory": "slot bigint, bucket bigint, depth int",
    "pages": (
        "bucket bigint, key bigint, link int, doc_id bigint, stand_in bigint, keep_id bigint, "
        "group_size bigint, kept boolean, text_sha256 string, n_bytes bigint, text string"
    ),
    "copies": "doc_id bigint, stand_in bigint",
}


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces are skipped for speed."""
    return regexp_replace(text, r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))", " ")


@dataclass(frozen=True)
class HashIndex:
    """A persistent index of previously seen texts. Only one job may insert at a time.

    A bucket is split when it exceeds ``bucket_bytes`` of text, or sooner to avoid idle tasks. Keys
    with more than ``hot_rows`` incoming rows are pre-aggregated before the shuffle by bucket.
    ``key_bits`` must stay constant for the lifetime of an index; its value does not affect results.
    """

    folder: Location
    bucket_bytes: int = 256 << 20
    hot_rows: int = 256
    key_bits: int = 62

    def insert(self, documents: DataFrame) -> DataFrame:
        """Insert documents into the index and report whether each text is new.

        Texts are compared after :func:`normalise_whitespace`. Returns one row per input row, with
        ``doc_id``, ``keep_id`` (id of the retained row), ``group_size`` (occurrences so far),
        ``kept`` and ``text_sha256``. Among duplicates, a previously inserted row takes precedence,
        then the smallest id (nulls last). Identical rows with a new text have exactly one marked
        ``kept``. A null text is treated as empty, and long texts are compared in full. Other
        columns are ignored, and empty input returns no rows.
        """
        key = shiftrightunsigned(xxhash64("text"), 64 - self.key_bits)
        rows = (
            select_id_and_text(documents)
            .withColumn("text", normalise_whitespace("text"))
            .withColumn("key", key)
        )
        prior_generations = (self.folder / "generation-*").matches()
        generation = self.folder / f"generation-{len(prior_generations) + 1:06d}"
        with workspace(rows) as stage, generation.publishing() as staging_dir:
            n_bytes = F.max(octet_length("text")).cast("bigint").alias("n_bytes")
            key_stats = stage(
                rows.groupBy("key").agg(n_bytes, count("*").alias("n_rows"))
            )
            directory, global_depth = self._grown_directory(
                key_stats, prior_generations, stage
            )
            directory = store(directory, staging_dir / "directory")
            candidates, duplicates = self._thinned(rows, key_stats, stage)
            store(duplicates, staging_dir / "copies")
            if prior_generations:
                existing_entries = self._residents(key_stats, prior_generations)
                candidates = candidates.unionByName(
                    existing_entries, allowMissingColumns=True
                )
            with_slot = candidates.withColumn("slot", self._prefix("key", global_depth))
            store(
                _assign_chain_links(
                    with_slot.join(broadcast_if_small(directory), "slot")
                ),
                staging_dir / "pages",
            )
        return self._verdicts(generation)

    def directory(self) -> DataFrame:
        """Return the directory of the latest generation."""
        return self._read("directory", (self.folder / "generation-*").matches()[-1:])

    def entries(self) -> DataFrame:
        """Return one row per distinct text: ``key``, ``link`` (chain position), id and text."""
        pages = self._read("pages", (self.folder / "generation-*").matches())
        return pages.where("kept").select("key", "link", "doc_id", "text")

    def _read(self, table: str, generations: list[Location]) -> DataFrame:
        spark = self.folder.spark
        paths = [(folder / table).path for folder in generations]
        if not paths:
            return create_small_dataframe(spark, [], _TABLE_SCHEMAS[table])
        return spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)

    def _prefix(self, key: str, depth: int | str) -> Column:
        return expr(f"shiftright({key}, {self.key_bits} - {depth})")

    def _grown_directory(
        self, key_stats: DataFrame, prior_generations: list[Location], stage: Stage
    ) -> tuple[DataFrame, int]:
        """Return the directory after all splits and its global depth (number of doublings)."""
        previous = self._read("directory", prior_generations[-1:]).where("depth > 0")
        previous = previous.select(
            "bucket", explode(expr("sequence(0, depth - 1)")).alias("depth")
        )
        previous_splits = previous.select(
            "depth", self._prefix("bucket", "depth").alias("prefix")
        )
        stored_keys = (
            self._read("pages", prior_generations)
            .where("kept")
            .select("key", "n_bytes")
        )
        new_keys = key_stats.join(stored_keys, "key", "left_anti").select(
            "key", "n_bytes"
        )
        splits = stage(
            self._overfull(stored_keys.union(new_keys))
            .union(previous_splits)
            .distinct()
        )
        global_depth = splits.agg(F.max("depth") + 1).first()[0] or 0

        children = splits.selectExpr(
            "depth + 1", "explode(array(2 * prefix, 2 * prefix + 1))"
        )
        root = create_small_dataframe(
            key_stats.sparkSession, [(0, 0)], "depth int, prefix bigint"
        )
        buckets = root.union(children).join(splits, ["depth", "prefix"], "left_anti")
        start_slot, end_slot = (
            f"shiftleft({bound}, {global_depth} - depth)"
            for bound in ("prefix", "prefix + 1")
        )
        directory = buckets.selectExpr(
            f"explode(sequence({start_slot}, {end_slot} - 1)) AS slot",
            f"shiftleft(prefix, {self.key_bits} - depth) AS bucket",
            "depth",
        )
        return directory, global_depth

    def _overfull(self, entries: DataFrame) -> DataFrame:
        """Return the prefixes whose entries exceed the bucket capacity.

        The index structure is independent of insertion order, so splits at all depths are computed
        at once from the total size under each prefix.
        """
        total_bytes = entries.agg(F.sum(col("n_bytes") + 1)).first()[0] or 1
        n_tasks = shuffle_partitions(entries.sparkSession)
        capacity = min(
            self.bucket_bytes, math.ceil(total_bytes / (BUCKETS_PER_TASK * n_tasks))
        )
        max_depth = min(
            self.key_bits, math.ceil(math.log2(total_bytes / capacity)) + _SPARE_DEPTH
        )
        prefix_sizes = entries.groupBy(
            self._prefix("key", max_depth).alias("cell")
        ).agg(F.sum(col("n_bytes") + 1).alias("load"), F.min("key").alias("key"))
        return (
            prefix_sizes.withColumn(
                "depth", explode(sequence(lit(0), lit(max_depth - 1)))
            )
            .groupBy("depth", self._prefix("key", "depth").alias("prefix"))
            .agg(((F.sum("load") > capacity) & (count("*") > 1)).alias("overfull"))
            .where("overfull")
            .select("depth", "prefix")
        )

    def _thinned(
        self, rows: DataFrame, key_stats: DataFrame, stage: Stage
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows to shuffle by bucket, and the duplicates replaced by a representative.

        The n rows of a hot key are salted into √n groups and deduplicated within each, so neither
        a group nor the bucket's task processes much more than √n of them.
        """
        hot_keys = key_stats.where(col("n_rows") > self.hot_rows)
        hot_keys = broadcast_if_small(
            hot_keys.select("key", ceil(sqrt("n_rows")).alias("lots"))
        )
        skewed = stage(
            rows.join(hot_keys, "key").withColumn(
                "serial", monotonically_increasing_id()
            )
        )
        salted_window = Window.partitionBy(
            "key", pmod(xxhash64("serial"), "lots"), "text"
        )
        salted_window = _unbounded_window(
            salted_window.orderBy(asc_nulls_last("doc_id"), "serial")
        )
        is_representative = col("serial") == col("stand_in")
        group_cols = {
            "stand_in": first("serial").over(salted_window),
            "n_rows": count("*").over(salted_window),
        }
        skewed = stage(
            skewed.withColumns(group_cols).withColumn(
                "text", when(is_representative, col("text"))
            )
        )
        unskewed = rows.join(hot_keys, "key", "left_anti").withColumn("n_rows", lit(1))
        representatives = skewed.where(is_representative).drop("lots", "serial")
        candidates = unskewed.unionByName(representatives, allowMissingColumns=True)
        duplicates = skewed.where(~is_representative).select("doc_id", "stand_in")
        return candidates.withColumn("link", lit(None).cast("int")), duplicates

    def _residents(
        self, key_stats: DataFrame, prior_generations: list[Location]
    ) -> DataFrame:
        """Return the existing entries for the incoming keys, with each text's row count so far."""
        pages = self._read("pages", prior_generations)
        pages = pages.join(
            broadcast_if_small(key_stats.select("key")), "key", "left_semi"
        )
        group_sizes = pages.groupBy("key", "link").agg(
            F.max("group_size").alias("n_rows")
        )
        texts = pages.where("kept").select("key", "link", "doc_id", "text")
        return texts.join(group_sizes, ["key", "link"])

    def _verdicts(self, generation: Location) -> DataFrame:
        pages = self._read("pages", [generation])
        copies = self._read("copies", [generation])
        duplicates = copies.join(pages.drop("doc_id"), "stand_in").withColumn(
            "kept", lit(False)
        )
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        return pages.select(*columns).union(duplicates.select(*columns))


def _unbounded_window(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _assign_chain_links(rows: DataFrame) -> DataFrame:
    """Flag duplicates by key and text and assign chain positions, using one shuffle by bucket.

    Only existing entries have a ``link`` on input. They take precedence and are not rewritten.
    """
    precedence = [asc_nulls_last(name) for name in ("link", "doc_id", "stand_in")]
    text_window = Window.partitionBy("bucket", "key", "text").orderBy(*precedence)
    flagged = rows.repartition("bucket").withColumns(
        {
            "keep_id": first("doc_id").over(_unbounded_window(text_window)),
            "stored_link": first("link").over(_unbounded_window(text_window)),
            "group_size": F.sum("n_rows").over(_unbounded_window(text_window)),
            "kept": row_number().over(text_window) == 1,
            "arrived": col("link").isNull(),
        }
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy(
        asc_nulls_last("stored_link"), "text"
    )
    new_rows = flagged.withColumn("link", dense_rank().over(chain_window) - 1).where(
        "arrived"
    )
    return new_rows.select(
        *(
            "bucket",
            "key",
            "link",
            "doc_id",
            "stand_in",
            "keep_id",
            "group_size",
            "kept",
        ),
        sha2("text", 256).alias("text_sha256"),
        octet_length("text").cast("bigint").alias("n_bytes"),
        when(col("kept"), col("text")).alias("text"),
    )
