"""Near-duplicate document clustering using BagMinHash LSH and exact multiset overlap.

Buckets are never capped or expanded into all pairs. Instead, the comparisons are pruned losslessly:

1. Documents with identical shingle bags are collapsed into one node.
2. Each member of a bucket is compared with the bucket's pivot. This resolves most of them.
3. In buckets that still span several components, members that share too few shingles with other
   components to reach the threshold are dropped, such as texts with only a passage in common.
4. The remaining members are partitioned into tiles of bounded size and compared across components
   within each tile. The largest component of a bucket is never compared with itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    size,
    struct,
    when,
    xxhash64,
)

from seqloom.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from seqloom.llm.components import connected_components
from seqloom.llm.repeated_rows import tallied
from seqloom.llm.tables import select_id_and_text
from seqloom.llm.vectors import lengths_to_offsets, rebatch_by_size
from seqloom.llm.workspace import Stage, broadcast_if_small, workspace
from seqloom.session import materialize

CHUNK_BYTES = 1 << 20

# Per-member overhead added to the shingle count, so that many short texts cannot overload a tile.
_MEMBER_LOAD = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and LSH candidate generation settings.

    With the default bands, the false negative rate is 1 in 30,000 for a pair at the default
    threshold, and 1 in 4 million for a pair at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 26
    band_slots: int = 5
    slice_shingles: int = 150_000


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each row with its cluster's ``class_id``, ``class_size`` in rows, and a ``kept`` flag.

    Two documents share an edge if the weighted Jaccard similarity of their shingle bags reaches the
    threshold. Each connected component is a cluster, whose smallest ``doc_id`` is its id and is kept.

    Null text is treated as empty. Texts shorter than a shingle match only those with the same words,
    and long texts are not truncated. Rows that share an id are one document, matched on any of its
    texts. Duplicate rows are compared once, but each gets a result. Rows with a null id cannot be
    identified and are dropped. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(documents).where("doc_id IS NOT NULL")
    with workspace(texts) as stage:
        hashed_docs = stage(_compute_lsh_buckets(texts, config))
        nodes = hashed_docs.groupBy("bag", "size", "buckets")
        nodes = stage(
            nodes.agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        )
        members = stage(_find_shared_buckets(nodes, stage))
        candidates = broadcast_if_small(
            stage(members.selectExpr("node AS doc_id").distinct())
        )
        bags = stage(
            _compute_shingles(
                tallied(texts).join(candidates, "doc_id", "left_semi"), config
            )
        )

        components = connected_components(
            _find_pivot_edges(members, bags, config), stage
        )
        unresolved = _find_unresolved_members(members, components, bags, config, stage)
        edges = _find_tile_edges(_assign_tiles(unresolved, config, stage), bags, config)
        components = connected_components(edges.union(components), stage)

        labeled_nodes = _with_component(nodes, components).select(
            "bag", "component", "copies"
        )
        cluster_sizes = labeled_nodes.groupBy("component").agg(
            F.sum("copies").alias("class_size")
        )
        labeled_docs = hashed_docs.join(
            labeled_nodes.join(stage(cluster_sizes), "component"), "bag"
        )
        output_exprs = (
            "component AS class_id",
            "class_size",
            "doc_id = component AS kept",
        )
        return materialize(labeled_docs.selectExpr("doc_id", *output_exprs))


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", CHUNK_BYTES):
            bags = build_shingle_bags(batch["text"], config.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(bags, config.bands * config.band_slots), config.bands
            ).ravel()
            shingles, offsets = bags.as_sets()
            columns = {
                "doc_id": batch["doc_id"],
                "bag": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "size": np.diff(offsets),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * config.bands, band_keys
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        hash_batches, "doc_id bigint, bag binary, size bigint, buckets array<bigint>"
    )


def _compute_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", CHUNK_BYTES):
            shingles, offsets = build_shingle_bags(
                batch["text"], config.shingle_words
            ).as_sets()
            shingle_lists = pa.ListArray.from_arrays(offsets, shingles)
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingle_lists})

    return texts.mapInArrow(shingle_batches, "node bigint, shingles array<bigint>")


def _find_shared_buckets(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's smallest node id as ``pivot``."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    return members.join(broadcast_if_small(stage(buckets.where("n > 1"))), "bucket")


def _find_pivot_edges(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = (
        members.where("node != pivot").selectExpr("node AS a", "pivot AS b").distinct()
    )
    pairs = pairs.join(bags.toDF("a", "first").hint("merge"), "a")
    pairs = pairs.join(bags.toDF("b", "second").hint("merge"), "b")
    overlap = size(array_intersect("first", "second"))
    is_similar = (
        overlap / (size("first") + size("second") - overlap) >= config.threshold
    )
    return pairs.where(is_similar).select("a", "b")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    bags: DataFrame,
    config: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    """Return the members that could still match another component in their bucket."""
    members = _with_component(members.where("n > 2"), components).drop("pivot", "n")
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    mixed_buckets = stage(
        members.groupBy("bucket").agg(spans_components).where("mixed")
    )
    members = members.join(broadcast_if_small(mixed_buckets), "bucket", "left_semi")

    nodes = broadcast_if_small(stage(members.select("node", "component").distinct()))
    shingles = bags.join(nodes, "node").selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = broadcast_if_small(
        stage(shingles.groupBy("shingle").agg(spans_components).where("mixed"))
    )
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node", "size")
        .count()
    )
    candidates = stage(
        shared_counts.where(col("count") / col("size") >= config.threshold)
    )
    return stage(members.join(broadcast_if_small(candidates), "node", "left_semi"))


def _assign_tiles(
    members: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Split buckets into slices and replicate each member to every tile (slice pair) with its slice.

    The first ``minor`` slices hold the smaller components and the rest hold the largest one, unless
    all fit in a single slice. Buckets with identical members are deduplicated.
    """
    loads = members.groupBy("bucket", "component").agg(
        F.sum(col("size") + _MEMBER_LOAD).alias("load"),
        bit_xor(xxhash64("node")).alias("who"),
    )
    total_load = F.sum("load")
    max_load = F.max("load")
    slice_limit = config.slice_shingles
    plans = loads.groupBy("bucket").agg(
        F.max(struct("load", "component"))["component"].alias("main"),
        ceil((total_load - max_load) / slice_limit).alias("minor"),
        when(total_load > slice_limit, ceil(max_load / slice_limit))
        .otherwise(0)
        .alias("major"),
        xxhash64(bit_xor("who"), total_load).alias("who"),
    )
    plans = stage(plans.where("minor > 0").dropDuplicates(["main", "who"]))
    slice_expr = """if(component = main AND major > 0,
        minor + pmod(xxhash64(node), major), pmod(xxhash64(node), minor))"""
    return (
        members.join(broadcast_if_small(plans), "bucket")
        .withColumn("side", expr(slice_expr))
        .withColumn(
            "other",
            expr("explode(sequence(0, minor + if(side < minor, major, 0) - 1))"),
        )
        .selectExpr(
            "xxhash64(bucket, least(side, other), greatest(side, other)) AS tile",
            "node",
            "component",
            "side <= other AND component != main AS probes",
        )
    )


def _find_tile_edges(
    tile_members: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*map(np.asarray, batch.columns), strict=True)

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_rows in groupby(iter_rows(batches), itemgetter(0)):
            _, components, probe_mask, shingle_sets = zip(*tile_rows, strict=True)
            if edges := list(
                _find_spanning_edges(
                    np.array(components), probe_mask, shingle_sets, config
                )
            ):
                yield pa.record_batch(list(np.array(edges).T), ["a", "b"])

    tiles = tile_members.join(bags.hint("merge"), "node").select(
        "tile", "component", "probes", "shingles"
    )
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(find_edges, "a bigint, b bigint")


def _find_spanning_edges(
    components: np.ndarray,
    probe_mask: Iterable[bool],
    shingle_sets: Iterable[np.ndarray],
    config: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges connecting each probe's component to those it matches in a tile."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    for probe in np.flatnonzero(probe_mask):
        probe_component = components[probe]
        if (components == probe_component).all():
            return
        in_probe = np.zeros(len(unique_shingles), np.int32)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
        overlap = np.add.reduceat(
            in_probe.take(shingle_ids), offsets[:-1], dtype=np.int32
        )
        is_similar = overlap / (sizes + sizes[probe] - overlap) >= config.threshold
        for other_component in set(components[is_similar].tolist()) - {probe_component}:
            components[components == other_component] = probe_component
            yield probe_component, other_component
