"""Compute connected components of arbitrarily large graphs by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, coalesce, col, expr, struct

from seqloom.llm.workspace import Stage
from seqloom.operators.ordering import random_key

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, stage: Stage, task_links: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` in the edges ``a, b`` with its ``component``, the smallest reachable id.

    Each round orders the nodes randomly and merges every node into the first among itself and its
    neighbours, shrinking the graph by a constant factor (Łącki, Mirrokni and Włodarczyk, 2018).
    Edges of high-degree nodes are aggregated map-side. Once at most ``task_links`` edges remain,
    a single task finishes the computation.
    """
    edges = stage(edges)
    if edges.count() <= task_links:
        return stage(
            edges.coalesce(1).mapInArrow(
                _label_local_components, "node bigint, component bigint"
            )
        )

    endpoints = array(
        *(struct(random_key(seed, name), col(name).alias("id")) for name in "ab")
    )
    candidates = edges.select(
        expr("explode(array(a, b)) AS node"), array_min(endpoints).alias("to")
    )
    leaders = stage(candidates.groupBy("node").agg(F.min("to")["id"].alias("leader")))
    relabelled = edges.join(leaders.toDF("a", "x"), "a").join(
        leaders.toDF("b", "y"), "b"
    )
    contracted = relabelled.where("x != y").selectExpr(
        "least(x, y) AS a", "greatest(x, y) AS b"
    )
    roots = connected_components(contracted.distinct(), stage, task_links, seed + 1)
    node_roots = leaders.join(roots.toDF("leader", "root"), "leader", "left")
    node_roots = stage(
        node_roots.select("node", coalesce("root", "leader").alias("root"))
    )
    component_ids = stage(
        node_roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return stage(node_roots.join(component_ids, "root").drop("root"))


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
