"""Connected components of a document graph.

Each task merges a bounded partition of the edges in memory. When tasks assign different roots to the same node,
edges between those roots feed the next iteration, until none remain. Roots are chosen by a hash that is reseeded
every iteration, so even long chains shrink geometrically. The edges of a high-degree node are spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import find_run_starts
from wardline.llm.frames import store
from wardline.llm.hashing import mix64
from wardline.llm.workers import prepare_workers
from wardline.operators.joins import adaptive_skew_join

EDGES_PER_TASK = 2**19
_KEY_TYPE = "struct<doc: long, variant: long>"


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one (`node`, `root`) row per node. Edges (`a`, `b`) must be materialized and connect distinct row keys."""
    prepare_workers(edges.sparkSession)
    leader_mappings = []
    while True:
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        merge = partial(_merge_local_components, seed=len(leader_mappings))
        local_roots = store(
            edges.repartition(num_partitions).mapInArrow(
                merge, f"node {_KEY_TYPE}, root {_KEY_TYPE}, priority long"
            )
        )
        if num_partitions == 1:
            break
        leader_mappings.append(
            store(
                local_roots.groupBy("node").agg(
                    F.min_by("root", "priority").alias("leader")
                )
            )
        )
        conflicts = adaptive_skew_join(
            local_roots, leader_mappings[-1], ["node"]
        ).filter("root != leader")
        edges = store(conflicts.selectExpr("root AS a", "leader AS b").distinct())

    components = local_roots.select("node", "root")
    for leaders in reversed(leader_mappings):
        resolved = adaptive_skew_join(
            leaders, components.toDF("leader", "root"), ["leader"], "left"
        )
        components = store(
            resolved.select("node", F.coalesce("root", "leader").alias("root"))
        )
    return components


def _merge_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    if not (edge_batches := list(filter(len, batches))):
        return
    endpoints = pa.concat_arrays(
        [batch[col_name] for col_name in "ab" for batch in edge_batches]
    )
    doc, variant = (field.to_numpy().view(np.uint64) for field in endpoints.flatten())
    priority = mix64(mix64(doc + seed) ^ variant).view(np.int64)
    order = np.lexsort([variant, doc, priority])
    run_starts = find_run_starts(doc[order], variant[order])
    node_ids = np.empty(len(endpoints), np.int64)
    node_ids[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(endpoints))
    )
    nodes = order[run_starts]
    roots = nodes[_find_component_roots(*np.split(node_ids, 2), len(nodes))]
    yield pa.record_batch(
        {
            "node": endpoints.take(nodes),
            "root": endpoints.take(roots),
            "priority": priority[roots],
        }
    )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node id in each node's component, using union-find with pointer jumping."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent
