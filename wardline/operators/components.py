"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node selects the node with the lowest hash among itself and its neighbours as its
leader, and edges are rewritten to connect leaders. Each iteration removes a constant fraction of the nodes, so
the iteration count is logarithmic even for a single long chain, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import adaptive_skew_join
from wardline.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one (`node`, `component`) row per node connected to another node, treating edges as undirected.

    The component ID is one of the component's nodes and does not depend on the order of the edges.
    """
    graph = edges.select(F.col(src_col).alias("a"), F.col(dst_col).alias("b")).filter(
        "a != b"
    )
    leader_mappings = []
    while not (graph := materialize(graph)).isEmpty():
        leader_mappings.append(
            materialize(_elect_leaders(graph, seed=len(leader_mappings)))
        )
        graph = _contract_graph(graph, leader_mappings[-1])

    components = (
        leader_mappings.pop() if leader_mappings else graph.toDF("node", "leader")
    )
    for leaders in reversed(leader_mappings):
        joined_df = adaptive_skew_join(
            leaders, components.toDF("leader", "final"), ["leader"], "left"
        )
        components = joined_df.select("node", F.coalesce("final", "leader"))
    return components.toDF("node", "component")


def _elect_leaders(graph: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("priority"),
            F.col(node_col).alias("node"),
        )

    candidates = graph.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_graph(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leader_a = adaptive_skew_join(graph, leaders.toDF("a", "leader_a"), ["a"])
    with_both_leaders = adaptive_skew_join(
        with_leader_a, leaders.toDF("b", "leader_b"), ["b"]
    )
    endpoints = F.least("leader_a", "leader_b").alias("a"), F.greatest(
        "leader_a", "leader_b"
    ).alias("b")
    return with_both_leaders.select(*endpoints).filter("a != b").distinct()
