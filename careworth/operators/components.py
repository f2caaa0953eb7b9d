"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration shrinks the graph by a constant factor regardless of its diameter, so the number of
iterations is logarithmic in the graph size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from careworth.operators.joins import lookup_join
from careworth.operators.kernels import merge_edges
from careworth.operators.staging import stage, stage_with_count, stage_iteration

# Contract the graph until at most this many edges remain, then run union-find in a single task.
EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` in the ``(source, target)`` edge list.

    Self-loops are ignored. The label is the ID of one of the component's nodes.
    """
    edges, edge_count = stage_with_count(_deduplicate_edges(edges))
    leader_mappings = []
    while edge_count > EDGES_PER_TASK:
        leader_mappings.append(stage(_elect_leaders(edges, seed=len(leader_mappings))))
        edges, metrics = stage_iteration(
            _deduplicate_edges(_contract_edges(edges, leader_mappings[-1])),
            n=count("*"),
        )
        edge_count = metrics["n"]

    id_type = edges.schema["source"].dataType.simpleString()
    labels = edges.repartition(1).mapInPandas(
        merge_edges, f"node {id_type}, component {id_type}"
    )
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = lookup_join(
            leaders, leader_labels, ["leader"], "left", spread_by="node"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.where("source <> target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the lowest-hash node among itself and its neighbours."""
    source_has_lower_hash = f"xxhash64({seed}, source) < xxhash64({seed}, target)"
    return (
        edges.selectExpr(
            "explode(array(source, target)) AS node",
            f"if({source_has_lower_hash}, source, target) AS leader",
        )
        .groupBy("node")
        .agg(expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        endpoint_leaders = leaders.toDF(endpoint, f"{endpoint}_leader")
        edges = lookup_join(
            edges, endpoint_leaders, [endpoint], spread_by=other_endpoint
        )
    return edges.selectExpr("source_leader AS source", "target_leader AS target")
