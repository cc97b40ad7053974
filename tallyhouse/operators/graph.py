"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in the edge list (``a``, ``b``) with its ``component``'s representative node.

    Each iteration merges nodes into nearby leaders, leaving at most three quarters of them on average
    regardless of topology. Even a long path therefore converges in a logarithmic number of progressively
    smaller iterations. Each is materialized, so losing an executor recomputes at most one step.
    """
    empty_edges, leader_mappings = contract_graph(input_edges)
    return resolve_components(
        leader_mappings or [project(empty_edges, "node", leader="node")]
    )


def contract_graph(
    input_edges: DataFrame, max_edges: int = 0
) -> tuple[DataFrame, list[DataFrame]]:
    """Contract a graph until at most ``max_edges`` directed edges remain.

    Return the remaining edges, in both directions, and each iteration's ``node`` to ``leader`` mapping.
    """
    symmetric_edges = project(
        input_edges.filter("a != b"), "stack(2, a, b, b, a) AS (node, neighbour)"
    )
    edges = materialize(symmetric_edges, "edges")
    leader_mappings = []
    while edges.count() > max_edges:
        leader_mappings.append(
            materialize(_assign_leaders(edges, seed=len(leader_mappings)), "leaders")
        )
        edges = materialize(_contract(edges, leader_mappings[-1]), "edges")
    return edges, leader_mappings


def resolve_components(leader_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings to label each original ``node`` with its final leader as ``component``."""
    labels = leader_mappings[-1]
    for mapping in reversed(leader_mappings[:-1]):
        final_leaders = project(labels, leader="node", final="leader")
        labels = project(
            mapping.join(final_leaders, "leader", "left"),
            "node",
            leader="coalesce(final, leader)",
        )
    return project(labels, "node", component="leader")


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node the leader chosen by its minimum-hash neighbour. The extra hop contracts a star in one step."""
    min_neighbours = aggregate_by(
        edges,
        ["node"],
        neighbour=f"min(struct(xxhash64({seed}, neighbour), neighbour)).neighbour",
    )
    min_neighbours = materialize(min_neighbours, "lowest")
    is_local_min = (
        f"(xxhash64({seed}, node), node) < (xxhash64({seed}, neighbour), neighbour)"
    )
    neighbour_leaders = project(
        min_neighbours, leader=f"if({is_local_min}, node, neighbour)", neighbour="node"
    )
    return project(
        min_neighbours.join(neighbour_leaders, "neighbour"), "node", "leader"
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the distinct edges between different leaders.

    Relabelling one endpoint at a time deduplicates a high-degree node's edges before they reach one partition.
    """
    partly_relabelled = project(
        edges.join(leaders, "node"), node="neighbour", other="leader"
    ).distinct()
    relabelled = project(
        partly_relabelled.join(leaders, "node"), node="leader", neighbour="other"
    )
    return relabelled.filter("node != neighbour").distinct()
