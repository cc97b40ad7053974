"""Cluster near-duplicates by finding the connected components of their similarity graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.joins import salted_join
from tallyhouse.llm.tasks import Batches, map_batches
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.graph import resolve_components, contract_graph
from tallyhouse.sources.scratch import materialize

# Maximum number of edges a task holds in memory at once.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each non-isolated ``node``, given edges in the long columns ``a`` and ``b``.

    A component is identified by one of its members. Each task first reduces its edges to a spanning forest, so the
    cost of a dense cluster is bounded by its node count. The graph is then contracted with joins until at most
    ``edges_per_task`` edges remain, and a single final task labels the remaining graph.
    """

    def build_forests(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buffer, buffered_edges = [], 0
        for batch in batches:
            if buffer and buffered_edges + len(batch) > edges_per_task:
                yield _label_batches(buffer)
                buffer, buffered_edges = [], 0
            buffer.append(batch)
            buffered_edges += len(batch)
        if buffer:
            yield _label_batches(buffer)

    contracted_df, merges = contract_graph(
        map_batches(edges_df.select("a", "b"), build_forests, "a long, b long"),
        edges_per_task,
    )
    return resolve_components(
        [
            *merges,
            map_batches(
                contracted_df.coalesce(1), build_forests, "node long, leader long"
            ),
        ]
    )


def assign_representatives(nodes_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the non-singleton rows of ``nodes_df``, with ``first`` replaced by its minimum within the component.

    Each ``node`` represents ``copies`` exact duplicates, of which ``first`` is the earliest under some ordering.
    ``labels_df`` is the output of ``connected_components``.
    """
    members_df = nodes_df.join(labels_df, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    members_df = materialize(
        members_df.withColumn("component", F.coalesce("component", "node")), "members"
    )
    representatives_df = materialize(
        aggregate_by(members_df, ["component"], first="min(first)", copies="count(*)"),
        "firsts",
    )
    joined_df = salted_join(
        members_df.drop("first").withColumnRenamed("copies", "_copies"),
        representatives_df,
        "component",
        "node",
    )
    return joined_df.drop("component", "copies").withColumnRenamed("_copies", "copies")


def label_nodes(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge list's nodes and the smallest node reachable from each, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return nodes, nodes[parent]


def _label_batches(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    return label_nodes(
        *(column.to_numpy() for column in pa.concat_batches(batches).columns)
    )
