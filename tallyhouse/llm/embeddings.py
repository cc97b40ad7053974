"""Find near-duplicate embeddings by cosine similarity, using int8 dot products as a lossless prefilter.

A unit vector x is quantized to a scale times int8 codes, with a known error e = |x - scale * codes|. By the
Cauchy-Schwarz inequality, the cosine similarity differs from the quantized dot product by at most
``e1 + e2 + e1 * e2``. Only pairs whose upper bound reaches the threshold are recomputed in double precision, so
there are no false negatives or false positives.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.components import (
    connected_components,
    assign_representatives,
    label_nodes,
)
from tallyhouse.llm.joins import salted_join
from tallyhouse.llm.tasks import (
    Batches,
    unpack_list_array,
    map_batches,
    rebatch_by_group,
)
from tallyhouse.operators.frames import extend, project, aggregate_by
from tallyhouse.sources.scratch import materialize

# A tile is the unit of data sent to a task, and a block is the unit of matrix multiplication. Larger tiles reduce vector
# replication in the shuffle, but a label spanning several blocks is still split into a few tiles for parallelism.
VALUES_PER_TILE = 1 << 21
VECTORS_PER_BLOCK = 2000
_TILE_COUNT_THRESHOLD = 4
_MAX_QUANTIZED_VALUE = 127
# Comfortably exceeds the rounding error of the single-precision prefilter.
_ROUNDING_TOLERANCE = 1e-5
_VALUES_PER_RECHECK = 1 << 21
_IS_COMPARABLE = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
)


class Quantised(NamedTuple):
    """Unit vectors quantized as ``scales * codes``, with the L2 norm of each vector's quantization error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scales).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales, axis=1, keepdims=True)
        return cls(codes, scales.astype(np.float32), errors.astype(np.float32))

    def cosine_bounds(self, other: "Quantised") -> np.ndarray:
        """Return an upper bound on the cosine similarity of each pair."""
        # BLAS routines only accept floats, so pick a dtype that represents every dot product of codes exactly.
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 1 << 24
            else np.float64
        )
        bounds = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        bounds *= self.scales
        bounds *= other.scales.T
        bounds += self.errors * (1 + other.errors.max()) + _ROUNDING_TOLERANCE
        bounds += other.errors.T
        return bounds


def cluster_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    tile_numbers: int = VALUES_PER_TILE,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate vectors, given rows of ``vec_id``, ``embedding`` and ``label``.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if their cosine similarity is at least ``threshold``. Each
    cluster is identified by its smallest id, and rows with that id are marked ``kept``. Identical vectors are
    deduplicated before comparison. Each label is split into tiles, and each tile pair is a unit of work that returns
    neighbor counts and a spanning forest instead of all matching pairs.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has a null label.
    Duplicate rows count as separate vectors. A row with a null id is never kept or chosen as a representative. Extra
    columns are ignored, and empty input produces empty output.
    """
    digest_expr = "struct(xxhash64(0, label, embedding), xxhash64(1, label, embedding))"
    hashed_df = project(
        embeddings_df,
        "vec_id",
        "embedding",
        "label",
        digest=f"if({_IS_COMPARABLE}, {digest_expr}, NULL)",
    )
    valid_df = hashed_df.filter("digest IS NOT NULL")
    distinct_df = aggregate_by(
        valid_df,
        ["digest"],
        space="first(xxhash64(label, size(embedding)))",
        embedding="first(embedding)",
        first="min(vec_id)",
        copies="count(*)",
    )
    distinct_df = materialize(
        extend(distinct_df, node="monotonically_increasing_id()"), "distinct-vectors"
    )
    tile_pairs_df = _build_tile_pairs(distinct_df, tile_numbers, block_vectors)
    edges_df = materialize(
        _find_edges_by_tile(tile_pairs_df, threshold, block_vectors), "vector-links"
    )

    clusters_df = assign_representatives(
        distinct_df.drop("space", "embedding"),
        connected_components(project(edges_df, a="node", b="leader")),
    )
    node_stats_df = clusters_df.join(
        aggregate_by(edges_df, ["node"], neighbours="sum(neighbours)"), "node", "left"
    )
    joined_df = salted_join(
        valid_df,
        materialize(node_stats_df, "vector-groups"),
        "digest",
        "vec_id",
        "left",
    )
    clustered_df = project(
        joined_df,
        "vec_id",
        n_links="coalesce(neighbours, 0) + coalesce(copies - 1, 0)",
        component_id="bigint(coalesce(first, vec_id))",
    )
    invalid_df = project(
        hashed_df.filter("digest IS NULL"),
        "vec_id",
        n_links="0L",
        component_id="bigint(vec_id)",
    )
    return extend(
        clustered_df.union(invalid_df), kept="coalesce(vec_id = component_id, false)"
    )


def find_cosine_pairs(
    left: np.ndarray, right: np.ndarray | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs with cosine similarity of at least ``threshold``. Self-join if ``right`` is None."""
    is_self_join = right is None
    right = left if right is None else right
    is_candidate = Quantised.of(left).cosine_bounds(Quantised.of(right)) >= threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_candidate, 1) if is_self_join else is_candidate
    )
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    is_match = np.zeros(len(left_idx), bool)
    batch_size = _VALUES_PER_RECHECK // left.shape[1] + 1
    for start in range(0, len(left_idx), batch_size):
        i = left_idx[start : start + batch_size]
        j = right_idx[start : start + batch_size]
        cosines = np.einsum("ij,ij->i", left[i], right[j]) / (
            left_norms[i] * right_norms[j]
        )
        is_match[start : start + batch_size] = cosines >= threshold
    return left_idx[is_match], right_idx[is_match]


def _build_tile_pairs(
    distinct_df: DataFrame, tile_numbers: int, block_vectors: int
) -> DataFrame:
    """Replicate each vector for every ``pair`` containing its tile. ``side`` is -1 or 1, or 0 for a self-pair."""
    space_counts_df = materialize(
        aggregate_by(distinct_df, ["space"], copies="count(*)"), "vector-spaces"
    )
    vectors_df = salted_join(
        project(distinct_df, "space", "node", "embedding", weight="copies"),
        space_counts_df,
        "space",
        "node",
    )
    min_tiles_expr = f"least(ceil(copies / {block_vectors}), {_TILE_COUNT_THRESHOLD})"
    n_tiles_expr = (
        f"greatest(ceil(copies * size(embedding) / {tile_numbers}), {min_tiles_expr})"
    )
    replicated_df = extend(
        vectors_df,
        own=f"pmod(xxhash64(node), {n_tiles_expr})",
        other=f"explode(sequence(0, {n_tiles_expr} - 1))",
    )
    pair_key_expr = "xxhash64(space, least(own, other), greatest(own, other))"
    return project(
        replicated_df,
        "node",
        "weight",
        "embedding",
        pair=pair_key_expr,
        side="int(sign(own - other))",
    )


def _find_edges_by_tile(
    tile_pairs_df: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return one row per tile pair and linked ``node``.

    ``neighbours`` is the node's neighbor count, including duplicates, and ``leader`` is its spanning forest root.
    """

    def compare_tile_pair(tiles: pa.RecordBatch) -> tuple:
        sides, nodes, weights = (
            tiles[name].to_numpy() for name in ("side", "node", "weight")
        )
        vectors = unpack_list_array(tiles["embedding"])[0].reshape(len(tiles), -1)

        def split_blocks(side: int) -> list[np.ndarray]:
            row_idx = np.flatnonzero(sides == side)
            return [
                row_idx[start : start + block_vectors]
                for start in range(0, len(row_idx), block_vectors)
            ]

        neighbor_counts = np.zeros(len(tiles), np.int64)
        linked_idx = root_idx = np.zeros(0, np.int64)
        for left_block, right_block in (
            *combinations_with_replacement(split_blocks(0), 2),
            *product(split_blocks(-1), split_blocks(1)),
        ):
            right_vectors = (
                None
                if left_block is right_block
                else _rescale_vectors(vectors[right_block])
            )
            i, j = find_cosine_pairs(
                _rescale_vectors(vectors[left_block]), right_vectors, threshold
            )
            np.add.at(neighbor_counts, left_block[i], weights[right_block[j]])
            np.add.at(neighbor_counts, right_block[j], weights[left_block[i]])
            linked_idx, root_idx = label_nodes(
                np.concatenate([linked_idx, left_block[i]]),
                np.concatenate([root_idx, right_block[j]]),
            )
        return nodes[linked_idx], neighbor_counts[linked_idx], nodes[root_idx]

    def compare_batches(batches: Batches) -> Iterator[tuple]:
        return (
            compare_tile_pair(batch[start:end])
            for batch, groups in rebatch_by_group(batches, "pair")
            for start, end in groups
        )

    partitioned_df = tile_pairs_df.repartition("pair").sortWithinPartitions("pair")
    return map_batches(
        partitioned_df, compare_batches, "node long, neighbours long, leader long"
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, which avoids overflow when squaring and preserves cosine similarity."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
