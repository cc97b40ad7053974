"""Test int8-quantised similarity search against brute-force float64 cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.embeddings import Quantised, find_cosine_pairs, cluster_embeddings
from tallyhouse.llm.queries import near_duplicate_vectors
from tests.llm.corpus import read_sample_rows, reference_components, make_df
from tests.support import sample_data_dir, values


def make_vectors_df(spark, rows: list[tuple], element_type: pa.DataType = pa.float32()):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type), "label": pa.int32()}
    )
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def reference_clusters(vectors: np.ndarray, labels: np.ndarray) -> set[tuple]:
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    cluster_ids = reference_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return {
        (
            vec_id,
            adjacency[vec_id].sum(),
            cluster_ids[vec_id],
            cluster_ids[vec_id] == vec_id,
        )
        for vec_id in cluster_ids
    }


@pytest.mark.parametrize(
    "sizes",
    [{}, {"tile_numbers": 23 * 32, "block_vectors": 10}],
    ids=["whole", "in tiles"],
)
def test_clusters_match_brute_force(spark, sizes):
    """Noise puts many pairs just above or below the threshold, and a third of the rows share the same vector."""
    rng = np.random.default_rng(14)
    vectors = (
        rng.normal(size=(25, 32))[rng.integers(0, 25, 600)]
        + rng.normal(0, 0.17, (600, 32))
    ).astype("f4")
    vectors[::3] = vectors[1]
    labels = rng.choice(3, 600, p=[0.7, 0.2, 0.1])
    vectors_df = make_vectors_df(
        spark, list(zip(range(600), vectors.tolist(), labels.tolist()))
    )
    assert set(values(cluster_embeddings(vectors_df, **sizes))) == reference_clusters(
        vectors, labels
    )


def test_query_matches_brute_force(spark):
    rows = sorted(read_sample_rows("embeddings"), key=lambda row: row["vec_id"])
    expected = reference_clusters(
        np.array([row["embedding"] for row in rows]),
        np.array([row["label"] for row in rows]),
    )
    assert (
        set(values(near_duplicate_vectors(spark, sample_data_dir("sf0.001"))))
        == expected
    )


def test_invalid_vectors_are_singletons_and_null_or_duplicate_ids_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors),
        ([1.0, 1.0], None),
    ] * 2 + [([1.0] * 3, 1), ([1.0, 1.0], 2)]
    duplicates = [
        (-1, [1.0, 1.0], 1),
        (-1, [1.0, 1.0], 1),
        (-2, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    vectors_df = make_vectors_df(
        spark,
        [*duplicates, *((vec_id, *row) for vec_id, row in enumerate(singletons))],
        pa.float64(),
    )
    expected = [
        (-1, 3, -2, False),
        (-1, 3, -2, False),
        (-2, 3, -2, True),
        (None, 3, -2, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    assert Counter(values(cluster_embeddings(vectors_df))) == Counter(expected)


def test_cosine_threshold_is_inclusive():
    a, b = find_cosine_pairs(np.array([[1.0, 0.0], [4.0, 3.0], [0.0, 1.0]]), None, 0.8)
    assert (a.tolist(), b.tolist()) == ([0], [1])


@pytest.mark.parametrize("dimensions", [1, 3, 64, 3000])
def test_cosine_upper_bounds_are_valid_and_tight(dimensions):
    vectors = np.random.default_rng(15).standard_t(5, (200, dimensions))
    quantised = Quantised.of(vectors)
    slack = quantised.cosine_bounds(quantised) - cosine_similarity_matrix(vectors)
    assert quantised.codes.dtype == np.int8
    assert slack.min() >= 0 and slack.mean() < 0.06
