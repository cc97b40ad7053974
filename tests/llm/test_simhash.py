"""Test SimHash fingerprints, probing and clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import pigeonhole
from tallyhouse.llm.queries import near_duplicate_groups
from tallyhouse.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
    read_sample_rows,
    reference_components,
    make_df,
    split_words,
)
from tests.support import sample_data_dir, values

PLAIN_BLOCKS = np.arange(64).reshape(4, 16)


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_clusters(rows: list[dict]) -> list[tuple]:
    fingerprints = [fingerprint(row["text"]) for row in rows]
    components = reference_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3],
    )
    doc_ids = {component: [] for component in components.values()}
    for row, simhash in zip(rows, fingerprints):
        doc_ids[components[simhash]] += [row["doc_id"]] * (row["doc_id"] is not None)
    return [
        (row["doc_id"], simhash, min(doc_ids[components[simhash]], default=None))
        for row, simhash in zip(rows, fingerprints)
    ]


def make_near_duplicate_documents() -> list[dict]:
    revisions = [generate_text("chain", 600)]
    for step in range(40):
        revisions.append(replace_words(revisions[-1], 14 * step))
    return (
        make_documents(
            [
                *revisions,
                generate_text("case", 90),
                generate_text("case", 90).encode().upper().decode(),
            ]
        )
        + make_edge_case_documents()
    )


def make_skewed_fingerprints() -> np.ndarray:
    """Generate a mix of random and densely clustered fingerprints, about a third of which share their low 32 bits."""
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    bases = [rng.getrandbits(64) for _ in range(400)] + [
        rng.getrandbits(32) << 32 | 7 for _ in range(500)
    ]
    neighbours = [
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for base in bases[::3]
    ]
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 4), rng.randint(0, 4)))
        for _ in range(400)
    ]
    return np.array(sorted({*bases, *neighbours, *cluster}), np.uint64).view(np.int64)


def build_layout(
    fingerprints: np.ndarray, distance: int = 3, bucket_rows: int = 50
) -> pigeonhole.Layout:
    histograms = np.array(
        [
            np.bincount(block, minlength=1 << 16)
            for block in fingerprints.view("<u2").reshape(-1, 4).T
        ]
    )
    return pigeonhole.choose_layout(PLAIN_BLOCKS, histograms, distance, bucket_rows)


def find_pairs_within_distance(
    fingerprints: np.ndarray, distance: int
) -> set[tuple[int, int]]:
    hamming_distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints).view(np.uint64)
    )
    a, b = np.nonzero(
        (hamming_distances <= distance) & (fingerprints[:, None] < fingerprints)
    )
    return set(zip(fingerprints[a].tolist(), fingerprints[b].tolist()))


def test_groups_match_brute_force_reference(spark):
    rows = make_near_duplicate_documents()
    actual = [
        (doc_id, simhash % 2**64, canonical_id)
        for doc_id, simhash, canonical_id in values(
            simhash_groups(make_df(spark, rows))
        )
    ]
    assert Counter(actual) == Counter(reference_clusters(rows))
    assert (
        max(
            Counter(
                canonical_id for simhash, canonical_id in {row[1:] for row in actual}
            ).values()
        )
        > 2
    )


def test_query_formats_fingerprints_as_hex(spark):
    expected = {
        (doc_id, f"{simhash:016x}", canonical_id)
        for doc_id, simhash, canonical_id in reference_clusters(read_sample_rows())
    }
    assert (
        set(values(near_duplicate_groups(spark, sample_data_dir("sf0.001"))))
        == expected
    )


def test_deduplication_keeps_only_lowest_doc_id_per_group(spark):
    rows = make_near_duplicate_documents()
    documents_df = make_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    canonical_ids = [
        canonical_id
        for doc_id, _, canonical_id in set(reference_clusters(rows))
        if doc_id == canonical_id
    ]
    assert Counter(values(deduplicated_df, "doc_id")) == Counter(canonical_ids)
    assert deduplicated_df.columns == documents_df.columns
    assert deduplicated_df.exceptAll(documents_df).isEmpty()


@pytest.mark.parametrize(
    ("blocks_per_part", "distance"), [(1, 3), (2, 3), (1, 5), (2, 1)]
)
def test_probing_with_split_buckets_matches_brute_force_pairs(
    spark, blocks_per_part, distance
):
    fingerprints = make_skewed_fingerprints()
    layout = replace(
        build_layout(fingerprints, distance), blocks_per_part=blocks_per_part
    )
    fingerprints_df = spark.createDataFrame(
        zip(fingerprints.tolist()), "fingerprint long"
    )
    assert set(
        values(pigeonhole.probe_and_verify(fingerprints_df, layout))
    ) == find_pairs_within_distance(fingerprints, distance)


def test_thresholds_skip_parts_with_hot_keys():
    fingerprints = make_skewed_fingerprints()
    layout = replace(build_layout(fingerprints), count=100_000, blocks_per_part=1)
    thresholds = layout.thresholds(layout.keys(fingerprints))
    assert (thresholds.sum(axis=0) == 0).all()
    assert (thresholds[:2, fingerprints % 2**32 == 7] == -1).all()


def test_threshold_allocation_minimises_cost():
    costs = np.cumsum(np.random.default_rng(3).exponential(size=(4, 5, 30)), axis=1)
    thresholds, cost = pigeonhole.allocate_thresholds(costs)
    candidate_costs = [
        sum(costs[part, index] for part, index in enumerate(allocation))
        for allocation in product(range(5), repeat=4)
        if sum(allocation) == 4
    ]
    assert cost == pytest.approx(np.min(candidate_costs, axis=0))
    assert np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    ) == pytest.approx(cost)


def test_layout_uses_fewer_parts_for_larger_corpus():
    part_counts = [
        pigeonhole.choose_layout(
            PLAIN_BLOCKS, np.full((4, 1 << 16), bucket_size), 3
        ).parts
        for bucket_size in (10, 100_000)
    ]
    assert part_counts == [4, 2]


def test_correlated_bits_share_a_block():
    bits = np.random.default_rng(4).integers(0, 2, (2000, 65))
    bits[:, 1:64:4], bits[:, 64] = bits[:, [1]], 1
    assert sorted(pigeonhole.group_bits(bits.T @ bits)[0]) == list(range(1, 64, 4))
