"""MinHash LSH banding: find sets that collide in a band, verify their exact Jaccard similarity, and cluster them."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.components import (
    connected_components,
    assign_representatives,
    label_nodes,
)
from tallyhouse.llm.hashed_words import mix64
from tallyhouse.llm.joins import salted_join
from tallyhouse.llm.prefix_filter import split_by_rarity
from tallyhouse.llm.tasks import (
    Batches,
    unpack_list_array,
    map_batches,
    rebatch_by_group,
)
from tallyhouse.operators.frames import extend, project, aggregate_by
from tallyhouse.sources.scratch import materialize

# Target number of sets per tile, a block within which all pairs are compared.
TILE_SETS = 500
# A bucket is hot if the members outside its largest component fill more than this many tiles.
MAX_BUCKET_TILES = 2
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets collide if their MinHash values match in all ``rows`` of any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band (fewest false positives) that reach ``recall`` within ``max_hashes``."""
        for rows in range(max_hashes, 0, -1):
            miss_prob = 1 - similarity**rows
            if (
                miss_prob < 1
                and rows
                * (bands := ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1)
                <= max_hashes
            ):
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot find {recall:.1%} of the pairs at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's bucket in each band. ``offsets`` must split the hashed shingles into non-empty sets."""
        low = shingles.astype(np.uint32)
        high = (shingles >> 32).astype(np.uint32)
        factors = (
            mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        buckets = np.tile(
            mix64(np.arange(1, self.bands + 1, dtype=np.uint64)), (len(offsets) - 1, 1)
        )
        for (band, _), factor in np.ndenumerate(factors.reshape(self.bands, self.rows)):
            buckets[:, band] = mix64(
                buckets[:, band]
                + np.minimum.reduceat(low * factor + high, offsets[:-1])
            )
        return buckets.view(np.int64)


def collisions(sets: DataFrame) -> DataFrame:
    """Return ``digest``, ``bucket`` and ``size`` for each member of a bucket that holds more than one set.

    ``sets`` is a materialised table of ``digest`` and ``buckets``. Buckets are re-keyed by their members, so
    identical buckets from different bands are compared only once.
    """
    memberships = project(sets, "digest", bucket="explode(buckets)")
    shared_buckets = aggregate_by(
        memberships, ["bucket"], copies="count(*)", members="bit_xor(digest)"
    ).filter("copies > 1")
    candidates = salted_join(
        memberships, materialize(shared_buckets, "shared-buckets"), "bucket", "digest"
    )
    return materialize(
        project(candidates, "digest", bucket="members", size="copies").distinct(),
        "collisions",
    )


def cluster_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    similarity: float,
    tile_size: int = TILE_SETS,
) -> DataFrame:
    """Return the ``component`` of each ``node``, a digest that collides with a set meeting the Jaccard threshold.

    ``sets`` holds the ``digest`` and distinct ``shingles`` of every candidate. Large buckets are first compared
    within random tiles, which connects almost all of a near-duplicate group in linear time. If few members remain
    outside a bucket's largest component, they are compared with the whole bucket. Otherwise the bucket is hot and
    goes through an exact prefix filter, which may also link members of different hot buckets. There are no false
    positives, and similar sets that collide are always connected.
    """
    sets = extend(sets, total="size(shingles)")
    edges, components, unresolved = _cluster_within_tiles(
        candidates, sets, similarity, tile_size
    )
    if unresolved is None:
        return components
    regular_buckets = unresolved.filter(f"visits <= {MAX_BUCKET_TILES}")
    hot_buckets = unresolved.filter(f"visits > {MAX_BUCKET_TILES}")
    edges = edges.union(
        _find_verified_edges(
            _build_cross_component_tiles(regular_buckets), sets, similarity
        )
    )
    if not hot_buckets.isEmpty():
        edges = edges.union(
            _find_hot_bucket_edges(hot_buckets, sets, similarity, tile_size)
        )
    return connected_components(edges)


def find_similar_pairs(
    shingles: np.ndarray, sizes: np.ndarray, total_sizes: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets that meet the Jaccard threshold, using incidence matrix products.

    ``shingles`` concatenates the sets, supplying ``sizes`` of each set's ``total_sizes`` shingles. Omitted
    shingles are treated as unique to their set.
    """
    _, column, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[column] > 1
    row = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    column = (np.cumsum(frequencies > 1) - 1)[column[is_shared]]
    intersections = np.zeros((len(sizes), len(sizes)))
    width = int(column.max(initial=-1)) + 1
    for start in range(0, width, _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(sizes), min(width - start, _SHINGLES_PER_PRODUCT)), np.float32
        )
        in_chunk = (column >= start) & (column < start + _SHINGLES_PER_PRODUCT)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    a, b = np.nonzero(
        intersections / (total_sizes[:, None] + total_sizes - intersections)
        >= similarity
    )
    return a[a < b], b[a < b]


def _cluster_within_tiles(
    candidates: DataFrame, sets: DataFrame, similarity: float, tile_size: int
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Cluster the candidates within random tiles of each bucket.

    Returns the edges, their connected components, and the members of multi-tile buckets that still span several
    components (or None). ``visits`` is the number of tiles filled by members outside a bucket's largest component.
    """
    tiled = extend(candidates, tiles=f"ceil(size / {tile_size})")
    tiled = extend(tiled, own="pmod(xxhash64(bucket, digest), tiles)")
    edges = _find_verified_edges(
        project(tiled, "digest", tile="xxhash64(bucket, own)"), sets, similarity
    )
    components = connected_components(edges)
    split_buckets = tiled.filter("tiles > 1")
    if split_buckets.isEmpty():
        return edges, components, None

    labelled = split_buckets.join(
        project(components, digest="node", label="component"), "digest", "left"
    )
    labelled = materialize(
        extend(labelled, component="coalesce(label, digest)"), "split-buckets"
    )
    component_sizes = aggregate_by(
        labelled, ["bucket", "component"], members="count(*)"
    )
    bucket_stats = aggregate_by(
        component_sizes,
        ["bucket"],
        copies="sum(members)",
        main="max(struct(members, component))",
    )
    unresolved = materialize(
        bucket_stats.filter("main.members < copies"), "unsettled-buckets"
    )
    if unresolved.isEmpty():
        return edges, components, None
    members = salted_join(labelled, unresolved, "bucket", "digest")
    return (
        edges,
        components,
        extend(members, visits=f"ceil((copies - main.members) / {tile_size})"),
    )


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside a bucket's largest component with every other member."""
    replicated_members = project(
        members, "digest", "bucket", "own", visit="explode(sequence(0, visits - 1))"
    )
    replicated_outliers = project(
        members.filter("component != main.component"),
        "digest",
        "bucket",
        own="explode(sequence(0, tiles - 1))",
        visit="pmod(digest, visits)",
    )
    return project(
        replicated_members.union(replicated_outliers),
        "digest",
        tile="xxhash64(bucket, own, visit)",
    )


def _find_hot_bucket_edges(
    hot_buckets: DataFrame, sets: DataFrame, similarity: float, tile_size: int
) -> DataFrame:
    """Find edges between similar sets that share a rare shingle or match on common shingles (``skeleton``) alone."""
    members = materialize(sets.join(hot_buckets, "digest", "left_semi"), "crowded-sets")
    split_sets = split_by_rarity(members, similarity, tile_size)
    rare_shingle_edges = _find_verified_edges(
        project(split_sets, "digest", tile="explode(tiles)"), members, similarity
    )
    keyed_sets = extend(
        split_sets.filter(f"size(skeleton) / total >= {similarity}D"),
        node="xxhash64(total, skeleton)",
    )
    return rare_shingle_edges.union(
        _find_common_shingle_edges(keyed_sets, hot_buckets, similarity, tile_size)
    )


def _find_common_shingle_edges(
    keyed_sets: DataFrame, hot_buckets: DataFrame, similarity: float, tile_size: int
) -> DataFrame:
    """Find edges between sets that meet the threshold on their common shingles alone.

    Sets with the same common shingles and size share a ``node``. A node's members are connected if those shingles
    make them similar to each other or to another node.
    """
    nodes = aggregate_by(
        keyed_sets,
        ["node", "total"],
        first="min(digest)",
        members="count(*)",
        shingles="first(skeleton)",
    )
    nodes = materialize(nodes, "distinct-skeletons")
    memberships = project(
        hot_buckets.join(keyed_sets, "digest"), digest="node", buckets="array(bucket)"
    ).distinct()
    candidates = collisions(materialize(memberships, "skeleton-buckets"))
    sets = nodes.withColumnRenamed("node", "digest")
    edges, components, unresolved = _cluster_within_tiles(
        candidates, sets, similarity, tile_size
    )
    if unresolved is not None:
        components = connected_components(
            edges.union(
                _find_verified_edges(
                    _build_cross_component_tiles(unresolved), sets, similarity
                )
            )
        )

    members_are_similar = (
        f"size(shingles) / (2 * total - size(shingles)) >= {similarity}D"
    )
    linked_nodes = assign_representatives(
        project(
            nodes,
            "node",
            "first",
            "members",
            copies=f"if({members_are_similar}, members, 1)",
        ),
        components,
    )
    representatives = materialize(
        project(linked_nodes, "node", "first", copies="members"), "linked-skeletons"
    )
    return project(
        salted_join(
            keyed_sets.select("digest", "node"), representatives, "node", "digest"
        ),
        a="digest",
        b="first",
    )


def _find_verified_edges(
    tiles: DataFrame, sets: DataFrame, similarity: float
) -> DataFrame:
    """Return a spanning forest of the similar pairs within each ``tile``."""

    def verify_tiles(batches: Batches) -> Iterator[np.ndarray]:
        for batch, groups in rebatch_by_group(batches, "tile"):
            digests, (shingles, offsets) = batch[
                "digest"
            ].to_numpy(), unpack_list_array(batch["shingles"])
            sizes = np.diff(offsets)
            total_sizes = batch["total"].to_numpy()
            forests = []
            for start, end in groups:
                tile_shingles = shingles[offsets[start] : offsets[end]]
                a, b = find_similar_pairs(
                    tile_shingles, sizes[start:end], total_sizes[start:end], similarity
                )
                forests.append(
                    digests[
                        start
                        + np.array(
                            label_nodes(a, b) if len(a) >= end - start else (a, b)
                        )
                    ]
                )
            yield np.concatenate(forests, axis=1)

    tiled_sets = tiles.join(sets.select("digest", "shingles", "total"), "digest")
    sorted_sets = tiled_sets.repartition("tile").sortWithinPartitions("tile")
    return materialize(
        map_batches(sorted_sets, verify_tiles, "a long, b long"), "verified-links"
    )
