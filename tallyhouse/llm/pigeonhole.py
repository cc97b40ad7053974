"""Self-join of 64-bit fingerprints by Hamming distance, using the generalised pigeonhole principle.

If the bits are split into m parts whose thresholds sum to ``distance - m + 1``, two fingerprints within that distance
are within the threshold of at least one part; a threshold of -1 skips a part (Qin et al., ICDE 2018). Thresholds are
allocated per fingerprint to minimise its expected number of candidates, which avoids probing the parts in which its
value is unselective.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.tasks import Batches, map_batches
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.sources.scratch import materialize

BITS = 64
# Histograms are built per block of bits. A part has one or two blocks, which are assumed to be independent.
BLOCK_BITS = 16
BLOCKS = BITS // BLOCK_BITS
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 50
# Buckets expected to hold more fingerprints than this are salted.
BUCKET_ROWS = 2000
_PROBES_PER_BATCH = 1 << 18


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` within ``max_distance``. A pair may appear more than once.

    The input must be materialized and have distinct ``fingerprint`` values.
    """
    blocks = group_bits(_bit_pair_counts(fingerprints))
    layout = choose_layout(
        blocks, _block_histograms(fingerprints, blocks), max_distance, max_bucket_rows
    )
    return probe_and_verify(fingerprints, layout)


def group_bits(cooccurrence: np.ndarray) -> np.ndarray:
    """Group correlated bit positions into blocks.

    ``cooccurrence`` counts the rows in which two bits are both set; index 64 is a constant bit that is always set.
    Each block is seeded with the bit most correlated with all remaining bits, then greedily extended with the bit most
    correlated with the block. This concentrates the skew in a few parts, which threshold allocation can skip.
    """
    frequencies = cooccurrence / max(cooccurrence[BITS, BITS], 1)
    covariance = frequencies[:BITS, :BITS] - np.outer(
        frequencies[BITS, :BITS], frequencies[BITS, :BITS]
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    remaining, blocks = list(range(BITS)), []
    while remaining:
        block: list[int] = []
        while len(block) < BLOCK_BITS:
            block.append(
                remaining.pop(
                    int(
                        correlation[np.ix_(remaining, block or remaining)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        blocks.append(block)
    return np.array(blocks)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds by part and query, and the total cost of each query.

    ``costs`` is indexed by ``[part, threshold + 1, query]``. Starting from -1, the thresholds must use exactly
    ``distance + 1`` steps in total. This knapsack problem is solved by dynamic programming over the parts.
    """
    num_parts, num_choices, num_queries = costs.shape
    min_costs = costs[0]
    best_steps = [np.broadcast_to(np.arange(num_choices)[:, None], min_costs.shape)]
    for part_costs in costs[1:]:
        options = [
            part_costs[: steps + 1] + min_costs[steps::-1]
            for steps in range(num_choices)
        ]
        best_steps.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    steps = np.empty((num_parts, num_queries), np.int64)
    remaining = np.full(num_queries, num_choices - 1)
    for part in reversed(range(num_parts)):
        steps[part] = best_steps[part][remaining, np.arange(num_queries)]
        remaining -= steps[part]
    return steps - 1, min_costs[-1]


@dataclass(frozen=True)
class Layout:
    """Bit partitioning scheme and candidate cost model. Its size is independent of the number of fingerprints.

    ``nearby[block, d, value]`` is the fraction of all ``count`` fingerprints at distance d from the value in that block.
    """

    blocks: np.ndarray
    blocks_per_part: int
    nearby: np.ndarray
    count: int
    bucket_rows: int

    @property
    def distance(self) -> int:
        return self.nearby.shape[1] - 1

    @property
    def parts(self) -> int:
        return BLOCKS // self.blocks_per_part

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Extract each fingerprint's key for each part."""
        return _gather_bits(fingerprints, self.blocks.reshape(self.parts, -1))

    def thresholds(self, keys: np.ndarray) -> np.ndarray:
        """Return the Hamming radius to probe for each part and fingerprint."""
        return allocate_thresholds(
            np.array(
                [
                    self._costs(self._shares(part, part_keys))
                    for part, part_keys in enumerate(keys)
                ]
            )
        )[0]

    def typical_cost(self) -> float:
        """Estimate the cost of a fingerprint with the average neighbour distribution."""
        average = (self.nearby * self.nearby[:, :1]).sum(
            axis=2, keepdims=True, dtype=np.float64
        )
        return allocate_thresholds(
            np.array(
                [self._costs(list(blocks)) for blocks in np.split(average, self.parts)]
            )
        )[1][0]

    def salts(self, part: int, keys: np.ndarray) -> np.ndarray:
        """Return the number of salts for each key's bucket."""
        expected_rows = self.count * np.prod(
            [frequencies[0] for frequencies in self._shares(part, keys)], axis=0
        )
        return (expected_rows // self.bucket_rows).astype(np.int32) + 1

    def flips(self, threshold: int) -> np.ndarray:
        """Return the XOR masks that flip at most ``threshold`` bits of a key."""
        positions = range(BITS // self.parts)
        return np.array(
            [
                sum(1 << b for b in bits)
                for n in range(threshold + 1)
                for bits in combinations(positions, n)
            ]
        )

    def _shares(self, part: int, keys: np.ndarray) -> list[np.ndarray]:
        block_tables = self.nearby[
            part * self.blocks_per_part : (part + 1) * self.blocks_per_part
        ]
        return [
            table[:, (keys >> (BLOCK_BITS * i)) % (1 << BLOCK_BITS)]
            for i, table in enumerate(block_tables)
        ]

    def _costs(self, block_frequencies: list[np.ndarray]) -> np.ndarray:
        """Return one part's probe cost plus expected candidates, indexed by ``[threshold + 1, query]``."""
        joint, distances = block_frequencies[0].astype(np.float64), range(
            self.distance + 1
        )
        for frequencies in block_frequencies[1:]:
            joint = np.array(
                [(joint[: d + 1] * frequencies[d::-1]).sum(axis=0) for d in distances]
            )
        num_probes = np.array([[comb(BITS // self.parts, d)] for d in distances])
        return np.vstack(
            [
                np.zeros_like(joint[:1]),
                np.cumsum(self.count * joint + PROBE_COST * num_probes, axis=0),
            ]
        )


def choose_layout(
    blocks: np.ndarray,
    histograms: np.ndarray,
    max_distance: int,
    max_bucket_rows: int = BUCKET_ROWS,
) -> Layout:
    """Choose the layout with the lower estimated cost.

    Four narrow parts need fewer probes. Two wide parts yield fewer candidates, and are cheaper from tens of millions
    of rows upwards.
    """
    num_rows = int(histograms[0].sum())
    neighbour_freqs = np.zeros((BLOCKS, max_distance + 1, 1 << BLOCK_BITS), np.float32)
    neighbour_freqs[:, 0] = histograms / max(num_rows, 1)
    for bit in range(BLOCK_BITS):
        neighbour_freqs[:, 1:] += neighbour_freqs[
            :, :-1, np.arange(1 << BLOCK_BITS) ^ (1 << bit)
        ]
    return min(
        (
            Layout(blocks, size, neighbour_freqs, num_rows, max_bucket_rows)
            for size in (1, 2)
        ),
        key=Layout.typical_cost,
    )


def probe_and_verify(fingerprints: DataFrame, layout: Layout) -> DataFrame:
    """Join each fingerprint's probes to the bucket index, and filter the candidates by exact Hamming distance."""

    def generate_entries(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys = layout.keys(values)
            for part, thresholds in enumerate(layout.thresholds(keys)):
                yield _build_index_entries(
                    layout, part, keys[part], values, is_probe=False
                )
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    masks = layout.flips(threshold)
                    indices = np.flatnonzero(thresholds == threshold)
                    for chunk in np.array_split(
                        indices, len(indices) * len(masks) // _PROBES_PER_BATCH + 1
                    ):
                        probe_keys = (keys[part, chunk, None] ^ masks).ravel()
                        yield _build_index_entries(
                            layout,
                            part,
                            probe_keys,
                            np.repeat(values[chunk], len(masks)),
                            is_probe=True,
                        )

    entries = map_batches(
        fingerprints.select("fingerprint"),
        generate_entries,
        "bucket long, salts int, value long, probe boolean",
    )
    entries = materialize(entries, "fingerprint-buckets")
    index = project(
        entries.filter("NOT probe"),
        "bucket",
        salt="pmod(hash(value), salts)",
        a="value",
    )
    probes = project(
        entries.filter("probe"),
        "bucket",
        salt="explode(sequence(0, salts - 1))",
        b="value",
    )
    match_condition = f"a < b AND bit_count(a ^ b) <= {layout.distance}"
    return (
        probes.join(index, ["bucket", "salt"]).filter(match_condition).select("a", "b")
    )


def _build_index_entries(
    layout: Layout, part: int, keys: np.ndarray, values: np.ndarray, is_probe: bool
) -> tuple:
    return (
        keys * layout.parts + part,
        layout.salts(part, keys),
        values,
        np.full(len(keys), is_probe),
    )


def _gather_bits(fingerprints: np.ndarray, bit_groups: np.ndarray) -> np.ndarray:
    return np.array(
        [
            sum(((fingerprints >> bit) & 1) << i for i, bit in enumerate(bits))
            for bits in bit_groups
        ]
    )


def _bit_pair_counts(fingerprints: DataFrame) -> np.ndarray:
    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = np.column_stack(
            [(values[:, None] >> np.arange(BITS)) & 1, np.ones(len(values))]
        )
        return (bits.T @ bits).astype(np.int64)

    return _sum_counts(fingerprints, count_bit_pairs, (BITS + 1, BITS + 1))


def _block_histograms(fingerprints: DataFrame, blocks: np.ndarray) -> np.ndarray:
    def count_block_values(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(keys, minlength=1 << BLOCK_BITS)
                for keys in _gather_bits(values, blocks)
            ]
        )

    return _sum_counts(fingerprints, count_block_values, (BLOCKS, 1 << BLOCK_BITS))


def _sum_counts(
    fingerprints: DataFrame, count_fn, shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting fixed-shape arrays."""

    def count_partition(batches: Batches) -> Iterator[tuple]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield np.flatnonzero(counts), counts[counts != 0]

    partial_counts = map_batches(
        fingerprints.select("fingerprint"), count_partition, "cell int, tally long"
    )
    totals = aggregate_by(partial_counts, ["cell"], tally="sum(tally)").toArrow()
    counts = np.zeros(shape, np.int64)
    counts.flat[totals["cell"].to_numpy()] = totals["tally"].to_numpy()
    return counts
