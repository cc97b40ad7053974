"""Multiway number partitioning using the Karmarkar-Karp largest differencing method."""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

# A bin, represented as (total load, item ids).
Window = tuple[int, list[int]]


def partition(sizes: Mapping[int, int], n_bins: int) -> list[Window]:
    """Partition items into at most ``n_bins`` bins of near-equal load, given a mapping of item id to size.

    Each item starts as its own partial partition. The two partitions with the largest difference between maximum
    and minimum load are merged, pairing the heaviest bin of one with the lightest of the other, until one remains.
    A partition is stored as a heap of its non-empty bins, so the cost of a merge scales with the smaller side.
    """
    partitions = [(-size, item, size, [(size, [item])]) for item, size in sizes.items()]
    heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            partitions
        ), heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # The heaviest bins on each side pair with empty bins, so only the excess over n_bins needs merging.
        n_merges = max(len(larger) + len(smaller) - n_bins, 0)
        lightest_bins = [heappop(larger) for _ in range(n_merges)]
        max_load = max(max_load, other_max_load)
        for load, items in sorted(smaller):
            other_load, other_items = lightest_bins.pop() if lightest_bins else (0, [])
            other_items.extend(items)
            heappush(larger, (load + other_load, other_items))
            max_load = max(max_load, load + other_load)
        min_load = larger[0][0] if len(larger) == n_bins else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, larger))
    return partitions[0][3] if partitions else []


def fit(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack all items, identified by their index in ``sizes``, into bins with a load of at most ``capacity``.

    The bin count starts at a lower bound and increases while most bins exceed the capacity. Once a third of the
    bins fit, the heaviest of those are closed and the remaining items are repartitioned. This wastes about half as
    much space as increasing the count until every bin fits.
    """
    if any(size > capacity for size in sizes):
        raise ValueError(f"An item is larger than the capacity of {capacity}")
    remaining = dict(enumerate(sizes))
    closed_bins = []
    n_extra_bins = 0
    while remaining:
        min_bins = max(
            -(-sum(remaining.values()) // capacity),
            sum(2 * size > capacity for size in remaining.values()),
            1,
        )
        bins = partition(remaining, min_bins + n_extra_bins)
        feasible_bins = sorted(
            (bin_ for bin_ in bins if bin_[0] <= capacity), reverse=True
        )
        n_to_close = (
            len(bins) if len(feasible_bins) == len(bins) else -(-len(bins) // 3)
        )
        if len(feasible_bins) < n_to_close:
            n_extra_bins += 1 + n_extra_bins // 4
            continue
        for bin_ in feasible_bins[:n_to_close]:
            closed_bins.append(bin_)
            for item in bin_[1]:
                del remaining[item]
        n_extra_bins = 0
    return closed_bins
