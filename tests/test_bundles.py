"""Test frequent product bundles against brute-force itemset counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.models import bundles


@pytest.mark.parametrize(
    "sure_share",
    [bundles.SURE_SHARE, 10],
    ids=["usual estimate", "estimate far too high"],
)
def test_bundles_are_independent_of_order_count_estimate(
    spark, monkeypatch, sure_share
):
    monkeypatch.setattr(bundles, "SURE_SHARE", sure_share)
    rng = random.Random(3)
    orders = [
        rng.choices("ABCDEFG", range(7, 0, -1), k=n % 5) + [f"custom {n}"]
        for n in range(200)
    ]
    lines = [
        (str(order_id), product)
        for order_id, order in enumerate(orders)
        for product in order
    ]
    itemset_counts = Counter(
        itemset
        for order in orders
        for size in range(2, 6)
        for itemset in combinations(sorted(set(order)), size)
    )

    bundles_df = bundles.frequent_product_bundles(
        spark.createDataFrame(lines, "order_id string, product_name string"), 0.05
    )
    assert {
        (tuple(row.products), row.order_count, row.support)
        for row in bundles_df.collect()
    } == {
        (itemset, count, count / 200)
        for itemset, count in itemset_counts.items()
        if count >= 10
    }
