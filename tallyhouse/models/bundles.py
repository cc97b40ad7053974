"""Frequent itemset mining for products ordered together, computed level by level over deduplicated baskets."""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import all_non_empty
from tallyhouse.operators.frames import extend, project, union_by_name, aggregate_by
from tallyhouse.sources.scratch import materialize

# The exact order count is almost never below this fraction of the approximate count.
SURE_SHARE = 0.75


def frequent_product_bundles(
    lines: DataFrame, min_support: float = 0.005, min_orders: int = 5
) -> DataFrame:
    """Return itemsets of two or more products that meet both the ``min_support`` and ``min_orders`` thresholds.

    ``lift`` is the ratio of the observed support to the support expected if the products were bought independently.
    """

    def get_min_count(order_count: int) -> int:
        return max(math.ceil(Fraction(str(min_support)) * order_count), min_orders)

    items = project(
        lines.filter(all_non_empty("order_id", "product_name")),
        "order_id",
        "product_name",
    )
    baskets, total_orders = _build_baskets_with_total(items, get_min_count)
    itemsets = _find_frequent_itemsets(baskets, get_min_count(total_orders))

    singletons = project(
        itemsets.filter("size(products) = 1"),
        member="products[0]",
        own_count="order_count",
    )
    members = extend(
        itemsets.filter("size(products) > 1"), member="explode(products)"
    ).join(singletons, "member")
    expected_support = f"aggregate(sort_array(collect_list(own_count)), 1D, (chance, own) -> chance * own / {total_orders})"
    bundles = aggregate_by(
        members, ["products", "order_count"], by_chance=expected_support
    )
    return project(
        bundles,
        "products",
        "size(products) AS bundle_size",
        "order_count",
        support=f"order_count / {total_orders}",
        lift=f"order_count / {total_orders} / by_chance",
    )


def _build_baskets_with_total(
    items: DataFrame, get_min_count: Callable[[int], int]
) -> tuple[DataFrame, int]:
    """Return the baskets and the exact order count, using a single shuffle on order id.

    A product with too few order lines cannot be in a frequent itemset. Pruning those products bounds the basket size
    at roughly the mean lines per order divided by the minimum support, regardless of catalogue size. The pruning
    threshold uses a conservative estimate of the order count; if that estimate is too high, the baskets are rebuilt.
    """
    aggregations = F.expr("count(*) AS lines"), F.expr(
        "approx_count_distinct(order_id) AS orders"
    )
    counts = materialize(
        items.rollup("product_name").agg(*aggregations), "product-counts"
    )
    estimated_total = int(
        SURE_SHARE * _total_orders(counts.filter("product_name IS NULL"))
    )
    baskets = _build_baskets(items, counts, get_min_count(estimated_total))
    total = _total_orders(baskets)
    return (
        baskets
        if estimated_total <= total
        else _build_baskets(items, counts, get_min_count(total))
    ), total


def _total_orders(rows: DataFrame) -> int:
    return aggregate_by(rows, total="coalesce(sum(orders), 0)").first()["total"]


def _build_baskets(items: DataFrame, counts: DataFrame, min_lines: int) -> DataFrame:
    """Count ``orders`` per distinct sorted ``basket``, keeping only products with at least ``min_lines`` lines."""
    frequent_products = counts.filter(f"lines >= {min_lines}").select(
        "product_name", "lines"
    )
    joined = items.join(
        materialize(frequent_products, "products"), "product_name", "left"
    )
    baskets = aggregate_by(
        joined,
        ["order_id"],
        basket="sort_array(collect_set(if(lines IS NULL, NULL, product_name)))",
    )
    return materialize(aggregate_by(baskets, ["basket"], orders="count(*)"), "baskets")


def _find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets in at least ``min_count`` orders, extending each prefix with later products in its basket.

    Only frequent prefixes are extended, and baskets with the same prefix and suffix are merged into one row. Counting
    uses partial aggregation by itemset, so the work stays distributed even with few distinct products.
    """
    prefixes = project(baskets, "orders", products="slice(basket, 1, 0)", rest="basket")
    levels = []
    while not levels or not prefixes.isEmpty():
        candidates = project(
            project(prefixes, "*", "posexplode(rest) AS (position, next)"),
            "orders",
            products="array_append(products, next)",
            rest="slice(rest, position + 2, size(rest))",
        )
        frequent = aggregate_by(
            candidates, ["products"], order_count="sum(orders)"
        ).filter(f"order_count >= {min_count}")
        levels.append(materialize(frequent, "product-sets"))
        extendable = candidates.filter("size(rest) > 0").join(
            levels[-1], "products", "left_semi"
        )
        prefixes = materialize(
            aggregate_by(extendable, ["products", "rest"], orders="sum(orders)"),
            "growing-sets",
        )
    return union_by_name(levels)
