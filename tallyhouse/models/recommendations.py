"""Product recommendations based on popularity within each customer's peer group.

Customers are grouped by industry. A product's score is its buyer count in the group plus its global buyer
share times a prior weight, which smooths small groups towards global popularity. The catalogue is ranked
once per group rather than per customer: for a customer who owns ``m`` products, the top ``n`` new products
are always within the top ``m + n``.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions import rules
from tallyhouse.functions.text import literal
from tallyhouse.operators.cleaning import filter_dated_lines
from tallyhouse.operators.frames import extend, project, union_by_name, aggregate_by
from tallyhouse.operators.sequences import SequenceSpec, walk_in_blocks
from tallyhouse.sources.scratch import materialize

PEER_PRIOR_WEIGHT = 10


def backtest_offers(
    lines: DataFrame, top_n: int = 3, peer_column: str = "industry"
) -> DataFrame:
    """Generate offers with the latest order year held out, flagging those purchased that year as ``bought_later``.

    ``offer_rank`` is the model's ranking and ``popular_rank`` is the popularity baseline's. Each returned
    row is in the ``top_n`` of at least one of them.
    """
    keyed_lines = extend(
        filter_dated_lines(lines, "customer_id", "product_name"),
        product_key=rules.product_key("product_name"),
    )
    purchases = aggregate_by(
        extend(keyed_lines, peer_group=f"nullif({peer_column}, '')"),
        ["customer_id", "product_key", "peer_group"],
        first_year="min(year(order_date))",
        last_year="max(year(order_date))",
    )
    purchases = materialize(purchases, "purchases")
    latest_year = aggregate_by(purchases, latest="coalesce(max(last_year), 0)").first()[
        "latest"
    ]

    offers = recommend(purchases.filter(f"first_year < {latest_year}"), top_n)
    holdout = aggregate_by(
        purchases.filter(f"last_year = {latest_year}"),
        ["customer_id", "product_key"],
        hit="true",
    )
    labelled = offers.join(holdout, ["customer_id", "product_key"], "left")
    return materialize(
        project(labelled, "* EXCEPT (hit)", bought_later="hit IS NOT NULL"), "offers"
    )


def recommend(purchases: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank new products for each customer, from rows of ``customer_id``, ``product_key`` and ``peer_group``."""
    group_counts = aggregate_by(
        purchases, ["customer_id", "peer_group"], products="count(*)"
    )
    customers = aggregate_by(
        group_counts,
        ["customer_id"],
        peer_group="max(struct(peer_group IS NOT NULL, products, peer_group)).peer_group",
        depth=f"sum(products) + {top_n}",
    )
    customers = materialize(customers, "customers")
    owned = project(purchases, "customer_id", "product_key").distinct()
    rankings = _rank_products_by_peer_group(
        owned.join(customers, "customer_id"), customers.count()
    )

    # Products with no buyers in the peer group are scored on global share alone, so use the global ranking for those.
    lookups = project(
        customers,
        "customer_id",
        "depth",
        chart="explode(array_compact(array('', peer_group)))",
    )
    top_products = extend(lookups, position="explode(sequence(1, depth))").join(
        rankings, ["chart", "position"]
    )
    candidates = aggregate_by(
        union_by_name([top_products, extend(owned, is_owned="true")]).repartition(
            "customer_id"
        ),
        ["customer_id", "product_key"],
        score="max(score)",
        all_buyers="max(all_buyers)",
        is_new="count(is_owned) = 0",
    )
    ranked = project(
        candidates.filter("is_new"),
        "customer_id",
        "product_key",
        offer_rank="row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_key)",
        popular_rank="row_number() OVER (PARTITION BY customer_id ORDER BY all_buyers DESC, product_key)",
    )
    return ranked.filter(f"least(offer_rank, popular_rank) <= {top_n}")


def _rank_products_by_peer_group(owned: DataFrame, customer_count: int) -> DataFrame:
    """Rank products by score within each peer group and globally. The global ranking uses the key ''."""
    peer_counts = materialize(
        aggregate_by(owned, ["peer_group", "product_key"], buyers="count(*)"), "buyers"
    )
    totals = aggregate_by(peer_counts, ["product_key"], all_buyers="sum(buyers)")
    buyer_counts = union_by_name(
        [
            peer_counts.filter("peer_group IS NOT NULL").join(totals, "product_key"),
            totals,
        ]
    )
    score = f"coalesce(buyers, 0) + all_buyers * {literal(PEER_PRIOR_WEIGHT / max(customer_count, 1))}"
    scored = project(
        buyer_counts,
        "product_key",
        "all_buyers",
        chart="coalesce(peer_group, '')",
        score=score,
    )
    rank_spec = SequenceSpec(
        ["chart"], ["best_first", "product_key"], running={"position": "1"}
    )
    return materialize(
        walk_in_blocks(extend(scored, best_first="-score"), rank_spec), "charts"
    )


def select_model_offers(offers: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the model's ``top_n`` offers per customer, dropping baseline-only rows."""
    return project(
        offers.filter(f"offer_rank <= {top_n}"),
        "customer_id",
        "offer_rank",
        "product_key",
        "bought_later",
    )


def hit_rates(offers: DataFrame, top_n: int = 3) -> DataFrame:
    """Count the offers that were later purchased, for both the model and the popularity baseline."""
    return aggregate_by(
        offers,
        customers="count_if(offer_rank = 1)",
        offers=f"count_if(offer_rank <= {top_n})",
        model_hits=f"count_if(bought_later AND offer_rank <= {top_n})",
        baseline_hits=f"count_if(bought_later AND popular_rank <= {top_n})",
    )
