"""Product profitability metrics from clean order lines. Each distinct spelling of a name is a separate product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.exact import (
    from_cents,
    mean,
    as_report_decimal,
    percent,
    ratio,
    total,
    sum_cents,
)
from tallyhouse.functions.text import all_non_empty
from tallyhouse.operators.cleaning import filter_dated_lines
from tallyhouse.operators.frames import (
    prevent_filter_pushdown,
    extend,
    project,
    aggregate_by,
)
from tallyhouse.operators.revenue import AVG_MARGIN, PROFIT, REVENUE
from tallyhouse.operators.sequences import SequenceSpec, walk_in_blocks
from tallyhouse.sources.scratch import materialize

AVG_DISCOUNT_PCT = percent("sum(discount_rate)", "count(discount_rate)")


def aggregate_product_measures(lines: DataFrame, **extra_measures: str) -> DataFrame:
    """Compute per-product totals, means and ``extra_measures``. The profitability flag uses the unrounded mean margin."""
    products = aggregate_by(
        lines,
        ["product_name"],
        total_transactions="count(*)",
        total_revenue=REVENUE,
        total_profit=PROFIT,
        avg_margin_pct=AVG_MARGIN,
        avg_deal_size=mean("sales_amount"),
        avg_discount_pct=AVG_DISCOUNT_PCT,
        margin=f"try_divide({total('profit_margin_pct')}, count(profit_margin_pct))",
        **extra_measures,
    )
    return project(
        products,
        f"{rules.product_category('product_name')} AS product_category",
        "product_name",
        f"{rules.product_tier('product_name')} AS product_tier",
        "* EXCEPT (product_name, margin)",
        profitability_flag=rules.PROFITABILITY.of("margin"),
    )


def product_profitability(lines: DataFrame) -> DataFrame:
    """Return each product's margin, discount, in-category revenue rank and profitability flag, highest revenue first."""
    return project(
        aggregate_product_measures(lines.filter("product_name IS NOT NULL")),
        "* EXCEPT (profitability_flag)",
        "rank() OVER (PARTITION BY product_category ORDER BY total_revenue DESC) AS revenue_rank_in_category",
        "profitability_flag",
    ).orderBy(F.desc("total_revenue"), "product_name")


def tier_category_sales(lines: DataFrame) -> DataFrame:
    """Return line counts and sales per product tier and category, highest sales first."""
    keys = ["product_tier", "product_category"]
    sales = aggregate_by(lines, keys, transaction_count="count(*)", total_sales=REVENUE)
    return sales.orderBy(F.desc("total_sales"), *keys)


def discount_profitability(lines: DataFrame) -> DataFrame:
    """Compute profit per product and discount rate, plus cumulative profit at or above that rate."""
    product_lines = prevent_filter_pushdown(
        lines.filter(all_non_empty("product_name")), "discount_rate"
    )
    discount_totals = aggregate_by(
        product_lines.filter("discount_rate IS NOT NULL"),
        ["product_name", "discount_rate"],
        line_count="count(*)",
        loss_lines="count_if(profit_amount < 0)",
        total_revenue=REVENUE,
        total_profit=PROFIT,
        avg_margin_pct=AVG_MARGIN,
    )
    cumulative_profit = (
        "sum(total_profit) OVER (PARTITION BY product_name ORDER BY discount_rate DESC)"
    )
    return extend(
        discount_totals, profit_at_or_above=as_report_decimal(cumulative_profit)
    )


def price_volume_split(lines: DataFrame) -> DataFrame:
    """Decompose each product's year-over-year revenue change into volume and price effects.

    The volume effect is the change in seats at the prior calendar year's price; the price effect is the
    remainder. Both are null unless seats were sold in the prior year. Names are grouped by product key.
    """
    product_lines = prevent_filter_pushdown(
        filter_dated_lines(lines, "product_name"), "sales_amount", "quantity"
    )
    keyed = extend(
        product_lines,
        year="year(order_date)",
        product_key=rules.product_key("product_name"),
    )
    yearly_totals = aggregate_by(
        keyed.filter("sales_amount IS NOT NULL AND quantity IS NOT NULL"),
        ["year", "product_key"],
        seats="try_cast(sum(CAST(quantity AS DECIMAL(28, 0))) AS BIGINT)",
        revenue=REVENUE,
    )
    prior_year_window = "OVER (PARTITION BY product_key ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    with_prior = extend(
        yearly_totals,
        prior_seats=f"max(seats) {prior_year_window}",
        prior_revenue=f"max(revenue) {prior_year_window}",
    )
    revenue_at_prior_price = ratio("seats * prior_revenue", "greatest(prior_seats, 0)")
    return extend(
        with_prior,
        volume_effect=as_report_decimal(f"{revenue_at_prior_price} - prior_revenue"),
        price_effect=as_report_decimal(f"revenue - {revenue_at_prior_price}"),
    )


def filter_valid_margin_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a non-empty product name, positive sales and a non-null profit margin."""
    parsed = prevent_filter_pushdown(
        lines.filter(all_non_empty("product_name")), "sales_amount", "profit_margin_pct"
    )
    return parsed.filter("sales_amount > 0 AND profit_margin_pct IS NOT NULL")


def margin_outliers(lines: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return lines whose margin is more than ``iqr_multiplier`` interquartile ranges outside the product's quartiles.

    Exact quartiles are computed from counts per product and margin, which avoids sorting a high-volume
    product's lines in a single partition.
    """
    valid_lines = filter_valid_margin_lines(lines)
    counts = materialize(
        aggregate_by(
            valid_lines, ["product_name", "profit_margin_pct"], lines="count(*)"
        ),
        "margins",
    )
    running_counts = walk_in_blocks(
        counts,
        SequenceSpec(
            ["product_name"], ["profit_margin_pct"], running={"through": "lines"}
        ),
    )
    quartiles = aggregate_by(
        running_counts.join(
            aggregate_by(counts, ["product_name"], all_lines="sum(lines)"),
            "product_name",
        ),
        ["product_name"],
        lower_quartile="min(profit_margin_pct) FILTER (WHERE 4 * through >= all_lines)",
        upper_quartile="min(profit_margin_pct) FILTER (WHERE 4 * through >= 3 * all_lines)",
    )
    tolerance = f"{iqr_multiplier} * (upper_quartile - lower_quartile)"
    is_outlier = f"profit_margin_pct < lower_quartile - {tolerance} OR profit_margin_pct > upper_quartile + {tolerance}"
    return project(
        valid_lines.join(materialize(quartiles, "quartiles"), "product_name").filter(
            is_outlier
        ),
        "row_id",
        "order_id",
        "product_name",
        "sales_amount",
        "profit_margin_pct",
        "lower_quartile",
        "upper_quartile",
        side="if(profit_margin_pct < lower_quartile, 'low', 'high')",
    )


def profit_leaks(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top loss-making customer-product pairs per subregion, with their share of its total losses.

    Spark applies the rank limit in each task before the shuffle, so no task has to sort a whole subregion.
    """
    subregion_keys = ["region", "subregion"]
    pair_keys = [*subregion_keys, "customer_id", "product_name"]
    pair_totals = aggregate_by(
        lines.filter(all_non_empty(*pair_keys)),
        pair_keys,
        line_count="count(*)",
        sales=sum_cents("sales_amount"),
        profit=sum_cents("profit_amount"),
    )
    losses = materialize(pair_totals.filter("profit < 0"), "leaks")
    rank_expr = "row_number() OVER (PARTITION BY region, subregion ORDER BY profit, customer_id, product_name)"
    top_losses = extend(losses, leak_rank=rank_expr).filter(f"leak_rank <= {limit}")
    return project(
        top_losses.join(
            aggregate_by(losses, subregion_keys, all_losses="sum(profit)"),
            subregion_keys,
        ),
        *subregion_keys,
        "leak_rank",
        "customer_id",
        "product_name",
        "line_count",
        total_revenue=from_cents("sales"),
        total_profit=from_cents("profit"),
        loss_share_pct=percent("profit", "all_losses"),
    )


def gold_tier_upgrades(lines: DataFrame) -> DataFrame:
    """Compute customers by initial tier, upgrade rate and mean days to upgrade per product family with Gold sales."""
    name = "upper(product_name)"
    family = f"if(product_tier = 'Gold', left({name}, length({name}) - {len(rules.GOLD_SUFFIX)}), {name})"
    first_orders = aggregate_by(
        extend(
            filter_dated_lines(lines, "customer_id", "product_name"),
            product_family=family,
        ),
        ["product_family", "customer_id"],
        standard="min(order_date) FILTER (WHERE product_tier = 'Standard')",
        gold="min(order_date) FILTER (WHERE product_tier = 'Gold')",
    )
    standard_first_count = "count_if(gold IS NULL OR standard < gold)"
    upgraded_count = "count_if(standard < gold)"
    families = aggregate_by(
        first_orders,
        ["product_family"],
        gold_first_customers=f"count(*) - {standard_first_count}",
        standard_first_customers=standard_first_count,
        upgraded_customers=upgraded_count,
        upgrade_rate_pct=percent(upgraded_count, standard_first_count),
        avg_days_to_upgrade=ratio(
            "sum(datediff(gold, standard)) FILTER (WHERE standard < gold)",
            upgraded_count,
        ),
    )
    return families.filter("gold_first_customers + upgraded_customers > 0")
