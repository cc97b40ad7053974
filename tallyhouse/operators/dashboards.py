"""KPI summaries for the four dashboard pages. Each returns exactly one row, even for empty input."""

from pyspark.sql import DataFrame

from tallyhouse.functions import rules
from tallyhouse.functions.exact import to_cents, from_cents, percent, ratio
from tallyhouse.operators.churn import CHURN_RATE, CHURNED_COUNT, LOST_REVENUE
from tallyhouse.operators.frames import extend, project, join_single_rows, aggregate_by
from tallyhouse.operators.products import aggregate_product_measures
from tallyhouse.operators.revenue import (
    CUSTOMER_COLUMNS,
    CUSTOMERS,
    AVG_MARGIN,
    PROFIT,
    REVENUE,
    get_top_customers,
)
from tallyhouse.operators.star import HAS_GEOGRAPHY, with_churn_measures
from tallyhouse.sources.scratch import materialize


def executive_summary(lines: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return total revenue, total profit, average line margin, revenue-weighted margin and churn rate."""
    sales = aggregate_by(
        lines,
        total_revenue=REVENUE,
        total_profit=PROFIT,
        avg_margin_pct=AVG_MARGIN,
        weighted_margin_pct=percent(PROFIT, REVENUE),
    )
    return join_single_rows(sales, aggregate_by(subscribers, churn_rate_pct=CHURN_RATE))


def retention_summary(subscribers: DataFrame) -> DataFrame:
    """Churned and high-risk subscribers, revenue already lost, and two-year against month-to-month lifetime value."""
    two_year_filter = f"FILTER (WHERE contract_type = '{rules.TWO_YEAR}')"
    monthly_filter = f"FILTER (WHERE contract_type = '{rules.MONTH_TO_MONTH}')"
    two_year_sum = f"sum(customer_ltv) {two_year_filter}"
    two_year_count = f"count(customer_ltv) {two_year_filter}"
    monthly_sum = f"sum(customer_ltv) {monthly_filter}"
    monthly_count = f"count(customer_ltv) {monthly_filter}"
    return aggregate_by(
        with_churn_measures(subscribers),
        churned_customers=CHURNED_COUNT,
        revenue_at_risk=LOST_REVENUE,
        high_risk_customers=f"count_if(churn_risk_segment = '{rules.HIGH_RISK}')",
        two_year_avg_ltv=ratio(two_year_sum, two_year_count),
        month_to_month_avg_ltv=ratio(monthly_sum, monthly_count),
        ltv_ratio=ratio(
            f"{two_year_sum} * {monthly_count}", f"{monthly_sum} * {two_year_count}"
        ),
    )


def _top_product_agg(measure: str) -> str:
    """Build a SQL aggregate for the top product's name and value by ``measure``, breaking ties by ascending name."""
    non_null_filter = (
        f"FILTER (WHERE product_name IS NOT NULL AND {measure} IS NOT NULL)"
    )
    return (
        f"min(struct(-{measure}, product_name, {measure} AS value)) {non_null_filter}"
    )


def product_summary(lines: DataFrame) -> DataFrame:
    """Return the top products by revenue and margin, the unprofitable product count and the average line discount."""
    summary = aggregate_by(
        aggregate_product_measures(
            lines, discounts="sum(discount_rate)", discounted="count(discount_rate)"
        ),
        seller=_top_product_agg("total_revenue"),
        earner=_top_product_agg("avg_margin_pct"),
        unprofitable="count_if(product_name IS NOT NULL AND profitability_flag = 'Unprofitable')",
        discount=percent("sum(discounts)", "sum(discounted)"),
    )
    return project(
        summary,
        top_product="seller.product_name",
        top_product_revenue="seller.value",
        best_margin_product="earner.product_name",
        best_margin_pct="earner.value",
        unprofitable_products="unprofitable",
        avg_discount_pct="discount",
    )


def customer_geography_summary(lines: DataFrame) -> DataFrame:
    """Return the top customer, revenue per customer, total profit and the number of loss-making subregions."""
    subtotals = aggregate_by(
        extend(lines, place=f"if({HAS_GEOGRAPHY}, struct(region, subregion), NULL)"),
        [*CUSTOMER_COLUMNS, "place"],
        sales=f"sum({to_cents('sales_amount')})",
        profit=f"sum({to_cents('profit_amount')})",
    )
    subtotals = materialize(subtotals, "customer-places")
    revenue = from_cents("sum(sales)")
    profit = from_cents("sum(profit)")
    top_customer = project(
        get_top_customers(subtotals, 1, revenue),
        top_customer_name="customer_name",
        top_customer_id="customer_id",
        top_customer_revenue="total_revenue",
    )
    totals = aggregate_by(
        subtotals, revenue_per_customer=ratio(revenue, CUSTOMERS), total_profit=profit
    )
    subregions = aggregate_by(
        subtotals.filter("place IS NOT NULL"), ["place"], profit="sum(profit)"
    )
    return join_single_rows(
        top_customer,
        totals,
        aggregate_by(subregions, loss_subregions="count_if(profit < 0)"),
    )
