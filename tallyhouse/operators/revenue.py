"""Revenue reports over cleaned order lines.

Each line is counted once and grouped by its own attribute values. ``avg_margin_pct`` is the unweighted mean
of the rounded line margins, not profit divided by revenue, so many small losses can outweigh one large profit.
Unpartitioned windows run only on data already aggregated to one row per period, subregion or similar grain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.exact import (
    from_cents,
    growth_percent,
    mean,
    as_report_decimal,
    percent,
    ratio,
    total,
    sum_cents,
)
from tallyhouse.functions.periods import (
    month_start,
    month_diff,
    quarter_label,
    utc_month_start,
)
from tallyhouse.operators.cleaning import filter_dated_lines
from tallyhouse.operators.frames import extend, project, aggregate_by
from tallyhouse.operators.star import HAS_GEOGRAPHY

ORDERS = "count(DISTINCT order_id)"
CUSTOMERS = "count(DISTINCT customer_id)"
REVENUE = total("sales_amount")
PROFIT = total("profit_amount")
AVG_MARGIN = mean("profit_margin_pct")

CUSTOMER_COLUMNS = ("customer_name", "customer_id", "segment", "industry")


def monthly_revenue_trend(lines: DataFrame) -> DataFrame:
    """Compute monthly orders, revenue, profit and margin, plus growth over the previous month with data."""
    monthly_df = aggregate_by(
        extend(filter_dated_lines(lines), month=month_start("order_date")),
        ["month"],
        total_orders=ORDERS,
        monthly_revenue=REVENUE,
        monthly_profit=PROFIT,
        avg_margin_pct=AVG_MARGIN,
    )
    return project(
        monthly_df,
        "year(month) AS year",
        "month(month) AS month_number",
        "monthname(month) AS month_name",
        f"{quarter_label('month')} AS quarter_label",
        "* EXCEPT (month)",
        mom_growth_pct=growth_percent("monthly_revenue", order="month"),
    ).orderBy("year", "month_number")


def yearly_performance(lines: DataFrame) -> DataFrame:
    """Compute yearly orders, customers, revenue and profit, plus growth over the previous year with data."""
    yearly_df = aggregate_by(
        extend(filter_dated_lines(lines), year="year(order_date)"),
        ["year"],
        total_orders=ORDERS,
        unique_customers=CUSTOMERS,
        annual_revenue=REVENUE,
        annual_profit=PROFIT,
        avg_margin_pct=AVG_MARGIN,
    )
    return extend(
        yearly_df,
        revenue_per_customer=ratio("annual_revenue", "unique_customers"),
        yoy_growth_pct=growth_percent("annual_revenue", order="year"),
    ).orderBy("year")


def revenue_by_region(lines: DataFrame) -> DataFrame:
    """Compute revenue, profit, order value and revenue share per region and subregion, highest revenue first."""
    subregions_df = aggregate_by(
        lines.filter(HAS_GEOGRAPHY),
        ["region", "subregion"],
        total_orders=ORDERS,
        unique_customers=CUSTOMERS,
        total_revenue=REVENUE,
        total_profit=PROFIT,
        avg_margin_pct=AVG_MARGIN,
    )
    return extend(
        subregions_df,
        avg_order_value=ratio("total_revenue", "total_orders"),
        revenue_share_pct=percent("total_revenue", "sum(total_revenue) OVER ()"),
    ).orderBy(F.desc("total_revenue"), "region", "subregion")


def get_top_customers(
    lines: DataFrame, count: int, revenue_expr: str = REVENUE
) -> DataFrame:
    """Return the top customers by revenue. Each name, segment or industry variant of a customer ranks separately."""
    customers_df = aggregate_by(lines, CUSTOMER_COLUMNS, total_revenue=revenue_expr)
    return customers_df.orderBy(
        F.desc("total_revenue"), *map(F.asc_nulls_last, CUSTOMER_COLUMNS)
    ).limit(count)


def top_customers(lines: DataFrame, count: int = 10) -> DataFrame:
    """Report orders, profit, margin and lifespan for the top customers by revenue.

    The top customers are selected first, using revenue alone, so that only their lines are fully parsed
    and only their orders are shuffled for the distinct count.
    """
    customer_struct = f"struct({', '.join(CUSTOMER_COLUMNS)})"
    top_customer_keys = aggregate_by(
        get_top_customers(lines, count), leaders=f"collect_list({customer_struct})"
    ).scalar()
    customers_df = aggregate_by(
        lines.filter(F.array_contains(top_customer_keys, F.expr(customer_struct))),
        CUSTOMER_COLUMNS,
        total_orders=ORDERS,
        total_revenue=REVENUE,
        total_profit=PROFIT,
        avg_margin_pct=AVG_MARGIN,
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
    )
    return extend(
        customers_df,
        customer_lifespan_months=month_diff("first_order_date", "last_order_date"),
        revenue_rank="rank() OVER (ORDER BY total_revenue DESC)",
    ).orderBy("revenue_rank", *map(F.asc_nulls_last, CUSTOMER_COLUMNS))


def revenue_totals(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned order lines or the revenue fact table into a single row of overall totals."""
    return aggregate_by(
        lines,
        total_orders=ORDERS,
        unique_customers=CUSTOMERS,
        total_revenue=REVENUE,
        total_profit=PROFIT,
        avg_profit_margin=AVG_MARGIN,
        avg_order_value=ratio(REVENUE, ORDERS),
    )


def revenue_breakdown(
    lines: DataFrame,
    dimensions: Sequence[str] = ("industry", "product_category", "region"),
) -> DataFrame:
    """Compute line count, revenue, profit and revenue share for each member of each dimension in a single scan."""
    grouped_df = aggregate_by(
        lines, dimensions, line_count="count(*)", revenue=REVENUE, profit=PROFIT
    )
    members_df = aggregate_by(
        grouped_df.unpivot(
            ["line_count", "revenue", "profit"], list(dimensions), "dimension", "member"
        ),
        ["dimension", "member"],
        line_count="sum(line_count)",
        total_revenue=as_report_decimal("sum(revenue)"),
        total_profit=as_report_decimal("sum(profit)"),
    )
    dimension_total_expr = "sum(total_revenue) OVER (PARTITION BY dimension)"
    return extend(
        members_df, revenue_share_pct=percent("total_revenue", dimension_total_expr)
    )


def trailing_revenue(lines: DataFrame) -> DataFrame:
    """Compute daily revenue per region, with 30-day, 365-day and year-to-date totals and 30-day active customers.

    Each customer contributes +1 on an order date and -1 either 30 days later or on their next order date,
    whichever comes first. The running sum of these deltas is the exact distinct customer count.
    """
    customer_daily_df = aggregate_by(
        filter_dated_lines(lines, "region"),
        ["region", "customer_id", "order_date"],
        sales=sum_cents("sales_amount"),
    )
    next_order_expr = (
        "lead(order_date) OVER (PARTITION BY region, customer_id ORDER BY order_date)"
    )
    active_intervals_df = extend(
        customer_daily_df,
        leaves=f"least({next_order_expr}, date_add(order_date, 30))",
        known="if(customer_id != '', 1, 0)",
    )
    start_event = "order_date, true, sales, known"
    end_event = "leaves, false, 0L, -known"
    deltas_df = project(
        active_intervals_df,
        "region",
        f"stack(2, {start_event}, {end_event}) AS (day, sold, sales, step)",
    )
    daily_df = aggregate_by(
        deltas_df,
        ["region", "day"],
        sold="bool_or(sold)",
        sales="sum(sales)",
        step="sum(step)",
    )

    def sum_trailing_revenue(days: int) -> str:
        return from_cents(
            f"sum(sales) OVER (PARTITION BY region ORDER BY day RANGE {days - 1} PRECEDING)"
        )

    totals_df = project(
        daily_df,
        "sold",
        "region",
        order_date="day",
        day_revenue=from_cents("sales"),
        revenue_30d=sum_trailing_revenue(30),
        revenue_365d=sum_trailing_revenue(365),
        revenue_ytd=from_cents(
            "sum(sales) OVER (PARTITION BY region, year(day) ORDER BY day)"
        ),
        customers_30d="sum(step) OVER (PARTITION BY region ORDER BY day)",
    )
    return totals_df.filter("sold").drop("sold")


def late_revenue_restatement(lines: DataFrame) -> DataFrame:
    """Compute each order month's cumulative reported revenue by load month. Requires a ``loaded_at`` column."""
    sales_df = project(
        filter_dated_lines(lines),
        "sales_amount",
        order_month=month_start("order_date"),
        load_month=utc_month_start("loaded_at"),
    )
    monthly_loads_df = aggregate_by(
        sales_df,
        ["order_month", "load_month"],
        line_count="count(*)",
        added=sum_cents("sales_amount"),
    )
    running_total_expr = (
        "sum(added) OVER (PARTITION BY order_month ORDER BY load_month)"
    )
    return project(
        monthly_loads_df,
        "* EXCEPT (added)",
        added_revenue=from_cents("added"),
        reported_revenue=from_cents(running_total_expr),
        pct_of_final=percent(
            running_total_expr, "sum(added) OVER (PARTITION BY order_month)"
        ),
    )
