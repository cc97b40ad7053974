"""Customer behaviour metrics over time, computed from clean order lines. Null amounts count as 0.

The data may be heavily skewed towards one customer. Lines are therefore either aggregated per customer
and period before windowing, which bounds partition size by the number of periods, or processed in blocks.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.exact import from_cents, percent, sum_cents
from tallyhouse.functions.periods import month_start, month_diff
from tallyhouse.functions.text import all_non_empty
from tallyhouse.operators.cleaning import filter_dated_lines
from tallyhouse.operators.frames import extend, project, union_by_name, aggregate_by
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.sequences import (
    HEAVY_KEY_ROWS,
    SequenceSpec,
    SequenceEvaluator,
    apply_with_skew_handling,
    heavy_keys,
    walk_in_blocks,
)
from tallyhouse.sources.scratch import materialize

_SALES_CENTS = sum_cents("sales_amount")
_CUSTOMER_PERIOD_WINDOW = "OVER (PARTITION BY customer_id ORDER BY period)"


def _sales_per_period(lines: DataFrame, period_expr: str) -> DataFrame:
    """Sum ``sales`` in cents per customer and ``period``. Periods without order lines are omitted."""
    return aggregate_by(
        extend(filter_dated_lines(lines, "customer_id"), period=period_expr),
        ["customer_id", "period"],
        sales=_SALES_CENTS,
    )


def _yearly_movements(lines: DataFrame) -> DataFrame:
    """Break down yearly revenue in cents by each customer's sales in the previous calendar year."""
    customer_years = extend(
        _sales_per_period(lines, "year(order_date)"),
        is_new=f"lag(period) {_CUSTOMER_PERIOD_WINDOW} IS NULL",
        prior=f"if(lag(period) {_CUSTOMER_PERIOD_WINDOW} = period - 1, lag(sales) {_CUSTOMER_PERIOD_WINDOW}, NULL)",
    )
    yearly_totals = aggregate_by(
        customer_years,
        ["period"],
        closing="sum(sales)",
        first_time="sum(if(is_new, sales, 0))",
        returned="sum(if(prior IS NULL AND NOT is_new, sales, 0))",
        retained="sum(if(prior IS NULL, 0, sales))",
        retained_before="sum(coalesce(prior, 0))",
        rises="sum(greatest(sales - prior, 0))",
        falls="sum(greatest(prior - sales, 0))",
        active_customers="count(*)",
        new_customers="count_if(is_new)",
    )
    prior_year_window = (
        "OVER (ORDER BY period RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return extend(
        yearly_totals, opening=f"coalesce(sum(closing) {prior_year_window}, 0)"
    ).orderBy("period")


def net_revenue_retention(lines: DataFrame) -> DataFrame:
    """Compute yearly net revenue retention (NRR), with active and new customer counts."""
    return project(
        _yearly_movements(lines),
        year="period",
        revenue=from_cents("closing"),
        prior_year_revenue=from_cents("opening"),
        retained_revenue=from_cents("retained"),
        nrr_pct=percent("retained", "opening"),
        active_customers="active_customers",
        new_customers="new_customers",
    )


def customer_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Split year-over-year revenue change into new, returning, expansion, contraction and lost revenue."""
    return project(
        _yearly_movements(lines),
        year="period",
        opening_revenue=from_cents("opening"),
        new_revenue=from_cents("first_time"),
        returning_revenue=from_cents("returned"),
        expansion=from_cents("rises"),
        contraction=from_cents("falls"),
        lost_revenue=from_cents("opening - retained_before"),
        closing_revenue=from_cents("closing"),
    )


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, grouping customers by the month of their first order."""
    customer_months = _sales_per_period(lines, month_start("order_date"))
    cohorts = extend(
        customer_months, cohort_month=f"min(period) {_CUSTOMER_PERIOD_WINDOW}"
    )
    activity = aggregate_by(
        cohorts,
        ["cohort_month", "period"],
        active_customers="count(*)",
        sales="sum(sales)",
    )
    with_size = extend(
        activity,
        cohort_size="first(active_customers) OVER (PARTITION BY cohort_month ORDER BY period)",
    )
    return project(
        with_size,
        "cohort_month",
        f"{month_diff('cohort_month', 'period')} AS months_since",
        "cohort_size",
        "active_customers",
        retention_pct=percent("active_customers", "cohort_size"),
        revenue=from_cents("sales"),
    )


def lapsed_customers(lines: DataFrame) -> DataFrame:
    """Return repeat customers inactive for longer than their longest order gap, as of the latest order date overall."""
    customer_days = extend(
        _sales_per_period(lines, "order_date"),
        gap=f"datediff(period, lag(period) {_CUSTOMER_PERIOD_WINDOW})",
        days_to_last="datediff(max(period) OVER (PARTITION BY customer_id), period)",
    )
    customers = aggregate_by(
        customer_days,
        ["customer_id"],
        order_days="count(*)",
        last_order_date="max(period)",
        longest_gap_days="max(gap)",
        final_year="sum(if(days_to_last < 365, sales, 0))",
    )
    customers = materialize(customers, "customers")
    as_of_date = aggregate_by(customers, today="max(last_order_date)").scalar()
    return project(
        customers.withColumn("today", as_of_date),
        "* EXCEPT (final_year, today)",
        days_silent="datediff(today, last_order_date)",
        final_year_revenue=from_cents("final_year"),
    ).filter("days_silent > longest_gap_days")


def customer_concentration(lines: DataFrame) -> DataFrame:
    """Rank customers by descending revenue and compute their cumulative share of total revenue."""
    customers = aggregate_by(
        lines.filter(all_non_empty("customer_id")), ["customer_id"], sales=_SALES_CENTS
    )
    customers = materialize(extend(customers, highest_first="-sales"), "customers")
    spec = SequenceSpec(
        [],
        ["highest_first", "customer_id"],
        running={"revenue_position": "1", "so_far": "sales"},
    )
    total_sales = aggregate_by(customers, whole="sum(sales)").scalar()
    return project(
        walk_in_blocks(customers, spec).withColumn("whole", total_sales),
        "customer_id",
        total_revenue=from_cents("sales"),
        revenue_position="revenue_position",
        cumulative_revenue=from_cents("so_far"),
        cumulative_share_pct=percent("so_far", "whole"),
    )


def customer_order_history(
    lines: DataFrame, heavy_key_rows: int = HEAVY_KEY_ROWS
) -> DataFrame:
    """Return each customer's orders with a sequence number, days since the previous order and cumulative revenue."""
    spec = SequenceSpec(
        keys=["customer_id"],
        order=["order_date", "order_id"],
        running={"order_number": "1", "so_far": "sales"},
        previous={"previous_date": "order_date"},
    )

    def sequence_orders(
        line_subset: DataFrame, evaluator: SequenceEvaluator
    ) -> DataFrame:
        orders = aggregate_by(
            line_subset,
            ["customer_id", "order_id"],
            order_date="min(order_date)",
            line_count="count(*)",
            sales=_SALES_CENTS,
            profit=sum_cents("profit_amount"),
        )
        return evaluator(orders, spec)

    skewed_keys = heavy_keys(lines, "customer_id", heavy_key_rows)
    return project(
        apply_with_skew_handling(
            filter_dated_lines(lines, "customer_id", "order_id"),
            "customer_id",
            skewed_keys,
            sequence_orders,
        ),
        "customer_id",
        "order_id",
        "order_date",
        "line_count",
        order_revenue=from_cents("sales"),
        order_profit=from_cents("profit"),
        order_number="order_number",
        days_since_previous="datediff(order_date, previous_date)",
        revenue_to_date=from_cents("so_far"),
    )


def resolve_customer_accounts(lines: DataFrame) -> DataFrame:
    """Group customer ids into accounts when they are transitively linked by case-insensitive name matches.

    Each id gets an edge to the minimum id for each of its names, which avoids all-pairs edges. The
    account id is the minimum customer id in the connected component.
    """
    normalized = extend(
        lines.filter(all_non_empty("customer_id")), name="upper(customer_name)"
    )
    aliases = materialize(
        aggregate_by(normalized, ["customer_id", "name"], sales=_SALES_CENTS), "aliases"
    )
    names = aggregate_by(
        aliases.filter(all_non_empty("name")),
        ["name"],
        first_id="min(customer_id)",
        ids="count(*)",
    )
    shared_names = materialize(names.filter("ids > 1"), "names")
    components = connected_components(
        project(aliases.join(shared_names, "name"), a="customer_id", b="first_id")
    )

    customers = aggregate_by(aliases, ["customer_id"], sales="sum(sales)")
    labelled = customers.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    )
    members = materialize(labelled, "members")
    linked = members.filter("component IS NOT NULL")
    accounts = aggregate_by(
        linked,
        ["component"],
        first_id="min(customer_id)",
        ids="count(*)",
        account_sales="sum(sales)",
    )
    return project(
        union_by_name(
            [
                linked.join(materialize(accounts, "accounts"), "component"),
                members.filter("component IS NULL"),
            ]
        ),
        "customer_id",
        account_id="coalesce(first_id, customer_id)",
        account_size="coalesce(ids, 1)",
        customer_revenue=from_cents("sales"),
        account_revenue=from_cents("coalesce(account_sales, sales)"),
    )
