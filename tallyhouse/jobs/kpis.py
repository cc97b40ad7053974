"""Materialize the eight KPIs as small tables so that dashboards do not have to scan the facts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.jobs.concurrency import replace_tables
from tallyhouse.operators import churn, products, revenue
from tallyhouse.operators.frames import extend
from tallyhouse.sources.warehouse import Warehouse

# Each KPI's query and source table. Product, geography and customer keys are not unique in the dimensions, so
# joining on them would duplicate fact rows. KPIs that group by those attributes read the silver tables instead.
KPIS = {
    "monthly_revenue_trend": (revenue.monthly_revenue_trend, "fact_revenue"),
    "revenue_by_region": (revenue.revenue_by_region, "clean_sales"),
    "product_profitability": (products.product_profitability, "clean_sales"),
    "top_customers": (revenue.top_customers, "fact_revenue"),
    "churn_by_contract": (churn.churn_by_contract, "clean_subscribers"),
    "high_risk_watchlist": (churn.high_risk_watchlist, "clean_subscribers"),
    "ltv_by_segment": (churn.ltv_by_segment, "clean_subscribers"),
    "yearly_performance": (revenue.yearly_performance, "fact_revenue"),
}
# Stored tables do not preserve row order, so this column records each report's sort order.
REPORT_ORDER = "report_order"


def store_kpis(
    warehouse: Warehouse, silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame]
) -> None:
    """Overwrite the tables in the ``kpi`` layer."""
    sources = {
        **silver,
        "fact_revenue": gold["fact_revenue"].withColumnRenamed("date_id", "order_date"),
    }
    order_column = {REPORT_ORDER: "monotonically_increasing_id()"}
    reports = {
        name: extend(query(sources[source]), **order_column)
        for name, (query, source) in KPIS.items()
    }
    replace_tables(warehouse, "kpi", reports)


def read_kpis(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the KPI tables, keyed by name and sorted in report order."""
    return {
        name: warehouse.read("kpi", name).orderBy(REPORT_ORDER).drop(REPORT_ORDER)
        for name in KPIS
    }
