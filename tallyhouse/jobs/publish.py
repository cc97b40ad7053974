"""Publish the stored tables and the eight KPIs as views with stable names for SQL and dashboard users.

A view resolves its table's current rows at query time. It therefore reflects every refresh, including
those run by other applications, and serves the previous rows while a refresh is in progress.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.exact import as_report_decimal
from tallyhouse.functions.text import literal, quoted
from tallyhouse.jobs.bronze import read_bronze
from tallyhouse.jobs.gold import GOLD_TABLES
from tallyhouse.jobs.kpis import KPIS, REPORT_ORDER
from tallyhouse.jobs.silver import SILVER_TABLES
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.profiling import union_table_reports
from tallyhouse.sources.landing import FEEDS
from tallyhouse.sources.warehouse import LOAD_TIMESTAMP_COLUMNS, Warehouse

# A table's control total is the sum of the first of these columns present in its schema.
_AMOUNT_COLUMNS = (
    "sales_amount",
    "monthly_charges",
    "monthly_revenue",
    "total_revenue",
    "annual_revenue",
    "total_lost_revenue",
    "total_ltv",
)


def publish(warehouse: Warehouse, layer: str, table_names: Iterable[str]) -> None:
    """Create or replace a temporary view for each given table, named after the table."""
    for name in table_names:
        query = _build_view_query(warehouse, layer, name)
        view_query = (
            f"SELECT * EXCEPT ({LOAD_TIMESTAMP_COLUMNS[layer]}) FROM ({query})"
            if layer in LOAD_TIMESTAMP_COLUMNS
            else query
        )
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {view_query}")


def publish_views(warehouse: Warehouse) -> DataFrame:
    """Publish the silver, gold and KPI views, and return the row counts of the gold and KPI views."""
    for layer, table_names in {
        "silver": SILVER_TABLES,
        "gold": GOLD_TABLES,
        "kpi": KPIS,
    }.items():
        publish(warehouse, layer, table_names)
    view_kinds = dict.fromkeys(GOLD_TABLES, "table") | dict.fromkeys(KPIS, "kpi")
    count_queries = (
        f"SELECT '{name}' AS view_name, '{kind}' AS kind, count(*) AS row_count FROM {name}"
        for name, kind in view_kinds.items()
    )
    return warehouse.spark.sql(" UNION ALL ".join(count_queries))


def view_totals(spark: SparkSession) -> DataFrame:
    """Return the row count and control total of each published view, queried through SQL."""

    def compute_totals(df: DataFrame) -> DataFrame:
        amount_expr = next(
            (f"sum({name})" for name in _AMOUNT_COLUMNS if name in df.columns), "NULL"
        )
        return aggregate_by(
            df, row_count="count(*)", amount_total=as_report_decimal(amount_expr)
        )

    view_names = (*SILVER_TABLES, *GOLD_TABLES, *KPIS)
    return union_table_reports(
        {
            name: compute_totals(spark.sql(f"SELECT * FROM {name}"))
            for name in view_names
        }
    )


def register_layers(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the tables as ``<prefix><layer>.<name>`` for every session that shares the catalog.

    The entries are views and own no data files. Bronze tables that have not been loaded yet are skipped.
    """
    bronze_tables = [
        feed.table
        for feed in FEEDS.values()
        if read_bronze(warehouse, feed).inputFiles()
    ]
    for layer, table_names in {
        "bronze": bronze_tables,
        "silver": SILVER_TABLES,
        "gold": GOLD_TABLES,
        "kpi": KPIS,
    }.items():
        location = literal(warehouse.path("catalog", layer))
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION {location}"
        )
        for name in table_names:
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {prefix}{layer}.{name} AS {_build_view_query(warehouse, layer, name)}"
            )


def _build_view_query(warehouse: Warehouse, layer: str, name: str) -> str:
    if layer == "bronze":
        return f"SELECT * FROM parquet.{quoted(warehouse.path(layer, name))}"
    query = warehouse.table(layer, name).query()
    return (
        f"SELECT * EXCEPT ({REPORT_ORDER}) FROM ({query}) ORDER BY {REPORT_ORDER}"
        if layer == "kpi"
        else query
    )
