"""Jobs that write warehouse tables and return the results.

Each job takes the warehouse ``location``. If it is omitted, a new warehouse is created in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import gold, joinable, merges, publish, silver
from tallyhouse.operators import star, subscriptions
from tallyhouse.operators.frames import project
from tallyhouse.operators.profiling import count_combinations
from tallyhouse.plans.inputs import (
    lines,
    raw_lines,
    raw_subscribers,
    raw_updates,
    subscribers,
)
from tallyhouse.sources.warehouse import Warehouse


def clean_subscribers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the silver table of typed subscribers, including the churn indicator and segments."""
    return Warehouse(spark, location).replace(
        "silver", "clean_subscribers", subscribers(spark, data_dir)
    )


def clean_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the silver table of typed order lines, including product labels, margin and quality flag."""
    return Warehouse(spark, location).replace(
        "silver", "clean_sales", lines(spark, data_dir)
    )


def sales_by_year(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite a copy of the clean order lines partitioned by order year, and return row counts per partition."""
    stored_df = Warehouse(spark, location).replace(
        "silver", "sales_by_year", lines(spark, data_dir), ["order_year"]
    )
    return count_combinations(stored_df, ["order_year"])


def dim_customer(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the customer dimension, built from subscribers."""
    return Warehouse(spark, location).replace(
        "gold", "dim_customer", star.dim_customer(subscribers(spark, data_dir))
    )


def dim_product(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the product dimension."""
    return Warehouse(spark, location).replace(
        "gold", "dim_product", star.dim_product(lines(spark, data_dir))
    )


def dim_geography(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the geography dimension."""
    return Warehouse(spark, location).replace(
        "gold", "dim_geography", star.dim_geography(lines(spark, data_dir))
    )


def dim_date(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the date dimension, built from order dates."""
    return Warehouse(spark, location).replace(
        "gold", "dim_date", star.dim_date(lines(spark, data_dir))
    )


def fact_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the revenue fact table: every order line with its keys and measures."""
    return Warehouse(spark, location).replace(
        "gold", "fact_revenue", star.fact_revenue(lines(spark, data_dir))
    )


def fact_churn(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the churn fact table: every subscriber with revenue, lifetime value and risk segment."""
    return Warehouse(spark, location).replace(
        "gold", "fact_churn", star.fact_churn(subscribers(spark, data_dir))
    )


def refresh_silver_layer(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Profile the raw tables, overwrite both silver tables and summarise the output."""
    warehouse = Warehouse(spark, location)
    return silver.refresh_silver(
        warehouse, raw_subscribers(spark, data_dir), raw_lines(spark, data_dir)
    )


def refresh_gold_layer(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the silver tables, then rebuild and validate both star schemas."""
    warehouse = Warehouse(spark, location)
    silver_tables = silver.build_silver(
        warehouse, raw_subscribers(spark, data_dir), raw_lines(spark, data_dir)
    )
    return gold.refresh_gold(warehouse, silver_tables)


def publish_views(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild both star schemas and publish their tables and the eight KPIs as SQL views."""
    warehouse = Warehouse(spark, location)
    silver_tables = silver.build_silver(
        warehouse, raw_subscribers(spark, data_dir), raw_lines(spark, data_dir)
    )
    gold.build_gold(warehouse, silver_tables, with_kpis=True)
    return publish.publish_views(warehouse)


def publish_joinable_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild both star schemas, publish dimensions with unique keys, and check that joins preserve all totals."""
    warehouse = Warehouse(spark, location)
    subscribers_df = raw_subscribers(spark, data_dir)
    gold.build_gold(
        warehouse,
        silver.build_silver(warehouse, subscribers_df, raw_lines(spark, data_dir)),
    )
    joinable.build_joinable_dimensions(warehouse, subscribers_df)
    return joinable.publish_joinable_star(warehouse)


def subscriber_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the gold history table of each subscriber's plan, price and churn status."""
    history_df = subscriptions.subscriber_history(
        raw_subscribers(spark, data_dir), raw_updates(spark, data_dir)
    )
    return Warehouse(spark, location).replace("gold", "subscriber_history", history_df)


def upsert_subscribers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the update backlog into the current subscribers table, in two batches by arrival order."""
    target_table = merges.CurrentSubscribers(Warehouse(spark, location))
    target_table.start_from(raw_subscribers(spark, data_dir))
    for batch_df in merges.split_by_arrival(
        raw_updates(spark, data_dir), "update_id", batches=2
    ):
        target_table.merge(batch_df)
    return target_table.read()


def merge_sales_corrections(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the load backlog into the current order lines table, in three batches by load time."""
    target_table = merges.CurrentSales(Warehouse(spark, location))
    for batch_df in merges.split_by_arrival(
        raw_lines(spark, data_dir), "loaded_at", batches=3
    ):
        target_table.merge(batch_df)
    line_cols = "row_id", "order_id", "order_date", "customer_id", "product_name"
    measure_cols = "sales_amount", "profit_amount", "profit_margin_pct", "record_flag"
    return project(target_table.read(), *line_cols, *measure_cols, "loaded_at")
