"""Low-cost approximate queries for cases where an exact result would require shuffling every value."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import sketches
from tallyhouse.operators.profiling import union_table_reports
from tallyhouse.plans.inputs import lines, raw_lines, raw_subscribers
from tallyhouse.sources.tables import ORDER_LINE_COLUMNS, SUBSCRIBER_COLUMNS
from tallyhouse.sources.warehouse import Warehouse


def approx_unique_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write sketches per region and month, then merge them to estimate customers and orders over longer periods."""
    summaries_df = sketches.monthly_summaries(lines(spark, data_dir))
    return sketches.unique_customers(
        Warehouse(spark, location).replace("gold", "monthly_sketches", summaries_df)
    )


def approx_deal_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales and margin percentiles per product category."""
    return sketches.deal_size_quantiles(lines(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null count, blank count, max length and approximate distinct count of every raw string column."""
    return union_table_reports(
        {
            "raw_subscribers": sketches.column_cardinality(
                raw_subscribers(spark, data_dir), SUBSCRIBER_COLUMNS
            ),
            "raw_order_lines": sketches.column_cardinality(
                raw_lines(spark, data_dir), ORDER_LINE_COLUMNS
            ),
        }
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values in each column that occur in at least 1% of raw order lines."""
    return sketches.frequent_values(raw_lines(spark, data_dir), ORDER_LINE_COLUMNS)
