"""Data profiling of the raw tables before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import silver
from tallyhouse.operators import profiling
from tallyhouse.plans.inputs import raw_lines, raw_subscribers


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw order lines by load time."""
    raw_df = raw_lines(spark, data_dir)
    return profiling.preview_rows(raw_df, order_by=["loaded_at", *raw_df.columns])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the critical columns of both raw tables."""
    return silver.count_critical_nulls(
        raw_subscribers(spark, data_dir), raw_lines(spark, data_dir)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber IDs that are duplicated in the raw table."""
    return profiling.duplicate_keys(raw_subscribers(spark, data_dir), ["customerid"])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct contract type, internet service and churn values, including those that no rule matches."""
    return profiling.distinct_values(
        raw_subscribers(spark, data_dir), silver.LABEL_COLUMNS
    )


def unparseable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total charges that cannot be parsed as numbers."""
    return profiling.unparseable_numbers(
        raw_subscribers(spark, data_dir), "totalcharges"
    )


def value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct order date string and its length, to reveal mixed formats."""
    return profiling.profile_date_values(raw_lines(spark, data_dir), "order_date")


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and mean of raw sales and profit."""
    return profiling.numeric_ranges(raw_lines(spark, data_dir), ["sales", "profit"])
