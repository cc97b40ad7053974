"""Acquisition, growth and retention queries for order customers."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import customers
from tallyhouse.plans.inputs import lines


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's revenue retained from the same customers in the following year."""
    return customers.net_revenue_retention(lines(spark, data_dir))


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's revenue change by new, reactivated, expanding, contracting and lost customers."""
    return customers.customer_revenue_bridge(lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who order again in later months."""
    return customers.customer_cohort_retention(lines(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with their cumulative share as a measure of revenue concentration."""
    return customers.customer_concentration(lines(spark, data_dir))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders in sequence, with the time between orders and cumulative revenue."""
    return customers.customer_order_history(lines(spark, data_dir))


def lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who have been inactive for longer than any previous gap between their orders."""
    return customers.lapsed_customers(lines(spark, data_dir))


def resolve_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that belong to the same company by transitively matching shared names."""
    return customers.resolve_customer_accounts(lines(spark, data_dir))
