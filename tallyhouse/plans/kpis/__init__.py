"""The eight revenue, profit and churn KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import churn, products, revenue
from tallyhouse.plans.inputs import lines, subscribers


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue, profit and margin by month, with month-over-month growth."""
    return revenue.monthly_revenue_trend(lines(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order value and revenue share by subregion."""
    return revenue.revenue_by_region(lines(spark, data_dir))


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's profit or loss and its rank within its category."""
    return products.product_profitability(lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue, with their profit and lifespan."""
    return revenue.top_customers(lines(spark, data_dir))


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn, lost revenue and lifetime value by contract type."""
    return churn.churn_by_contract(subscribers(spark, data_dir))


def high_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty active subscribers with the highest priority for retention outreach."""
    return churn.high_risk_watchlist(subscribers(spark, data_dir))


def ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value and churn by value segment and contract type."""
    return churn.ltv_by_segment(subscribers(spark, data_dir))


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, revenue and profit by year, with year-over-year growth."""
    return revenue.yearly_performance(lines(spark, data_dir))
