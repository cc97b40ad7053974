"""Summary metrics and chart datasets for the dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cube, dashboards, revenue
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.plans.inputs import lines, raw_lines, subscribers


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, margin and churn rate in one row."""
    return dashboards.executive_summary(
        lines(spark, data_dir), subscribers(spark, data_dir)
    )


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn, lost revenue, at-risk subscribers and the value of a two-year contract in one row."""
    return dashboards.retention_summary(subscribers(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best seller, best margin, unprofitable products and average discount in one row."""
    return dashboards.product_summary(lines(spark, data_dir))


def customer_geography_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customer, revenue per customer, profit and unprofitable subregions in one row."""
    return dashboards.customer_geography_summary(lines(spark, data_dir))


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit and revenue share for each industry, product category and region."""
    return revenue.revenue_breakdown(lines(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue measures for every combination of the year, region, category and segment filters."""
    return cube.revenue_cube(lines(spark, data_dir))


def trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per region, with trailing and year-to-date totals and recently active customers."""
    return revenue.trailing_revenue(lines(spark, data_dir))


def late_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving data changed each month's reported revenue."""
    return revenue.late_revenue_restatement(
        clean_sales(raw_lines(spark, data_dir), keep=["loaded_at"])
    )
