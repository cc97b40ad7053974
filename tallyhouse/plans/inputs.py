"""Readers for the raw tables in a data directory and their cleaned versions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import clean_sales, clean_subscribers
from tallyhouse.sources.tables import read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_order_lines")


def raw_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_subscribers")


def raw_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_updates")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned order lines, evaluated lazily so that only the columns a query uses are read and parsed."""
    return clean_sales(raw_lines(spark, data_dir))


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned subscribers, evaluated lazily so that only the columns a query uses are read and parsed."""
    return clean_subscribers(raw_subscribers(spark, data_dir))
