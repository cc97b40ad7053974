"""Discount, margin and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import bundles, discounts
from tallyhouse.operators import products
from tallyhouse.plans.inputs import lines


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by product and discount rate, with cumulative profit at that rate or higher."""
    return products.discount_profitability(lines(spark, data_dir))


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit margin against discount for each product, and return the slope and break-even discount."""
    return discounts.discount_margin_fit(lines(spark, data_dir))


def profit_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customer-product pairs with the largest losses in each subregion."""
    return products.profit_leaks(lines(spark, data_dir))


def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose margin is an outlier for their product."""
    return products.margin_outliers(lines(spark, data_dir))


def gold_tier_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who upgrade from a standard product to its gold edition, and measure the time to upgrade."""
    return products.gold_tier_upgrades(lines(spark, data_dir))


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of products that are frequently ordered together."""
    return bundles.frequent_product_bundles(lines(spark, data_dir))


def price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's year-over-year growth into price and volume effects."""
    return products.price_volume_split(lines(spark, data_dir))
