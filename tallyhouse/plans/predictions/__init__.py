"""Machine learning models. Those evaluated on a holdout set report their metrics to the warehouse at ``location``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import churn, forecast, lifetime, recommendations, segments
from tallyhouse.operators.cleaning import clean_subscribers
from tallyhouse.operators.dedup import deduplicate_subscribers
from tallyhouse.plans.inputs import lines, raw_subscribers
from tallyhouse.sources.warehouse import Warehouse


def _unique_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_subscribers(deduplicate_subscribers(raw_subscribers(spark, data_dir)))


def churn_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict each subscriber's churn probability, and compare it with the rule-based score on the holdout set."""
    scored_df = churn.score_subscribers(_unique_subscribers(spark, data_dir))
    Warehouse(spark, location).report(
        "churn_model_quality", churn.evaluate_auc(scored_df.filter("is_holdout"))
    )
    return scored_df


def churn_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each active subscriber's predicted churn probability."""
    return churn.reason_codes(_unique_subscribers(spark, data_dir))


def predicted_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active subscriber's remaining months and revenue over the next five years."""
    return lifetime.predict_lifetime_value(_unique_subscribers(spark, data_dir))


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into four segments by tenure and charges."""
    return segments.subscriber_segments(_unique_subscribers(spark, data_dir))


def revenue_forecast(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Forecast each region's revenue for the next six months, and backtest on the last six."""
    forecast_df = forecast.forecast_revenue(lines(spark, data_dir))
    Warehouse(spark, location).report(
        "revenue_forecast_error", forecast.backtest_error(forecast_df)
    )
    return forecast_df.drop("baseline_revenue")


def product_recommendations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Recommend three products per customer, and backtest on the latest year's orders."""
    offers_df = recommendations.backtest_offers(lines(spark, data_dir))
    Warehouse(spark, location).report(
        "recommendation_hits", recommendations.hit_rates(offers_df)
    )
    return recommendations.select_model_offers(offers_df)
