"""Subscriber churn, its timing and its impact on recurring revenue."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import churn, subscriptions, survival
from tallyhouse.plans.inputs import raw_subscribers, raw_updates, subscribers


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's rule-based churn risk score (0 to 100) and its four components."""
    return churn.risk_scores(subscribers(spark, data_dir))


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and lost revenue captured at each risk score threshold."""
    return churn.risk_score_backtest(subscribers(spark, data_dir))


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn rate and lost revenue for each value of each subscriber attribute."""
    return churn.churn_drivers(subscribers(spark, data_dir))


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber survival rate after each month of tenure, by contract type."""
    return survival.tenure_survival(subscribers(spark, data_dir))


def project_subscriber_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast retained subscribers and revenue from the current subscriber base over the next two years."""
    return survival.project_subscriber_base(subscribers(spark, data_dir))


def risk_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriber transitions between risk segments, or to churn, since the base extract."""
    return subscriptions.risk_segment_transitions(
        raw_subscribers(spark, data_dir), raw_updates(spark, data_dir)
    )


def recurring_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's change in recurring revenue into gains, price changes and churn."""
    return subscriptions.recurring_revenue_movements(
        raw_subscribers(spark, data_dir), raw_updates(spark, data_dir)
    )


def subscriber_win_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win-back count and time to reactivation for each monthly churn cohort."""
    return subscriptions.subscriber_win_backs(
        raw_subscribers(spark, data_dir), raw_updates(spark, data_dir)
    )
