"""Subscriber survival analysis. All windows run on data aggregated to one row per contract type and tenure month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import sum_cents
from tallyhouse.operators.churn import CHURNED_COUNT
from tallyhouse.operators.frames import (
    prevent_filter_pushdown,
    extend,
    project,
    aggregate_by,
)


def _life_table(subscribers: DataFrame) -> DataFrame:
    """Count at-risk, churned and censored (still active) subscribers per contract type and tenure.

    ``charges`` holds the total monthly charges of the censored subscribers, in cents.
    """
    counts_df = aggregate_by(
        prevent_filter_pushdown(subscribers, "tenure_months").filter(
            "tenure_months >= 0"
        ),
        ["contract_type", "tenure_months"],
        churned=CHURNED_COUNT,
        censored="count_if(is_churned = 0)",
        charges=sum_cents("if(is_churned = 0, monthly_charges, NULL)"),
    )
    at_risk_expr = "sum(churned + censored) OVER (PARTITION BY contract_type ORDER BY tenure_months DESC)"
    return extend(
        extend(counts_df, at_risk=at_risk_expr), staying="(at_risk - churned) / at_risk"
    )


def tenure_survival(subscribers: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate after each month of tenure, per contract type."""
    running_window = Window.partitionBy("contract_type").orderBy("tenure_months")
    survival_df = _life_table(subscribers).withColumn(
        "survival", F.product("staying").over(running_window)
    )
    return project(
        survival_df,
        "contract_type",
        "tenure_months",
        "at_risk",
        "churned",
        "censored",
        "survival",
    )


def project_subscriber_base(subscribers: DataFrame, months: int = 24) -> DataFrame:
    """Forecast how many currently active subscribers, and how much of their revenue, remain in each future month.

    Assumes subscribers churn at the rates observed for their contract type at each subsequent tenure.
    """
    forecast_window = f"OVER (PARTITION BY contract_type ORDER BY tenure_months ROWS BETWEEN 1 FOLLOWING AND {months} FOLLOWING)"
    future_rates_df = extend(
        _life_table(subscribers),
        path=f"collect_list(struct(tenure_months AS tenure, staying)) {forecast_window}",
    )
    horizon_rates_expr = (
        "filter(path, step -> step.tenure - tenure_months <= months_ahead)"
    )
    weighted_df = extend(
        extend(
            future_rates_df.filter("censored > 0"),
            months_ahead=f"explode(sequence(1, {months}))",
        ),
        weight=f"aggregate({horizon_rates_expr}, 1D, (share, step) -> share * step.staying)",
    )
    return aggregate_by(
        weighted_df,
        ["contract_type", "months_ahead"],
        base_customers="sum(censored)",
        expected_customers="sum(weight * censored)",
        expected_monthly_revenue="sum(weight * charges) / 100",
    )
