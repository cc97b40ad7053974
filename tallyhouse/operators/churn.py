"""Churn reports over cleaned subscribers. Rows are not deduplicated by id; each is counted with its own values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.exact import (
    to_cents,
    from_cents,
    mean,
    as_report_decimal,
    percent,
    ratio,
    total,
    sum_cents,
    wide_mean,
)
from tallyhouse.operators.frames import extend, project, aggregate_by
from tallyhouse.operators.star import (
    SUBSCRIBER_ATTRIBUTES,
    SUBSCRIBER_SEGMENTS,
    with_churn_measures,
)

CHURNED_COUNT = "count_if(is_churned = 1)"
CHURN_RATE = percent(CHURNED_COUNT, "count(*)")
LOST_REVENUE = total("lost_annual_revenue")
ACTIVE_AT_HIGH_RISK = f"is_churned = 0 AND churn_risk_segment = '{rules.HIGH_RISK}'"


def churn_distribution(subscribers: DataFrame) -> DataFrame:
    """Return the count and percentage of subscribers for each churn flag."""
    flag_counts = aggregate_by(subscribers, ["churn_flag"], customer_count="count(*)")
    return extend(
        flag_counts, percentage=percent("customer_count", "sum(customer_count) OVER ()")
    )


def churn_by_contract(subscribers: DataFrame) -> DataFrame:
    """Aggregate churn, lost annual revenue and lifetime value by contract type, highest churn rate first."""
    return aggregate_by(
        with_churn_measures(subscribers),
        ["contract_type"],
        total_customers="count(*)",
        churned_customers=CHURNED_COUNT,
        retained_customers=f"count(*) - {CHURNED_COUNT}",
        churn_rate_pct=CHURN_RATE,
        avg_monthly_charges=mean("monthly_charges"),
        avg_tenure_months=wide_mean("tenure_months"),
        total_lost_revenue=LOST_REVENUE,
        avg_customer_ltv=wide_mean("customer_ltv"),
    ).orderBy(F.desc("churn_rate_pct"), "contract_type")


def ltv_by_segment(subscribers: DataFrame) -> DataFrame:
    """Aggregate lifetime value to date and churn by value segment and contract type, highest mean LTV first."""
    group_keys = ["customer_value_segment", "contract_type"]
    return aggregate_by(
        with_churn_measures(subscribers),
        group_keys,
        customer_count="count(*)",
        avg_ltv=ratio("sum(customer_ltv)", "count(customer_ltv)"),
        min_ltv="min(customer_ltv)",
        max_ltv="max(customer_ltv)",
        total_ltv=as_report_decimal("sum(customer_ltv)"),
        avg_tenure_months=wide_mean("tenure_months"),
        avg_monthly_charges=mean("monthly_charges"),
        churned_count=CHURNED_COUNT,
        churn_rate_pct=CHURN_RATE,
    ).orderBy(F.desc("avg_ltv"), *group_keys)


def high_risk_watchlist(subscribers: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` active high-risk subscribers by risk score, then price. Other columns break ties."""
    output_columns = [
        "customer_id",
        "contract_type",
        "payment_method",
        "internet_service",
        "tenure_segment",
        "customer_value_segment",
        "tenure_months",
        "monthly_charges",
        "total_charges",
        "churn_risk_segment",
        "lost_annual_revenue",
        "customer_ltv",
        "churn_flag",
    ]
    candidates = with_churn_measures(subscribers).filter(ACTIVE_AT_HIGH_RISK)
    at_risk = project(candidates, *output_columns, risk_score=rules.risk_score())
    return at_risk.orderBy(
        F.desc("risk_score"),
        F.desc("monthly_charges"),
        *map(F.asc_nulls_last, output_columns),
    ).limit(count)


def risk_distribution(churn_fact: DataFrame) -> DataFrame:
    """Return subscriber count and mean charge per risk segment. ``revenue_at_risk`` is annual revenue already lost."""
    return aggregate_by(
        churn_fact,
        ["churn_risk_segment"],
        customer_count="count(*)",
        avg_monthly_charges=mean("monthly_charges"),
        revenue_at_risk=LOST_REVENUE,
    ).orderBy(F.desc("revenue_at_risk"), "churn_risk_segment")


def risk_scores(subscribers: DataFrame) -> DataFrame:
    """Return each subscriber's rule-based risk score and its components."""
    components = rules.risk_points()
    return extend(
        project(subscribers, "customer_id", "is_churned", **components),
        risk_score=" + ".join(components),
    )


def risk_score_backtest(subscribers: DataFrame) -> DataFrame:
    """Compute precision, recall and lost revenue captured when flagging subscribers at or above each risk score."""
    totals_by_score = aggregate_by(
        extend(with_churn_measures(subscribers), risk_score=rules.risk_score()),
        ["risk_score"],
        customer_count="count(*)",
        churned_count=CHURNED_COUNT,
        lost=sum_cents("lost_annual_revenue"),
    )
    cumulative_window = "OVER (ORDER BY risk_score DESC)"
    return project(
        totals_by_score,
        "* EXCEPT (lost)",
        flagged_count=f"sum(customer_count) {cumulative_window}",
        precision_pct=percent(
            f"sum(churned_count) {cumulative_window}",
            f"sum(customer_count) {cumulative_window}",
        ),
        recall_pct=percent(
            f"sum(churned_count) {cumulative_window}", "sum(churned_count) OVER ()"
        ),
        lost_revenue_caught=from_cents(f"sum(lost) {cumulative_window}"),
    )


def churn_drivers(subscribers: DataFrame) -> DataFrame:
    """Aggregate churn and lost revenue by attribute value. ``lift`` is the churn rate relative to the overall rate."""
    attributes = [*SUBSCRIBER_ATTRIBUTES, *SUBSCRIBER_SEGMENTS]
    with_measures = extend(
        with_churn_measures(subscribers), lost=to_cents("lost_annual_revenue")
    )
    totals_by_value = aggregate_by(
        with_measures.unpivot(
            ["is_churned", "lost"], attributes, "attribute", "attribute_value"
        ),
        ["attribute", "attribute_value"],
        customer_count="count(*)",
        churned_count=CHURNED_COUNT,
        lost="sum(lost)",
    )
    window = "OVER (PARTITION BY attribute)"
    overall_totals = f"struct(sum(customer_count) {window} AS customers, sum(churned_count) {window} AS churned)"
    return project(
        extend(totals_by_value, everyone=overall_totals),
        "* EXCEPT (lost, everyone)",
        churn_rate_pct=percent("churned_count", "customer_count"),
        lift=ratio(
            "1BD * churned_count * everyone.customers",
            "1BD * customer_count * everyone.churned",
        ),
        lost_annual_revenue=from_cents("lost"),
    )
