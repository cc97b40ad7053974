"""Discrete-time survival model for remaining subscriber lifetime and future revenue.

The monthly churn hazard is fitted on subscriber attributes and tenure stage. Each observed month counts
as one trial, so active subscribers are right-censored at their current tenure. A subscriber's months
within a stage are collapsed into a single weighted row.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.exact import as_report_decimal
from tallyhouse.functions.text import literal
from tallyhouse.models.churn import CHURN_LABEL
from tallyhouse.models.scorecard import (
    Labels,
    Scorecard,
    Term,
    fit_scorecard,
    build_numeric_terms,
)
from tallyhouse.operators.frames import prevent_filter_pushdown, extend, project
from tallyhouse.operators.star import SUBSCRIBER_ATTRIBUTES, with_churn_measures
from tallyhouse.sources.scratch import materialize_shuffled

# Tenure stages, as [start, end) in months, within which the monthly hazard is assumed constant.
_STAGE_STARTS = (0, 3, 6, 12, 24, 48)
_STAGES = tuple(zip(_STAGE_STARTS, (*_STAGE_STARTS[1:], 1_000_000)))
_STAGE_TERMS = {
    start: Term("stage", f"CAST(stage = {start} AS DOUBLE)", 0.0)
    for start in _STAGE_STARTS
}
_PLAUSIBLE_TENURE = "if(tenure_months BETWEEN 0 AND 1200, tenure_months, NULL)"

# Clip log-odds to avoid overflow; beyond this bound the probability is effectively 0 or 1.
_MAX_LOG_ODDS = 20


def fit_hazard(examples: DataFrame) -> Scorecard:
    """Fit the monthly churn hazard on rows with a non-null ``label`` and ``tenure``."""
    labelled = examples.filter("label IS NOT NULL AND tenure IS NOT NULL")
    encoder = Labels.of(labelled, SUBSCRIBER_ATTRIBUTES)
    terms = build_numeric_terms(labelled, ["monthly_charges"])
    stages = ", ".join(map(str, _STAGES))
    at_risk = project(
        labelled, "*", f"inline(array({stages})) AS (stage, stop)"
    ).filter("tenure >= stage")
    trials = extend(
        at_risk,
        left_here="if(tenure < stop, label, 0)",
        stayed="least(tenure, stop) - stage",
    )
    weight = "double(stayed + left_here)"
    weighted_trials = project(
        trials,
        "* EXCEPT (label)",
        label=f"try_divide(left_here, {weight})",
        weight=weight,
    )
    return fit_scorecard(
        weighted_trials.filter("weight > 0"), encoder, [*terms, *_STAGE_TERMS.values()]
    )


def predict_lifetime_value(
    subscribers: DataFrame, horizon_months: int = 60
) -> DataFrame:
    """Predict each active subscriber's remaining months and undiscounted revenue within the horizon.

    Revenue assumes the current price, and ``predicted_ltv`` adds it to the lifetime value to date. Subscribers
    with a missing or out-of-range tenure are treated as new, and those without a price get null revenue.
    """
    output_columns = (
        "customer_id",
        "contract_type",
        "tenure_months",
        "monthly_charges",
        "customer_ltv",
    )
    examples = project(
        with_churn_measures(subscribers),
        *dict.fromkeys([*output_columns, *SUBSCRIBER_ATTRIBUTES, "is_churned"]),
        label=CHURN_LABEL,
        tenure=_PLAUSIBLE_TENURE,
    )
    examples = materialize_shuffled(examples, "examples")
    model = fit_hazard(examples)

    active = extend(
        model.labels.coded(examples.filter("is_churned = 0")),
        log_odds=model.log_odds(without="stage"),
    )
    revenue = as_report_decimal("outlook.months * monthly_charges")
    return project(
        extend(
            prevent_filter_pushdown(active, "log_odds"),
            outlook=_survival_forecast(model, horizon_months),
        ),
        *output_columns,
        expected_remaining_months="outlook.months",
        horizon_survival="outlook.present",
        expected_future_revenue=revenue,
        predicted_ltv=as_report_decimal(f"customer_ltv + {revenue}"),
    )


def _survival_forecast(model: Scorecard, horizon_months: int) -> str:
    """Build a SQL struct of expected ``months`` within the horizon and survival probability at its end (``present``).

    The hazard is constant within a stage, so the stage's expected months are the sum of a geometric series.
    """
    effects = {
        start: literal(model.weights.get(term, 0.0))
        for start, term in _STAGE_TERMS.items()
    }
    stages = ", ".join(
        f"({start} AS start, {end} AS stop, {effects[start]} AS effect)"
        for start, end in _STAGES
    )
    tenure = "coalesce(tenure, 0)"
    duration = f"greatest(least(stage.stop, {tenure} + {horizon_months}) - greatest(stage.start, {tenure}), 0)"
    odds = f"exp(least(greatest(log_odds + stage.effect, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS}))"
    stage_risks = f"transform(array({stages}), stage -> ({odds} AS odds, -expm1(-{duration} * log1p({odds})) AS leaves))"
    expected_months = "so_far.months + so_far.present * stage.leaves / stage.odds"
    merge_func = f"(so_far, stage) -> ({expected_months} AS months, so_far.present * (1 - stage.leaves) AS present)"
    return f"aggregate({stage_risks}, (0D AS months, 1D AS present), {merge_func})"
