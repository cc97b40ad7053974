"""Churn probability model and reason codes. Expects cleaned subscribers with one row per id."""

from pyspark.sql import DataFrame

from tallyhouse.functions import rules
from tallyhouse.functions.text import literal
from tallyhouse.models.scorecard import (
    Labels,
    Scorecard,
    fit_scorecard,
    build_numeric_terms,
    sigmoid,
)
from tallyhouse.operators.frames import extend, project, aggregate_by
from tallyhouse.operators.star import SUBSCRIBER_ATTRIBUTES
from tallyhouse.sources.scratch import materialize_shuffled

NUMERIC_FEATURES = ("tenure_months", "monthly_charges", "total_charges")
CHURN_LABEL = "CASE churn_flag WHEN 'YES' THEN 1 WHEN 'NO' THEN 0 END"
_IS_HOLDOUT = "pmod(xxhash64(customer_id), 5) = 0"


def fit_churn(
    examples: DataFrame, numeric_features: tuple[str, ...] = NUMERIC_FEATURES
) -> Scorecard:
    """Fit the churn model on labelled rows, using demographics, services, billing and ``numeric_features``."""
    labelled = extend(examples.filter("label IS NOT NULL"), weight="1D")
    return fit_scorecard(
        labelled,
        Labels.of(labelled, SUBSCRIBER_ATTRIBUTES),
        build_numeric_terms(labelled, numeric_features),
    )


def score_subscribers(subscribers: DataFrame) -> DataFrame:
    """Predict every subscriber's churn probability. The 20% flagged ``is_holdout`` are excluded from training."""
    return train_and_score(subscribers)[1]


def train_and_score(subscribers: DataFrame) -> tuple[Scorecard, DataFrame]:
    """Train on the non-holdout rows and return the model with its scores for all subscribers."""
    eval_columns = {
        "label": CHURN_LABEL,
        "risk_score": rules.risk_score(),
        "is_holdout": _IS_HOLDOUT,
    }
    examples = project(
        subscribers,
        "customer_id",
        *SUBSCRIBER_ATTRIBUTES,
        *NUMERIC_FEATURES,
        **eval_columns,
    )
    examples = materialize_shuffled(examples, "examples")
    model = fit_churn(examples.filter("NOT is_holdout"))
    probability = sigmoid(model.log_odds())
    return model, project(
        model.labels.coded(examples),
        "customer_id",
        *eval_columns,
        churn_probability=probability,
    )


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model and of the rule-based score on the labelled rows.

    Probabilities are rounded to four decimals, which limits the curve to 10,001 points. Ties count as 0.5.
    """
    score_exprs = {
        "churn_probability": "round(churn_probability, 4)",
        "risk_score": "risk_score / 100",
    }
    labelled = project(scored.filter("label IS NOT NULL"), "label", **score_exprs)
    scores = labelled.unpivot("label", list(score_exprs), "ranking", "score")
    counts_by_score = aggregate_by(
        scores, ["ranking", "score"], churned="sum(label)", stayed="sum(1 - label)"
    )
    negatives_below = (
        "sum(stayed) OVER (PARTITION BY ranking ORDER BY score) - stayed / 2"
    )
    return aggregate_by(
        extend(counts_by_score, outranked=negatives_below),
        ["ranking"],
        labelled_rows="sum(churned + stayed)",
        area_under_roc="try_divide(sum(churned * outranked), 1D * sum(churned) * sum(stayed))",
        mean_score="sum(score * (churned + stayed)) / sum(churned + stayed)",
        churn_rate="sum(churned) / sum(churned + stayed)",
    )


def reason_codes(
    subscribers: DataFrame, top_n: int = 3, min_effect: float = 0.05
) -> DataFrame:
    """Rank the attributes that most increase each active subscriber's churn probability, largest effect first.

    ``probability_increase`` is how much the probability would drop if only that attribute were set to its typical
    value. A reason must add at least ``min_effect`` to the log-odds, so a subscriber may have fewer than ``top_n``.
    A subscriber with none gets a single row with a null attribute. ``total_charges`` is excluded because it
    is tenure times price and would obscure the effects of those two features.
    """
    numeric_features = ("tenure_months", "monthly_charges")
    examples = project(
        subscribers,
        "customer_id",
        "is_churned",
        *SUBSCRIBER_ATTRIBUTES,
        *numeric_features,
        label=CHURN_LABEL,
    )
    examples = materialize_shuffled(examples, "examples")
    model = fit_churn(examples, numeric_features)

    effects = (
        dict.fromkeys([*SUBSCRIBER_ATTRIBUTES, *numeric_features], "0D")
        | model.contributions()
    )
    active = model.labels.coded(examples.filter("is_churned = 0"))
    with_effects = extend(
        active, **{f"{name}_effect": sql for name, sql in effects.items()}
    )
    reasons = ", ".join(
        f"struct({name}_effect AS effect, '{name}' AS attribute, {model.labels.weighed_as(name)} AS value)"
        for name in effects
    )
    eligible_reasons = (
        f"filter(array({reasons}), reason -> reason.effect >= {min_effect})"
    )
    top_reasons = project(
        with_effects,
        "customer_id",
        f"posexplode_outer(slice(sort_array({eligible_reasons}, false), 1, {top_n})) AS (position, reason)",
        log_odds=" + ".join(
            [literal(model.baseline), *(f"{name}_effect" for name in effects)]
        ),
    )
    return project(
        top_reasons,
        "customer_id",
        churn_probability=sigmoid("log_odds"),
        reason_rank="coalesce(position, 0) + 1",
        attribute="reason.attribute",
        attribute_value="reason.value",
        log_odds_increase="reason.effect",
        probability_increase=f"{sigmoid('log_odds')} - {sigmoid('log_odds - reason.effect')}",
    )
