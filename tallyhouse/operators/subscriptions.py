"""Subscriber history and change reports, built from the raw base extract and the raw updates.

Each update is a full record that supersedes the base record. Among updates, the latest ``changed_at`` takes
precedence, with ties broken by the highest ``update_id``, so arrival order and duplicates do not affect results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.exact import to_cents, from_cents, percent, ratio
from tallyhouse.functions.periods import utc_month_start
from tallyhouse.operators.cleaning import clean_subscribers
from tallyhouse.operators.dedup import deduplicate, deduplicate_subscribers
from tallyhouse.operators.frames import extend, project, union_by_name, aggregate_by
from tallyhouse.operators.sequences import (
    HEAVY_KEY_ROWS,
    SequenceSpec,
    SequenceEvaluator,
    apply_with_skew_handling,
    heavy_keys,
)
from tallyhouse.operators.star import with_churn_measures

VERSION_ORDER_COLUMNS = ("changed_at", "update_id")
TRACKED_COLUMNS = (
    "contract_type",
    "internet_service",
    "payment_method",
    "monthly_charges",
    "is_churned",
)


def base_records(raw_df: DataFrame) -> DataFrame:
    """Return one cleaned record per ID in the base extract, with a null ``changed_at`` that sorts before all updates."""
    records = with_churn_measures(clean_subscribers(deduplicate_subscribers(raw_df)))
    return extend(
        records, changed_at="CAST(NULL AS TIMESTAMP)", update_id="CAST(NULL AS BIGINT)"
    )


def update_records(updates_df: DataFrame) -> DataFrame:
    """Return the cleaned updates, with the same columns as ``base_records``."""
    return with_churn_measures(
        clean_subscribers(updates_df, keep=VERSION_ORDER_COLUMNS)
    )


def _all_records(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return union_by_name([base_records(raw_df), update_records(updates_df)])


def latest(expr: str) -> str:
    """Build an aggregate expression that takes ``expr`` from the most recent record."""
    return f"max_by({expr}, struct({', '.join(VERSION_ORDER_COLUMNS)}))"


def risk_segment_transitions(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Count subscribers by their state in the base extract ('New' if absent) and their current state."""
    states_df = extend(
        _all_records(raw_df, updates_df),
        state="if(is_churned = 1, 'Churned', churn_risk_segment)",
    )
    transitions_df = aggregate_by(
        states_df,
        ["customer_id"],
        from_state="coalesce(max(state) FILTER (WHERE update_id IS NULL), 'New')",
        to_state=latest("state"),
    )
    counts_df = aggregate_by(
        transitions_df, ["from_state", "to_state"], customer_count="count(*)"
    )
    return extend(
        counts_df,
        share_pct=percent(
            "customer_count", "sum(customer_count) OVER (PARTITION BY from_state)"
        ),
    )


def recurring_revenue_movements(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Break down each month's MRR change into gained subscribers, expansion, contraction and churn.

    Only a subscriber's last record in each UTC month is used, so frequently updated accounts have one row per month.
    """
    charges_df = extend(
        _all_records(raw_df, updates_df),
        month_start=utc_month_start("changed_at"),
        pays=f"if(is_churned = 0, coalesce({to_cents('monthly_charges')}, 0), NULL)",
    )
    month_end_df = aggregate_by(
        charges_df, ["customer_id", "month_start"], pays=latest("pays")
    )
    movements_df = aggregate_by(
        extend(
            month_end_df,
            paid="lag(pays) OVER (PARTITION BY customer_id ORDER BY month_start)",
        ),
        ["month_start"],
        gained="sum(if(paid IS NULL, coalesce(pays, 0), 0))",
        rises="sum(greatest(pays - paid, 0))",
        falls="sum(greatest(paid - pays, 0))",
        lost="sum(if(pays IS NULL, coalesce(paid, 0), 0))",
    )
    # The base extract has a null month, so it sorts first and provides the opening balance of the running total.
    net_change_expr = "(gained + rises - falls - lost)"
    balances_df = extend(
        movements_df, closing=f"sum({net_change_expr}) OVER (ORDER BY month_start)"
    )
    return project(
        balances_df.filter("month_start IS NOT NULL"),
        "month_start",
        opening_mrr=from_cents(f"closing - {net_change_expr}"),
        gained_mrr=from_cents("gained"),
        expansion_mrr=from_cents("rises"),
        contraction_mrr=from_cents("falls"),
        lost_mrr=from_cents("lost"),
        closing_mrr=from_cents("closing"),
    ).orderBy("month_start")


def subscriber_history(
    raw_df: DataFrame,
    updates_df: DataFrame,
    heavy_key_rows: int = HEAVY_KEY_ROWS,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build each subscriber's SCD Type 2 history of the ``tracked`` columns. A version is valid until the next change."""
    records = project(
        _all_records(raw_df, updates_df),
        "customer_id",
        *VERSION_ORDER_COLUMNS,
        terms=f"struct({', '.join(tracked)})",
    )
    heavy_keys_df = heavy_keys(updates_df, "customerid", heavy_key_rows)
    return project(
        apply_with_skew_handling(records, "customer_id", heavy_keys_df, _versions),
        "customer_id",
        "CAST(version AS INT) AS version",
        "terms.*",
        valid_from="changed_at",
        valid_to="valid_to",
        is_current="valid_to IS NULL",
    )


def _versions(records: DataFrame, walker: SequenceEvaluator) -> DataFrame:
    keys, order = ["customer_id"], ["changed_at"]
    deduplicated_df = deduplicate(records, [*keys, *order], ["update_id"]).drop(
        "update_id", "appearance_count"
    )
    lagged_df = walker(
        deduplicated_df, SequenceSpec(keys, order, previous={"earlier_terms": "terms"})
    )
    changes_df = lagged_df.filter("NOT terms <=> earlier_terms").drop("earlier_terms")
    return walker(
        changes_df,
        SequenceSpec(
            keys, order, running={"version": "1"}, following={"valid_to": "changed_at"}
        ),
    )


def subscriber_win_backs(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Count churn events per UTC month, with their subsequent win-backs and the average days to reactivation."""
    churn_periods_df = subscriber_history(
        raw_df, updates_df, tracked=["is_churned"]
    ).filter("is_churned = 1 AND version > 1")
    return aggregate_by(
        extend(churn_periods_df, month_start=utc_month_start("valid_from")),
        ["month_start"],
        departures="count(*)",
        won_back="count(valid_to)",
        win_back_pct=percent("count(valid_to)", "count(*)"),
        avg_days_away=ratio(
            "sum(unix_seconds(valid_to) - unix_seconds(valid_from))",
            "86400 * count(valid_to)",
        ),
    )
