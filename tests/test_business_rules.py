"""Test business rules and KPIs on boundary cases with hand-calculated expected results."""

from decimal import Decimal

import pytest

from tallyhouse.functions import rules
from tallyhouse.jobs.gold import check_relationships, derive_gold
from tallyhouse.operators import churn, products, revenue, star
from tallyhouse.operators.quality import check_foreign_keys
from tests.support import (
    line,
    make_clean_lines_df,
    make_subscriber,
    make_clean_subscribers_df,
    values,
)


def amounts(*texts):
    return [None if text is None else Decimal(text) for text in texts]


@pytest.fixture(scope="module")
def subscribers(spark):
    columns = (
        "customerid",
        "tenuremonths",
        "contract",
        "internetservice",
        "monthlycharges",
        "totalcharges",
        "churn",
    )
    rows = [
        ("u1", "12", "Month-to-month", "Fiber optic", "65.01", "770", "No"),
        ("u2", "12", "Month-to-month", "DSL", "65.00", "700", " yes "),
        ("u3", "24", "Month-to-month", "DSL", "34.50", "800", "No"),
        ("u4", "25", "Month-to-month", "No", "34.49", "850", "No"),
        ("u5", "48", "One year", "Fiber optic", "64.50", " ", "Yes"),
        ("u6", "0", "Two year", "No", "20.00", " ", "No"),
        ("u7", "abc", "Month-to-month", "DSL", None, None, None),
    ]
    missing_id_rows = [make_subscriber(" "), make_subscriber(None)]
    return make_clean_subscribers_df(
        spark,
        [make_subscriber(**dict(zip(columns, row))) for row in rows] + missing_id_rows,
    )


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        ("1/31/2022", "Marketing Desk - Gold", "100", "25"),
        ("02/01/2022", "Storage Analytics", "99.995", "-1000"),
        ("4/2/2022", "Goldfinch", "1000", "-1000.01"),
        ("4/3/2022", "Support Line", "0", "-2000"),
        ("2/30/2022", "Finance Book", "-5", "1"),
        ("5/2/2022", "Data Connector", "x", "1"),
    ]
    return make_clean_lines_df(
        spark,
        [
            line(**dict(zip(["order_date", "product", "sales", "profit"], row)))
            for row in rows
        ],
    )


def test_subscriber_segments_and_measures(subscribers):
    measures_df = star.with_churn_measures(subscribers)
    tenure_bands = values(measures_df, "split(tenure_segment, ' ')[0]")
    assert tenure_bands == ["0-12", "0-12", "13-24", "25-48", "25-48", "0-12", "48+"]
    assert values(measures_df, "left(customer_value_segment, 1)") == list("HHMLHLH")
    assert values(measures_df, "left(churn_risk_segment, 1)") == list("HMMLLLL")
    assert values(measures_df, "lost_annual_revenue") == [0, 780, 0, 0, 774, 0, 0]
    assert values(measures_df, "customer_ltv") == amounts(
        "780.12", "700", "828", "862.25", None, "0", None
    )
    assert values(measures_df, rules.risk_score()) == [100, 80, 55, 40, 20, 30, 40]


def test_churn_kpis(subscribers):
    by_contract = values(churn.churn_by_contract(subscribers))
    assert [row[0] for row in by_contract] == ["One year", "Month-to-month", "Two year"]
    assert by_contract[1] == (
        "Month-to-month",
        5,
        1,
        4,
        *amounts("20", "49.75", "18.25", "780", "792.59"),
    )
    assert values(
        churn.high_risk_watchlist(subscribers), "customer_id", "risk_score"
    ) == [("u1", 100)]


def test_tenure_overflow_returns_nulls_instead_of_raising(spark):
    overflow_df = make_clean_subscribers_df(
        spark,
        [make_subscriber(tenuremonths="9e18"), make_subscriber(tenuremonths="9e18")],
    )
    assert values(
        churn.ltv_by_segment(overflow_df),
        "customer_count",
        "avg_ltv",
        "avg_tenure_months",
    ) == [(2, None, None)]


def test_order_line_derived_columns(lines):
    assert values(
        lines,
        "product_tier",
        "product_category",
        "profit_margin_pct",
        "revenue_tier",
        "record_flag",
    ) == [
        ("Gold", "Marketing", 25, "Medium", "NORMAL"),
        ("Standard", "Infrastructure", -1000, "Medium", "NORMAL"),
        ("Standard", "Other", -100, "High", "HIGH_LOSS"),
        ("Standard", "Support", 0, "Free/Zero", "ZERO_SALES"),
        ("Standard", "Finance", 0, "Low", "NORMAL"),
        ("Standard", "Integration", 0, "High", "NORMAL"),
    ]


def test_keys_use_full_unicode_upper_case_and_only_spaces_are_trimmed(spark):
    expected_keys = {
        " Große Café ": "PROD-GROSSE_CAFÉ",
        "\tChat\xa0": "PROD-\tCHAT\xa0",
    }
    lines = make_clean_lines_df(spark, [line(product=name) for name in expected_keys])
    assert values(star.fact_revenue(lines), "product_key") == list(
        expected_keys.values()
    )


def test_mom_growth_uses_previous_available_month(lines):
    trend_df = revenue.monthly_revenue_trend(lines)
    assert values(trend_df, "month_name", "mom_growth_pct") == [
        ("Jan", None),
        ("Feb", 0),
        ("Apr", 900),
        ("May", None),
    ]


def test_yoy_growth_is_null_when_prior_revenue_is_zero(spark):
    lines = make_clean_lines_df(
        spark, [line(order_date="1/1/2020", sales="0"), line(order_date="1/1/2022")]
    )
    assert values(revenue.yearly_performance(lines), "year", "yoy_growth_pct") == [
        (2020, None),
        (2022, None),
    ]


def test_weekend_is_saturday_and_sunday(lines):
    weekend_df = star.dim_date(lines).filter("day_type = 'Weekend'")
    assert sorted(values(weekend_df, "day_of_week", "day_name")) == [
        (1, "Sun"),
        (7, "Sat"),
    ]


def test_customer_lifespan(lines):
    assert values(
        revenue.top_customers(lines), "total_revenue", "customer_lifespan_months"
    ) == [(1195, 4)]


def test_tied_customers_share_rank_and_name_breaks_ties_at_cutoff(spark):
    sales = {"d": "5", None: "5", "b": "9", "c": "5", "a": "9", "e": "x"}
    lines = make_clean_lines_df(
        spark, [line(customer=name, sales=amount) for name, amount in sales.items()]
    )
    top_customers_df = revenue.top_customers(lines, count=4)
    assert values(top_customers_df, "customer_name", "revenue_rank") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 3),
    ]


def test_profitability_flag_uses_unrounded_mean_margin(spark):
    lines = make_clean_lines_df(
        spark, [line(profit="-0.01"), line(profit="0"), line(profit="0")]
    )
    report_df = products.product_profitability(lines)
    assert values(report_df, "avg_margin_pct", "profitability_flag") == [
        (0, "Unprofitable")
    ]


def test_duplicate_dimension_keys_are_reported_without_join_fanout(spark):
    lines = make_clean_lines_df(
        spark,
        [line(subregion="N-1", product="Chat"), line(subregion="N-2", product="CHAT")],
    )
    gold = derive_gold(
        {
            "clean_sales": lines,
            "clean_subscribers": make_clean_subscribers_df(
                spark, [make_subscriber(), make_subscriber()]
            ),
        }
    )
    assert values(revenue.revenue_by_region(lines), "total_revenue") == [100, 100]
    assert values(
        check_relationships(gold), "dimension", "fact_rows", "ambiguous_rows", "passed"
    ) == [
        ("dim_product", 2, 2, False),
        ("dim_geography", 2, 2, False),
        ("dim_date", 2, 0, True),
        ("dim_customer", 2, 2, False),
    ]


def test_orphaned_keys_fail_foreign_key_check(lines):
    incomplete_dim_df = star.dim_product(lines.filter("product_tier = 'Standard'"))
    report_df = check_foreign_keys(
        star.fact_revenue(lines), {"dim_product": (incomplete_dim_df, "product_key")}
    )
    assert values(report_df, "orphan_rows", "passed") == [(1, False)]
