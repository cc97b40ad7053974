"""Test reports against hand-calculated results on small synthetic datasets, and verify their sort order."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.catalog import discover_queries
from tests.support import (
    at,
    line,
    sample_data_dir,
    make_subscriber,
    update,
    values,
    write_data,
)

QUERIES = discover_queries()
STORAGE = {"product": "Cloud Storage"}
BOLT = {
    "customer": "Bolt",
    "customer_id": "c2",
    "industry": "Energy",
    "region": "South",
    "subregion": "S-1",
}


def make_sale(
    order: int,
    order_date: str,
    sales: int,
    profit: int,
    load_date: str = "2024-01-01",
    **overrides,
) -> dict:
    amounts = {"sales": str(sales), "profit": str(profit)}
    return line(
        order_id=f"SO-{order}",
        order_date=order_date,
        loaded_at=at(load_date),
        **amounts,
        **overrides,
    )


# The margins are 10, 50, -150, 20, 0 and 10 percent.
LINES = [
    make_sale(1, "1/15/2022", 100, 10, "2022-01-16", **STORAGE, quantity="2"),
    make_sale(1, "1/15/2022", 50, 25, "2022-03-01", discount="0.1"),
    make_sale(
        2,
        "2/14/2022",
        1000,
        -1500,
        "2022-02-15",
        **STORAGE,
        **BOLT,
        quantity="8",
        discount="0.5",
    ),
    make_sale(3, "1/14/2023", 300, 60, "2023-01-15", **STORAGE, quantity="5"),
    make_sale(
        4,
        "2/12/2023",
        0,
        0,
        "2023-02-13",
        product="Team Chat - Gold",
        customer="ACME",
        customer_id="c3",
    ),
    make_sale(5, "soon", 550, 55, product=None, city=None),
]
# The risk scores are 90, 90, 55, 50 and 0, and the lifetime values are 420, 900, 600, 1200 and 1560.
SUBSCRIBERS = [
    make_subscriber("s1"),
    make_subscriber(
        "s2", tenuremonths="12", monthlycharges="80", totalcharges="900", churn="Yes"
    ),
    make_subscriber(
        "s3", tenuremonths="20", monthlycharges="30", totalcharges="600", churn=" yes"
    ),
    make_subscriber("s4", tenuremonths="30", monthlycharges="40"),
    make_subscriber(
        "s5",
        tenuremonths="60",
        monthlycharges="26",
        contract="Two year",
        churn="Pending",
    ),
]
UPDATES = [
    update(1, "2024-01-10", "s1", churn="Yes"),
    update(2, "2024-01-20", "s4", tenuremonths="31", monthlycharges="45"),
    update(3, "2024-02-09", "s1", monthlycharges="60"),
    update(4, "2024-02-15", "s6"),
    update(5, "2024-02-20", "s5", monthlycharges="20", contract="Two year"),
]

EXPECTED_RESULTS = {
    "churn_distribution": [("NO", 2, 40), ("YES", 2, 40), ("PENDING", 1, 20)],
    "tier_category_sales": [
        ("Standard", "Infrastructure", 3, 1400),
        ("Standard", "Other", 2, 600),
        ("Gold", "Other", 1, 0),
    ],
    "record_flag_counts": [("NORMAL", 4), ("HIGH_LOSS", 1), ("ZERO_SALES", 1)],
    "revenue_totals": [(5, 3, 2000, -1350, -10, 400)],
    "risk_distribution": [
        ("High Risk", 2, 75, 960),
        ("Medium Risk", 1, 30, 360),
        ("Low Risk", 2, 33, 0),
    ],
    "reconcile_kpi_revenue": [
        (dimension, 5, 1450, 1, 550)
        for dimension in ("date", "product", "geography", "all")
    ],
    "executive_summary": [(2000, -1350, -10, -67.5, 40)],
    "retention_summary": [(2, 1320, 2, 1560, 780, 2)],
    "product_summary": [("Cloud Storage", 1400, "Team Chat", 50, 1, 10)],
    "customer_geography_summary": [("Acme", "c1", 1000, 666.67, -1350, 1)],
    "revenue_breakdown": [
        ("industry", "Retail", 5, 1000, 150, 50),
        ("industry", "Energy", 1, 1000, -1500, 50),
        ("product_category", "Infrastructure", 3, 1400, -1430, 70),
        ("product_category", "Other", 3, 600, 80, 30),
        ("region", "North", 5, 1000, 150, 50),
        ("region", "South", 1, 1000, -1500, 50),
    ],
    "trailing_revenue": [
        ("North", "2022-01-15", 150, 150, 150, 150, 1),
        ("North", "2023-01-14", 300, 300, 450, 300, 1),
        ("North", "2023-02-12", 0, 300, 300, 300, 2),
        ("South", "2022-02-14", 1000, 1000, 1000, 1000, 1),
    ],
    "late_revenue_restatement": [
        ("2022-01-01", "2022-01-01", 1, 100, 100, 66.67),
        ("2022-01-01", "2022-03-01", 1, 50, 150, 100),
        ("2022-02-01", "2022-02-01", 1, 1000, 1000, 100),
        ("2023-01-01", "2023-01-01", 1, 300, 300, 100),
        ("2023-02-01", "2023-02-01", 1, 0, 0, None),
    ],
    "net_revenue_retention": [
        (2022, 1150, 0, 0, None, 2, 2),
        (2023, 300, 1150, 300, 26.09, 2, 1),
    ],
    "customer_revenue_bridge": [
        (2022, 0, 1150, 0, 0, 0, 0, 1150),
        (2023, 1150, 0, 0, 150, 0, 1000, 300),
    ],
    "customer_cohort_retention": [
        ("2022-01-01", 0, 1, 1, 100, 150),
        ("2022-01-01", 12, 1, 1, 100, 300),
        ("2022-02-01", 0, 1, 1, 100, 1000),
        ("2023-02-01", 0, 1, 1, 100, 0),
    ],
    "customer_concentration": [
        ("c1", 1000, 1, 1000, 50),
        ("c2", 1000, 2, 2000, 100),
        ("c3", 0, 3, 2000, 100),
    ],
    "customer_order_history": [
        ("c1", "SO-1", "2022-01-15", 2, 150, 35, 1, None, 150),
        ("c1", "SO-3", "2023-01-14", 1, 300, 60, 2, 364, 450),
        ("c2", "SO-2", "2022-02-14", 1, 1000, -1500, 1, None, 1000),
        ("c3", "SO-4", "2023-02-12", 1, 0, 0, 1, None, 0),
    ],
    "resolve_customer_accounts": [
        ("c1", "c1", 2, 1000, 1000),
        ("c3", "c1", 2, 0, 1000),
        ("c2", "c2", 1, 1000, 1000),
    ],
    "discount_profitability": [
        ("Cloud Storage", 0, 2, 0, 400, 70, 15, -1430),
        ("Cloud Storage", 0.5, 1, 1, 1000, -1500, -150, -1500),
        ("Team Chat", 0.1, 1, 0, 50, 25, 50, 25),
        ("Team Chat - Gold", 0, 1, 0, 0, 0, 0, 0),
    ],
    "discount_margin_fit": [
        ("Cloud Storage", 3, -330, 15, 0.9973, 0.0455),
        ("Team Chat", 1, None, None, None, None),
    ],
    "profit_leaks": [("South", "S-1", 1, "c2", "Cloud Storage", 1, 1000, -1500, 100)],
    "price_volume_split": [
        (2022, "PROD-CLOUD_STORAGE", 10, 1100, None, None, None, None),
        (2023, "PROD-CLOUD_STORAGE", 5, 300, 10, 1100, -550, -250),
        (2022, "PROD-TEAM_CHAT", 1, 50, None, None, None, None),
        (2023, "PROD-TEAM_CHAT_-_GOLD", 1, 0, None, None, None, None),
    ],
    "tenure_survival": [
        ("Month-to-month", 6, 4, 0, 1, 1),
        ("Month-to-month", 12, 3, 1, 0, 0.6667),
        ("Month-to-month", 20, 2, 1, 0, 0.3333),
        ("Month-to-month", 30, 1, 0, 1, 0.3333),
        ("Two year", 60, 1, 0, 1, 1),
    ],
    "risk_score_backtest": [
        (90, 2, 1, 2, 50, 50, 960),
        (55, 1, 1, 3, 66.67, 100, 1320),
        (50, 1, 0, 4, 50, 100, 1320),
        (0, 1, 0, 5, 40, 100, 1320),
    ],
    "risk_segment_transitions": [
        ("High Risk", "Medium Risk", 1, 100),
        ("Low Risk", "Low Risk", 2, 100),
        ("Churned", "Churned", 2, 100),
        ("New", "High Risk", 1, 100),
    ],
    "recurring_revenue_movements": [
        ("2024-01-01", 136, 0, 5, 0, 70, 71),
        ("2024-02-01", 71, 130, 0, 6, 0, 195),
    ],
    "subscriber_win_backs": [("2024-01-01", 1, 1, 100, 30)],
}
# For larger reports, check only the rows that match a filter condition.
EXPECTED_FILTERED_RESULTS = {
    ("revenue_cube", "rolled_up IN (7, 15)"): [
        (7, 2022, None, None, None, 3, 2, 2, 1150, -1465, -30),
        (7, 2023, None, None, None, 2, 2, 2, 300, 60, 10),
        (7, None, None, None, None, 1, 1, 1, 550, 55, 10),
        (15, None, None, None, None, 6, 5, 3, 2000, -1350, -10),
    ],
    (
        "project_subscriber_base",
        "contract_type = 'Month-to-month' AND months_ahead IN (5, 6, 14)",
    ): [
        ("Month-to-month", 5, 2, 2, 110),
        ("Month-to-month", 6, 2, 1.6667, 86.6667),
        ("Month-to-month", 14, 2, 1.3333, 63.3333),
    ],
    ("churn_drivers", "attribute = 'contract_type'"): [
        ("contract_type", "Month-to-month", 4, 2, 50, 1.25, 1320),
        ("contract_type", "Two year", 1, 0, 0, 0, 0),
    ],
}


def normalize_rows(df) -> list[tuple]:
    """Return rows as tuples, with dates converted to strings and numbers rounded to four decimal places."""

    def normalize_value(value):
        if isinstance(value, Decimal | float):
            return round(float(value), 4)
        return str(value) if isinstance(value, date) else value

    return [tuple(map(normalize_value, row)) for row in values(df)]


def assert_expected_rows(df, expected: list[tuple]) -> None:
    actual = normalize_rows(df)
    assert [row for row in actual if row not in expected] == []
    assert sorted(actual, key=expected.index) == expected


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    tables = {
        "raw_order_lines": LINES,
        "raw_subscribers": SUBSCRIBERS,
        "subscriber_updates": UPDATES,
    }
    return write_data(tmp_path_factory.mktemp("example"), tables)


@pytest.fixture
def on_lines(spark, tmp_path):
    return lambda query_name, rows: QUERIES[query_name](
        spark, write_data(tmp_path, {"raw_order_lines": rows})
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_rows(spark, example, name):
    assert_expected_rows(QUERIES[name](spark, example), EXPECTED_RESULTS[name])


@pytest.mark.parametrize(("name", "condition"), EXPECTED_FILTERED_RESULTS)
def test_filtered_report_matches_expected_rows(spark, example, name, condition):
    assert_expected_rows(
        QUERIES[name](spark, example).filter(condition),
        EXPECTED_FILTERED_RESULTS[name, condition],
    )


def test_flags_margin_outliers_beyond_three_iqrs(on_lines):
    rows = [
        line(profit=str(margin))
        for margin in (-21, -20, 10, 11, 12, 13, 14, 15, 20, 30, 50, 51)
    ]
    expected = [
        ("1", "SO-1", "Team Chat", 100, margin, 10, 20, side)
        for margin, side in [(-21, "low"), (51, "high")]
    ]
    assert_expected_rows(on_lines("margin_outliers", rows), expected)


def test_bundles_of_any_size_require_min_support_of_five_orders(on_lines):
    baskets = ["ABCA"] * 5 + ["AB"] + ["AD"] * 4
    rows = [
        line(order_id=str(order_id), product=product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    bundles = [
        ("AB", 6, 0.6, 1),
        ("AC", 5, 0.5, 1),
        ("BC", 5, 0.5, 1.6667),
        ("ABC", 5, 0.5, 1.6667),
    ]
    assert_expected_rows(
        on_lines("frequent_product_bundles", rows),
        [(list(items), len(items), *metrics) for items, *metrics in bundles],
    )


def test_duplicate_and_corrected_lines_inflate_monthly_revenue(on_lines):
    corrected_line = line(
        row_id="2", order_date="2/1/2022", sales="40", loaded_at=at("2022-03-01")
    )
    expected = [
        ("2022-01-01", 3, 1, 250, 100, 150, 150),
        ("2022-02-01", 1, 1, 40, 40, 0, 0),
    ]
    assert_expected_rows(
        on_lines(
            "repeated_line_impact",
            [line(), line(), line(row_id="2", sales="50"), corrected_line],
        ),
        expected,
    )


def test_customer_lapses_when_inactivity_exceeds_longest_order_gap(on_lines):
    order_days = {"lapsed": (1, 5, 14), "just in time": (4, 14), "today": (24,)}
    rows = [
        line(customer_id=customer_id, order_date=f"1/{day}/2022")
        for customer_id, days in order_days.items()
        for day in days
    ]
    assert_expected_rows(
        on_lines("lapsed_customers", rows), [("lapsed", 3, "2022-01-14", 9, 10, 300)]
    )


def test_gold_upgrade_requires_strictly_earlier_standard_purchase(on_lines):
    gold_order_dates = {"upgrades": "1/25/2022", "both at once": "1/15/2022"}
    rows = [
        line(customer_id=customer_id) for customer_id in (*gold_order_dates, "stays")
    ]
    rows += [
        line(customer_id=customer_id, product="team chat - gold", order_date=order_date)
        for customer_id, order_date in gold_order_dates.items()
    ]
    assert_expected_rows(
        on_lines("gold_tier_upgrades", rows), [("TEAM CHAT", 1, 2, 1, 50, 10)]
    )


@pytest.mark.parametrize(
    ("name", "falling"),
    [
        ("revenue_by_region", "total_revenue"),
        ("product_profitability", "total_revenue"),
        ("top_customers", "total_revenue"),
        ("churn_by_contract", "churn_rate_pct"),
        ("high_risk_watchlist", "struct(risk_score, monthly_charges)"),
        ("ltv_by_segment", "avg_ltv"),
        ("tier_category_sales", "total_sales"),
        ("risk_distribution", "revenue_at_risk"),
        ("monthly_revenue_trend", "-(12 * year + month_number)"),
        ("yearly_performance", "-year"),
    ],
)
def test_report_is_sorted_with_nulls_last(spark, name, falling):
    sort_keys = values(QUERIES[name](spark, sample_data_dir("sf0.01")), falling)
    non_null_keys = [key for key in sort_keys if key is not None]
    assert len(set(non_null_keys)) > 1
    assert sort_keys[: len(non_null_keys)] == sorted(non_null_keys, reverse=True)
