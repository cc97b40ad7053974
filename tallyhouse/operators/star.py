"""The gold layer's two star schemas: revenue by product, geography and date, and churn by subscriber.

Dimension keys are derived from each row's own values, so fact tables compute their keys instead of
looking them up. Building a fact table needs no join or shuffle, and duplicate dimension keys cannot
cause fan-out. Order customers and subscribers are unrelated, so the two schemas are never joined.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions import rules
from tallyhouse.functions.periods import quarter_label
from tallyhouse.operators.frames import extend, project, aggregate_by

SUBSCRIBER_ATTRIBUTES = (
    "gender",
    "is_senior_citizen",
    "has_partner",
    "has_dependents",
    "contract_type",
    "payment_method",
    "paperless_billing",
    "internet_service",
    "has_phone_service",
    "multiple_lines",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
SUBSCRIBER_SEGMENTS = ("tenure_segment", "customer_value_segment")
GEOGRAPHY_COLUMNS = ("country", "region", "subregion", "city")

# A cleaned line must meet this condition to get a geography key and be included in regional reports.
HAS_GEOGRAPHY = "(country IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL)"


def _surrogate_key(prefix: str) -> str:
    """Build a key expression that is unique per row within a run, even for identical rows.

    Each task generates IDs from its own range, including on retry.
    """
    return f"concat('{prefix}-', monotonically_increasing_id())"


def dim_customer(subscribers: DataFrame) -> DataFrame:
    """Build the customer dimension of subscriber demographics, services and segments. Duplicate IDs are preserved."""
    keyed_df = extend(subscribers, customer_key=rules.customer_key("customer_id"))
    return project(
        keyed_df,
        "customer_key",
        "customer_id",
        *SUBSCRIBER_ATTRIBUTES,
        *SUBSCRIBER_SEGMENTS,
    )


def dim_product(lines: DataFrame) -> DataFrame:
    """Build the product dimension: one row per distinct spelling of a product name, with its key, tier and category."""
    return _build_product_rows(project(lines, "product_name").distinct())


def get_most_frequent_products(lines: DataFrame) -> DataFrame:
    """Return the ``dim_product`` row with the most order lines for each product key."""
    return _build_product_rows(
        _get_most_frequent_per_key(
            lines, rules.product_key("product_name"), ("product_name",)
        )
    )


def dim_geography(lines: DataFrame) -> DataFrame:
    """Build the geography dimension. Locations that differ only in region, subregion or letter case share a key."""
    return _build_geography_rows(project(lines, *GEOGRAPHY_COLUMNS).distinct())


def get_most_frequent_geographies(lines: DataFrame) -> DataFrame:
    """Return the ``dim_geography`` row with the most order lines for each geography key."""
    return _build_geography_rows(
        _get_most_frequent_per_key(
            lines, rules.geography_key("country", "city"), GEOGRAPHY_COLUMNS
        )
    )


def _build_product_rows(names: DataFrame) -> DataFrame:
    return project(
        names,
        product_key=rules.product_key("product_name"),
        product_name="product_name",
        product_tier=rules.product_tier("product_name"),
        product_category=rules.product_category("product_name"),
    )


def _build_geography_rows(locations_df: DataFrame) -> DataFrame:
    return project(
        locations_df,
        f"{rules.geography_key('country', 'city')} AS geography_key",
        *GEOGRAPHY_COLUMNS,
    )


def _get_most_frequent_per_key(
    lines: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    """Return the most frequent ``columns`` combination per non-null key, breaking ties ascending with nulls first."""
    variant_counts_df = extend(
        aggregate_by(lines, columns, uses="count(*)"), key=key
    ).filter("key IS NOT NULL")
    most_frequent_df = aggregate_by(
        variant_counts_df,
        ["key"],
        usual=f"min(struct(-uses AS rarity, {', '.join(columns)}))",
    )
    return project(most_frequent_df, "usual.*")


def dim_date(lines: DataFrame) -> DataFrame:
    """Build the date dimension: one row per order date, plus a null row if any date could not be parsed.

    The week starts on Sunday (``day_of_week`` = 1).
    """
    return project(
        project(lines, date_id="order_date").distinct(),
        "date_id",
        year="year(date_id)",
        quarter="quarter(date_id)",
        month_number="month(date_id)",
        month_name="monthname(date_id)",
        day_of_week="dayofweek(date_id)",
        day_name="dayname(date_id)",
        day_type="if(dayofweek(date_id) IN (1, 7), 'Weekend', 'Weekday')",
        quarter_label=quarter_label("date_id"),
    )


def with_dimension_keys(lines: DataFrame) -> DataFrame:
    """Add the product, geography and date keys to cleaned order lines."""
    return extend(
        lines,
        product_key=rules.product_key("product_name"),
        geography_key=f"if({HAS_GEOGRAPHY}, {rules.geography_key('country', 'city')}, NULL)",
        date_id="order_date",
    )


def fact_revenue(lines: DataFrame) -> DataFrame:
    """Build the revenue fact table: exactly one row per cleaned line, with keys, customer attributes and measures."""
    return project(
        with_dimension_keys(lines),
        f"{_surrogate_key('REV')} AS revenue_key",
        "product_key",
        "geography_key",
        "date_id",
        "order_id",
        "customer_id",
        "customer_name",
        "segment",
        "industry",
        "contact_name",
        "sales_amount",
        "quantity",
        "discount_rate",
        "profit_amount",
        "profit_margin_pct",
        "product_tier",
        "revenue_tier",
        "record_flag",
    )


def with_churn_measures(subscribers: DataFrame) -> DataFrame:
    """Add the churn fact measures to cleaned subscribers, so that reports can avoid a join to the dimension."""
    return extend(
        subscribers,
        annual_revenue=rules.annual_revenue("monthly_charges"),
        lost_annual_revenue=rules.lost_annual_revenue("monthly_charges", "is_churned"),
        customer_ltv=rules.customer_ltv(
            "monthly_charges", "tenure_months", "total_charges", "is_churned"
        ),
        churn_risk_segment=rules.churn_risk_segment(
            "contract_type", "tenure_months", "monthly_charges"
        ),
    )


def fact_churn(subscribers: DataFrame) -> DataFrame:
    """Build the churn fact table: exactly one row per input row, with charges, revenue, LTV to date and risk segment."""
    return project(
        with_churn_measures(subscribers),
        f"{_surrogate_key('CHURN')} AS churn_key",
        f"{rules.customer_key('customer_id')} AS customer_key",
        "customer_id",
        "tenure_months",
        "monthly_charges",
        "total_charges",
        "churn_flag",
        "is_churned",
        "annual_revenue",
        "lost_annual_revenue",
        "customer_ltv",
        "churn_risk_segment",
    )
