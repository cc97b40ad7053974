"""Clean raw strings into typed, labelled silver-layer rows. All transformations are shuffle-free and streaming-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions import rules
from tallyhouse.functions.parsing import to_date, to_decimal, to_money, to_bigint
from tallyhouse.functions.text import all_non_empty, is_blank, quoted
from tallyhouse.operators.frames import prevent_filter_pushdown, extend, project


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null, empty or only spaces."""
    return df.filter(f"NOT {is_blank(quoted(key))}")


def _normalize_flag(column: str) -> str:
    return f"upper(trim({column}))"


def clean_subscribers(
    raw: DataFrame,
    keep: Sequence[str] = (),
    tenure_segments: rules.Bands = rules.TENURE_SEGMENTS,
    value_segments: rules.Bands = rules.VALUE_SEGMENTS,
) -> DataFrame:
    """Parse and normalize raw subscriber rows, dropping blank ids but retaining duplicates.

    ``keep`` lists input columns to pass through. The id is not normalized. The value segment uses the
    raw charge rounded to a whole number, so 34.50 is classified as 'Mid Value'.
    """
    parsed = extend(
        drop_blank_keys(raw, "customerid"),
        tenure_months=to_bigint("tenuremonths"),
        whole_charge=to_decimal("monthlycharges", 38, 0),
        churn_flag=_normalize_flag("churn"),
    )
    return project(
        parsed,
        customer_id="customerid",
        gender=_normalize_flag("gender"),
        is_senior_citizen=rules.SENIOR_CITIZEN.of("seniorcitizen"),
        has_partner=_normalize_flag("partner"),
        has_dependents=_normalize_flag("dependents"),
        tenure_months="tenure_months",
        contract_type="trim(contract)",
        paperless_billing=_normalize_flag("paperlessbilling"),
        payment_method="trim(paymentmethod)",
        has_phone_service=_normalize_flag("phoneservice"),
        multiple_lines=_normalize_flag("multiplelines"),
        internet_service="trim(internetservice)",
        online_security=_normalize_flag("onlinesecurity"),
        online_backup=_normalize_flag("onlinebackup"),
        device_protection=_normalize_flag("deviceprotection"),
        tech_support=_normalize_flag("techsupport"),
        streaming_tv=_normalize_flag("streamingtv"),
        streaming_movies=_normalize_flag("streamingmovies"),
        monthly_charges=to_money("monthlycharges"),
        total_charges=to_money("totalcharges"),
        churn_flag="churn_flag",
        is_churned=rules.is_churned("churn_flag"),
        tenure_segment=tenure_segments.of("tenure_months"),
        customer_value_segment=value_segments.of("whole_charge"),
        record_quality="'VALID'",
        **{name: name for name in keep},
    )


def clean_sales(
    raw: DataFrame,
    keep: Sequence[str] = (),
    revenue_tiers: rules.Bands = rules.REVENUE_TIERS,
    high_loss_below: int = rules.HIGH_LOSS_BELOW,
) -> DataFrame:
    """Parse raw order lines, retaining duplicates and flagged lines. ``keep`` lists input columns to pass through."""
    parsed = extend(
        raw,
        order_day=to_date("order_date"),
        product_name="trim(product)",
        sales_amount=to_money("sales"),
        profit_amount=to_money("profit"),
    )
    return project(
        parsed,
        row_id="trim(row_id)",
        order_id="trim(order_id)",
        order_date="order_day",
        order_year="year(order_day)",
        order_month="month(order_day)",
        order_month_name="monthname(order_day)",
        order_quarter="quarter(order_day)",
        customer_name="trim(customer)",
        customer_id="trim(customer_id)",
        country="trim(country)",
        city="trim(city)",
        region="trim(region)",
        subregion="trim(subregion)",
        industry="trim(industry)",
        segment="trim(segment)",
        contact_name="trim(contact_name)",
        product_name="product_name",
        license_type="trim(license)",
        product_tier=rules.product_tier("product_name"),
        product_category=rules.product_category("product_name"),
        sales_amount="sales_amount",
        quantity=to_bigint("quantity"),
        discount_rate=to_decimal("discount", 10, 4),
        profit_amount="profit_amount",
        profit_margin_pct=rules.profit_margin("profit_amount", "sales_amount"),
        revenue_tier=revenue_tiers.of("sales_amount"),
        record_flag=rules.record_flag("sales_amount", "profit_amount", high_loss_below),
        **{name: name for name in keep},
    )


def filter_dated_lines(lines: DataFrame, *required_columns: str) -> DataFrame:
    """Return the clean lines that have an order date and non-empty values in all ``required_columns``."""
    candidates = (
        lines.filter(all_non_empty(*required_columns)) if required_columns else lines
    )
    return prevent_filter_pushdown(candidates, "order_date").filter(
        "order_date IS NOT NULL"
    )
