"""Trace individual cleaning steps and business rules: each distinct input, its output and its row count.

Use these to compare a rule's effect on real data before and after changing a threshold or keyword. Rules on several
numeric columns have nearly as many distinct inputs as rows, so they are reported per row, which avoids a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import is_blank
from tallyhouse.operators.cleaning import clean_sales, clean_subscribers
from tallyhouse.operators.frames import extend
from tallyhouse.operators.profiling import count_combinations, trace_cleaning
from tallyhouse.operators.star import with_churn_measures
from tallyhouse.plans.inputs import lines, raw_lines, raw_subscribers, subscribers


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how raw labels are trimmed, and how flags are trimmed and uppercased."""
    raw_cols = ["contract", "gender"]
    clean_cols = ["contract_type", "gender"]
    return trace_cleaning(
        raw_subscribers(spark, data_dir), clean_subscribers, raw_cols, clean_cols
    )


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how raw quantities and discounts are parsed and rounded."""
    raw_cols = ["quantity", "discount"]
    clean_cols = ["quantity", "discount_rate"]
    return trace_cleaning(raw_lines(spark, data_dir), clean_sales, raw_cols, clean_cols)


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the parsed date and date parts for each raw order date."""
    raw_cols = ["order_date"]
    clean_cols = [
        "order_date",
        "order_year",
        "order_month",
        "order_month_name",
        "order_quarter",
    ]
    return trace_cleaning(raw_lines(spark, data_dir), clean_sales, raw_cols, clean_cols)


def decode_senior_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the label for each raw senior citizen flag."""
    return trace_cleaning(
        raw_subscribers(spark, data_dir),
        clean_subscribers,
        ["seniorcitizen"],
        ["is_senior_citizen"],
    )


def churn_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which raw churn values count as churned."""
    return trace_cleaning(
        raw_subscribers(spark, data_dir),
        clean_subscribers,
        ["churn"],
        ["churn_flag", "is_churned"],
    )


def tenure_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the tenure segment for each raw tenure value."""
    raw_cols = ["tenuremonths"]
    clean_cols = ["tenure_months", "tenure_segment"]
    return trace_cleaning(
        raw_subscribers(spark, data_dir), clean_subscribers, raw_cols, clean_cols
    )


def value_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the value segment for each raw monthly charge."""
    raw_cols = ["monthlycharges"]
    clean_cols = ["monthly_charges", "customer_value_segment"]
    return trace_cleaning(
        raw_subscribers(spark, data_dir), clean_subscribers, raw_cols, clean_cols
    )


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw subscriber rows that are kept and those that are dropped for a blank ID."""
    quality_expr = f"if({is_blank('customerid')}, 'INVALID', 'VALID')"
    return count_combinations(
        extend(raw_subscribers(spark, data_dir), record_quality=quality_expr),
        ["record_quality"],
    )


def product_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which product names count as gold editions."""
    return count_combinations(lines(spark, data_dir), ["product_name", "product_tier"])


def product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the category assigned to each product name by keyword matching."""
    return count_combinations(
        lines(spark, data_dir), ["product_name", "product_category"]
    )


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each order line's margin, with its sales and profit."""
    return lines(spark, data_dir).select(
        "row_id", "sales_amount", "profit_amount", "profit_margin_pct"
    )


def revenue_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the revenue tier for each sales amount."""
    return count_combinations(lines(spark, data_dir), ["sales_amount", "revenue_tier"])


def record_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each order line's quality flag, with its sales and profit."""
    return lines(spark, data_dir).select(
        "row_id", "sales_amount", "profit_amount", "record_flag"
    )


def annualized_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the annual revenue, retained or lost, for each monthly charge."""
    columns = ["monthly_charges", "is_churned", "annual_revenue", "lost_annual_revenue"]
    return count_combinations(
        with_churn_measures(subscribers(spark, data_dir)), columns
    )


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each subscriber's lifetime value to date, with monthly charges, tenure, total charges and churn status."""
    columns = [
        "monthly_charges",
        "tenure_months",
        "total_charges",
        "is_churned",
        "customer_ltv",
    ]
    return with_churn_measures(subscribers(spark, data_dir)).select(
        "customer_id", *columns
    )


def churn_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each subscriber's risk segment, with contract type, tenure and monthly charges."""
    columns = [
        "contract_type",
        "tenure_months",
        "monthly_charges",
        "churn_risk_segment",
    ]
    return with_churn_measures(subscribers(spark, data_dir)).select(
        "customer_id", *columns
    )
