"""Build the cleaned silver tables from the raw tables."""

from pyspark.sql import DataFrame

from tallyhouse.functions.exact import total
from tallyhouse.jobs.concurrency import replace_tables, store_reports
from tallyhouse.operators import profiling
from tallyhouse.operators.churn import CHURNED_COUNT, churn_distribution
from tallyhouse.operators.cleaning import clean_sales, clean_subscribers
from tallyhouse.operators.frames import project, join_single_rows, aggregate_by
from tallyhouse.operators.products import tier_category_sales
from tallyhouse.operators.quality import record_flag_counts, split_by_quality
from tallyhouse.session import default_settings, get_scan_partition_defaults
from tallyhouse.sources.warehouse import Warehouse

SILVER_TABLES = ("clean_subscribers", "clean_sales")

# Raw columns required by the reports, and categorical columns that the business rules compare with string literals.
CRITICAL_SUBSCRIBER_COLUMNS = (
    "customerid",
    "monthlycharges",
    "totalcharges",
    "churn",
    "tenuremonths",
)
CRITICAL_LINE_COLUMNS = ("order_id", "sales", "profit")
LABEL_COLUMNS = ("contract", "internetservice", "churn")


def count_critical_nulls(raw_subscribers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Count nulls in the critical columns of both raw tables."""
    return profiling.union_table_reports(
        {
            "raw_subscribers": profiling.null_profile(
                raw_subscribers, CRITICAL_SUBSCRIBER_COLUMNS
            ),
            "raw_order_lines": profiling.null_profile(raw_lines, CRITICAL_LINE_COLUMNS),
        }
    )


def profile_raw_tables(
    raw_subscribers: DataFrame, raw_lines: DataFrame
) -> dict[str, DataFrame]:
    """Return data quality profiles to review before relying on the silver tables, keyed by report name."""
    return {
        "null_profile": count_critical_nulls(raw_subscribers, raw_lines),
        "duplicate_keys": profiling.duplicate_keys(raw_subscribers, ["customerid"]),
        "distinct_values": profiling.distinct_values(raw_subscribers, LABEL_COLUMNS),
        "unparseable_numbers": profiling.unparseable_numbers(
            raw_subscribers, "totalcharges"
        ),
        "value_lengths": profiling.profile_date_values(raw_lines, "order_date"),
        "numeric_ranges": profiling.numeric_ranges(raw_lines, ["sales", "profit"]),
    }


def derive_silver(
    raw_subscribers: DataFrame, raw_lines: DataFrame
) -> dict[str, DataFrame]:
    """Return both silver DataFrames, keyed by table name, without writing them."""
    return {
        "clean_subscribers": clean_subscribers(raw_subscribers),
        "clean_sales": clean_sales(raw_lines),
    }


def build_silver(
    warehouse: Warehouse, raw_subscribers: DataFrame, raw_lines: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite both silver tables and return the stored tables, keyed by name.

    The writes run sequentially so that the job fails fast instead of waiting for the other write.
    """
    tables = derive_silver(raw_subscribers, raw_lines)
    with default_settings(
        warehouse.spark, get_scan_partition_defaults(warehouse.spark)
    ):
        return {
            name: warehouse.replace("silver", name, df) for name, df in tables.items()
        }


def refresh_silver(
    warehouse: Warehouse, raw_subscribers: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Overwrite both silver tables, report on the raw and cleaned data, and return one summary row per table.

    The reports are informational: their findings never fail the job.
    """
    silver = build_silver(warehouse, raw_subscribers, raw_lines)
    subscribers = silver["clean_subscribers"]
    lines = silver["clean_sales"]
    summaries = {
        "clean_subscribers": _summarize_table(
            raw_subscribers, subscribers, CHURNED_COUNT, "monthly_charges"
        ),
        "clean_sales": _summarize_table(
            raw_lines, lines, "count_if(record_flag != 'NORMAL')", "sales_amount"
        ),
    }
    reports = profile_raw_tables(raw_subscribers, raw_lines) | {
        "churn_distribution": churn_distribution(subscribers),
        "tier_category_sales": tier_category_sales(lines),
        "record_flag_counts": record_flag_counts(lines),
        "silver_tables": profiling.union_table_reports(summaries),
    }
    return store_reports(warehouse, reports)["silver_tables"]


def _summarize_table(
    raw_df: DataFrame, silver_df: DataFrame, flagged_count_expr: str, amount_column: str
) -> DataFrame:
    metrics = join_single_rows(
        aggregate_by(raw_df, raw_rows="count(*)"),
        aggregate_by(
            silver_df,
            row_count="count(*)",
            flagged_rows=flagged_count_expr,
            amount_total=total(amount_column),
        ),
    )
    dropped_count_expr = "raw_rows - row_count AS dropped_rows"
    return project(
        metrics,
        "raw_rows",
        "row_count",
        dropped_count_expr,
        "flagged_rows",
        "amount_total",
    )


def quarantine_sales(warehouse: Warehouse, raw_lines: DataFrame) -> DataFrame:
    """Split all lines into ``accepted_sales`` and ``quarantined_sales``, and return the quarantined lines.

    Both tables are overwritten.
    """
    accepted, quarantined = split_by_quality(raw_lines)
    tables = replace_tables(
        warehouse,
        "silver",
        {"accepted_sales": accepted, "quarantined_sales": quarantined},
    )
    id_exprs = "trim(row_id) AS row_id", "trim(order_id) AS order_id"
    return project(tables["quarantined_sales"], *id_exprs, "loaded_at", "reasons")
