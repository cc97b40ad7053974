"""Data quality checks on ingested and derived data, and deduplication."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import audit, gold, silver
from tallyhouse.operators import (
    churn,
    dedup,
    file_audit,
    products,
    profiling,
    quality,
    revenue,
    star,
)
from tallyhouse.plans.inputs import (
    lines,
    raw_lines,
    raw_subscribers,
    raw_updates,
    subscribers,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def _all_tables(
    spark: SparkSession, data_dir: str, location: str | None
) -> dict[str, DataFrame]:
    """Read the warehouse tables at ``location``, or derive them from the raw data if no location is given."""
    if location:
        return audit.read_stored_tables(Warehouse(spark, location))
    raw_tables = {
        "raw_subscribers": raw_subscribers(spark, data_dir),
        "raw_order_lines": raw_lines(spark, data_dir),
    }
    silver_tables = silver.derive_silver(*raw_tables.values())
    return raw_tables | silver_tables | gold.derive_gold(silver_tables)


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's records with too few or too many fields, and any earlier file it duplicates."""
    return file_audit.audit_files(read_table(spark, data_dir, "landed_files"))


def table_row_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count rows in each raw, silver and gold table, read from ``location`` if given or else derived from raw data."""
    return profiling.table_row_counts(_all_tables(spark, data_dir, location))


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean subscribers by churn flag."""
    return churn.churn_distribution(subscribers(spark, data_dir))


def tier_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean order line counts and sales by product tier and category."""
    return products.tier_category_sales(lines(spark, data_dir))


def record_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean order lines by quality flag."""
    return quality.record_flag_counts(lines(spark, data_dir))


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall totals of the revenue fact table."""
    return revenue.revenue_totals(star.fact_revenue(lines(spark, data_dir)))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriber count, mean charge and lost revenue by risk segment from the churn fact table."""
    return churn.risk_distribution(star.fact_churn(subscribers(spark, data_dir)))


def check_relationships(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Check for null, orphaned and duplicate keys between facts and dimensions, in a warehouse if one is given."""
    return gold.check_relationships(_all_tables(spark, data_dir, location))


def reconcile_kpi_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order lines and revenue excluded from KPIs because of a missing date, product or geography."""
    return quality.reconcile_kpi_revenue(lines(spark, data_dir))


def quarantine_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write valid and invalid order lines separately, and return the invalid ones with their rejection reasons."""
    return silver.quarantine_sales(
        Warehouse(spark, location), raw_lines(spark, data_dir)
    )


def deduplicate_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each subscriber."""
    return dedup.deduplicate_subscribers(raw_subscribers(spark, data_dir))


def deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw version of each order line."""
    return dedup.deduplicate_sales(raw_lines(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate subscriber updates and count how many times each was delivered."""
    return dedup.deduplicate(
        raw_updates(spark, data_dir), ["update_id"], ["changed_at"]
    )


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's reported revenue comes from duplicate or superseded order lines."""
    return quality.repeated_line_impact(raw_lines(spark, data_dir))
