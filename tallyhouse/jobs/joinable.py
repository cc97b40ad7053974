"""Dimensions deduplicated to one row per key, so dashboards can join them to the facts without fan-out.

The gold dimensions keep every spelling of a product or location and every ingested version of a subscriber, so
their keys are not unique. They are left unchanged, and a ``<dimension>_by_key`` table is written alongside each.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.exact import from_cents, sum_cents
from tallyhouse.jobs.concurrency import replace_tables
from tallyhouse.jobs.gold import (
    CONTROL_AMOUNTS,
    GOLD_TABLES,
    FACT_DIMENSIONS,
    verify_control_totals,
)
from tallyhouse.jobs.publish import publish
from tallyhouse.operators import star
from tallyhouse.operators.cleaning import clean_subscribers
from tallyhouse.operators.dedup import deduplicate_subscribers
from tallyhouse.operators.frames import project, union_by_name, aggregate_by
from tallyhouse.operators.profiling import union_table_reports
from tallyhouse.sources.warehouse import Warehouse

# The column that the report groups by for each dimension.
_LABEL_COLUMNS = {
    "dim_product": "product_name",
    "dim_geography": "subregion",
    "dim_date": "quarter_label",
    "dim_customer": "contract_type",
}
DIMENSIONS_BY_KEY = {dimension: f"{dimension}_by_key" for dimension in _LABEL_COLUMNS}


def build_joinable_dimensions(warehouse: Warehouse, raw_subscribers: DataFrame) -> None:
    """Write dimensions with the most frequent spelling per product and location, and each subscriber's latest row."""
    sales_df = warehouse.read("silver", "clean_sales")
    dimensions = {
        "dim_product": star.get_most_frequent_products(sales_df),
        "dim_geography": star.get_most_frequent_geographies(sales_df),
        "dim_date": warehouse.read("gold", "dim_date").filter("date_id IS NOT NULL"),
        "dim_customer": star.dim_customer(
            clean_subscribers(deduplicate_subscribers(raw_subscribers))
        ),
    }
    replace_tables(
        warehouse,
        "gold",
        {DIMENSIONS_BY_KEY[name]: df for name, df in dimensions.items()},
    )


def publish_joinable_star(warehouse: Warehouse) -> DataFrame:
    """Publish the facts and deduplicated dimensions, and report key count, fact row count and amount per label.

    Raises ``ReconciliationError`` if any dimension's breakdown does not sum to its fact table's row count and total.
    """
    spark = warehouse.spark
    publish(warehouse, "gold", [*FACT_DIMENSIONS, *DIMENSIONS_BY_KEY.values()])
    fact_by_dim = {
        dimension: fact
        for fact, dimensions in FACT_DIMENSIONS.items()
        for dimension in dimensions
    }

    def summarize_by_label(dimension: str, fact: str) -> DataFrame:
        """Summarize a fact table by dimension label, pre-aggregating by join key to avoid skew."""
        key = GOLD_TABLES[dimension].key
        key_totals_df = aggregate_by(
            spark.table(fact),
            [key],
            uses="count(*)",
            amount=sum_cents(CONTROL_AMOUNTS[fact]),
        )
        labels_df = project(
            spark.table(DIMENSIONS_BY_KEY[dimension]),
            key,
            label=_LABEL_COLUMNS[dimension],
            defined="true",
        )
        return aggregate_by(
            project(
                key_totals_df.join(labels_df, key, "full"),
                "*",
                dimension=f"'{dimension}'",
            ),
            ["dimension", "label"],
            key_count="count(defined)",
            fact_rows="coalesce(sum(uses), 0)",
            amount_total=from_cents("coalesce(sum(amount), 0)"),
        )

    report_df = warehouse.report(
        "joinable_star",
        union_by_name(summarize_by_label(*pair) for pair in fact_by_dim.items()),
    )
    dim_totals_df = aggregate_by(
        report_df,
        ["dimension"],
        row_count="sum(fact_rows)",
        amount_total="sum(amount_total)",
    )
    fact_totals = {
        fact: aggregate_by(
            spark.table(fact),
            row_count="count(*)",
            amount_total=from_cents(sum_cents(amount)),
        )
        for fact, amount in CONTROL_AMOUNTS.items()
        if fact in FACT_DIMENSIONS
    }
    verify_control_totals(
        union_table_reports(fact_totals).filter("row_count > 0").union(dim_totals_df),
        fact_by_dim,
    )
    return report_df
