"""Build the gold layer's two star schemas from the silver tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs.concurrency import replace_tables, store_reports
from tallyhouse.jobs.kpis import KPIS, store_kpis
from tallyhouse.operators import star
from tallyhouse.operators.churn import risk_distribution
from tallyhouse.operators.frames import project, union_by_name, aggregate_by
from tallyhouse.operators.profiling import union_table_reports, table_row_counts
from tallyhouse.operators.quality import check_foreign_keys
from tallyhouse.operators.revenue import revenue_totals
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table: its build function, silver source table and key column."""

    build: Callable[[DataFrame], DataFrame]
    source: str
    key: str


GOLD_TABLES = {
    "dim_customer": GoldTable(star.dim_customer, "clean_subscribers", "customer_key"),
    "dim_product": GoldTable(star.dim_product, "clean_sales", "product_key"),
    "dim_geography": GoldTable(star.dim_geography, "clean_sales", "geography_key"),
    "dim_date": GoldTable(star.dim_date, "clean_sales", "date_id"),
    "fact_revenue": GoldTable(star.fact_revenue, "clean_sales", "revenue_key"),
    "fact_churn": GoldTable(star.fact_churn, "clean_subscribers", "churn_key"),
}
FACT_DIMENSIONS = {
    "fact_revenue": ("dim_product", "dim_geography", "dim_date"),
    "fact_churn": ("dim_customer",),
}
FACT_SOURCES = {fact: GOLD_TABLES[fact].source for fact in FACT_DIMENSIONS}
# Amount columns whose totals must match between each silver table and its fact table.
CONTROL_AMOUNTS = {
    "clean_sales": "sales_amount",
    "fact_revenue": "sales_amount",
    "clean_subscribers": "monthly_charges",
    "fact_churn": "monthly_charges",
}


class ReconciliationError(RuntimeError):
    """Raised when a table's row count or amount total does not match its source."""


def derive_gold(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Derive the six gold tables from the two silver tables without writing them. Both mappings are keyed by name."""
    return {
        name: table.build(silver[table.source]) for name, table in GOLD_TABLES.items()
    }


def build_gold(
    warehouse: Warehouse, silver: Mapping[str, DataFrame], with_kpis: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the six gold tables and return the stored tables by name. Existing KPI tables are refreshed too."""
    gold = replace_tables(warehouse, "gold", derive_gold(silver))
    if with_kpis or warehouse.has("kpi", *KPIS):
        store_kpis(warehouse, silver, gold)
    return gold


def refresh_gold(warehouse: Warehouse, silver: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite and reconcile the gold tables, write summary reports, and return row and distinct key counts."""
    gold = build_gold(warehouse, silver)
    verify_control_totals(
        table_row_counts({**silver, **{fact: gold[fact] for fact in FACT_DIMENSIONS}}),
        FACT_SOURCES,
    )
    table_stats = {
        name: aggregate_by(
            gold[name],
            row_count="count(*)",
            distinct_keys=f"count(DISTINCT {table.key})",
        )
        for name, table in GOLD_TABLES.items()
    }
    reports = {
        "revenue_totals": revenue_totals(gold["fact_revenue"]),
        "risk_distribution": risk_distribution(gold["fact_churn"]),
        "gold_tables": union_table_reports(table_stats),
    }
    return store_reports(warehouse, reports)["gold_tables"]


def verify_control_totals(totals_df: DataFrame, sources: Mapping[str, str]) -> None:
    """Raise if any table's control totals differ from its source's. ``totals_df`` has one row per ``table_name``."""
    totals = {}
    for row in totals_df.collect():
        values = row.asDict()
        totals[values.pop("table_name")] = values
    for table, source in sources.items():
        if totals.get(table) != totals.get(source):
            raise ReconciliationError(
                f"{table} has {totals.get(table)}, but {source} has {totals.get(source)}"
            )


def check_relationships(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity and return one row per fact-dimension relationship."""
    report_df = union_by_name(
        project(
            check_foreign_keys(
                gold[fact],
                {name: (gold[name], GOLD_TABLES[name].key) for name in dimensions},
            ),
            "dimension",
            f"'{fact}' AS fact_table",
            "* EXCEPT (dimension)",
        )
        for fact, dimensions in FACT_DIMENSIONS.items()
    )
    return report_df.orderBy(
        F.array_position(
            F.lit(list(chain(*FACT_DIMENSIONS.values()))), F.col("dimension")
        )
    )
