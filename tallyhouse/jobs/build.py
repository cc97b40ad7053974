"""End-to-end warehouse build, from landing files through bronze, silver, gold and the KPIs."""

from pyspark.sql import DataFrame

from tallyhouse.functions.exact import as_report_decimal, total
from tallyhouse.jobs.bronze import load_new_files
from tallyhouse.jobs.gold import (
    CONTROL_AMOUNTS,
    FACT_SOURCES,
    build_gold,
    verify_control_totals,
)
from tallyhouse.jobs.joinable import DIMENSIONS_BY_KEY, build_joinable_dimensions
from tallyhouse.jobs.kpis import read_kpis
from tallyhouse.jobs.silver import build_silver
from tallyhouse.operators.cleaning import drop_blank_keys
from tallyhouse.operators.frames import union_by_name, aggregate_by
from tallyhouse.operators.profiling import table_row_counts
from tallyhouse.sources.warehouse import Warehouse

_CLEAN_SOURCES = {
    "clean_subscribers": "raw_subscribers",
    "clean_sales": "raw_order_lines",
}


def refresh_warehouse(
    warehouse: Warehouse, raw_subscribers: DataFrame, raw_order_lines: DataFrame
) -> dict[str, dict[str, DataFrame]]:
    """Rebuild silver, gold and the KPIs from the raw tables, and return the stored tables by layer and name.

    Each table is replaced atomically, so the warehouse stays readable. If a step fails, its error propagates and
    the next refresh needs no cleanup. Raises ``ReconciliationError`` if silver is missing rows.
    """
    silver = build_silver(warehouse, raw_subscribers, raw_order_lines)
    valid_sources = {
        "raw_subscribers": drop_blank_keys(raw_subscribers, "customerid"),
        "raw_order_lines": raw_order_lines,
    }
    verify_control_totals(table_row_counts(valid_sources | silver), _CLEAN_SOURCES)
    gold = build_gold(warehouse, silver, with_kpis=True)
    if warehouse.has("gold", *DIMENSIONS_BY_KEY.values()):
        build_joinable_dimensions(warehouse, raw_subscribers)
    return {"silver": silver, "gold": gold, "kpi": read_kpis(warehouse)}


def build_warehouse(
    warehouse: Warehouse, landing: str, multi_line: bool = True
) -> DataFrame:
    """Load new files, rebuild each downstream layer from the previous one, and return row counts and totals by table.

    The build is idempotent, even after an interruption: bronze only appends new files and the other
    layers are fully overwritten. Raises ``ReconciliationError`` if a layer is missing rows.
    """
    bronze = load_new_files(warehouse, landing, multi_line)
    layers = {"bronze": bronze} | refresh_warehouse(
        warehouse, bronze["raw_subscribers"], bronze["raw_order_lines"]
    )
    table_stats_df = union_by_name(
        aggregate_by(
            df,
            layer=f"'{layer}'",
            table_name=f"'{name}'",
            row_count="count(*)",
            amount_total=(
                total(CONTROL_AMOUNTS[name])
                if name in CONTROL_AMOUNTS
                else as_report_decimal("NULL")
            ),
        )
        for layer, tables in layers.items()
        for name, df in tables.items()
    )
    summary_df = warehouse.report("warehouse_tables", table_stats_df.hint("rebalance"))
    verify_control_totals(summary_df.drop("layer"), FACT_SOURCES)
    return summary_df.orderBy("layer", "table_name")
