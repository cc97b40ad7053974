"""Ingest CSV files from the landing folder into string-typed bronze tables, loading each file exactly once."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.jobs.concurrency import run_concurrently, store_reports
from tallyhouse.operators.frames import extend, union_by_name, aggregate_by
from tallyhouse.operators.profiling import preview_rows, table_row_counts
from tallyhouse.sources.landing import FEEDS, Feed, IngestionTable
from tallyhouse.sources.tables import text_schema
from tallyhouse.sources.warehouse import Warehouse


def bronze_table(warehouse: Warehouse, feed: Feed) -> IngestionTable:
    schema = text_schema([*feed.columns, "file_name"]).add("loaded_at", "timestamp")
    return IngestionTable(warehouse.spark, warehouse.path("bronze", feed.table), schema)


def read_bronze(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's bronze table, including ``file_name`` and ``loaded_at``. Empty before the first load."""
    return bronze_table(warehouse, feed).read()


def append_new_files(
    warehouse: Warehouse, landing: str, feed: Feed, multi_line: bool = True
) -> DataFrame:
    """Create the feed's table if needed, append files not yet loaded, and return the full table."""
    table = bronze_table(warehouse, feed)
    table.load_new_files(
        landing,
        feed,
        lambda df: extend(df, loaded_at="current_timestamp()"),
        multi_line,
    )
    return table.read()


def load_feed(
    warehouse: Warehouse, landing: str, feed: Feed, multi_line: bool = True
) -> DataFrame:
    """Load one feed, write its row count and preview reports, and return the full table."""
    bronze_df = append_new_files(warehouse, landing, feed, multi_line)
    reports = {
        "row_count": table_row_counts({feed.table: bronze_df}),
        "preview": preview_rows(bronze_df),
    }
    store_reports(
        warehouse, {f"{feed.table}_{name}": df for name, df in reports.items()}
    )
    return bronze_df


def load_new_files(
    warehouse: Warehouse, landing: str, multi_line: bool = True
) -> dict[str, DataFrame]:
    """Incrementally load both bronze tables from the landing folder and return them keyed by name."""
    loads = {
        feed.table: partial(append_new_files, warehouse, landing, feed, multi_line)
        for feed in FEEDS.values()
    }
    return run_concurrently(warehouse.spark, loads)


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Count bronze rows and non-null fields per source file. Files with no records are omitted."""
    return union_by_name(
        aggregate_by(
            read_bronze(warehouse, feed),
            ["file_name"],
            feed=f"'{feed.folder}'",
            row_count="count(*)",
            filled_fields=" + ".join(f"count({column})" for column in feed.columns),
        )
        for feed in FEEDS.values()
    )
