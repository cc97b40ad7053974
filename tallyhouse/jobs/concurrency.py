"""Run independent writes concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.warehouse import Warehouse

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run steps in the caller's job group and return results by name. All steps finish before any error is raised."""
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def replace_tables(
    warehouse: Warehouse, layer: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite several tables in a layer concurrently and return the stored tables."""
    steps = {
        name: partial(warehouse.replace, layer, name, df) for name, df in tables.items()
    }
    return run_concurrently(warehouse.spark, steps)


def store_reports(
    warehouse: Warehouse, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write and log several reports concurrently and return the stored reports."""
    steps = {name: partial(warehouse.report, name, df) for name, df in reports.items()}
    return run_concurrently(warehouse.spark, steps)
