"""The revenue star schema, updated incrementally from a stream of raw order lines."""

from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame

from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.operators import star
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.frames import project
from tallyhouse.sources.incremental import BatchTable, MergeOnReadTable
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import empty_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamJob

_FACT_COLUMNS = (
    "row_id",
    "product_key",
    "geography_key",
    "date_id",
    "order_id",
    "customer_id",
    "sales_amount",
    "quantity",
    "discount_rate",
    "profit_amount",
    "profit_margin_pct",
    "revenue_tier",
    "record_flag",
    "loaded_at",
)

# Each dimension's builder function and natural key columns.
_DIMENSIONS = {
    "dim_product": (star.dim_product, ("product_name",)),
    "dim_geography": (star.dim_geography, star.GEOGRAPHY_COLUMNS),
    "dim_date": (star.dim_date, ("date_id",)),
}


class RevenueStar(StreamJob):
    """Appends every line to the fact table and upserts new products, geographies and dates into the dimensions."""

    name = "revenue_star"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        lines_df = self.transform(empty_table(self.spark, "raw_order_lines"))
        fact_df = project(lines_df, *_FACT_COLUMNS)
        distinct = methodcaller("distinct")
        self.fact = BatchTable(
            self.spark, warehouse.path("live", "fact_revenue"), fact_df.schema
        )
        self.dimensions = {
            name: MergeOnReadTable(
                self.spark,
                warehouse.path("live", name),
                build(lines_df).schema,
                keys,
                distinct,
            )
            for name, (build, keys) in _DIMENSIONS.items()
        }

    def transform(self, raw_df: DataFrame) -> DataFrame:
        lines_df = star.with_dimension_keys(clean_sales(raw_df, keep=["loaded_at"]))
        return project(
            lines_df,
            *_FACT_COLUMNS,
            "product_name",
            *star.GEOGRAPHY_COLUMNS,
            "order_date"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write dimensions before facts, so readers never see a fact row without its dimension rows."""
        with cached(batch_df):
            upserts = {
                name: partial(self.dimensions[name].upsert, build(batch_df))
                for name, (build, _) in _DIMENSIONS.items()
            }
            run_concurrently(self.spark, upserts)
            self.fact.append(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.fact.read()
