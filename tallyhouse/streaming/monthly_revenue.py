"""Monthly revenue, updated incrementally from a stream of raw order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.exact import to_cents, from_cents, ratio
from tallyhouse.functions.periods import month_start
from tallyhouse.operators.cleaning import clean_sales, filter_dated_lines
from tallyhouse.operators.dedup import first_arrivals
from tallyhouse.operators.frames import extend, project, union_by_name, aggregate_by
from tallyhouse.sources.incremental import AtomicOverwriteTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamJob

# Running totals per month. Amounts are stored in hundredths.
_RUNNING_TOTAL_COLUMNS = (
    "line_count",
    "sales",
    "profit",
    "margin",
    "margins",
    "total_orders",
)


class MonthlyRevenue(StreamJob):
    """Adds each micro-batch to running totals by order month. Late-arriving lines restate earlier months.

    Distinct order counts are exact. The state store tracks the orders already counted in each month, so a
    micro-batch looks up only its own orders.
    """

    name = "monthly_revenue"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = StructType.fromDDL(
            ", ".join(
                ["month DATE", *(f"{name} BIGINT" for name in _RUNNING_TOTAL_COLUMNS)]
            )
        )
        self.months = AtomicOverwriteTable(
            self.spark, warehouse.path("live", self.name), schema
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Return increments to the monthly totals: one row per line, plus one per order not yet seen in that month."""
        lines_df = extend(
            filter_dated_lines(clean_sales(raw_df)), month=month_start("order_date")
        )
        amounts_df = project(
            lines_df,
            "month",
            line_count="1L",
            sales=to_cents("sales_amount"),
            profit=to_cents("profit_amount"),
            margin=to_cents("profit_margin_pct"),
            margins="bigint(profit_margin_pct IS NOT NULL)",
            total_orders="0L",
        )
        orders_df = project(
            lines_df.filter("order_id IS NOT NULL"), "month", "order_id"
        )
        return union_by_name(
            [
                amounts_df,
                project(
                    first_arrivals(orders_df, orders_df.columns),
                    "month",
                    total_orders="1L",
                ),
            ]
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one table version per micro-batch. An already committed batch runs only to restore the state store."""
        if self.months.commit().version > batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            sum_exprs = {name: f"sum({name})" for name in _RUNNING_TOTAL_COLUMNS}
            self.months.replace(
                aggregate_by(
                    union_by_name([batch_df, self.months.read()]),
                    ["month"],
                    **sum_exprs,
                )
            )

    def read(self) -> DataFrame:
        return project(
            self.months.read(),
            year="year(month)",
            month_number="month(month)",
            line_count="line_count",
            total_orders="total_orders",
            monthly_revenue=from_cents("sales"),
            monthly_profit=from_cents("profit"),
            avg_margin_pct=ratio("margin * 0.01", "margins"),
        )
