"""High-loss alerts generated from a stream of raw order lines."""

from pyspark.sql import DataFrame

from tallyhouse.functions.exact import total
from tallyhouse.functions.periods import month_start
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.frames import extend, project, aggregate_by
from tallyhouse.sources.incremental import MergeOnReadTable
from tallyhouse.sources.tables import empty_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamJob

_ALERT_KEYS = ("customer_id", "order_month")


class HighLossAlerts(StreamJob):
    """Maintains one alert per customer and month with a high-loss line, including their total profit that month.

    Lines with a null customer or date are also grouped, so no loss goes unreported.
    """

    name = "high_loss_alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = extend(
            self.transform(empty_table(self.spark, "raw_order_lines")), batch="0L"
        ).schema
        path = warehouse.path("live", self.name)
        self.table = MergeOnReadTable(
            self.spark,
            path,
            schema,
            _ALERT_KEYS,
            lambda df: deduplicate(df, _ALERT_KEYS, ["batch"]),
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        lines_df = project(
            clean_sales(raw_df),
            "customer_id",
            "profit_amount",
            order_month=month_start("order_date"),
            high_loss="if(record_flag = 'HIGH_LOSS', profit_amount, NULL)",
        )
        return aggregate_by(
            lines_df,
            _ALERT_KEYS,
            high_loss_lines="count(high_loss)",
            high_loss_total=total("high_loss"),
            worst_profit="min(high_loss)",
            month_profit=total("profit_amount"),
        ).filter("high_loss_lines > 0")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(extend(batch_df, batch=f"{batch_id}L"))

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")
