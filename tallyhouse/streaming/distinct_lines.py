"""Streaming deduplication of raw order lines."""

from pyspark.sql import DataFrame

from tallyhouse.functions.text import fingerprint
from tallyhouse.operators.dedup import first_arrivals
from tallyhouse.operators.frames import project
from tallyhouse.sources.incremental import BatchTable
from tallyhouse.sources.tables import ORDER_LINE_COLUMNS, text_schema
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamJob


class DistinctLines(StreamJob):
    """Appends the first occurrence of each line. Duplicates match on all string columns, regardless of load time.

    A duplicate can arrive at any time, so the state store keeps every line's digest, without a watermark.
    Each micro-batch looks up only its own digests and never scans the target table.
    """

    name = "distinct_lines"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = BatchTable(
            self.spark,
            warehouse.path("live", self.name),
            text_schema(ORDER_LINE_COLUMNS),
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return first_arrivals(
            project(
                raw_df, *ORDER_LINE_COLUMNS, digest=fingerprint(ORDER_LINE_COLUMNS)
            ),
            ["digest"],
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()
