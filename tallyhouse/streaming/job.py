"""Base class for streaming jobs, handling the warehouse checkpoint, trigger and state store settings."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import stream_settings
from tallyhouse.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Transforms a stream of the raw table ``source`` and writes each micro-batch to the target tables."""

    name: str
    source = "raw_order_lines"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Build the stream passed to ``write``. Aggregations emit only updated rows."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self,
        raw_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, triggering at the ``every`` interval (e.g. '1 minute') or else until caught up.

        ``state_partitions`` is fixed on the first start and defaults to the session's shuffle partition count.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(raw_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write)
            .trigger(**trigger)
        )
        with stream_settings(raw_df.sparkSession, state_partitions):
            return writer.start(checkpointLocation=self.warehouse.checkpoint(self.name))

    def catch_up(
        self, raw_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all data that has arrived since the last run and return the stored result."""
        self.start(raw_df, state_partitions=state_partitions).awaitTermination()
        return self.read()
