"""A warehouse of Parquet tables, organized into layers under one root location."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.incremental import AtomicOverwriteTable
from tallyhouse.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Audit columns, by layer, that record when a table was last rebuilt.
LOAD_TIMESTAMP_COLUMNS = {"silver": "silver_loaded_at", "gold": "gold_loaded_at"}
MAX_LOGGED_ROWS = 20


class Warehouse:
    """Manages tables at ``<location>/<layer>/<name>``. A layer is created when its first table is written.

    The layers are ``bronze`` (raw strings), ``silver`` (cleaned), ``gold`` (star schemas), ``kpi``, ``live`` (updated
    per micro-batch), ``models`` and ``reports``. The location defaults to a new path in the shared scratch space.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location).rstrip("/")
            if location
            else new_scratch_path(spark, "warehouse")
        )

    def path(self, layer: str, name: str) -> str:
        return f"{self.location}/{layer}/{name}"

    def checkpoint(self, job_name: str) -> str:
        """Return a stream's checkpoint location. It is kept with the tables, as neither is usable without the other."""
        return self.path("checkpoints", job_name)

    def table(
        self, layer: str, name: str, schema: StructType | None = None
    ) -> AtomicOverwriteTable:
        return AtomicOverwriteTable(self.spark, self.path(layer, name), schema)

    def has(self, layer: str, *names: str) -> bool:
        """Return whether every named table has a committed version."""
        return all(self.table(layer, name).commit().version for name in names)

    def read(self, layer: str, name: str, stamped: bool = False) -> DataFrame:
        """Read a table, including its load timestamp column only if ``stamped`` is true."""
        df = self.table(layer, name).read()
        return df if stamped else df.drop(*LOAD_TIMESTAMP_COLUMNS.values())

    def replace(
        self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically overwrite a table and return the stored rows without the load timestamp.

        Readers see the previous version until the new one is committed, even if the job fails partway.
        """
        timestamp_column = LOAD_TIMESTAMP_COLUMNS.get(layer)
        output_df = (
            df.selectExpr("*", f"current_timestamp() AS {timestamp_column}")
            if timestamp_column
            else df
        )
        stored_df = self.table(layer, name, df.schema).replace(output_df, partition_by)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job's full report to the ``reports`` layer and log its first rows."""
        stored_df = self.replace("reports", name, df)
        if log.isEnabledFor(logging.INFO):
            preview = "".join(
                f"\n  {row.asDict()}" for row in stored_df.take(MAX_LOGGED_ROWS)
            )
            log.info("%s, stored in %s%s", name, self.path("reports", name), preview)
        return stored_df
