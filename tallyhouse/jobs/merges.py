"""Silver tables of current records, maintained by incremental upserts instead of full rebuilds.

Each batch is deduplicated to the latest record per key and appended without reading the stored rows.
The current version of a key depends only on the records themselves, so replayed batches and
late-arriving older records do not change the result.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.text import is_blank
from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.dedup import latest_lines, latest_versions
from tallyhouse.operators.frames import extend, project, aggregate_by
from tallyhouse.operators.subscriptions import (
    VERSION_ORDER_COLUMNS,
    base_records,
    latest,
    update_records,
)
from tallyhouse.session import default_settings
from tallyhouse.sources.incremental import BatchTable, MergeOnReadTable
from tallyhouse.sources.tables import ORDER_LINE_COLUMNS, SCHEMAS, empty_table
from tallyhouse.sources.warehouse import Warehouse

# Each task sorts its raw lines, which take over 20x their on-disk size in memory. Larger splits would spill.
_MERGE_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def split_by_arrival(
    df: DataFrame, arrival_column: str, batches: int
) -> list[DataFrame]:
    """Split a backlog into consecutive batches of roughly equal size.

    The arrival column must be a non-null number or timestamp. Rows with equal values stay in the same batch.
    """
    fractions = ", ".join(f"{step / batches}D" for step in range(1, batches + 1))
    quantiles = aggregate_by(
        df,
        ends=f"percentile_approx(CAST({arrival_column} AS BIGINT), array({fractions}), 100)",
    ).first()[0]
    data_type = df.schema[arrival_column].dataType.simpleString()
    boundaries = [
        f"CAST({quantile}L AS {data_type})"
        for quantile in (quantiles or [0] * batches)[:-1]
    ]
    lower_filters = [
        "true",
        *(f"{arrival_column} > {boundary}" for boundary in boundaries),
    ]
    upper_filters = [
        *(f"{arrival_column} <= {boundary}" for boundary in boundaries),
        "true",
    ]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_filters, upper_filters)
    ]


class CurrentSubscribers:
    """The silver table ``current_subscribers``: the latest record per id, marked as inserted, updated or unchanged."""

    _COLUMNS = (
        "customer_id",
        "contract_type",
        "internet_service",
        "payment_method",
        "tenure_months",
        "monthly_charges",
        "total_charges",
        "is_churned",
        "customer_ltv",
        "churn_risk_segment",
    )

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        path = warehouse.path("silver", "current_subscribers")
        schema = self._base_rows(empty_table(spark, "raw_subscribers")).schema
        self.table = MergeOnReadTable(
            spark, path, schema, ["customer_id"], self._latest
        )

    def start_from(self, raw_subscribers: DataFrame) -> None:
        """Initialise the table from the base extract, unless it already exists."""
        if not self.table.commit().version:
            self.table.replace(self._base_rows(raw_subscribers))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of raw updates. Merges are idempotent and independent of batch order."""
        if not self.table.commit().version:
            raise RuntimeError(
                "Store the base extract with start_from before merging updates"
            )
        self.table.upsert(
            self._latest(extend(update_records(updates), in_extract="false"))
        )

    def read(self) -> DataFrame:
        origin = "CASE WHEN update_id IS NULL THEN 'unchanged' WHEN in_extract THEN 'updated' ELSE 'inserted' END"
        return project(
            self.table.read(), *self._COLUMNS, last_update_id="update_id", origin=origin
        )

    def _base_rows(self, raw_subscribers: DataFrame) -> DataFrame:
        return project(
            base_records(raw_subscribers),
            *self._COLUMNS,
            *VERSION_ORDER_COLUMNS,
            in_extract="true",
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        record = latest(
            f"struct({', '.join([*self._COLUMNS, *VERSION_ORDER_COLUMNS])})"
        )
        latest_records = aggregate_by(
            versions, ["customer_id"], record=record, in_extract="max(in_extract)"
        )
        return project(latest_records, "record.*", "in_extract")


class CurrentSales:
    """The silver table ``current_sales``: the cleaned, latest version of each order line.

    Each line retains its raw text as a tie-breaker between versions from the same load. Raw rows without
    a row id cannot be matched to their corrections, so they are written to ``rejected_sales``.
    """

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        schema = self._versions(empty_table(spark, "raw_order_lines")).schema
        self.table = MergeOnReadTable(
            spark,
            warehouse.path("silver", "current_sales"),
            schema,
            ["row_id"],
            self._latest,
        )
        self.rejects = BatchTable(
            spark,
            warehouse.path("silver", "rejected_sales"),
            SCHEMAS["raw_order_lines"],
        )

    def merge(self, raw_lines: DataFrame) -> None:
        """Upsert a batch. Rows may be batched arbitrarily, and batches may be replayed or arrive out of order."""
        steps = {
            "lines": lambda: self.table.upsert(self._versions(raw_lines)),
            "rejects": lambda: self.rejects.append(
                self._batch_id(raw_lines), raw_lines.filter(is_blank("row_id"))
            ),
        }
        with default_settings(raw_lines.sparkSession, _MERGE_CONF):
            run_concurrently(raw_lines.sparkSession, steps)

    def read(self) -> DataFrame:
        return self.table.read().drop("raw")

    @staticmethod
    def _versions(raw_lines: DataFrame) -> DataFrame:
        lines = extend(
            latest_lines(raw_lines), raw=f"struct({', '.join(ORDER_LINE_COLUMNS)})"
        )
        return clean_sales(lines, keep=["loaded_at", "raw"])

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        return latest_versions(versions, ["row_id"], "loaded_at", tie_break="raw")

    @staticmethod
    def _batch_id(raw_lines: DataFrame) -> str:
        """Return an order-independent hash of the rows, used to match a replayed batch to its earlier rejects."""
        hash_inputs = ", ".join(
            f"{name}, {name} IS NULL" for name in (*ORDER_LINE_COLUMNS, "loaded_at")
        )
        return str(
            aggregate_by(
                raw_lines, digest=f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(20)))"
            )
            .first()
            .digest
            or 0
        )
