"""A watchlist of all active high-risk subscribers, maintained from a stream of subscriber updates."""

from pyspark.sql import DataFrame

from tallyhouse.functions import rules
from tallyhouse.operators.churn import ACTIVE_AT_HIGH_RISK
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.subscriptions import base_records, latest, update_records
from tallyhouse.sources.incremental import MergeOnReadTable
from tallyhouse.sources.tables import empty_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamJob

_WATCHLIST_COLUMNS_SQL = f"internet_service, tenure_months, monthly_charges, annual_revenue, {rules.risk_score()} AS risk_score"
_WATCHLIST_ENTRY_SQL = (
    f"if({ACTIVE_AT_HIGH_RISK}, struct({_WATCHLIST_COLUMNS_SQL}, changed_at), NULL)"
)


class RiskWatchlist(StreamJob):
    """Adds subscribers whose latest record qualifies, and removes those whose latest record no longer does.

    The state store holds each updated subscriber's latest record, or just its timestamp if it does not qualify, so
    an out-of-order update cannot re-add a removed subscriber. Updates always take precedence over the base extract,
    which therefore needs no state.
    """

    name = "risk_watchlist"
    source = "subscriber_updates"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = self._base_entries(empty_table(self.spark, "raw_subscribers")).schema
        self.table = MergeOnReadTable(
            self.spark,
            warehouse.path("live", self.name),
            schema,
            ["customer_id"],
            self._listed,
        )

    def start_from(self, raw_subscribers: DataFrame) -> None:
        """Seed the watchlist with qualifying subscribers from the base extract, unless it already exists."""
        if not self.table.commit().version:
            self.table.replace(self._base_entries(raw_subscribers))

    def transform(self, raw_df: DataFrame) -> DataFrame:
        if not self.table.commit().version:
            raise RuntimeError(
                "List the base extract with start_from before streaming updates"
            )
        return aggregate_by(
            update_records(raw_df), ["customer_id"], entry=latest(_WATCHLIST_ENTRY_SQL)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            project(
                batch_df,
                "customer_id",
                "entry.*",
                listed="entry IS NOT NULL",
                batch=f"{batch_id}L",
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("listed", "batch")

    @staticmethod
    def _base_entries(raw_subscribers: DataFrame) -> DataFrame:
        entries_df = project(
            base_records(raw_subscribers).filter(ACTIVE_AT_HIGH_RISK),
            "customer_id",
            entry=_WATCHLIST_ENTRY_SQL,
        )
        return project(entries_df, "customer_id", "entry.*", listed="true", batch="-1L")

    @staticmethod
    def _listed(versions_df: DataFrame) -> DataFrame:
        return deduplicate(versions_df, ["customer_id"], ["batch"]).filter("listed")
