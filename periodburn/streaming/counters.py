"""Streaming aggregations over time, updated as new files arrive.

Running totals are kept in Spark's state store. Each micro-batch contains the full totals for the
groups it changed, and only the affected monthly partitions are rewritten.
"""

from pyspark.sql import DataFrame

from periodburn.operators.backlog import hourly_flow
from periodburn.operators.dashboard import compute_burn_metrics, filter_history
from periodburn.sources.partitioned import PartitionedTable, make_upsert_merge
from periodburn.sources.schemas import DOUBLE, STRING, TIMESTAMP_NTZ, LONG, make_schema
from periodburn.streaming.job import StreamJob

BURN_METRICS_SCHEMA = make_schema(
    snapshot_at=TIMESTAMP_NTZ,
    product_group=STRING,
    volume=LONG,
    to_burn=LONG,
    to_burn_rate=DOUBLE,
)
HOURLY_FLOW_SCHEMA = make_schema(
    hour_start=TIMESTAMP_NTZ, channel=STRING, arrival_count=LONG, closing_count=LONG
)


class LiveDashboard(StreamJob):
    """Maintains volume and unprocessed share per snapshot and product without rescanning the history."""

    def changes(self) -> DataFrame:
        return compute_burn_metrics(
            filter_history(self.landed("snapshot_history")), "product_group"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table().upsert(
            batch_df, make_upsert_merge("snapshot_at", "product_group")
        )

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> PartitionedTable:
        return PartitionedTable.by_month(
            self.spark, self.table_path, BURN_METRICS_SCHEMA, "snapshot_at"
        )


class HourlyFlow(StreamJob):
    """Maintains arrival and closing counts per hour and channel."""

    def changes(self) -> DataFrame:
        return hourly_flow(self.landed("proposals"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table().upsert(batch_df, make_upsert_merge("hour_start", "channel"))

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> PartitionedTable:
        return PartitionedTable.by_month(
            self.spark, self.table_path, HOURLY_FLOW_SCHEMA, "hour_start"
        )
