"""Storage for the hourly snapshot history."""

from collections.abc import Collection
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, to_date

from periodburn.functions.times import wall_clock
from periodburn.sources.partitioned import PartitionedTable
from periodburn.sources.schemas import HISTORY_SCHEMA


def get_latest_snapshot_time(history_df: DataFrame) -> datetime | None:
    """Return the latest ``snapshot_at``, or None if the history is empty."""
    latest_row = history_df.select("snapshot_at").orderBy(desc("snapshot_at")).first()
    return latest_row.snapshot_at if latest_row else None


class HistoryStore(PartitionedTable):
    """A Parquet snapshot table partitioned by day, so an hourly run never reads earlier days."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, HISTORY_SCHEMA, "snapshot_day", to_date("snapshot_at")
        )
        if any(name.endswith(".parquet") for name in self._folder.names()):
            raise ValueError(
                f"{path} is not partitioned by day; copy it into a new history first"
            )

    def last_day(self) -> DataFrame:
        """Read the latest non-empty partition, located using only directory listings."""
        non_empty_days = (
            day for day in reversed(self.partitions()) if self.has_rows(day)
        )
        return self.read(list(islice(non_empty_days, 1)))

    def replace_snapshots(
        self, snapshot_times: Collection[datetime], df: DataFrame
    ) -> None:
        """Replace the snapshots at the given times with ``df``, deleting any that have no rows in it."""
        days = sorted(
            {snapshot_time.date().isoformat() for snapshot_time in snapshot_times}
        )
        self.replace_where(
            col("snapshot_at").isin(*map(wall_clock, snapshot_times)), days, df
        )
