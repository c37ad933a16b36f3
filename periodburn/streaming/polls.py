"""Streaming jobs that update the snapshot history and stalled proposals as poll files arrive.

Each poll spans several files, any of which may arrive days late or be delivered twice.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, isnotnull, lit
from pyspark.sql.types import StructType

from periodburn.functions.labels import is_processed
from periodburn.functions.times import wall_clock
from periodburn.operators.extracts import aggregate_snapshots, build_polled_closing_rows
from periodburn.operators.polls import (
    observations,
    filter_office_hour_polls,
    build_status_intervals,
    with_parsed_times,
)
from periodburn.plans.premium_refresh import read_first_premiums
from periodburn.sources.folders import materialize
from periodburn.sources.history_store import HistoryStore
from periodburn.sources.inputs import Sources
from periodburn.sources.keyed import KeyedTable, make_latest_resolver
from periodburn.sources.partitioned import PartitionedTable
from periodburn.sources.schemas import (
    PROPOSALS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    LONG,
    make_schema,
)
from periodburn.sources.tables import (
    create_empty_df,
    read_table,
    replace_table,
    table_exists,
)
from periodburn.streaming.job import StreamJob

STALL_THRESHOLD = timedelta(hours=168)

TYPED_POLLS_SCHEMA = StructType(
    [
        *make_schema(
            snapshot_at=TIMESTAMP_NTZ, polled_at=TIMESTAMP_NTZ, poll_row_id=LONG
        ),
        *PROPOSALS_SCHEMA,
    ]
)
OBSERVATIONS_SCHEMA = make_schema(
    proposal_id=STRING,
    polled_at=TIMESTAMP_NTZ,
    poll_row_id=LONG,
    status_group=STRING,
    status=STRING,
)
STALLED_SCHEMA = make_schema(
    proposal_id=STRING,
    status_group=STRING,
    status=STRING,
    unchanged_since=TIMESTAMP_NTZ,
)
OPEN_SPELLS_SCHEMA = StructType(
    [*STALLED_SCHEMA, *make_schema(last_polled_at=TIMESTAMP_NTZ)]
)


class PolledHistory(StreamJob):
    """Maintains one snapshot per office hour, built from the latest poll in that hour.

    A snapshot's vintages depend on the entire poll, so it cannot be aggregated file by file. Instead,
    rows are partitioned by hour and each micro-batch recomputes only the affected hours, using the
    current calendar and premium table.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        calendar_table: str | DataFrame,
        premium_table: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, landing, folder, files_per_batch)
        self.lookups = Sources(spark, {"closing_calendar": calendar_table})
        self.premium_table = premium_table
        self.history = HistoryStore(spark, self.table_path)
        partition_expr = expr(
            "concat(date(snapshot_at), 'T', lpad(hour(snapshot_at), 2, '0'))"
        )
        self.polls = PartitionedTable(
            spark, f"{folder}/polls", TYPED_POLLS_SCHEMA, "hour", partition_expr
        )

    def changes(self) -> DataFrame:
        return filter_office_hour_polls(self.landed("proposal_polls"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_hours = [
            row.snapshot_at
            for row in batch_df.select("snapshot_at").distinct().collect()
        ]
        if not affected_hours:
            return
        # A retried batch appends duplicate rows, which are handled the same way as a redelivered file.
        self.polls.append(with_parsed_times(batch_df))
        polls_df = self.polls.read(
            [hour.isoformat(timespec="hours") for hour in affected_hours]
        )
        # Small enough to broadcast: one row per affected hour.
        latest_times_df = polls_df.groupBy("snapshot_at").agg(
            F.max("polled_at").alias("polled_at")
        )
        latest_polls_df = polls_df.join(
            broadcast(latest_times_df), ["snapshot_at", "polled_at"], "left_semi"
        )
        premiums_df = read_first_premiums(self.spark, self.premium_table)
        closing_df = build_polled_closing_rows(
            latest_polls_df, premiums_df, self.lookups.reopened().calendar
        )
        self.history.replace_snapshots(affected_hours, aggregate_snapshots(closing_df))

    def read(self) -> DataFrame:
        return self.history.read()


class StalledProposals(StreamJob):
    """Tracks unprocessed proposals in the latest poll whose status has not changed for at least a week.

    Each proposal's open status interval (spell) is stored, and a newer observation extends or replaces
    it. A late observation can split or lengthen the interval, so it is then recomputed from the proposal's
    timeline of one observation per poll. A micro-batch writes intervals only for the proposals it contains.
    """

    def changes(self) -> DataFrame:
        return self.landed("proposal_polls").select(OBSERVATIONS_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/timelines"
        timelines = KeyedTable(
            self.spark, path, OBSERVATIONS_SCHEMA, "proposal_id", observations
        )
        resolver = make_latest_resolver("proposal_id", "last_polled_at")
        open_intervals = KeyedTable(
            self.spark,
            f"{self.folder}/open_spells",
            OPEN_SPELLS_SCHEMA,
            "proposal_id",
            resolver,
        )
        new_df = materialize(observations(batch_df))
        timelines.add(new_df)
        open_intervals.add(
            _update_open_spells(
                materialize(open_intervals.look_up(new_df)), new_df, timelines
            )
        )
        replace_table(_find_stalled_proposals(open_intervals), self.table_path)

    def read(self) -> DataFrame:
        if not table_exists(self.spark, self.table_path):
            return create_empty_df(self.spark, STALLED_SCHEMA)
        return read_table(self.spark, self.table_path, STALLED_SCHEMA)


def _update_open_spells(
    stored_df: DataFrame, new_df: DataFrame, timelines: KeyedTable
) -> DataFrame:
    """Return the open status intervals of the proposals in ``new_df``, updated from ``stored_df``."""
    # An interval's two endpoints represent all of its observations. They have no row ID, so stored
    # observations take precedence during deduplication.
    endpoints_df = stored_df.withColumn(
        "polled_at", explode(array("unchanged_since", "last_polled_at"))
    )
    observations_df = new_df.unionByName(endpoints_df, allowMissingColumns=True).select(
        OBSERVATIONS_SCHEMA.names
    )
    late_df = new_df.join(stored_df, "proposal_id").filter(
        "polled_at <= last_polled_at"
    )
    late_ids_df = materialize(late_df.select("proposal_id"))
    if not late_ids_df.isEmpty():
        observations_df = observations_df.unionByName(timelines.look_up(late_ids_df))
    current_df = build_status_intervals(observations(observations_df)).filter(
        "valid_to IS NULL"
    )
    return current_df.withColumnRenamed("valid_from", "unchanged_since")


def _find_stalled_proposals(open_intervals: KeyedTable) -> DataFrame:
    """Find stalled proposals, resolving only versions from the latest poll so the scan skips older files."""
    versions_df = open_intervals.versions()
    latest_poll_time = wall_clock(versions_df.agg(F.max("last_polled_at")).first()[0])
    latest_df = versions_df.filter(
        isnotnull("proposal_id") & (col("last_polled_at") == latest_poll_time)
    )
    is_stalled = (
        col("unchanged_since") <= latest_poll_time - lit(STALL_THRESHOLD)
    ) & ~is_processed()
    return (
        open_intervals.resolved(latest_df)
        .filter(is_stalled)
        .select(STALLED_SCHEMA.names)
    )
