"""Queries that replay stored tables through each streaming job in two batches, with a restart in between."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from periodburn.queries import sql_parts as sql
from periodburn.queries.closing import extract_sql, snapshot_sql
from periodburn.queries.polls import STATUS_SPELLS_SQL, TYPED_POLLS_SQL
from periodburn.queries.premiums import (
    ELIGIBLE_LIFE_PAYMENTS_SQL,
    FIRST_PAID_PREMIUM_SQL,
    build_daily_premium_table,
)
from periodburn.sources.folders import generate_output_path, scratch_space
from periodburn.sources.inputs import Sources
from periodburn.streaming.counters import HourlyFlow, LiveDashboard
from periodburn.streaming.job import StreamJob
from periodburn.streaming.polls import PolledHistory, StalledProposals
from periodburn.streaming.premiums import (
    DistinctPayments,
    LifeFirstPremiums,
    NonlifeFirstPremiums,
)
from periodburn.streaming.replay import replay, split_by_time

# Rows that arrived before this time form the first batch; all other rows form the second.
RESTART_AT = datetime(2018, 5, 29, 10, 30)

# For each table, the column recording when a row became available.
ARRIVAL_TIME_COLUMNS = {
    "proposals": "arrived_at",
    "proposal_polls": "landed_at",
    "nonlife_ledger": "booked_at",
    "life_payments": "received_at",
    "life_allocations": "booked_at",
    "snapshot_history": "snapshot_at",
}


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot history from poll files that may be split, late or replayed."""
    sources = Sources.in_folder(spark, data_dir)
    calendar_table = sources.tables["closing_calendar"]
    premium_table = build_daily_premium_table(sources)
    lookup_tables = {"calendar_table": calendar_table, "premium_table": premium_table}
    return _run_replay(PolledHistory, sources, "proposal_polls", **lookup_tables)


STREAM_HISTORY_SQL = f"""
    WITH premiums AS ({FIRST_PAID_PREMIUM_SQL})
    FROM (
        WITH proposals AS (
            FROM ({TYPED_POLLS_SQL}) WHERE {sql.IN_OFFICE_HOURS}
            QUALIFY polled_at = max(polled_at) OVER (PARTITION BY date_trunc('hour', polled_at))
        )
        {snapshot_sql(extract_sql("polled_at", "FROM premiums"))}
    )
"""


def stream_first_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each non-life contract's first premium dates as postings arrive."""
    return _run_replay(
        NonlifeFirstPremiums, Sources.in_folder(spark, data_dir), "nonlife_ledger"
    )


STREAM_FIRST_PREMIUM_SQL = f"""
    SELECT contract_id, {sql.FIRST_DATE_AGGREGATES}, count(*) AS posting_count
    FROM nonlife_ledger WHERE contract_id <> '' GROUP BY ALL
"""


def stream_life_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each proposal's first life premium dates by joining the payment and allocation streams."""
    sources = Sources.in_folder(spark, data_dir)
    return _run_replay(LifeFirstPremiums, sources, "life_payments", "life_allocations")


STREAM_LIFE_MATCHING_SQL = f"""
    SELECT proposal_id, {sql.FIRST_DATE_AGGREGATES}, count(DISTINCT payment_id) AS payment_count
    FROM ({ELIGIBLE_LIFE_PAYMENTS_SQL}) WHERE proposal_id IS NOT NULL GROUP BY ALL
"""


def stream_distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the life payment stream, keeping corrected versions of a payment."""
    return _run_replay(
        DistinctPayments, Sources.in_folder(spark, data_dir), "life_payments"
    )


STREAM_DISTINCT_PAYMENTS_SQL = f"SELECT DISTINCT * FROM ({sql.PAYMENT_ROWS})"


def stream_stalled_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track unprocessed proposals whose status has not changed for at least a week."""
    return _run_replay(
        StalledProposals, Sources.in_folder(spark, data_dir), "proposal_polls"
    )


STREAM_STALLED_PROPOSALS_SQL = f"""
    WITH newest AS (SELECT max(polled_at) FROM proposal_polls)
    SELECT proposal_id, status_group, status, valid_from AS unchanged_since
    FROM ({STATUS_SPELLS_SQL})
    WHERE valid_to IS NULL AND status_group <> 'Feldolgozott'
      AND valid_from <= (FROM newest) - INTERVAL 168 HOUR
      AND proposal_id IN (SELECT proposal_id FROM proposal_polls WHERE polled_at = (FROM newest))
"""


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update volume and backlog metrics per snapshot and product as snapshots arrive."""
    return _run_replay(
        LiveDashboard, Sources.in_folder(spark, data_dir), "snapshot_history"
    )


STREAM_DASHBOARD_SQL = f"""
    SELECT snapshot_at, product_group, {sql.VOLUME} AS volume, {sql.BACKLOG} AS to_burn,
           {sql.BACKLOG_RATE} AS to_burn_rate
    FROM ({sql.DASHBOARD_HISTORY}) GROUP BY ALL
"""


def stream_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals and closings per hour and channel from the proposal stream."""
    return _run_replay(HourlyFlow, Sources.in_folder(spark, data_dir), "proposals")


STREAM_HOURLY_FLOW_SQL = f"""
    SELECT date_trunc('hour', moment) AS hour_start, channel,
           count(*) FILTER (event = 'arrived_at') AS arrival_count,
           count(*) FILTER (event = 'closed_at') AS closing_count
    FROM ({sql.LABELLED_PROPOSALS}) UNPIVOT (moment FOR event IN (arrived_at, closed_at))
    GROUP BY ALL
"""


def _run_replay(
    job_class: type[StreamJob], sources: Sources, *table_names: str, **job_kwargs
) -> DataFrame:
    spark = sources.spark
    batches = {
        table_name: split_by_time(
            sources.stored(table_name), ARRIVAL_TIME_COLUMNS[table_name], [RESTART_AT]
        )
        for table_name in table_names
    }
    with scratch_space(spark) as landing_dir:
        return replay(
            job_class(
                spark, landing_dir, generate_output_path(spark, "stream"), **job_kwargs
            ),
            batches,
        )
