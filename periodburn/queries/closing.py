"""Queries on the current closing's proposals: labels, periods, extracts and the hourly snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from periodburn.operators import extracts, proposals
from periodburn.operators.premiums import filter_recent_proposals
from periodburn.plans import reports, snapshot_run
from periodburn.queries import sql_parts as sql
from periodburn.queries.premiums import (
    FIRST_PAID_PREMIUM_SQL,
    contract_dates_sql,
    build_daily_premium_table,
)
from periodburn.queries.standard_run import RUN_TIME, get_year_start
from periodburn.sources.folders import generate_output_path
from periodburn.sources.inputs import Sources


def proposal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proposal's ASCII-normalized labels and sales channel."""
    proposals_df = proposals.with_channel(Sources.in_folder(spark, data_dir).proposals)
    return proposals.normalize_labels(
        proposals_df.select(
            "proposal_id", *proposals.LABEL_COLUMNS, "channel_code", "channel"
        )
    )


PROPOSAL_LABELS_SQL = f"""
    SELECT proposal_id, product_group, status_group, status, channel_code, channel
    FROM ({sql.LABELLED_PROPOSALS})
"""


def proposal_periods(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Return each proposal's arrival and closing periods, along with the current period."""
    sources = Sources.in_folder(spark, data_dir)
    timestamps_df = sources.proposals.select("proposal_id", "arrived_at", "closed_at")
    periods_df = proposals.with_periods(timestamps_df, sources.calendar)
    return proposals.with_current_period(periods_df, sources.calendar, at.date())


PROPOSAL_PERIODS_SQL = f"""
    SELECT proposal_id, arrived_at, closed_at, arrival_period, closing_period, current_period
    FROM ({sql.PROPOSALS_WITH_PERIODS})
"""


def closing_scope(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Count proposals by product, channel and reason for being in or out of the current closing."""
    sources = Sources.in_folder(spark, data_dir)
    return proposals.count_scope_reasons(sources.proposals, sources.calendar, at.date())


CLOSING_SCOPE_SQL = f"""
    SELECT product_group, channel,
           CASE WHEN current_period IS NULL THEN 'no_current_period'
                WHEN arrival_period IS NULL THEN 'no_arrival_period'
                WHEN arrival_period > current_period THEN 'arrives_later'
                WHEN closing_period <> current_period THEN 'closed_other_period'
                WHEN arrived_at < current_period - INTERVAL 4 MONTH THEN 'too_old'
                ELSE 'in_scope' END AS reason,
           count(*) AS proposal_count
    FROM ({sql.PROPOSALS_WITH_PERIODS}) GROUP BY ALL
"""


def status_extract(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Return the current closing's proposals with labels, periods and first premium dates."""
    sources = Sources.in_folder(spark, data_dir)
    return snapshot_run.extract_status(
        sources, at, build_daily_premium_table(sources, at.date())
    )


def extract_sql(run_time: str, premiums_query: str) -> str:
    return f"""
        SELECT date_trunc('hour', {run_time}) AS snapshot_at, proposal_id, product_group, channel,
               status_group, status, turnaround_days, arrived_at, closed_at, arrival_period,
               closing_period, first_paid_at, first_received_at, first_booked_at
        FROM ({sql.proposals_with_periods(run_time)}) LEFT JOIN ({premiums_query}) USING (proposal_id)
        WHERE {sql.IN_SCOPE} ORDER BY arrived_at
    """


STATUS_EXTRACT_SQL = extract_sql(sql.RUN_TIME, FIRST_PAID_PREMIUM_SQL)


def snapshot_aggregate(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate the status extract into one hourly snapshot."""
    sources = Sources.in_folder(spark, data_dir)
    return snapshot_run.build_snapshot(sources, at)


def snapshot_sql(extract_query: str) -> str:
    return f"""
        SELECT snapshot_at, product_group, channel, status, status_group,
               if(first_booked_at IS NULL, 'N', 'I') AS premium_flag, arrival_period,
               if(arrival_period < last_closed, 'Korabbi', 'Aktualis') AS arrival_vintage,
               closing_period, count(*) AS proposal_count,
               if(bool_or(turnaround_days IS NULL), NULL, avg(turnaround_days)) AS avg_turnaround_days
        FROM (SELECT *, max(closing_period) OVER (PARTITION BY snapshot_at) AS last_closed
              FROM ({extract_query}))
        GROUP BY ALL
    """


SNAPSHOT_AGGREGATE_SQL = snapshot_sql(STATUS_EXTRACT_SQL)


def commission_readiness(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Count the current closing's proposals by whether they are processed and have a booked premium."""
    sources = Sources.in_folder(spark, data_dir)
    return extracts.commission_readiness(snapshot_run.load_closing_rows(sources, at))


COMMISSION_READINESS_SQL = f"""
    SELECT product_group, channel,
           count(*) FILTER (processed AND booked) AS processed_booked,
           count(*) FILTER (processed AND NOT booked) AS processed_unbooked,
           count(*) FILTER (NOT processed AND booked) AS pending_booked,
           count(*) FILTER (NOT processed AND NOT booked) AS pending_unbooked
    FROM (SELECT *, status_group = 'Feldolgozott' AS processed, first_booked_at IS NOT NULL AS booked
          FROM ({STATUS_EXTRACT_SQL}) WHERE status_group IS NOT NULL)
    GROUP BY ALL
"""


def proposal_detail(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Build the detail report of this year's arrivals in the current closing, with contract-level premiums."""
    sources = Sources.in_folder(spark, data_dir)
    return reports.build_detail_report(
        sources, at.date(), get_year_start(at), generate_output_path(spark, "detail")
    )


PROPOSAL_DETAIL_SQL = f"""
    WITH kept AS (FROM ({sql.PROPOSALS_WITH_PERIODS}) WHERE arrived_at >= '2018-01-01' AND {sql.IN_CURRENT_CLOSING}),
    dates AS (SELECT DISTINCT * EXCLUDE ledger FROM ({contract_dates_sql("FROM kept")}))
    SELECT proposal_id, product_group, channel, status_group, status, arrived_at, closed_at,
           arrival_period, closing_period, nullif(contract_id, '') AS contract_id,
           first_paid_at, first_received_at, first_booked_at,
           if(first_booked_at IS NULL, 'Nincs konyvelt dij', 'Van konyvelt dij') AS premium_label
    FROM kept LEFT JOIN contract_links USING (proposal_id) LEFT JOIN dates USING (contract_id)
"""


def premium_grain_reconciliation(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Return proposals whose first booking time differs between the detail report and the daily premium table."""
    sources = Sources.in_folder(spark, data_dir)
    in_scope_df = extracts.filter_detail_scope(
        sources.proposals, sources.calendar, at.date(), get_year_start(at)
    )
    recent_df = filter_recent_proposals(sources.proposals, sources.calendar, at.date())
    return extracts.find_booking_differences(
        in_scope_df, recent_df, sources.links, sources.ledgers
    )


PREMIUM_GRAIN_RECONCILIATION_SQL = f"""
    SELECT *, CASE WHEN booked_by_proposal IS NULL THEN 'contract_only'
                   WHEN booked_by_contract IS NULL THEN 'proposal_only'
                   ELSE 'other_time' END AS difference
    FROM (SELECT proposal_id, d.contract_id, d.first_booked_at AS booked_by_contract,
                 min(p.first_booked_at) AS booked_by_proposal
          FROM ({PROPOSAL_DETAIL_SQL}) d LEFT JOIN ({FIRST_PAID_PREMIUM_SQL}) p USING (proposal_id)
          WHERE proposal_id IS NOT NULL GROUP BY ALL)
    WHERE booked_by_contract IS DISTINCT FROM booked_by_proposal
"""
