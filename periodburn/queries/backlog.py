"""Backlog queries by day and period, derived from the proposals' arrival and closing dates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from periodburn.operators import backlog
from periodburn.plans.reports import backfill_backlog
from periodburn.queries import sql_parts as sql
from periodburn.queries.standard_run import RUN_TIME, get_year_start
from periodburn.sources.folders import generate_output_path
from periodburn.sources.inputs import Sources


def backlog_backfill(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Backfill the closing's daily volume from the start of the year through yesterday."""
    sources = Sources.in_folder(spark, data_dir)
    yesterday = at.date() - timedelta(days=1)
    return backfill_backlog(
        sources,
        get_year_start(at),
        yesterday,
        generate_output_path(spark, "daily-backlog"),
    )


BACKLOG_BACKFILL_SQL = f"""
    WITH days AS (
        SELECT day::DATE AS report_day, {sql.truncate_to_month(sql.next_cutoff("day"))} AS day_period
        FROM generate_series(DATE '2018-01-01', DATE '2018-06-14', INTERVAL 1 DAY) AS each(day)
    ),
    known_then AS (
        SELECT *, if(closed_at::DATE <= report_day, closing_period, NULL) AS closed_in
        FROM days JOIN ({sql.PROPOSALS_WITH_PERIODS})
          ON arrived_at::DATE BETWEEN day_period - INTERVAL 4 MONTH AND report_day
    )
    SELECT report_day, product_group, channel, count(*) AS volume, count(closed_in) AS closed_count
    FROM known_then
    WHERE arrival_period <= day_period AND (closed_in IS NULL OR closed_in = day_period)
    GROUP BY ALL
"""


def period_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carried-in, arrived, closed and carried-out proposal counts per channel and period."""
    sources = Sources.in_folder(spark, data_dir)
    return backlog.period_roll_forward(sources.proposals, sources.calendar)


PERIOD_ROLL_FORWARD_SQL = f"""
    WITH stays AS (
        SELECT channel, arrival_period,
               if(closing_period IS NULL, 'infinity'::DATE, greatest(closing_period, arrival_period))
                   AS leaves_in,
               unnest((SELECT list(DISTINCT period) FROM closing_calendar)) AS period
        FROM ({sql.PROPOSALS_WITH_PERIODS}) WHERE arrival_period IS NOT NULL
    )
    SELECT period, channel,
           count(*) FILTER (arrival_period < period AND leaves_in >= period) AS carried_in,
           count(*) FILTER (arrival_period = period) AS arrived_count,
           count(*) FILTER (leaves_in = period) AS closed_count,
           count(*) FILTER (arrival_period <= period AND leaves_in > period) AS carried_out
    FROM stays WHERE period IS NOT NULL GROUP BY ALL
"""


def arrival_closing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of proposals across closing periods for each product and arrival period."""
    sources = Sources.in_folder(spark, data_dir)
    return backlog.arrival_closing_matrix(sources.proposals, sources.calendar)


ARRIVAL_CLOSING_MATRIX_SQL = f"""
    WITH cells AS (
        SELECT product_group, arrival_period, closing_period, count(*) AS proposal_count
        FROM ({sql.PROPOSALS_WITH_PERIODS}) WHERE arrival_period IS NOT NULL GROUP BY ALL
    )
    SELECT c.*, sum(o.proposal_count) FILTER (o.closing_period <= c.closing_period)
                    / sum(o.proposal_count) AS cumulative_share
    FROM cells c JOIN cells o
      ON o.product_group IS NOT DISTINCT FROM c.product_group AND o.arrival_period = c.arrival_period
    GROUP BY ALL
"""


def backlog_aging(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Count all open proposals, with no age limit, by product, status group and age band."""
    return backlog.backlog_aging(
        Sources.in_folder(spark, data_dir).proposals, at.date()
    )


BACKLOG_AGING_SQL = f"""
    SELECT product_group, status_group,
           CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
                WHEN age <= 120 THEN '31-120' ELSE '121+' END AS age_band,
           count(*) AS proposal_count, min(arrived_at) AS oldest_arrived_at
    FROM (SELECT *, DATE '2018-06-15' - arrived_at::DATE AS age FROM ({sql.LABELLED_PROPOSALS}))
    WHERE closed_at IS NULL AND age >= 0 GROUP BY ALL
"""


def oldest_pending_top(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Return the 20 oldest unprocessed proposals in the current closing for each product and channel."""
    sources = Sources.in_folder(spark, data_dir)
    return backlog.oldest_pending(sources.proposals, sources.calendar, at.date())


OLDEST_PENDING_TOP_SQL = f"""
    SELECT product_group, channel,
           row_number() OVER (PARTITION BY product_group, channel
                              ORDER BY arrived_at, proposal_id)::INT AS queue_position,
           proposal_id, arrived_at
    FROM (SELECT product_group, channel, proposal_id, min(arrived_at) AS arrived_at
          FROM ({sql.PROPOSALS_WITH_PERIODS})
          WHERE {sql.IN_SCOPE} AND proposal_id IS NOT NULL AND status_group <> 'Feldolgozott'
          GROUP BY ALL)
    QUALIFY queue_position <= 20
"""
