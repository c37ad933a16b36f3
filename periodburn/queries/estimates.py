"""Queries for sketch-based estimates, duration distributions and linked proposal groups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from periodburn.operators import durations, linking, sketches
from periodburn.operators.polls import observations, build_status_intervals
from periodburn.plans.premium_refresh import build_first_premium_rows
from periodburn.queries import sql_parts as sql
from periodburn.queries.polls import STATUS_SPELLS_SQL
from periodburn.queries.premiums import FIRST_PAID_PREMIUM_SQL
from periodburn.queries.standard_run import RUN_TIME
from periodburn.sources.inputs import Sources


def approx_paying_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of non-life contracts with a booked premium."""
    return sketches.estimate_paying_contracts(
        Sources.in_folder(spark, data_dir).nonlife_ledger
    )


def approx_turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail turnaround per product and channel, which the stored means do not capture."""
    return sketches.estimate_turnaround_quantiles(
        Sources.in_folder(spark, data_dir).proposals
    )


def approx_heavy_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter contracts, such as fleets, with at least 0.1% of all non-life postings."""
    return sketches.find_heavy_hitter_contracts(
        Sources.in_folder(spark, data_dir).nonlife_ledger
    )


APPROX_HEAVY_CONTRACTS_SQL = """
    SELECT contract_id, count(*) AS postings_estimate FROM nonlife_ledger WHERE contract_id <> ''
    GROUP BY contract_id QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""


def premium_lag_percentiles(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Compute percentiles of days from arrival to first booked premium, per product and channel."""
    sources = Sources.in_folder(spark, data_dir)
    first_premiums_df = build_first_premium_rows(sources, at.date())
    return durations.premium_lag_percentiles(sources.proposals, first_premiums_df)


PREMIUM_LAG_PERCENTILES_SQL = f"""
    SELECT product_group, channel, count(*) AS proposal_count,
           quantile_cont(booked_on - arrived_at::DATE, 0.5) AS median_days,
           quantile_cont(booked_on - arrived_at::DATE, 0.9) AS p90_days
    FROM ({sql.LABELLED_PROPOSALS})
    JOIN (SELECT proposal_id, min(first_booked_at)::DATE AS booked_on
          FROM ({FIRST_PAID_PREMIUM_SQL}) GROUP BY ALL) USING (proposal_id)
    WHERE arrived_at IS NOT NULL AND booked_on IS NOT NULL GROUP BY ALL
"""


def closing_survival(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Compute each product's Kaplan-Meier curve: the share of proposals still open by age in days."""
    return durations.closing_survival(Sources.in_folder(spark, data_dir).proposals, at)


CLOSING_SURVIVAL_SQL = f"""
    WITH lives AS (
        SELECT product_group, closed_at <= {sql.RUN_TIME} AS closes,
               if(closes, closed_at, {sql.RUN_TIME})::DATE - arrived_at::DATE AS days
        FROM ({sql.LABELLED_PROPOSALS})
        WHERE arrived_at <= {sql.RUN_TIME} AND (closed_at < arrived_at) IS NOT TRUE
    ),
    steps AS (
        SELECT product_group, days::INT AS age_days, count(*) AS closed_count
        FROM lives WHERE closes GROUP BY ALL
    ),
    risks AS (
        SELECT product_group, age_days,
               (SELECT count(*) FROM lives WHERE days >= age_days
                AND lives.product_group IS NOT DISTINCT FROM steps.product_group) AS at_risk,
               closed_count
        FROM steps
    )
    SELECT *, product(1 - closed_count / at_risk) OVER (PARTITION BY product_group ORDER BY age_days)
                  AS still_open
    FROM risks
"""


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times for each unprocessed status to identify bottlenecks in the closing process."""
    polls_df = Sources.in_folder(spark, data_dir).polls.filter(
        "proposal_id IS NOT NULL"
    )
    return durations.status_dwell_times(build_status_intervals(observations(polls_df)))


STATUS_DWELL_TIMES_SQL = f"""
    WITH stays AS (
        SELECT status_group, status, valid_to IS NOT NULL AS ended,
               (coalesce(valid_to, last_polled_at)::DATE - valid_from::DATE)::INT AS days
        FROM ({STATUS_SPELLS_SQL})
        JOIN (SELECT proposal_id, max(polled_at) AS last_polled_at FROM proposal_polls GROUP BY ALL)
             USING (proposal_id)
        WHERE status_group <> 'Feldolgozott'
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY status_group, status ORDER BY days DESC, ended) AS at_risk
        FROM stays
    ),
    curve AS (
        SELECT *, product(1 - ended::INT / at_risk)
                      OVER (PARTITION BY status_group, status ORDER BY at_risk DESC) AS lasting
        FROM ranked
    )
    SELECT status_group, status, count(*) FILTER (ended) AS ended_count,
           count(*) FILTER (NOT ended) AS ongoing_count,
           min(days) FILTER (lasting < 0.5 + 1e-12) AS median_days,
           min(days) FILTER (lasting < 0.1 + 1e-12) AS p90_days,
           quantile_cont(days, 0.5) FILTER (NOT ended) AS ongoing_median_days,
           max(days) FILTER (NOT ended) AS ongoing_max_days
    FROM curve GROUP BY ALL
"""


def linked_proposal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group proposals linked by shared contracts or life payments, where a premium may count more than once."""
    sources = Sources.in_folder(spark, data_dir)
    return linking.find_linked_groups(sources.links, sources.allocations)
