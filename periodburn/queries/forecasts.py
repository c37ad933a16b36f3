"""Queries that train models and forecast the closing workload."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from periodburn.models import backlog_forecast as backlog
from periodburn.models import processing_chance as chain
from periodburn.models import turnaround_factors
from periodburn.operators.polls import status_transitions
from periodburn.operators.trends import burn_trend
from periodburn.plans import model_training
from periodburn.queries import sql_parts as sql
from periodburn.queries.polls import STATUS_TRANSITIONS_SQL
from periodburn.queries.standard_run import RUN_TIME
from periodburn.sources.folders import generate_output_path
from periodburn.sources.inputs import Sources

# How long before the run time the backlog forecast backtest starts.
BACKTEST_LEAD = timedelta(days=7)


def processing_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of being processed within the next 1 to 10 polls, per pending status."""
    return chain.processing_chance(
        status_transitions(Sources.in_folder(spark, data_dir).polls)
    )


PROCESSING_CHANCE_SQL = f"""
    WITH RECURSIVE pending AS (
        FROM ({STATUS_TRANSITIONS_SQL}) WHERE from_group IS DISTINCT FROM 'Feldolgozott'
    ),
    chances(status_group, status, polls_ahead, chance) AS (
        SELECT DISTINCT from_group, from_status, 0, 0::DOUBLE FROM pending
        UNION ALL
        SELECT from_group, from_status, step,
               sum(share * if(to_group = 'Feldolgozott', 1, coalesce(chance, 0)))
        FROM (SELECT *, (SELECT max(polls_ahead) + 1 FROM chances) AS step FROM pending)
        LEFT JOIN chances ON status_group IS NOT DISTINCT FROM to_group
                         AND status IS NOT DISTINCT FROM to_status
        WHERE step <= 10 GROUP BY ALL
    )
    FROM chances WHERE polls_ahead > 0
"""


def expected_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate turnaround per product and sales unit, separating product mix from processing speed."""
    return turnaround_factors.expected_turnaround(
        Sources.in_folder(spark, data_dir).proposals
    )


def burn_trend_forecast(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Extrapolate each product's linear burn-down trend in the current closing period to the cutoff."""
    sources = Sources.in_folder(spark, data_dir)
    return burn_trend(sources.history, sources.calendar, at.date())


BURN_TREND_FORECAST_SQL = f"""
    WITH points AS (
        SELECT product_group, snapshot_at, {sql.BACKLOG_RATE} AS y
        FROM ({sql.DASHBOARD_HISTORY}) GROUP BY ALL HAVING sum(proposal_count) > 0
    ),
    placed AS (
        SELECT *, epoch(snapshot_at - (cutoff + INTERVAL 1 DAY)) / 86400 AS x
        FROM (SELECT *, {sql.next_cutoff("snapshot_at")} AS cutoff FROM points)
        WHERE cutoff = {sql.next_cutoff(sql.RUN_TIME)}
    )
    SELECT product_group, count(*) AS point_count, regr_slope(y, x) AS slope_per_day,
           regr_intercept(y, x) AS rate_at_cutoff
    FROM placed GROUP BY ALL HAVING point_count >= 2
"""


def miss_cutoff_model(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Train and save the model that predicts missed commission periods, and return its recent scores."""
    sources = Sources.in_folder(spark, data_dir)
    model_dir = generate_output_path(spark, "miss-model")
    return model_training.train_miss_model(sources, at.date(), model_dir)


def days_to_close_model(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Train and save the days-to-close model, and return its predictions for recent proposals."""
    sources = Sources.in_folder(spark, data_dir)
    model_dir = generate_output_path(spark, "days-model")
    return model_training.train_days_model(sources, at, model_dir)


def backlog_forecast(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Forecast backlog per product, channel and remaining office hour, with an 80% prediction interval."""
    sources = Sources.in_folder(spark, data_dir)
    return backlog.forecast_backlog(sources.history, sources.calendar, at)


def backlog_forecast_accuracy(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Backtest last week's backlog forecast per product against a naive no-change baseline."""
    sources = Sources.in_folder(spark, data_dir)
    return backlog.forecast_accuracy(
        sources.history, sources.calendar, at - BACKTEST_LEAD
    )
