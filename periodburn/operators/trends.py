"""Backlog trends across snapshots.

The history is aggregated first, so each window partition holds one row per snapshot of one series.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lag,
    regr_intercept,
    regr_slope,
    try_divide,
)

from periodburn.functions.calendar import ClosingCalendar
from periodburn.functions.numbers import sum_where
from periodburn.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    wall_clock,
)
from periodburn.operators.dashboard import compute_burn_metrics, filter_history
from periodburn.operators.history import last_snapshot_per_day


def burn_velocity(history: DataFrame) -> DataFrame:
    """Compute the backlog per product and channel, and its decrease since the previous snapshot."""
    backlogs = compute_burn_metrics(filter_history(history), "product_group", "channel")
    window = Window.partitionBy("product_group", "channel").orderBy("snapshot_at")
    burned = lag("to_burn").over(window) - col("to_burn")
    elapsed_seconds = seconds_between(
        lag("snapshot_at").over(window), col("snapshot_at")
    )
    return backlogs.select(
        "product_group",
        "channel",
        "snapshot_at",
        col("to_burn").alias("backlog"),
        burned.alias("burned"),
        (burned / (elapsed_seconds / SECONDS_PER_HOUR)).alias("burned_per_hour"),
    )


def burn_by_days_to_cutoff(history: DataFrame, calendar: ClosingCalendar) -> DataFrame:
    """Compare each product's end-of-day unprocessed share with that of the previous closing.

    Closings are aligned by the number of days remaining until their dispatch cut-off.
    """
    daily_metrics = (
        compute_burn_metrics(
            filter_history(last_snapshot_per_day(history)), "product_group"
        )
        .withColumn("dispatch_cutoff", calendar.next_cutoff.of("snapshot_at"))
        .filter("dispatch_cutoff IS NOT NULL")
        .withColumn("days_left", datediff("dispatch_cutoff", "snapshot_at"))
    )
    window = Window.partitionBy("product_group", "days_left").orderBy("dispatch_cutoff")
    previous_rate = lag("to_burn_rate").over(window).alias("previous_rate")
    return daily_metrics.select(
        "product_group", "dispatch_cutoff", "days_left", "to_burn_rate", previous_rate
    )


def turnaround_series(history: DataFrame) -> DataFrame:
    """Compute volume and count-weighted mean turnaround per snapshot, vintage and premium flag."""
    measured_count = sum_where(isnotnull("avg_turnaround_days"), "proposal_count")
    total_days = expr("sum(avg_turnaround_days * proposal_count)")
    return (
        filter_history(history)
        .groupBy("snapshot_at", "arrival_vintage", "premium_flag")
        .agg(
            F.sum("proposal_count").alias("volume"),
            measured_count.alias("measured_count"),
            try_divide(total_days, measured_count).alias("avg_turnaround_days"),
        )
    )


def burn_trend(
    history: DataFrame, calendar: ClosingCalendar, run_date: date
) -> DataFrame:
    """Fit a linear regression to each product's unprocessed share in the current closing.

    ``rate_at_cutoff`` is the projected share at the end of the cut-off day. It is not clipped,
    so a negative value means the product is projected to finish early.
    """
    current_closing = history.filter(
        calendar.next_cutoff.same_as("snapshot_at", run_date)
    )
    cutoff_day_start = wall_clock(calendar.next_cutoff.on(run_date))
    days_since_cutoff_end = (
        seconds_between(cutoff_day_start, col("snapshot_at")) / SECONDS_PER_DAY - 1
    )
    points = compute_burn_metrics(
        filter_history(current_closing), "product_group"
    ).filter("volume > 0")
    regressions = points.groupBy("product_group").agg(
        count("*").alias("point_count"),
        regr_slope("to_burn_rate", days_since_cutoff_end).alias("slope_per_day"),
        regr_intercept("to_burn_rate", days_since_cutoff_end).alias("rate_at_cutoff"),
    )
    return regressions.filter("point_count >= 2")
