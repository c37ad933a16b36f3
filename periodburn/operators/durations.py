"""Exact distributions of waiting times.

Durations are whole days, so each distribution is computed from a histogram with one row per day.
This avoids collecting or sorting a group's raw rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, desc, expr, least, product

from periodburn.functions.labels import is_processed
from periodburn.functions.numbers import sum_where
from periodburn.functions.times import wall_clock
from periodburn.operators.extracts import first_bookings
from periodburn.operators.joins import skew_join_lookup
from periodburn.operators.proposals import normalize_labels, with_channel


def premium_lag_percentiles(proposals: DataFrame, premiums: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile of days from arrival to the first booked premium."""
    arrivals = with_channel(proposals.filter("arrived_at IS NOT NULL")).select(
        "proposal_id", "product_group", "channel", "arrived_at"
    )
    booked = skew_join_lookup(
        arrivals, first_bookings(premiums), "proposal_id", "inner"
    )
    lag_days = datediff("first_booked_at", "arrived_at").alias("days")
    histogram = normalize_labels(
        booked.groupBy("product_group", "channel", lag_days).count()
    )
    return histogram.groupBy("product_group", "channel").agg(
        expr("sum(count) AS proposal_count"),
        expr("percentile(days, 0.5, count) AS median_days"),
        expr("percentile(days, 0.9, count) AS p90_days"),
    )


def closing_survival(proposals: DataFrame, run_time: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of each product's proposals still open by age.

    Proposals that are open at the run time are right-censored at their current age.
    """
    as_of = wall_clock(run_time)
    valid_proposals = proposals.filter(col("arrived_at") <= as_of).filter(
        "closed_at IS NULL OR closed_at >= arrived_at"
    )
    histogram = valid_proposals.groupBy(
        "product_group",
        datediff(least("closed_at", as_of), "arrived_at").alias("age_days"),
        (col("closed_at") <= as_of).alias("closes"),
    ).count()
    counts_by_age = (
        normalize_labels(histogram)
        .groupBy("product_group", "age_days")
        .agg(
            F.sum("count").alias("ending"),
            sum_where(col("closes"), "count").alias("closed_count"),
        )
    )
    product_window = Window.partitionBy("product_group")
    at_risk = F.sum("ending").over(product_window.orderBy(desc("age_days")))
    event_table = counts_by_age.withColumn("at_risk", at_risk).filter(
        "closed_count > 0"
    )
    survival = product(expr("1 - closed_count / at_risk")).over(
        product_window.orderBy("age_days")
    )
    return event_table.select(
        "product_group",
        "age_days",
        "at_risk",
        "closed_count",
        survival.alias("still_open"),
    )


def status_dwell_times(status_intervals: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of days spent in each unprocessed status.

    Takes the output of ``build_status_intervals``. The percentiles are Kaplan-Meier estimates, with ongoing
    intervals right-censored at their proposal's last poll. A percentile is null if too few intervals have
    ended to estimate it; the ages of the ongoing intervals then show how long they have been stuck. Precision
    is limited by the polling frequency, and an interval that began before the first poll is measured from it.
    """
    status_keys = ["status_group", "status"]
    duration_days = datediff(
        coalesce("valid_to", "last_polled_at"), "valid_from"
    ).alias("days")
    histogram = (
        status_intervals.filter(~is_processed())
        .groupBy(*status_keys, duration_days)
        .agg(
            expr("count(valid_to) AS ended"),
            expr("count_if(valid_to IS NULL) AS ongoing"),
        )
    )
    status_window = Window.partitionBy(*status_keys)
    at_risk = expr("sum(ended + ongoing)").over(status_window.orderBy(desc("days")))
    survival = product(expr("1 - ended / at_risk")).over(status_window.orderBy("days"))
    # Round so that floating-point error in the product cannot push an exact 0.5 above the threshold.
    survival_curve = histogram.withColumn("at_risk", at_risk).withColumn(
        "lasting", F.round(survival, 12)
    )
    return survival_curve.groupBy(*status_keys).agg(
        expr("sum(ended) AS ended_count"),
        expr("sum(ongoing) AS ongoing_count"),
        expr("min(days) FILTER (WHERE lasting <= 0.5) AS median_days"),
        expr("min(days) FILTER (WHERE lasting <= 0.1) AS p90_days"),
        expr("percentile(days, 0.5, ongoing) AS ongoing_median_days"),
        expr("max(days) FILTER (WHERE ongoing > 0) AS ongoing_max_days"),
    )
