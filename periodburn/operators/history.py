"""Maintenance and data quality checks for the snapshot history.

Window functions run after aggregation, over one row per snapshot, so their input grows with elapsed
time rather than with snapshot size.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    percentile,
    struct,
    to_date,
)

from periodburn.functions.calendar import ClosingCalendar
from periodburn.functions.times import (
    date_literal,
    in_office_hours,
    office_hour_number,
    office_hour_start,
    wall_clock,
)
from periodburn.sources.schemas import HISTORY_KEYS

BASELINE_SNAPSHOT_COUNT = 5
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5


def rollover_decisions(
    history: DataFrame, calendar: ClosingCalendar, run_times: Sequence[datetime]
) -> DataFrame:
    """Determine for each run time whether the run appends to the history or resets it.

    ``append_literal`` is true if the latest snapshot precedes ``boundary``, the day after the next
    dispatch cut-off. ``append_per_period`` is true if the latest snapshot and the run have the
    same current period. Both are false for an empty history.
    """
    run_structs = [
        struct(
            wall_clock(run_time).alias("run_at"),
            date_literal(
                calendar.next_cutoff.on(run_time.date() + timedelta(days=1))
            ).alias("cutoff"),
            date_literal(calendar.current_period.on(run_time.date())).alias(
                "run_period"
            ),
        )
        for run_time in run_times
    ]
    latest_timestamp = history.agg(F.max("snapshot_at").alias("last_snapshot_at"))
    stored_period = calendar.current_period.of("last_snapshot_at").alias(
        "stored_period"
    )
    return latest_timestamp.select(
        "*", stored_period, inline(array(run_structs))
    ).selectExpr(
        "run_at",
        "last_snapshot_at",
        "date_add(cutoff, 1) AS boundary",
        "isnotnull(last_snapshot_at) AND (date(last_snapshot_at) <= cutoff) IS NOT FALSE"
        " AS append_literal",
        "isnotnull(last_snapshot_at) AND stored_period <=> run_period AS append_per_period",
    )


def last_snapshot_per_day(history: DataFrame) -> DataFrame:
    """Return the rows of each calendar day's latest snapshot."""
    # Safe to broadcast: one row per calendar day, regardless of history size.
    latest_per_day = history.groupBy(to_date("snapshot_at")).agg(
        F.max("snapshot_at").alias("snapshot_at")
    )
    return history.join(broadcast(latest_per_day), "snapshot_at", "left_semi")


def deduplicate_snapshots(history: DataFrame) -> DataFrame:
    """Deduplicate on ``HISTORY_KEYS``, keeping the row with the largest count, then the largest mean."""
    # Two hash aggregates are faster than one over a struct, which would sort every row by all nine keys.
    max_mean_by_count = history.groupBy(*HISTORY_KEYS, "proposal_count").agg(
        F.max("avg_turnaround_days").alias("mean")
    )
    return max_mean_by_count.groupBy(HISTORY_KEYS).agg(
        F.max("proposal_count").alias("proposal_count"),
        max_by("mean", "proposal_count").alias("avg_turnaround_days"),
    )


def snapshot_gaps(history: DataFrame) -> DataFrame:
    """Find ranges of office hours with no snapshot, between the first and last snapshots.

    Office hours are numbered consecutively, so gaps appear as jumps in the sequence and there is
    no need to generate every hour.
    """
    snapshot_times = history.select("snapshot_at").distinct()
    hours = snapshot_times.groupBy(
        office_hour_number("snapshot_at").alias("number")
    ).agg(bool_or(in_office_hours("snapshot_at")).alias("filled"))
    # A snapshot outside office hours fills no slot, and matters only at the start or end of the history.
    hour_window = Window.orderBy("number")
    is_boundary = isnull(lag("number").over(hour_window)) | isnull(
        lead("number").over(hour_window)
    )
    anchor_hours = hours.withColumn("is_end", is_boundary).filter("filled OR is_end")
    candidate_gaps = anchor_hours.select(
        expr("number + int(filled) AS first_missing"),
        (lead("number").over(hour_window) - 1).alias("last_missing"),
    )
    return candidate_gaps.filter("first_missing <= last_missing").select(
        office_hour_start("first_missing").alias("first_missing_at"),
        office_hour_start("last_missing").alias("last_missing_at"),
        expr("last_missing - first_missing + 1 AS missing_slots"),
    )


def detect_volume_outliers(history: DataFrame, calendar: ClosingCalendar) -> DataFrame:
    """Compare each snapshot's volume with the median of the previous five in the same period.

    ``surplus_rows`` counts duplicate rows per key, which indicate that a snapshot was written twice.
    """
    key_totals = history.groupBy(HISTORY_KEYS).agg(
        expr("sum(proposal_count) AS volume"), expr("count(*) - 1 AS surplus_rows")
    )
    snapshot_totals = key_totals.groupBy("snapshot_at").agg(
        expr("sum(volume) AS volume"), expr("sum(surplus_rows) AS surplus_rows")
    )
    baseline_window = (
        Window.partitionBy(calendar.current_period.of("snapshot_at"))
        .orderBy("snapshot_at")
        .rowsBetween(-BASELINE_SNAPSHOT_COUNT, -1)
    )
    baseline = col("usual_volume")
    is_within_bounds = col("volume").between(
        baseline * LOW_VOLUME_RATIO, baseline * HIGH_VOLUME_RATIO
    )
    with_baseline = snapshot_totals.withColumn(
        "usual_volume", percentile("volume", 0.5).over(baseline_window)
    )
    return with_baseline.withColumn("outlier", coalesce(~is_within_bounds, lit(False)))
