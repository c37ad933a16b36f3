"""Backlog metrics derived from proposal dates, without using snapshots.

Proposals are aggregated first, so running sums process only one row per day or period of a series.
"""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    to_date,
    when,
)

from periodburn.functions.calendar import ClosingCalendar
from periodburn.functions.labels import is_processed
from periodburn.functions.times import date_literal, hour_start, wall_clock
from periodburn.operators.proposals import (
    count_by_labels,
    filter_current_closing,
    normalize_labels,
    with_channel,
    with_current_period,
    with_periods,
    filter_within_lookback,
)
from periodburn.rules import STATUS_LOOKBACK_MONTHS

# Inclusive upper bound, in days, of each age band. The last band is open-ended.
AGE_BAND_LIMITS = (7, 30, 120)
WORK_LIST_LENGTH = 20


def daily_backlog(
    proposals: DataFrame,
    calendar: ClosingCalendar,
    first_day: date,
    last_day: date,
    lookback_months: int = STATUS_LOOKBACK_MONTHS,
) -> DataFrame:
    """Reconstruct the closing's end-of-day volume and closed count per product and channel.

    To avoid exploding proposals into one row per day, each group emits two deltas per closing,
    one on arrival and one on closing. The daily values are running sums of those deltas.
    """
    series_keys = ["product_group", "channel"]
    recent_proposals = filter_within_lookback(
        with_current_period(proposals, calendar, first_day), lookback_months
    )
    truncated_to_day = with_channel(recent_proposals).withColumns(
        {
            name: to_date(name).cast("timestamp_ntz")
            for name in ("arrived_at", "closed_at")
        }
    )
    counts = normalize_labels(
        truncated_to_day.groupBy(*series_keys, "arrived_at", "closed_at").count()
    )
    counts_by_period = with_periods(counts, calendar).select(
        "*", inline(_period_ranges_between(calendar, first_day, last_day))
    )
    in_scope = filter_within_lookback(counts_by_period, lookback_months).filter(
        "arrival_period <= current_period"
    )
    # A proposal closed in the current period counts as closed; one closed in any other leaves the backlog.
    deltas_expr = """
        stack(2,
            greatest(date(arrived_at), opens), count, 0L,
            greatest(date(arrived_at), date(closed_at), opens),
            if(closing_period <> current_period, -count, 0),
            if(closing_period = current_period, count, 0)
        ) AS (day, volume, closed_count)
    """
    deltas = (
        in_scope.selectExpr(*series_keys, "ends", deltas_expr)
        .filter("day <= ends")
        .groupBy(*series_keys, "ends", "day")
        .agg(expr("sum(volume) AS volume"), expr("sum(closed_count) AS closed_count"))
    )
    day_window = Window.partitionBy(*series_keys, "ends").orderBy("day")
    running_totals = deltas.select(
        *series_keys,
        "day",
        coalesce(date_sub(lead("day").over(day_window), 1), "ends").alias("until"),
        F.sum("volume").over(day_window).alias("volume"),
        F.sum("closed_count").over(day_window).alias("closed_count"),
    )
    return running_totals.filter("volume > 0").selectExpr(
        "explode(sequence(day, until)) AS report_day",
        *series_keys,
        "volume",
        "closed_count",
    )


def period_roll_forward(proposals: DataFrame, calendar: ClosingCalendar) -> DataFrame:
    """Return the opening backlog, arrivals, closings and ending backlog per channel and period.

    A closing period earlier than the proposal's arrival period is clamped to the arrival period.
    """
    events = with_channel(with_periods(proposals, calendar)).selectExpr(
        "channel",
        """stack(2,
            arrival_period, true,
            CASE WHEN closing_period >= arrival_period THEN closing_period
                 WHEN closing_period < arrival_period THEN arrival_period END, false
        ) AS (event_period, is_arrival)""",
    )
    event_counts = (
        events.filter("event_period IS NOT NULL").groupBy(events.columns).count()
    )
    period_grid = event_counts.withColumn(
        "period", explode(_date_array_literal(calendar.periods))
    )
    flows = period_grid.groupBy("period", "channel").agg(
        expr(
            "sum(if(event_period = period AND is_arrival, count, 0)) AS arrived_count"
        ),
        expr(
            "sum(if(event_period = period AND NOT is_arrival, count, 0)) AS closed_count"
        ),
    )
    net_change = expr("arrived_count - closed_count")
    carried_out = F.sum(net_change).over(
        Window.partitionBy("channel").orderBy("period")
    )
    return flows.select(
        "period",
        "channel",
        (carried_out - net_change).alias("carried_in"),
        "arrived_count",
        "closed_count",
        carried_out.alias("carried_out"),
    )


def arrival_closing_matrix(
    proposals: DataFrame, calendar: ClosingCalendar
) -> DataFrame:
    """Count proposals by product, arrival period and closing period, with each cohort's cumulative share."""
    counts = count_by_labels(
        with_periods(proposals, calendar),
        "product_group",
        "arrival_period",
        "closing_period",
    ).filter("arrival_period IS NOT NULL")
    cohort_window = Window.partitionBy("product_group", "arrival_period")
    cumulative_window = cohort_window.orderBy(asc_nulls_last("closing_period"))
    share = F.sum("proposal_count").over(cumulative_window) / F.sum(
        "proposal_count"
    ).over(cohort_window)
    return counts.withColumn(
        "cumulative_share", when(isnotnull("closing_period"), share)
    )


def backlog_aging(proposals: DataFrame, run_day: date) -> DataFrame:
    """Count all open proposals by product, status group and age band, with no lookback limit."""
    age_days = datediff(date_literal(run_day), "arrived_at")
    band_starts = [0, *(limit + 1 for limit in AGE_BAND_LIMITS)]
    bands = [
        when(age_days <= end, f"{start}-{end}")
        for start, end in zip(band_starts, AGE_BAND_LIMITS)
    ]
    has_arrived = col("arrived_at") < wall_clock(run_day + timedelta(days=1))
    group_keys = ["product_group", "status_group", "age_band"]
    raw_counts = (
        proposals.filter(isnull("closed_at") & has_arrived)
        .withColumn("age_band", coalesce(*bands, lit(f"{band_starts[-1]}+")))
        .groupBy(group_keys)
        .agg(expr("count(*) AS members"), expr("min(arrived_at) AS oldest"))
    )
    return (
        normalize_labels(raw_counts)
        .groupBy(group_keys)
        .agg(
            expr("sum(members) AS proposal_count"),
            expr("min(oldest) AS oldest_arrived_at"),
        )
    )


def oldest_pending(
    proposals: DataFrame,
    calendar: ClosingCalendar,
    run_day: date,
    limit: int = WORK_LIST_LENGTH,
) -> DataFrame:
    """Return a work list of the ``limit`` oldest unprocessed proposals per product and channel.

    Spark applies the limit inside each task before the window's shuffle, so even a skewed product
    and channel shuffles only ``limit`` rows per task.
    """
    pending = filter_current_closing(proposals, calendar, run_day).filter(
        isnotnull("proposal_id") & ~is_processed()
    )
    earliest_arrivals = (
        normalize_labels(with_channel(pending))
        .groupBy("product_group", "channel", "proposal_id")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    queue_window = Window.partitionBy("product_group", "channel").orderBy(
        "arrived_at", "proposal_id"
    )
    position = row_number().over(queue_window).alias("queue_position")
    ranked = earliest_arrivals.select(
        "product_group", "channel", position, "proposal_id", "arrived_at"
    )
    return ranked.filter(col("queue_position") <= limit)


def hourly_flow(proposals: DataFrame) -> DataFrame:
    """Count arrivals and closings per clock hour and channel. Supports batch and streaming input."""
    events = with_channel(proposals).selectExpr(
        "channel",
        "stack(2, arrived_at, 1, 0, closed_at, 0, 1) AS (at, arrival, closing)",
    )
    return (
        events.filter("at IS NOT NULL")
        .groupBy(hour_start("at").alias("hour_start"), "channel")
        .agg(
            expr("sum(arrival) AS arrival_count"), expr("sum(closing) AS closing_count")
        )
    )


def _date_array_literal(days: tuple[date, ...]) -> Column:
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"array({literals})").cast("array<date>")


def _period_ranges_between(
    calendar: ClosingCalendar, first_day: date, last_day: date
) -> Column:
    """Return an array literal of the contiguous date ranges that share a current period."""
    days = (
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    )
    period_ranges = [
        (period, list(dates))
        for period, dates in groupby(days, calendar.current_period.on)
    ]
    literals = ", ".join(
        f"(DATE '{period}', DATE '{dates[0]}', DATE '{dates[-1]}')"
        for period, dates in period_ranges
        if period
    )
    return expr(f"array({literals})").cast(
        "array<struct<current_period: date, opens: date, ends: date>>"
    )
