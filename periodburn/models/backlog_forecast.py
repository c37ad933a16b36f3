"""Hourly backlog forecast up to the dispatch cut-off.

Closings are aligned by the office hours remaining until their cut-off. From the forecast origin, each
product and channel series is expected to decline by the same fraction as in earlier closings; small
series are shrunk towards the fraction pooled across all series. Prediction intervals come from
leave-one-out backtests of the earlier closings, started on several days around the origin, with errors
grouped by series size and horizon in days.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    lit,
    log,
    percentile,
    percentile_approx,
    try_divide,
    when,
)

from periodburn.functions.calendar import ClosingCalendar
from periodburn.functions.times import (
    OFFICE_HOURS_PER_DAY,
    date_literal,
    office_hour_number,
    office_hour_start,
    wall_clock,
)
from periodburn.operators.dashboard import compute_burn_metrics, filter_history
from periodburn.sources.folders import materialize
from periodburn.sources.schemas import HISTORY_KEYS

SERIES_KEYS = ["product_group", "channel"]

# Total historical backlog at which a series' own history and the pooled estimate have equal weight.
POOLING_VOLUME = 200

# Target coverage of the prediction intervals.
BAND_COVERAGE = 0.8

# Errors are normalized by this power of a series' backlog before pooling. Pure random noise would
# imply 0.5, and a closing that runs uniformly faster or slower would imply 1.
ERROR_GROWTH_EXPONENT = 0.75

# Offsets of the backtest origins from the actual forecast origin, in office days.
BACKTEST_SHIFTS = (-2, -1, 0, 1, 2)

# Each backlog size bucket spans this factor. Buckets with too few samples use the pooled interval.
SIZE_STEP = 8
MIN_BACKTEST_SAMPLES = 50

# Duplicated or truncated snapshots are detected by total volume, which normal processing does not reduce.
# A snapshot is excluded if it deviates from the rolling median by more than ANOMALY_SHARE. Small volumes
# fluctuate more than that, so the deviation must also exceed NEGLIGIBLE_SHARE of the closing's median.
ANOMALY_SHARE = 0.2
NEGLIGIBLE_SHARE = 0.03
NEIGHBOURS_EACH_SIDE = 2


class NoBaselineSnapshotError(ValueError):
    """Raised when the current closing has no valid snapshot to forecast from."""


def backlog_points(
    history: DataFrame, calendar: ClosingCalendar
) -> tuple[DataFrame, list[datetime]]:
    """Return ``backlog`` per series, ``cutoff`` and ``hours_left``, and the excluded snapshot timestamps.

    A series that appears in a closing but is missing from one of its snapshots has zero backlog at that time.
    """
    deduplicated = history.groupBy(HISTORY_KEYS).agg(
        F.max("proposal_count").alias("proposal_count")
    )
    metrics = materialize(
        compute_burn_metrics(filter_history(deduplicated), *SERIES_KEYS).withColumn(
            "cutoff", calendar.next_cutoff.of("snapshot_at")
        )
    ).filter("cutoff IS NOT NULL")
    hours_left = greatest(col("last_hour") - office_hour_number("snapshot_at"), lit(0))
    # Small enough to broadcast: one row per snapshot, regardless of the number of series.
    snapshots = materialize(_flag_valid_snapshots(metrics))
    valid_snapshots = broadcast(snapshots.filter("sound").drop("sound"))
    timelines = (
        metrics.select(*SERIES_KEYS, "cutoff")
        .distinct()
        .join(valid_snapshots, "cutoff")
    )
    points = (
        _with_last_office_hour(timelines.join(metrics, timelines.columns, "left"))
        .groupBy(*SERIES_KEYS, "cutoff", hours_left.alias("hours_left"))
        .agg(expr("avg(coalesce(to_burn, 0)) AS backlog"))
    )
    return points, [row.snapshot_at for row in snapshots.filter("NOT sound").collect()]


def forecast_backlog(
    history: DataFrame, calendar: ClosingCalendar, run_time: datetime
) -> DataFrame:
    """Forecast the backlog and its prediction interval per series and office hour after ``run_time``.

    Uses snapshots up to ``run_time``, excluding the anomalous ones listed in ``stamps_set_aside``. With no
    earlier closings, the forecast stays at ``latest_backlog`` and the interval is null. Raises
    ``NoBaselineSnapshotError`` if the history has earlier closings but no valid snapshot of the current one.
    """
    now = wall_clock(run_time)
    cutoff = calendar.next_cutoff.on(run_time.date())
    is_current = col("cutoff") == date_literal(cutoff)
    points, excluded_timestamps = backlog_points(
        history.filter(col("snapshot_at") <= now), calendar
    )
    points = materialize(points)
    origin = points.filter(is_current).agg(F.min("hours_left")).first()[0]
    if origin is None and cutoff and not points.isEmpty():
        raise NoBaselineSnapshotError(
            f"the closing that ends on {cutoff} has no sound snapshot yet"
        )
    origins = {
        max(0, (origin or 0) + days * OFFICE_HOURS_PER_DAY) for days in BACKTEST_SHIFTS
    }
    curves = _build_backlog_curves(points, sorted(origins)).withColumn(
        "is_current", is_current
    )
    predictions = materialize(
        _predict_from_other_closings(materialize(curves))
    ).withColumns(
        {
            "days_ahead": ceil(
                (col("origin") - col("hours_left")) / OFFICE_HOURS_PER_DAY
            ),
            "size": floor(log(float(SIZE_STEP), col("latest_backlog") + 1)),
        }
    )

    expected = col("expected_backlog")
    scale = (col("latest_backlog") + 1) ** ERROR_GROWTH_EXPONENT
    error_quantile = percentile_approx(
        F.abs(col("backlog") - expected) / scale, BAND_COVERAGE
    )
    # Exclude series with no backlog at the origin: they are trivially correct and would narrow the intervals.
    backtests = predictions.filter("NOT is_current AND latest_backlog > 0")
    errors_by_size = backtests.groupBy("days_ahead", "size").agg(
        when(count("*") >= MIN_BACKTEST_SAMPLES, error_quantile).alias("own")
    )
    pooled_errors = backtests.groupBy("days_ahead").agg(error_quantile.alias("pooled"))
    margin = coalesce("own", "pooled") * scale
    current = predictions.filter(col("is_current") & (col("origin") == lit(origin)))
    future = _with_forecast_time(current).filter(col("forecast_at") > now)
    with_errors = future.join(errors_by_size, ["days_ahead", "size"], "left").join(
        pooled_errors, "days_ahead", "left"
    )
    return with_errors.select(
        *SERIES_KEYS,
        "forecast_at",
        "latest_backlog",
        expected,
        when(margin > expected, 0.0)
        .otherwise(expected - margin)
        .alias("lower_backlog"),
        (expected + margin).alias("upper_backlog"),
        _format_timestamps(excluded_timestamps).alias("stamps_set_aside"),
    )


def forecast_accuracy(
    history: DataFrame, calendar: ClosingCalendar, forecast_time: datetime
) -> DataFrame:
    """Evaluate a forecast made as of ``forecast_time`` against later snapshots, per product.

    ``naive_error`` is the mean absolute error of a no-change baseline. Anomalous later snapshots are
    excluded from the actuals and listed in ``stamps_set_aside``.
    """
    later_history = history.filter(col("snapshot_at") > wall_clock(forecast_time))
    actuals, excluded_timestamps = backlog_points(later_history, calendar)
    joined = forecast_backlog(history, calendar, forecast_time).join(
        _with_forecast_time(actuals), [*SERIES_KEYS, "forecast_at"]
    )
    return joined.groupBy("product_group").agg(
        expr("count(*) AS compared_points"),
        expr("avg(abs(backlog - expected_backlog)) AS mean_absolute_error"),
        expr("avg(abs(backlog - latest_backlog)) AS naive_error"),
        expr(
            "avg(double(backlog BETWEEN lower_backlog AND upper_backlog)) AS band_coverage"
        ),
        _format_timestamps(excluded_timestamps).alias("stamps_set_aside"),
    )


def _format_timestamps(timestamps: list[datetime]) -> Column:
    return lit(", ".join(ts.isoformat(" ", "minutes") for ts in sorted(timestamps)))


def _flag_valid_snapshots(metrics: DataFrame) -> DataFrame:
    """Flag each snapshot as ``sound`` if its total volume is within tolerance of the rolling median."""
    totals = metrics.groupBy("cutoff", "snapshot_at").agg(expr("sum(volume) AS volume"))
    closing_window = Window.partitionBy("cutoff")
    rolling_window = closing_window.orderBy("snapshot_at").rowsBetween(
        -NEIGHBOURS_EACH_SIDE, NEIGHBOURS_EACH_SIDE
    )
    min_tolerance = percentile("volume", 0.5).over(closing_window) * NEGLIGIBLE_SHARE
    # The upper median is an observed volume, so the larger of two conflicting snapshots is kept.
    rolling_median = -percentile_approx(-col("volume"), 0.5).over(rolling_window)
    is_valid = F.abs(col("volume") - rolling_median) <= greatest(
        rolling_median * ANOMALY_SHARE, min_tolerance
    )
    return totals.select("cutoff", "snapshot_at", is_valid.alias("sound"))


def _build_backlog_curves(points: DataFrame, origins: list[int]) -> DataFrame:
    """Return each closing's hourly backlog from each ``origin`` (in hours left), with the backlog at origin.

    Hours between snapshots are linearly interpolated, and the last snapshot is forward-filled.
    """
    series_window = Window.partitionBy(*SERIES_KEYS, "cutoff").orderBy(
        desc("hours_left")
    )
    segments = points.select(
        *SERIES_KEYS,
        "cutoff",
        col("hours_left").alias("start"),
        lead("hours_left", default=-1).over(series_window).alias("stop"),
        col("backlog").alias("at_start"),
        coalesce(lead("backlog").over(series_window), "backlog").alias("at_stop"),
    )
    future_segments = segments.withColumn("origin", explode(lit(origins))).filter(
        "stop < origin"
    )
    hours = expr("explode(sequence(least(start, origin), stop + 1, -1))")
    hourly = future_segments.withColumn("hours_left", hours).selectExpr(
        *SERIES_KEYS,
        "cutoff",
        "origin",
        "hours_left",
        "at_start + (at_stop - at_start) * (start - hours_left) / (start - stop) AS backlog",
    )
    curve_window = Window.partitionBy(*SERIES_KEYS, "cutoff", "origin")
    origin_backlog = expr("max(if(hours_left = origin, backlog, NULL))").over(
        curve_window
    )
    return hourly.withColumn("latest_backlog", origin_backlog).filter(
        "latest_backlog IS NOT NULL"
    )


def _predict_from_other_closings(curves: DataFrame) -> DataFrame:
    """Add ``expected_backlog``, a leave-one-out estimate from the other completed closings."""
    observations = curves.withColumns(
        {
            "began": expr("if(is_current, 0, latest_backlog)"),
            "remained": expr("if(is_current, 0, backlog)"),
        }
    )

    def leave_one_out_sum(column: str, *keys: str) -> Column:
        return F.sum(column).over(
            Window.partitionBy(*keys, "origin", "hours_left")
        ) - col(column)

    point_keys = ["cutoff", "origin", "hours_left"]
    closing_totals = observations.groupBy(point_keys).agg(
        expr("sum(began) AS began"), expr("sum(remained) AS remained")
    )
    remaining_fraction = try_divide(
        leave_one_out_sum("remained"), leave_one_out_sum("began")
    )
    # Small enough to broadcast: one row per origin and office hour, regardless of the number of series.
    pooled = closing_totals.select(
        *point_keys, coalesce(remaining_fraction, lit(1.0)).alias("pooled")
    )
    remaining_backlog = leave_one_out_sum(
        "remained", *SERIES_KEYS
    ) + POOLING_VOLUME * col("pooled")
    initial_backlog = leave_one_out_sum("began", *SERIES_KEYS) + POOLING_VOLUME
    return observations.join(broadcast(pooled), point_keys).select(
        *curves.columns,
        (col("latest_backlog") * remaining_backlog / initial_backlog).alias(
            "expected_backlog"
        ),
    )


def _with_last_office_hour(df: DataFrame) -> DataFrame:
    """Add ``last_hour``, the index of the last office hour on or before the ``cutoff`` date."""
    with_day_after = df.withColumn("day_after", date_add("cutoff", 1))
    return with_day_after.withColumn(
        "last_hour", office_hour_number("day_after") - 1
    ).drop("day_after")


def _with_forecast_time(df: DataFrame) -> DataFrame:
    with_hour = _with_last_office_hour(df).withColumn(
        "hour", expr("last_hour - hours_left")
    )
    return with_hour.withColumn("forecast_at", office_hour_start("hour")).drop(
        "last_hour", "hour"
    )
