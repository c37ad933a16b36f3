"""Label normalization, period assignment and closing scope filters for proposals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, isnull, when

from periodburn.functions.calendar import ClosingCalendar
from periodburn.functions.labels import fold_ascii, sales_channel
from periodburn.functions.times import date_literal, wall_clock
from periodburn.rules import STATUS_LOOKBACK_MONTHS

LABEL_COLUMNS = ("product_group", "status_group", "status")


def normalize_labels(df: DataFrame) -> DataFrame:
    """Apply ASCII folding to any product and status label columns in the DataFrame."""
    return df.withColumns(
        {name: fold_ascii(name) for name in LABEL_COLUMNS if name in df.columns}
    )


def with_channel(proposals: DataFrame) -> DataFrame:
    """Add the sales ``channel`` derived from ``channel_code``."""
    return proposals.withColumn("channel", sales_channel())


def count_by_labels(df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``proposal_count`` grouped by ``keys``, normalizing any label columns among them.

    Normalization costs several times more than counting, so rows are counted by raw label first,
    then normalized and re-aggregated.
    """
    raw_counts = df.groupBy(*keys).count()
    return (
        normalize_labels(raw_counts)
        .groupBy(*keys)
        .agg(F.sum("count").alias("proposal_count"))
    )


def with_periods(proposals: DataFrame, calendar: ClosingCalendar) -> DataFrame:
    """Add the commission periods for each proposal's arrival and closing."""
    return proposals.withColumns(
        {
            "arrival_period": calendar.arrival_period.of("arrived_at"),
            "closing_period": calendar.closing_period.of("closed_at"),
        }
    )


def with_current_period(
    df: DataFrame, calendar: ClosingCalendar, run_date: date
) -> DataFrame:
    """Add the period being closed on ``run_date``, as a literal to allow predicate pushdown."""
    return df.withColumn(
        "current_period", date_literal(calendar.current_period.on(run_date))
    )


def filter_arrived_since(proposals: DataFrame, start_date: date) -> DataFrame:
    """Keep proposals that arrived on or after ``start_date``."""
    return proposals.filter(col("arrived_at") >= wall_clock(start_date))


def filter_within_lookback(proposals: DataFrame, lookback_months: int) -> DataFrame:
    """Keep proposals that arrived no earlier than ``lookback_months`` before their ``current_period``."""
    return proposals.filter(~_is_before_lookback(lookback_months))


def filter_closing_scope(proposals: DataFrame) -> DataFrame:
    """Keep rows that arrived in or before their ``current_period`` and were not closed in another period."""
    return proposals.filter(
        ~_arrives_after_current_period() & ~_closed_in_other_period()
    )


def filter_current_closing(
    proposals: DataFrame,
    calendar: ClosingCalendar,
    run_date: date,
    lookback_months: int = STATUS_LOOKBACK_MONTHS,
) -> DataFrame:
    """Return proposals in scope for the closing in progress on ``run_date``, with their periods."""
    recent_proposals = filter_within_lookback(
        with_current_period(proposals, calendar, run_date), lookback_months
    )
    return filter_closing_scope(with_periods(recent_proposals, calendar))


def count_scope_reasons(
    proposals: DataFrame,
    calendar: ClosingCalendar,
    run_date: date,
    lookback_months: int = STATUS_LOOKBACK_MONTHS,
) -> DataFrame:
    """Count proposals by product, channel and reason for being in or out of the current closing.

    Monitor the ``too_old`` count: those proposals belong to the closing, but the lookback window
    excludes them from every snapshot.
    """
    reason = (
        when(isnull("current_period"), "no_current_period")
        .when(isnull("arrival_period"), "no_arrival_period")
        .when(_arrives_after_current_period(), "arrives_later")
        .when(_closed_in_other_period(), "closed_other_period")
        .when(_is_before_lookback(lookback_months), "too_old")
        .otherwise("in_scope")
    )
    enriched = with_current_period(
        with_periods(proposals, calendar), calendar, run_date
    )
    classified = with_channel(enriched).withColumn("reason", reason)
    return count_by_labels(classified, "product_group", "channel", "reason")


def find_period_changes(
    proposals: DataFrame, old_calendar: ClosingCalendar, new_calendar: ClosingCalendar
) -> DataFrame:
    """Return proposals whose arrival or closing period changes after a calendar correction."""
    comparison = proposals.select(
        "proposal_id",
        old_calendar.arrival_period.of("arrived_at").alias("old_arrival_period"),
        new_calendar.arrival_period.of("arrived_at").alias("new_arrival_period"),
        old_calendar.closing_period.of("closed_at").alias("old_closing_period"),
        new_calendar.closing_period.of("closed_at").alias("new_closing_period"),
    )
    return comparison.filter(
        "old_arrival_period IS DISTINCT FROM new_arrival_period"
        " OR old_closing_period IS DISTINCT FROM new_closing_period"
    )


def _is_before_lookback(lookback_months: int) -> Column:
    return col("arrived_at") < add_months("current_period", -lookback_months).cast(
        "timestamp_ntz"
    )


def _arrives_after_current_period() -> Column:
    return expr("arrival_period > current_period")


def _closed_in_other_period() -> Column:
    return expr("coalesce(closing_period, current_period) <> current_period")
