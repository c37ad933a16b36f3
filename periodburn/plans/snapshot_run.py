"""Hourly job that extracts the current closing, aggregates it into a snapshot and adds it to the history."""

from collections.abc import Callable
from datetime import date, datetime
from enum import Enum

from pyspark.sql import DataFrame

from periodburn.functions.calendar import ClosingCalendar
from periodburn.functions.times import is_office_time, truncate_to_hour
from periodburn.operators import extracts
from periodburn.operators.history import rollover_decisions
from periodburn.plans.premium_refresh import (
    build_first_premium_rows,
    read_first_premiums,
)
from periodburn.sources.folders import scratch_space
from periodburn.sources.history_store import HistoryStore
from periodburn.sources.inputs import Sources


class NoCurrentPeriodError(ValueError):
    """Raised when the calendar has no dispatch cut-off on or after the run day."""


class Rollover(Enum):
    """Controls when a run overwrites the history instead of appending to it."""

    LITERAL = "literal"
    """Overwrite only if the latest snapshot is after the next cut-off day, which normally never happens."""

    PER_PERIOD = "per_period"
    """Overwrite whenever the current period has changed since the latest snapshot."""


def load_closing_rows(
    sources: Sources,
    run_time: datetime,
    premium_table: str | None = None,
    hot_ids: dict | None = None,
) -> DataFrame:
    """Load the current closing with first premium dates, read from ``premium_table`` or recomputed if omitted."""
    if premium_table:
        premiums = read_first_premiums(sources.spark, premium_table)
    else:
        premiums = build_first_premium_rows(sources, run_time.date())
    return extracts.build_closing_rows(
        sources.proposals, premiums, sources.calendar, run_time, hot_ids
    )


def extract_status(
    sources: Sources, run_time: datetime, premium_table: str | None = None
) -> DataFrame:
    """Return the current closing's proposals, oldest first, with the run hour as the snapshot timestamp."""
    return extracts.status_extract(load_closing_rows(sources, run_time, premium_table))


def build_snapshot(
    sources: Sources,
    run_time: datetime,
    premium_table: str | None = None,
    hot_ids: dict | None = None,
) -> DataFrame:
    """Build the snapshot rows for one run without writing them."""
    return extracts.aggregate_snapshots(
        load_closing_rows(sources, run_time, premium_table, hot_ids)
    )


def require_current_period(calendar: ClosingCalendar, run_day: date) -> None:
    """Raise if the run day is past the calendar's end, where an empty snapshot would look like a cleared backlog."""
    if calendar.current_period.on(run_day) is None:
        raise NoCurrentPeriodError(
            f"the calendar has no dispatch cut-off on or after {run_day}"
        )


def store_snapshot(
    store: HistoryStore,
    snapshot: DataFrame,
    calendar: ClosingCalendar,
    run_time: datetime,
    policy: Rollover,
    before_rollover: Callable[[], None] | None = None,
) -> None:
    """Append the snapshot, or overwrite the history on rollover. A rerun replaces the rows for its hour."""
    store.recover()
    snapshot_at = truncate_to_hour(run_time)
    decision = rollover_decisions(store.last_day(), calendar, [run_time]).first()
    if not decision[f"append_{policy.value}"]:
        if before_rollover:
            before_rollover()
        store.overwrite(snapshot)
    elif decision.last_snapshot_at < snapshot_at:
        store.append(snapshot)
    else:
        store.replace_snapshots([snapshot_at], snapshot)


def record_snapshot(
    sources: Sources,
    run_time: datetime,
    history_path: str,
    premium_table: str | None = None,
    policy: Rollover = Rollover.LITERAL,
    before_rollover: Callable[[], None] | None = None,
    hot_ids: dict | None = None,
) -> DataFrame:
    """Run the hourly job once and return the stored history. Nothing is written outside office hours.

    ``before_rollover`` is called just before the run overwrites the entire history.
    Pass ``hot_ids`` from ``extracts.hot_proposal_ids`` to skip sampling for skewed join keys.
    """
    store = HistoryStore(sources.spark, history_path)
    if is_office_time(run_time):
        require_current_period(sources.calendar, run_time.date())
        with scratch_space(sources.spark):
            snapshot = build_snapshot(sources, run_time, premium_table, hot_ids)
            store_snapshot(
                store, snapshot, sources.calendar, run_time, policy, before_rollover
            )
    return store.read()
