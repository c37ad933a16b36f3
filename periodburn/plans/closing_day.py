"""End-to-end pipeline for one business day: premium refresh, hourly snapshots and dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from periodburn.functions.times import is_office_time
from periodburn.operators.dashboard import overall_history, roll_up
from periodburn.operators.extracts import hot_proposal_ids
from periodburn.plans.dashboard_refresh import publish_panels
from periodburn.plans.premium_refresh import rebuild_first_premiums
from periodburn.plans.snapshot_run import (
    Rollover,
    record_snapshot,
    require_current_period,
)
from periodburn.sources.folders import HadoopDirectory, materialize, scratch_space
from periodburn.sources.history_store import HistoryStore
from periodburn.sources.inputs import Sources

TRIGGERS = tuple(time(hour, 30) for hour in range(24))


@dataclass(frozen=True)
class DayOutputs:
    """Output paths for a day's results and progress markers."""

    premiums: str
    history: str
    dashboard: str
    progress: str

    @classmethod
    def under(cls, base_dir: str) -> "DayOutputs":
        return cls(
            *(
                f"{base_dir}/{name}"
                for name in ("premiums", "history", "dashboard", "progress")
            )
        )


def run_closing_day(
    sources: Sources,
    day: date,
    outputs: DayOutputs,
    stop_after: time | None = None,
    policy: Rollover = Rollover.LITERAL,
    triggers: Sequence[time] = TRIGGERS,
) -> dict[str, DataFrame]:
    """Run the daily pipeline and return the dashboard tables, or an empty dict if ``stop_after`` is set.

    Each trigger re-reads the sources and runs without waiting for its scheduled time, so live runs should
    pass only the current trigger. Hot IDs are sampled at the first trigger and reused for the rest of the
    call. If another ID becomes hot in the meantime, adaptive query execution can split the skewed join
    partition because the premiums are read from a stored table.

    Each hourly run creates a progress marker before writing. A restart keeps the premium table and resumes
    from the last marked run, which may be incomplete and is safe to rerun.
    """
    spark = sources.spark
    history = HistoryStore(spark, outputs.history)
    progress_dir = HadoopDirectory(spark, f"{outputs.progress}/{day}")
    last_started = max(map(time.fromisoformat, progress_dir.names()), default=None)
    pending_triggers = [
        trigger
        for trigger in triggers
        if (last_started or time.min) <= trigger <= (stop_after or time.max)
    ]
    run_times = list(
        filter(
            is_office_time,
            (datetime.combine(day, trigger) for trigger in pending_triggers),
        )
    )
    if run_times:
        require_current_period(sources.calendar, day)
    if last_started is None:
        rebuild_first_premiums(sources, day, outputs.premiums)
    hot_ids = None
    for run_time in run_times:
        progress_dir.touch(f"{run_time:%H%M}")
        refreshed_sources = sources.reopened()
        if hot_ids is None:
            hot_ids = hot_proposal_ids(
                refreshed_sources.proposals, refreshed_sources.calendar, day
            )
        record_snapshot(
            refreshed_sources,
            run_time,
            outputs.history,
            outputs.premiums,
            policy,
            None,
            hot_ids,
        )
    if stop_after:
        return {}
    with scratch_space(spark):
        rolled_up = materialize(roll_up(history.read()))
        return publish_panels(
            overall_history(rolled_up), outputs.dashboard, choices_from=rolled_up
        )
