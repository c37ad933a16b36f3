"""Queries that write, compact and validate the snapshot history."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from periodburn.operators import history as history_checks
from periodburn.operators.dashboard import stack_panels, stack_with_choices
from periodburn.plans import closing_day, csv_loop, history_upkeep, snapshot_run
from periodburn.queries import sql_parts as sql
from periodburn.queries.closing import SNAPSHOT_AGGREGATE_SQL, extract_sql, snapshot_sql
from periodburn.queries.dashboard import DASHBOARD_TABLES_SQL, DIMENSION_VALUES_SQL
from periodburn.queries.exchange import COMPLETE_ARCHIVE_SQL, EXPORT_HISTORY_CSV_SQL
from periodburn.queries.premiums import build_daily_premium_table, first_premiums_sql
from periodburn.queries.standard_run import (
    FIRST_RUN_OF_NEXT_PERIOD,
    LAST_RUN_OF_PERIOD,
    RUN_DAY,
    RUN_TIME,
)
from periodburn.sources.folders import generate_output_path
from periodburn.sources.history_csv import split_lines
from periodburn.sources.inputs import Sources

# Run times before the latest snapshot, mid-period, on both sides of a period boundary and after the calendar ends.
ROLLOVER_SAMPLE_RUN_TIMES = (
    datetime(2018, 5, 10, 9),
    RUN_TIME,
    LAST_RUN_OF_PERIOD,
    FIRST_RUN_OF_NEXT_PERIOD,
    datetime(2019, 2, 1, 9),
)


def record_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job twice in the same hour; it is idempotent, so only one snapshot is added."""
    sources = Sources.in_folder(spark, data_dir)
    history_path = generate_output_path(spark, "history")
    history_upkeep.import_history(sources.history, history_path)
    premiums_path = build_daily_premium_table(sources)
    snapshot_run.record_snapshot(
        sources, RUN_TIME.replace(minute=5), history_path, premiums_path
    )
    return snapshot_run.record_snapshot(sources, RUN_TIME, history_path, premiums_path)


_SURVIVING_HISTORY_SQL = f"""
    FROM snapshot_history
    WHERE coalesce((SELECT max(snapshot_at) FROM snapshot_history)
                   < {sql.next_cutoff("DATE '2018-06-16'")} + 1, true)
"""
RECORD_SNAPSHOT_SQL = f"""
    {_SURVIVING_HISTORY_SQL} AND snapshot_at <> '2018-06-15 10:00:00'
    UNION ALL FROM ({SNAPSHOT_AGGREGATE_SQL})
"""


def record_snapshot_new_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job across a period boundary, resetting the history for the new period."""
    sources = Sources.in_folder(spark, data_dir)
    history_path = generate_output_path(spark, "history")
    history_upkeep.import_history(sources.history, history_path)
    run_times = [
        LAST_RUN_OF_PERIOD,
        FIRST_RUN_OF_NEXT_PERIOD,
        FIRST_RUN_OF_NEXT_PERIOD + timedelta(hours=1),
    ]
    premium_paths = {
        day: build_daily_premium_table(sources, day)
        for day in {ts.date() for ts in run_times}
    }
    for run_time in run_times:
        history_df = snapshot_run.record_snapshot(
            sources,
            run_time,
            history_path,
            premium_paths[run_time.date()],
            snapshot_run.Rollover.PER_PERIOD,
        )
    return history_df


def _per_period_run_sql(history_table: str, run_time: str) -> str:
    run_ts = f"TIMESTAMP '{run_time}'"
    stored_period = sql.truncate_to_month(
        sql.next_cutoff(f"(SELECT max(snapshot_at) FROM {history_table})")
    )
    return f"""
        FROM {history_table} WHERE snapshot_at <> {run_ts}
        AND {stored_period} IS NOT DISTINCT FROM {sql.truncate_to_month(sql.next_cutoff(run_ts))}
        UNION ALL FROM ({snapshot_sql(extract_sql(run_ts, first_premiums_sql(run_ts)))})
    """


RECORD_SNAPSHOT_NEW_PERIOD_SQL = f"""
    WITH after_one AS ({_per_period_run_sql("snapshot_history", "2018-06-20 17:00:00")}),
         after_two AS ({_per_period_run_sql("after_one", "2018-06-21 07:00:00")})
    {_per_period_run_sql("after_two", "2018-06-21 08:00:00")}
"""


def closing_day_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full working day with a midday stop and restart, and return the final dashboard."""
    sources = Sources.in_folder(spark, data_dir)
    outputs = closing_day.DayOutputs.under(generate_output_path(spark, "closing-day"))
    history_upkeep.import_history(sources.history, outputs.history)
    closing_day.run_closing_day(sources, RUN_DAY, outputs, stop_after=time(12, 30))
    return stack_panels(closing_day.run_closing_day(sources, RUN_DAY, outputs))


def _after_hourly_runs_sql(first_hour: int, last_hour: int) -> str:
    first_ts, last_ts = (
        f"TIMESTAMP '2018-06-15 {hour:02}:00:00'" for hour in (first_hour, last_hour)
    )
    return f"""
        {_SURVIVING_HISTORY_SQL}
        AND NOT (snapshot_at BETWEEN {first_ts} AND {last_ts} AND snapshot_at = date_trunc('hour', snapshot_at))
        UNION ALL
        SELECT * REPLACE (unnest(generate_series({first_ts}, {last_ts}, INTERVAL 1 HOUR)) AS snapshot_at)
        FROM ({SNAPSHOT_AGGREGATE_SQL})
    """


CLOSING_DAY_RUN_SQL = f"""
    WITH stored AS ({_after_hourly_runs_sql(7, 17)})
    FROM (WITH snapshot_history AS (FROM stored) FROM ({DASHBOARD_TABLES_SQL}))
"""


def hourly_csv_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV history pipeline three times in two hours and return the final dashboard and filter options."""
    sources = Sources.in_folder(spark, data_dir)
    output_dir = generate_output_path(spark, "csv-loop")
    history_path, csv_dir, panels_dir = (
        f"{output_dir}/{name}" for name in ("history", "files", "panels")
    )
    history_upkeep.import_history(sources.history, history_path)
    premiums_path = build_daily_premium_table(sources)
    for run_time in (
        RUN_TIME.replace(minute=5),
        RUN_TIME,
        RUN_TIME + timedelta(hours=1),
    ):
        tables = csv_loop.run_csv_loop(
            sources.reopened(),
            run_time,
            history_path,
            csv_dir,
            panels_dir,
            premiums_path,
        )
    return stack_with_choices(tables)


HOURLY_CSV_LOOP_SQL = f"""
    WITH stored AS ({_after_hourly_runs_sql(10, 11)}),
    exported AS (WITH snapshot_history AS (FROM stored) {EXPORT_HISTORY_CSV_SQL})
    SELECT panel, snapshot_at, status_group, status, choice, value FROM (
        WITH snapshot_history AS (FROM exported)
        FROM ({DASHBOARD_TABLES_SQL})
        UNION ALL BY NAME
        SELECT replace(dimension, '_group', '') || '_choice' AS panel, value AS choice
        FROM ({DIMENSION_VALUES_SQL})
    )
"""


def rollover_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rollover policy would append to or reset the history at five sample run times."""
    sources = Sources.in_folder(spark, data_dir)
    return history_checks.rollover_decisions(
        sources.history, sources.calendar, ROLLOVER_SAMPLE_RUN_TIMES
    )


ROLLOVER_DECISION_SQL = f"""
    WITH runs AS (
        SELECT unnest(['2018-05-10 09:00', '2018-06-15 10:30', '2018-06-20 17:00',
                       '2018-06-21 07:00', '2019-02-01 09:00']::TIMESTAMP[]) AS run_at,
               (SELECT max(snapshot_at) FROM snapshot_history) AS last_snapshot_at
    ),
    bounded AS (
        SELECT *, (SELECT min(dispatch_cutoff) + 1 FROM closing_calendar
                   WHERE dispatch_cutoff > run_at) AS boundary
        FROM runs
    )
    SELECT *,
           last_snapshot_at IS NOT NULL AND coalesce(last_snapshot_at < boundary, true)
               AS append_literal,
           last_snapshot_at IS NOT NULL AND {sql.truncate_to_month(sql.next_cutoff("last_snapshot_at"))}
               IS NOT DISTINCT FROM {sql.truncate_to_month(sql.next_cutoff("run_at"))} AS append_per_period
    FROM bounded
"""


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived CSV snapshots into the history table."""
    sources = Sources.in_folder(spark, data_dir)
    history_path = generate_output_path(spark, "history")
    history_upkeep.import_history(sources.history, history_path)
    lines_df = split_lines(sources.stored("history_lines"))
    return history_upkeep.merge_archive(
        lines_df, history_path, generate_output_path(spark, "quarantine")
    )


HISTORY_MERGE_SQL = f"""
    FROM snapshot_history
    UNION ALL FROM ({COMPLETE_ARCHIVE_SQL}) ANTI JOIN snapshot_history USING (snapshot_at)
"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history downsampled to one snapshot per day, removing duplicates from reruns."""
    history_path = f"{data_dir}/snapshot_history.parquet"
    return history_upkeep.compact_history(
        spark, history_path, generate_output_path(spark, "compacted-history")
    )


_KEYS_SQL = """
    snapshot_at, product_group, channel, status, status_group, premium_flag, arrival_period,
    arrival_vintage, closing_period
"""
HISTORY_COMPACTION_SQL = f"""
    FROM snapshot_history WHERE {sql.IS_LAST_SNAPSHOT_OF_DAY}
    QUALIFY row_number() OVER (PARTITION BY {_KEYS_SQL}
                               ORDER BY proposal_count DESC, avg_turnaround_days DESC NULLS LAST) = 1
"""


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive office hours with no snapshot from the hourly job."""
    return history_checks.snapshot_gaps(Sources.in_folder(spark, data_dir).history)


SNAPSHOT_GAPS_SQL = """
    WITH hours AS (
        SELECT unnest(generate_series(date_trunc('hour', min(snapshot_at)), max(snapshot_at),
                                      INTERVAL 1 HOUR)) AS slot
        FROM snapshot_history
    ),
    slots AS (
        SELECT slot, row_number() OVER (ORDER BY slot) AS number FROM hours
        WHERE isodow(slot) <= 5 AND hour(slot) BETWEEN 7 AND 17
    ),
    missing AS (
        SELECT slot, number - row_number() OVER (ORDER BY slot) AS gap FROM slots
        WHERE slot NOT IN (SELECT date_trunc('hour', snapshot_at) FROM snapshot_history)
    )
    SELECT min(slot) AS first_missing_at, max(slot) AS last_missing_at, count(*) AS missing_slots
    FROM missing GROUP BY gap
"""


def snapshot_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots whose volume suggests a duplicate or partial write."""
    sources = Sources.in_folder(spark, data_dir)
    return history_checks.detect_volume_outliers(sources.history, sources.calendar)


SNAPSHOT_VOLUME_OUTLIERS_SQL = f"""
    WITH stamps AS (
        SELECT snapshot_at, {sql.VOLUME} AS volume,
               count(*) - count(DISTINCT ({_KEYS_SQL})) AS surplus_rows
        FROM snapshot_history GROUP BY snapshot_at
    )
    SELECT * EXCLUDE period,
           median(volume::DOUBLE) OVER (PARTITION BY period ORDER BY snapshot_at
                                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS usual_volume,
           coalesce(volume > 1.5 * usual_volume OR volume < usual_volume / 2, false) AS outlier
    FROM (SELECT *, {sql.truncate_to_month(sql.next_cutoff("snapshot_at"))} AS period FROM stamps)
"""
