"""Hourly pipeline for a dashboard backed by CSV files."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from periodburn.operators.dashboard import overall_history, roll_up
from periodburn.plans.dashboard_refresh import publish_panels
from periodburn.plans.history_upkeep import export_missing_snapshots
from periodburn.plans.snapshot_run import Rollover, record_snapshot
from periodburn.sources.folders import HadoopDirectory, materialize, scratch_space
from periodburn.sources.history_csv import (
    is_export_dir,
    read_exported_csv,
    write_history_csv,
)
from periodburn.sources.inputs import Sources
from periodburn.sources.schemas import HISTORY_SCHEMA
from periodburn.sources.tables import create_empty_df


def run_csv_loop(
    sources: Sources,
    run_time: datetime,
    history_path: str,
    csv_folder: str,
    output_folder: str,
    premium_table: str | None = None,
    policy: Rollover = Rollover.LITERAL,
) -> dict[str, DataFrame]:
    """Record a snapshot, export any missing snapshots to CSV, and publish panels from the CSV files only.

    Each file is read once: the rollup of the existing files also provides the exported snapshot timestamps.

    A run that overwrites the history also resets the export. The reset happens first, so that if the job
    fails between the two steps, a retry still detects that a rollover is needed.
    """
    spark = sources.spark

    def reset_csv_export() -> None:
        if is_export_dir(spark, csv_folder):
            write_history_csv(create_empty_df(spark, HISTORY_SCHEMA), csv_folder)

    history = record_snapshot(
        sources, run_time, history_path, premium_table, policy, reset_csv_export
    )
    with scratch_space(spark):
        existing_df = (
            _roll_up_files(spark, csv_folder)
            if HadoopDirectory(spark, csv_folder).exists()
            else None
        )
        new_export_dir = export_missing_snapshots(history, csv_folder, existing_df)
        new_df = _roll_up_files(spark, new_export_dir) if new_export_dir else None
        rollup_df = reduce(DataFrame.unionByName, filter(None, [existing_df, new_df]))
        return publish_panels(
            overall_history(rollup_df), output_folder, choices_from=rollup_df
        )


def _roll_up_files(spark: SparkSession, folder: str) -> DataFrame:
    # Spark skips parsing pruned columns. Count the period and average columns so malformed values still fail.
    complete_row_count = expr(
        "count(arrival_period, closing_period, avg_turnaround_days) AS complete_rows"
    )
    return materialize(roll_up(read_exported_csv(spark, folder), complete_row_count))
