"""Jobs that import, export, merge and compact the snapshot history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from periodburn.operators.history import deduplicate_snapshots, last_snapshot_per_day
from periodburn.operators.joins import broadcast_join_if_small
from periodburn.sources import history_csv
from periodburn.sources.folders import HadoopDirectory, materialize, scratch_space
from periodburn.sources.history_store import HistoryStore
from periodburn.sources.schemas import HISTORY_SCHEMA
from periodburn.sources.tables import read_validated_table, replace_table


def import_history(history: DataFrame, history_path: str) -> None:
    """Initialize the day-partitioned history store from a DataFrame of snapshots.

    An existing history is overwritten only after the new rows have been fully materialized.
    """
    store = HistoryStore(history.sparkSession, history_path)
    with scratch_space(history.sparkSession):
        store.overwrite(materialize(history) if store.partitions() else history)


def parse_and_quarantine_lines(
    lines: DataFrame, quarantine_location: str, keep_incomplete: bool = False
) -> DataFrame:
    """Parse history file lines into typed rows, writing invalid lines unchanged to a quarantine table.

    Rows with a null snapshot timestamp or count cannot be part of a snapshot and are also quarantined,
    unless ``keep_incomplete`` is set. Each line is parsed once.
    """
    reject_reason = when(~col("well_formed"), "malformed")
    if not keep_incomplete:
        reject_reason = reject_reason.when(isnull("snapshot_at"), "no_stamp")
        reject_reason = reject_reason.when(isnull("proposal_count"), "no_count")
    rejected_expr = f"CASE WHEN problem IS NOT NULL THEN struct({', '.join(lines.columns)}, problem) END"
    parsed_df = materialize(
        history_csv.parse_lines(lines)
        .withColumn("problem", reject_reason)
        .selectExpr(*HISTORY_SCHEMA.names, f"{rejected_expr} AS rejected")
    )
    replace_table(
        parsed_df.filter("rejected.problem IS NOT NULL").select("rejected.*"),
        quarantine_location,
    )
    return parsed_df.filter("rejected.problem IS NULL").drop("rejected")


def read_history_files(
    spark: SparkSession, folder: str, quarantine_location: str
) -> DataFrame:
    """Read and materialize history CSV files. Exports are parsed strictly; invalid archive lines are quarantined."""
    if history_csv.is_export_dir(spark, folder):
        return materialize(history_csv.read_exported_csv(spark, folder))
    return parse_and_quarantine_lines(
        history_csv.read_lines(spark, folder), quarantine_location
    )


def export_missing_snapshots(
    history: DataFrame, folder: str, stamps: DataFrame | None = None
) -> str | None:
    """Append snapshots whose timestamps are missing from the export folder, leaving existing ones unchanged.

    Pass the already exported snapshot timestamps as ``stamps`` to avoid reading the folder again.
    Returns the subfolder containing the new files, or None if nothing was written.
    """
    spark = history.sparkSession
    if not HadoopDirectory(spark, folder).exists():
        return history_csv.write_history_csv(history, folder, append=True)
    with scratch_space(spark):
        exported_df = stamps or history_csv.read_exported_csv(spark, folder)
        missing_df = materialize(_exclude_existing_snapshots(exported_df, history))
        return (
            None
            if missing_df.isEmpty()
            else history_csv.write_history_csv(missing_df, folder, append=True)
        )


def merge_snapshots(snapshots_df: DataFrame, history_path: str) -> DataFrame:
    """Insert the snapshots missing from the stored history and return the full history.

    Existing snapshot timestamps keep their stored rows. Day partitions are swapped in whole, so a
    failure cannot leave a partial snapshot that a retry would treat as complete.
    """
    store = HistoryStore(snapshots_df.sparkSession, history_path)
    store.recover()
    with scratch_space(snapshots_df.sparkSession):
        store.merge(
            _exclude_existing_snapshots(store.read(), snapshots_df),
            DataFrame.unionByName,
        )
    return store.read()


def merge_archive(
    lines: DataFrame, history_path: str, quarantine_location: str
) -> DataFrame:
    """Parse archive file lines and merge the valid rows into the history with ``merge_snapshots``."""
    with scratch_space(lines.sparkSession):
        return merge_snapshots(
            parse_and_quarantine_lines(lines, quarantine_location), history_path
        )


def compact_history(
    spark: SparkSession, history_location: str, target_path: str
) -> DataFrame:
    """Write each day's last snapshot, deduplicating rows from repeated runs, and return the result.

    The target may be the source history. Day partitions are replaced one by one after all have been
    written, so a failure leaves each partition either unchanged or fully compacted.
    """
    target = HistoryStore(spark, target_path)
    target.recover()
    history = read_validated_table(spark, history_location, HISTORY_SCHEMA)
    target.replace_partitions(deduplicate_snapshots(last_snapshot_per_day(history)))
    return target.read()


def _exclude_existing_snapshots(existing_df: DataFrame, df: DataFrame) -> DataFrame:
    return broadcast_join_if_small(
        df, existing_df.select("snapshot_at").distinct(), "snapshot_at", "left_anti"
    )
