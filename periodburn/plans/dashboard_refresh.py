"""Dashboard job that builds seven small panel tables and the filter options from one version of the history."""

from pyspark.sql import DataFrame, SparkSession

from periodburn.operators.dashboard import (
    SELECT_ALL,
    Selection,
    dimension_values,
    panels,
)
from periodburn.plans.history_upkeep import read_history_files
from periodburn.session import map_concurrently
from periodburn.sources.folders import scratch_space
from periodburn.sources.schemas import HISTORY_SCHEMA
from periodburn.sources.tables import read_validated_table, replace_table


def publish_panels(
    history: DataFrame,
    folder: str,
    selection: Selection = SELECT_ALL,
    choices_from: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write each panel and the ``choices`` table of filter options to ``<folder>/<name>``; return them by name.

    If ``history`` is already aggregated across products and channels, ``choices_from`` supplies their values.
    """
    spark = history.sparkSession
    with scratch_space(spark):
        tables = {
            **panels(history, selection),
            "choices": dimension_values(choices_from or history),
        }
        written_tables = map_concurrently(
            spark, lambda name: replace_table(tables[name], f"{folder}/{name}"), tables
        )
    return dict(zip(tables, written_tables))


def refresh_dashboard(
    spark: SparkSession,
    history_location: str,
    folder: str,
    selection: Selection = SELECT_ALL,
) -> dict[str, DataFrame]:
    """Publish the dashboard panels from a stored history table."""
    return publish_panels(
        read_validated_table(spark, history_location, HISTORY_SCHEMA), folder, selection
    )


def refresh_dashboard_from_csv(
    spark: SparkSession,
    csv_folder: str,
    folder: str,
    quarantine_location: str,
    selection: Selection = SELECT_ALL,
) -> dict[str, DataFrame]:
    """Publish the dashboard panels from history CSV files, quarantining invalid lines."""
    with scratch_space(spark):
        return publish_panels(
            read_history_files(spark, csv_folder, quarantine_location),
            folder,
            selection,
        )
