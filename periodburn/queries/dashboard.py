"""Queries for dashboard metrics and backlog trends."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from periodburn.operators import dashboard, trends
from periodburn.operators.dashboard import Selection
from periodburn.plans import dashboard_refresh
from periodburn.queries import sql_parts as sql
from periodburn.queries.exchange import COMPLETE_ARCHIVE_SQL
from periodburn.queries.standard_run import MAIN_BUSINESS_SELECTION
from periodburn.sources.folders import generate_output_path, scratch_space
from periodburn.sources.history_csv import restore_files
from periodburn.sources.inputs import Sources
from periodburn.sources.tables import replace_table


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven dashboard panels with all filter values selected and return their union."""
    history_path = f"{data_dir}/snapshot_history.parquet"
    tables = dashboard_refresh.refresh_dashboard(
        spark, history_path, generate_output_path(spark, "dashboard")
    )
    return dashboard.stack_panels(tables)


def _panels_sql(filtered_history_sql: str) -> str:
    return f"""
        WITH shown AS ({filtered_history_sql}), latest AS (FROM shown WHERE {sql.IS_LATEST_SNAPSHOT})
        SELECT panel, snapshot_at, status_group, status, value::DOUBLE AS value FROM (
            SELECT 'volume' AS panel, {sql.VOLUME} AS value FROM latest
            UNION ALL BY NAME
            SELECT 'finished_pct' AS panel,
                   {sql.half_even_percentage(sql.PROCESSED_VOLUME, sql.VOLUME)} AS value FROM latest
            UNION ALL BY NAME
            SELECT 'last_refresh' AS panel, max(snapshot_at) AS snapshot_at FROM latest
            UNION ALL BY NAME
            SELECT 'status' AS panel, status_group, {sql.VOLUME} AS value FROM latest GROUP BY ALL
            UNION ALL BY NAME
            SELECT 'pending' AS panel, status_group, status, {sql.VOLUME} AS value
            FROM latest WHERE status_group <> 'Feldolgozott' GROUP BY ALL
            UNION ALL BY NAME
            SELECT 'volume_series' AS panel, snapshot_at, {sql.VOLUME} AS value
            FROM shown GROUP BY ALL
            UNION ALL BY NAME
            SELECT 'burn_series' AS panel, snapshot_at, {sql.BACKLOG_RATE} AS value
            FROM shown GROUP BY ALL HAVING bool_or(status_group <> 'Feldolgozott')
        )
    """


DASHBOARD_TABLES_SQL = _panels_sql(sql.DASHBOARD_HISTORY)


def dashboard_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = MAIN_BUSINESS_SELECTION,
) -> DataFrame:
    """Publish the dashboard panels for the selection from the archived CSV files."""
    output_dir = generate_output_path(spark, "dashboard")
    with scratch_space(spark) as scratch_dir:
        csv_dir = f"{scratch_dir}/files"
        restore_files(
            Sources.in_folder(spark, data_dir).stored("history_lines"), csv_dir
        )
        tables = dashboard_refresh.refresh_dashboard_from_csv(
            spark,
            csv_dir,
            f"{output_dir}/panels",
            f"{output_dir}/quarantine",
            selection,
        )
    return dashboard.stack_panels(tables)


DASHBOARD_FROM_CSV_SQL = f"""
    WITH snapshot_history AS ({COMPLETE_ARCHIVE_SQL}) FROM ({_panels_sql(sql.MAIN_BUSINESS_HISTORY)})
"""


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products and channels available as dashboard filters."""
    return dashboard.dimension_values(_read_history(spark, data_dir))


DIMENSION_VALUES_SQL = """
    SELECT 'product_group' AS dimension, product_group AS value
    FROM snapshot_history WHERE product_group <> ''
    UNION
    SELECT 'channel', channel FROM snapshot_history WHERE channel <> ''
"""


def latest_snapshot_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = MAIN_BUSINESS_SELECTION,
) -> DataFrame:
    """Return the selected rows of the latest snapshot that have no booked premium."""
    unbooked_selection = replace(selection, premium_flags=("N",))
    return dashboard.filter_latest_snapshot(
        _read_history(spark, data_dir), unbooked_selection
    )


_LATEST_SQL = f"{sql.MAIN_BUSINESS_HISTORY} AND {sql.IS_LATEST_SNAPSHOT}"
LATEST_SNAPSHOT_SLICE_SQL = f"{_LATEST_SQL} AND premium_flag = 'N'"


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = MAIN_BUSINESS_SELECTION,
) -> DataFrame:
    """Return the volume, processed percentage and last refresh time for the selection."""
    return dashboard.compute_kpis(
        dashboard.filter_latest_snapshot(_read_history(spark, data_dir), selection)
    )


DASHBOARD_KPIS_SQL = f"""
    SELECT {sql.VOLUME} AS volume,
           {sql.half_even_percentage(sql.PROCESSED_VOLUME, sql.VOLUME)} AS finished_pct,
           max(snapshot_at) AS last_refresh
    FROM ({_LATEST_SQL})
"""


def status_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = MAIN_BUSINESS_SELECTION,
) -> DataFrame:
    """Return the selection's volume per status group in the latest snapshot."""
    latest_df = dashboard.filter_latest_snapshot(
        _read_history(spark, data_dir), selection
    )
    return dashboard.status_breakdown(latest_df)


STATUS_BREAKDOWN_SQL = f"""
    SELECT status_group, {sql.VOLUME} AS proposal_count FROM ({_LATEST_SQL}) GROUP BY ALL
"""


def pending_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = MAIN_BUSINESS_SELECTION,
) -> DataFrame:
    """Return the selection's unprocessed volume per detailed status in the latest snapshot."""
    latest_df = dashboard.filter_latest_snapshot(
        _read_history(spark, data_dir), selection
    )
    return dashboard.pending_breakdown(latest_df)


PENDING_BREAKDOWN_SQL = f"""
    SELECT status_group, status, {sql.VOLUME} AS proposal_count
    FROM ({_LATEST_SQL}) WHERE status_group <> 'Feldolgozott' GROUP BY ALL
"""


def volume_series(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = MAIN_BUSINESS_SELECTION,
) -> DataFrame:
    """Return the selection's volume per snapshot."""
    return dashboard.volume_series(
        dashboard.filter_history(_read_history(spark, data_dir), selection)
    )


VOLUME_SERIES_SQL = f"""
    SELECT snapshot_at, {sql.VOLUME} AS proposal_count
    FROM ({sql.MAIN_BUSINESS_HISTORY}) GROUP BY ALL ORDER BY snapshot_at
"""


def burn_series(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = MAIN_BUSINESS_SELECTION,
) -> DataFrame:
    """Return the selection's backlog rate (unprocessed share) per snapshot."""
    return dashboard.burn_series(
        dashboard.filter_history(_read_history(spark, data_dir), selection)
    )


BURN_SERIES_SQL = f"""
    SELECT snapshot_at, {sql.BACKLOG} AS proposal_count, {sql.BACKLOG_RATE} AS to_burn_rate
    FROM ({sql.MAIN_BUSINESS_HISTORY})
    GROUP BY ALL HAVING bool_or(status_group <> 'Feldolgozott') ORDER BY snapshot_at
"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a cube of volume and completion per snapshot for fast drill-down."""
    cube_df = dashboard.completion_cube(_read_history(spark, data_dir))
    return replace_table(cube_df, generate_output_path(spark, "cube"))


DASHBOARD_CUBE_SQL = f"""
    SELECT snapshot_at, product_group, channel, premium_flag,
           {sql.VOLUME} AS volume, {sql.PROCESSED_VOLUME} AS processed,
           {sql.half_even_percentage(sql.PROCESSED_VOLUME, sql.VOLUME)} AS finished_pct
    FROM ({sql.DASHBOARD_HISTORY}) WHERE premium_flag IS NOT NULL
    GROUP BY snapshot_at, CUBE (product_group, channel, premium_flag)
"""


def burn_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog burn-down rate between consecutive snapshots per product and channel."""
    return trends.burn_velocity(_read_history(spark, data_dir))


BURN_VELOCITY_SQL = f"""
    SELECT *, lag(backlog) OVER series - backlog AS burned,
           burned / (epoch(snapshot_at - lag(snapshot_at) OVER series) / 3600) AS burned_per_hour
    FROM (SELECT product_group, channel, snapshot_at, {sql.BACKLOG} AS backlog
          FROM ({sql.DASHBOARD_HISTORY}) GROUP BY ALL)
    WINDOW series AS (PARTITION BY product_group, channel ORDER BY snapshot_at)
"""


def burn_by_days_to_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each closing period's burn-down with the previous one, aligned on days to cutoff."""
    sources = Sources.in_folder(spark, data_dir)
    return trends.burn_by_days_to_cutoff(sources.history, sources.calendar)


BURN_BY_DAYS_TO_CUTOFF_SQL = f"""
    WITH days AS (
        SELECT product_group, snapshot_at, {sql.BACKLOG_RATE} AS to_burn_rate
        FROM ({sql.DASHBOARD_HISTORY}) WHERE {sql.IS_LAST_SNAPSHOT_OF_DAY} GROUP BY ALL
    ),
    placed AS (SELECT *, {sql.next_cutoff("snapshot_at")} AS dispatch_cutoff FROM days)
    SELECT product_group, dispatch_cutoff, (dispatch_cutoff - snapshot_at::DATE)::INT AS days_left,
           to_burn_rate,
           lag(to_burn_rate) OVER (PARTITION BY product_group, days_left ORDER BY dispatch_cutoff)
               AS previous_rate
    FROM placed WHERE dispatch_cutoff IS NOT NULL
"""


def turnaround_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and mean turnaround per snapshot, arrival vintage and premium flag."""
    return trends.turnaround_series(_read_history(spark, data_dir))


TURNAROUND_SERIES_SQL = f"""
    SELECT snapshot_at, arrival_vintage, premium_flag, {sql.VOLUME} AS volume,
           sum(if(avg_turnaround_days IS NULL, 0, proposal_count))::BIGINT AS measured_count,
           sum(avg_turnaround_days * proposal_count) / nullif(measured_count, 0)
               AS avg_turnaround_days
    FROM ({sql.DASHBOARD_HISTORY}) GROUP BY snapshot_at, arrival_vintage, premium_flag
"""


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.in_folder(spark, data_dir).history
