"""Dashboard metrics for any selection of products and channels.

``proposal_count`` is semi-additive: it can be summed within a snapshot but never across snapshots.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, try_divide, when

from periodburn.functions.numbers import percentage, sum_or_zero, sum_where
from periodburn.functions.times import wall_clock
from periodburn.rules import PROCESSED_STATUS_GROUP
from periodburn.sources.folders import materialize
from periodburn.sources.history_store import get_latest_snapshot_time
from periodburn.sources.tables import empty_strings_to_null

# Common schema and per-panel column renames used to union all panels into one DataFrame.
_STACKED_COLUMN_TYPES = {
    "snapshot_at": "timestamp_ntz",
    "status_group": "string",
    "status": "string",
    "value": "double",
}
_STACKED_COLUMN_NAMES = {
    "volume": {"volume": "value"},
    "finished_pct": {"finished_pct": "value"},
    "last_refresh": {"last_refresh": "snapshot_at"},
    "status": {"proposal_count": "value"},
    "pending": {"proposal_count": "value"},
    "volume_series": {"proposal_count": "value"},
    "burn_series": {"to_burn_rate": "value"},
}


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. None selects every known value; an empty collection selects nothing."""

    products: Collection[str] | None = None
    channels: Collection[str] | None = None
    premium_flags: Collection[str] | None = None


SELECT_ALL = Selection()


def is_pending() -> Column:
    """Return whether a history row is unprocessed, based only on its status group."""
    return col("status_group") != PROCESSED_STATUS_GROUP


def filter_history(history: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return the rows matching the selection, excluding any without a status group, product or channel."""
    filtered = history.filter(_has_required_labels())
    column_filters = {
        "product_group": selection.products,
        "channel": selection.channels,
        "premium_flag": selection.premium_flags,
    }
    for column, values in column_filters.items():
        if values is not None:
            filtered = filtered.filter(col(column).isin(list(values)))
    return empty_strings_to_null(filtered)


def filter_latest_snapshot(
    history: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the selected rows of the latest snapshot, without falling back to an older one.

    For a stored history, pass ``HistoryStore.last_day()`` to avoid reading earlier days.
    """
    latest_snapshot = history.filter(
        col("snapshot_at") == wall_clock(get_latest_snapshot_time(history))
    )
    return filter_history(latest_snapshot, selection)


def dimension_values(history: DataFrame) -> DataFrame:
    """Return the distinct products and channels in the full history, for use as filter options."""
    values = history.unpivot([], ["product_group", "channel"], "dimension", "value")
    return values.filter("value <> ''").distinct()


def compute_kpis(snapshot: DataFrame) -> DataFrame:
    """Return a single row with the snapshot's ``volume``, ``finished_pct`` and ``last_refresh``."""
    totals = snapshot.agg(
        sum_or_zero("proposal_count").alias("volume"),
        sum_where(~is_pending(), "proposal_count").alias("processed"),
        F.max("snapshot_at").alias("last_refresh"),
    )
    finished_pct = percentage("processed", "volume").alias("finished_pct")
    return totals.select("volume", finished_pct, "last_refresh")


def status_breakdown(snapshot: DataFrame) -> DataFrame:
    """Return the snapshot's volume per status group."""
    return _volume_by(snapshot, "status_group")


def pending_breakdown(snapshot: DataFrame) -> DataFrame:
    """Return the snapshot's unprocessed volume per status group and detailed status."""
    return _volume_by(snapshot.filter(is_pending()), "status_group", "status")


def volume_series(filtered_history: DataFrame) -> DataFrame:
    """Return the volume of each snapshot, oldest first. Missing hours are not filled."""
    return _volume_by(filtered_history, "snapshot_at").orderBy("snapshot_at")


def burn_series(filtered_history: DataFrame) -> DataFrame:
    """Return the unprocessed volume and share of each snapshot with unprocessed rows, oldest first."""
    pending_count = F.sum(when(is_pending(), col("proposal_count")))
    snapshot_totals = filtered_history.groupBy("snapshot_at").agg(
        pending_count.alias("proposal_count"),
        try_divide(pending_count, F.sum("proposal_count")).alias("to_burn_rate"),
    )
    return snapshot_totals.filter("proposal_count IS NOT NULL").orderBy("snapshot_at")


def compute_burn_metrics(filtered_history: DataFrame, *group_keys: str) -> DataFrame:
    """Compute ``volume``, unprocessed ``to_burn`` and their ratio per snapshot and ``group_keys``."""
    totals = filtered_history.groupBy("snapshot_at", *group_keys).agg(
        F.sum("proposal_count").alias("volume"),
        sum_where(is_pending(), "proposal_count").alias("to_burn"),
    )
    return totals.withColumn("to_burn_rate", try_divide("to_burn", "volume"))


def completion_cube(history: DataFrame) -> DataFrame:
    """Compute volume and completion per snapshot for every subset of product, channel and premium flag.

    A null dimension means "all". The history is pre-aggregated to the finest grain first, because
    the grouping sets would otherwise replicate each of its rows eight times.
    """
    dimensions = ["product_group", "channel", "premium_flag"]
    base_metrics = compute_burn_metrics(
        filter_history(history.filter("premium_flag <> ''")), *dimensions
    )
    subsets = [[]]
    for dimension in dimensions:
        subsets += [[*subset, dimension] for subset in subsets]
    cube = base_metrics.groupingSets(
        [["snapshot_at", *subset] for subset in subsets], "snapshot_at", *dimensions
    ).agg(expr("sum(volume) AS volume"), expr("sum(volume - to_burn) AS processed"))
    return cube.withColumn("finished_pct", percentage("processed", "volume"))


def roll_up(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a history in a single pass into everything the unfiltered dashboard needs.

    One grouping set holds the volume per snapshot and status and covers every snapshot. The other has a null
    ``snapshot_at`` and lists the products and channels. Roll-ups of parts of a history can be unioned.
    """
    status_keys = ["snapshot_at", "status_group", "status", "is_labelled"]
    dimension_keys = ["product_group", "channel"]
    labelled_count = when(
        _has_required_labels() & (grouping("snapshot_at") == 0), col("proposal_count")
    )
    return (
        history.withColumn("is_labelled", _has_required_labels())
        .groupingSets([status_keys, dimension_keys], *status_keys, *dimension_keys)
        .agg(F.sum(labelled_count).alias("proposal_count"), *extra_aggs)
    )


def overall_history(rolled_up: DataFrame) -> DataFrame:
    """Convert a ``roll_up`` to a one-product, one-channel history with the same ``panels`` as the full one."""
    overall_label = when(col("is_labelled"), "all")
    return rolled_up.withColumns(
        {"product_group": overall_label, "channel": overall_label}
    )


def panels(
    history: DataFrame, selection: Selection = SELECT_ALL
) -> dict[str, DataFrame]:
    """Return the three KPIs and four chart tables, keyed by panel name.

    All are derived from one small materialized summary, so the history is aggregated once and the
    panels stay consistent even if a snapshot is appended while they are read.
    """
    is_latest = col("snapshot_at") == wall_clock(get_latest_snapshot_time(history))
    filtered_history = filter_history(history, selection)
    with_latest_status = filtered_history.withColumn(
        "status", when(is_latest, col("status"))
    )
    summary = materialize(
        _volume_by(with_latest_status, "snapshot_at", "status_group", "status")
    )
    latest_snapshot = summary.filter(is_latest)
    kpis = compute_kpis(latest_snapshot)
    return {
        **{name: kpis.select(name) for name in kpis.columns},
        "status": status_breakdown(latest_snapshot),
        "pending": pending_breakdown(latest_snapshot),
        "volume_series": volume_series(summary),
        "burn_series": burn_series(summary),
    }


def stack_panels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panels into one long-format DataFrame, with each metric in ``value``."""
    panel_dfs = []
    for panel_name, renames in _STACKED_COLUMN_NAMES.items():
        renamed = tables[panel_name].withColumnsRenamed(renames)
        select_exprs = [
            f"CAST({column if column in renamed.columns else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in _STACKED_COLUMN_TYPES.items()
        ]
        panel_dfs.append(renamed.selectExpr(f"'{panel_name}' AS panel", *select_exprs))
    return reduce(DataFrame.unionByName, panel_dfs)


def stack_with_choices(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``stack_panels`` plus one row per product and channel filter option, held in ``choice``."""
    choices = tables["choices"].selectExpr(
        "if(dimension = 'channel', 'channel_choice', 'product_choice') AS panel",
        "value AS choice",
    )
    stacked = stack_panels(tables).unionByName(choices, allowMissingColumns=True)
    return stacked.select(
        "panel", "snapshot_at", "status_group", "status", "choice", "value"
    )


def _has_required_labels() -> Column:
    return expr("status_group <> '' AND product_group <> '' AND channel <> ''")


def _volume_by(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys).agg(F.sum("proposal_count").alias("proposal_count"))
