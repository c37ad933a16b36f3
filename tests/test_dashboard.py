"""Tests for dashboard filters, KPIs, time series and history data quality checks."""

import pytest

from periodburn.operators import dashboard
from periodburn.operators.dashboard import Selection
from periodburn.operators.history import snapshot_gaps, detect_volume_outliers
from periodburn.plans.dashboard_refresh import refresh_dashboard
from periodburn.sources.history_store import HistoryStore
from periodburn.sources.schemas import HISTORY_SCHEMA
from tests.building import at, make_df, history_row, make_sources, values
from tests.comparing import assert_same_rows

PROCESSED = "Feldolgozott"


@pytest.fixture
def history(spark):
    rows = [
        history_row("06-13 09:00", 4, product="RETIRED"),
        history_row("06-14 09:00", 4, PROCESSED),
        history_row("06-15 09:00", 1, PROCESSED),
        history_row("06-15 09:00", 30),
        history_row("06-15 09:00", 1, status=""),
        history_row("06-15 09:00", 100, group=None),
        history_row("06-15 09:00", 100, product=""),
    ]
    return make_df(spark, HISTORY_SCHEMA, rows)


def test_kpis_exclude_unlabelled_rows_and_round_half_to_even(history):
    assert_same_rows(
        dashboard.compute_kpis(dashboard.filter_latest_snapshot(history)),
        [(32, 3.12, at("06-15 09:00"))],
    )


@pytest.mark.parametrize("products", [["RETIRED"], []])
def test_selection_missing_from_latest_snapshot_does_not_fall_back(history, products):
    latest_df = dashboard.filter_latest_snapshot(history, Selection(products=products))
    assert_same_rows(dashboard.compute_kpis(latest_df), [(0, None, None)])


def test_series_are_sorted_and_burn_series_omits_fully_processed_snapshots(history):
    filtered_df = dashboard.filter_history(history)
    assert [
        row.proposal_count for row in dashboard.volume_series(filtered_df).collect()
    ] == [4, 4, 32]
    assert [
        row.to_burn_rate for row in dashboard.burn_series(filtered_df).collect()
    ] == [1.0, 31 / 32]


def test_panels_are_unaffected_by_later_history_overwrite(spark, history, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.overwrite(history)
    panels = dashboard.panels(store.read())
    store.overwrite(make_df(spark, HISTORY_SCHEMA, [history_row("06-21 07:00")]))
    assert values(panels["volume"], "volume") == [32]
    assert_same_rows(
        panels["pending"], [("Fuggo", "Dijra var", 30), ("Fuggo", None, 1)]
    )


def test_refresh_overwrites_all_panel_tables_and_filter_choices(
    spark, history, tmp_path
):
    store = HistoryStore(spark, str(tmp_path / "history"))
    target = tmp_path / "dashboard"
    store.overwrite(history)
    refresh_dashboard(spark, store.path, str(target))
    tables = refresh_dashboard(
        spark, store.path, str(target), Selection(products=["RETIRED"])
    )
    assert len(tables) == 8 and {
        table_dir.name for table_dir in target.iterdir()
    } == set(tables)
    assert_same_rows(tables["volume_series"], [(at("06-13 09:00"), 4)])
    assert tables["status"].collect() == []
    assert {("product_group", "ELET"), ("product_group", "RETIRED")} <= set(
        tables["choices"].collect()
    )


def test_gap_spans_weekend_and_is_not_split_by_after_hours_snapshot(spark):
    timestamps = [
        "06-15 15:20",
        "06-15 18:00",
        "06-18 08:00",
        "06-18 09:00",
        "06-18 20:00",
    ]
    assert_same_rows(
        snapshot_gaps(make_df(spark, HISTORY_SCHEMA, map(history_row, timestamps))),
        [
            (at("06-15 16:00"), at("06-18 07:00"), 3),
            (at("06-18 10:00"), at("06-18 17:00"), 8),
        ],
    )


def test_outliers_include_duplicated_and_partial_snapshots_but_not_period_start(spark):
    volumes = {
        "06-20 07:00": 10,
        "06-20 08:00": 10,
        "06-20 09:00": 10,
        "06-20 10:00": 4,
    }
    rows = [history_row(*entry) for entry in volumes.items()]
    rows += [history_row("06-20 09:00", 10), history_row("06-21 07:00", 1)]
    flagged_df = detect_volume_outliers(
        make_df(spark, HISTORY_SCHEMA, rows), make_sources(spark).calendar
    )
    assert_same_rows(
        flagged_df.filter("outlier").select("snapshot_at", "surplus_rows"),
        [(at("06-20 09:00"), 1), (at("06-20 10:00"), 0)],
    )
