"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from periodburn.plans.premium_refresh import build_first_premium_rows
from periodburn.queries.catalog import all_queries
from periodburn.sources.inputs import Sources
from tests.building import TODAY

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_dir, as_if_large, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(query) -> str:
        df = QUERIES[query].run(spark, small_dir) if isinstance(query, str) else query
        df.explain()
        return capsys.readouterr().out

    return explain


def get_pushed_filters(plan: str) -> str:
    return " ".join(re.findall(r"PushedFilters: (.*), ReadSchema", plan))


def test_premium_job_scans_each_table_once_with_predicate_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(build_first_premium_rows(Sources.in_folder(spark, small_dir), TODAY))
    assert plan.count("FileScan") == 5
    assert not re.search(
        "Broadcast|Cartesian|Python|movement_code|turnaround_days", plan
    )
    for condition in (
        "GreaterThanOrEqual(arrived_at",
        "EqualTo(currency,HUF)",
        "In(payment_type",
    ):
        assert condition in get_pushed_filters(plan)


@pytest.mark.parametrize(
    "query", ["proposal_labels", "proposal_periods", "latest_snapshot_slice"]
)
def test_row_level_queries_avoid_shuffles_joins_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Join|Python", plan_of(query))


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        ("dashboard_kpis", "EqualTo(snapshot_at"),
        ("volume_series", "In(product_group"),
        ("burn_trend_forecast", "GreaterThan(snapshot_at"),
        ("oldest_pending_top", "GreaterThanOrEqual(arrived_at"),
        ("backlog_aging", "IsNull(closed_at)"),
    ],
)
def test_selective_filters_are_pushed_down(plan_of, query, condition):
    assert condition in get_pushed_filters(plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        "closing_scope",
        "period_roll_forward",
        "poll_churn",
        "snapshot_gaps",
        "closing_survival",
    ],
)
def test_reports_scan_once_and_aggregate_before_first_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "Aggregate" in plan.rpartition("Exchange")[2]


def test_oldest_pending_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan_of("oldest_pending_top"))


@pytest.fixture
def plans_run_by(spark, small_dir, plan_of, monkeypatch):
    """Return a function that captures the plans of a query's intermediate writes, then its final plan."""

    def capture_plans(query: str) -> list[str]:
        plans, dataframe_cls = [], type(spark.range(0))
        original_write = dataframe_cls.write.fget

        def record_plan_and_get_writer(df):
            plans.append(plan_of(df))
            return original_write(df)

        monkeypatch.setattr(
            dataframe_cls, "write", property(record_plan_and_get_writer)
        )
        final_plan = plan_of(query)
        return [*plans, final_plan]

    return capture_plans


def find_table_scans(table: str, plans: list[str]) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "query", ["commission_readiness", "premium_grain_reconciliation"]
)
def test_salted_joins_prune_wide_status_column(plans_run_by, query):
    scans = find_table_scans("proposals", plans_run_by(query))
    assert scans and not any("status:" in scan for scan in scans)


@pytest.mark.parametrize(
    "query",
    ["proposal_detail", "premium_grain_reconciliation", "unbooked_premium_reasons"],
)
def test_each_ledger_is_scanned_once_and_semi_joined_to_cohort_before_shuffle(
    plans_run_by, query
):
    plans = plans_run_by(query)
    for ledger in ("life_allocations", "life_payments", "nonlife_ledger"):
        (scan,) = find_table_scans(ledger, plans)
        plan_above_scan = next(plan for plan in plans if scan in plan).partition(scan)[
            0
        ]
        assert re.search(
            "BroadcastHashJoin .* LeftSemi", plan_above_scan.rpartition("Exchange")[2]
        )
