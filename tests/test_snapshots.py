"""Tests for the status extract, the hourly snapshot job and the full closing-day run."""

from datetime import time

import pytest
from pyspark.errors import AnalysisException

from periodburn.operators import extracts, joins
from periodburn.operators.dashboard import (
    dimension_values,
    panels,
    stack_panels,
    stack_with_choices,
)
from periodburn.plans import closing_day, snapshot_run
from periodburn.plans.snapshot_run import (
    NoCurrentPeriodError,
    Rollover,
    record_snapshot,
)
from periodburn.sources.history_store import HistoryStore
from periodburn.sources.inputs import Sources
from periodburn.sources.schemas import HISTORY_SCHEMA
from tests.building import (
    CALENDAR_ROWS,
    NOW,
    TODAY,
    at,
    list_data_files,
    make_df,
    history_row,
    make_sources,
    make_posting,
    proposal,
    with_read_counter,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def sources(spark):
    return make_sources(
        spark,
        proposals=[proposal("A")],
        contract_links=[("A", "K")],
        nonlife_ledger=[make_posting("K")],
    )


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that writes a history table with one row per timestamp and returns its path."""

    def seed_history(*timestamps):
        path = str(tmp_path / "history")
        HistoryStore(spark, path).overwrite(
            make_df(spark, HISTORY_SCHEMA, map(history_row, timestamps))
        )
        return path

    return seed_history


def get_snapshot_times(history_df):
    return [
        f"{timestamp:%m-%d %H:%M}" for timestamp in values(history_df, "snapshot_at")
    ]


def test_extract_is_sorted_by_arrival_time(spark, small_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    extract_df = snapshot_run.extract_status(Sources.in_folder(spark, small_dir), NOW)
    arrival_times = [row.arrived_at for row in extract_df.collect()]
    assert len(arrival_times) > 20 and arrival_times == sorted(arrival_times)


def test_avg_turnaround_is_null_if_any_value_is_null(spark):
    rows = [proposal(None, "ÉLET", days=2.0), proposal("B", "ELET", days=4.0)]
    rows += [proposal("C", "LAKÁS", days=2.0), proposal("C", "LAKAS", days=None)]
    snapshot_df = snapshot_run.build_snapshot(make_sources(spark, proposals=rows), NOW)
    assert_same_rows(
        snapshot_df.select("product_group", "proposal_count", "avg_turnaround_days"),
        [("ELET", 2, 3.0), ("LAKAS", 2, None)],
    )


def test_arrival_vintage_becomes_earlier_once_any_proposal_closes(spark):
    def get_may_vintage(*other_proposals):
        rows = [proposal("A", "ÉLET", arrived="05-02"), *other_proposals]
        snapshot_df = snapshot_run.build_snapshot(
            make_sources(spark, proposals=rows), NOW
        )
        return values(snapshot_df.filter("product_group = 'ELET'"), "arrival_vintage")

    assert get_may_vintage() == ["Aktualis"]
    assert get_may_vintage(proposal("B", closed="06-02")) == ["Korabbi"]


def test_first_run_creates_history_and_rerun_is_idempotent(sources, tmp_path):
    path = str(tmp_path / "new")
    record_snapshot(sources, at("06-15 10:05"), path)
    history_df = record_snapshot(sources, at("06-15 10:55"), path)
    assert_same_rows(
        history_df.select("snapshot_at", "premium_flag", "proposal_count"),
        [(at("06-15 10:00"), "I", 1)],
    )


def test_rerun_replaces_only_its_snapshot_and_leaves_other_partitions_untouched(
    sources, stored
):
    path = stored(
        "06-14 10:00", "06-15 09:00", "06-15 10:00", "06-15 10:00", "06-15 10:15"
    )
    previous_day_files = list_data_files(f"{path}/snapshot_day=2018-06-14")
    history_df = record_snapshot(sources, NOW, path)
    assert get_snapshot_times(history_df) == [
        "06-14 10:00",
        "06-15 09:00",
        "06-15 10:00",
        "06-15 10:15",
    ]
    assert previous_day_files and previous_day_files <= list_data_files(path)


def test_rerun_ignores_uncommitted_files_from_killed_run(spark, sources, stored):
    path = stored("06-15 09:00")
    task_output_dir = (
        f"{path}/_temporary/0/task_201806151005_0001_m_000000/snapshot_day=2018-06-15"
    )
    make_df(spark, HISTORY_SCHEMA, [history_row("06-15 10:00")]).write.parquet(
        task_output_dir
    )
    assert get_snapshot_times(record_snapshot(sources, NOW, path)) == [
        "06-15 09:00",
        "06-15 10:00",
    ]


def test_run_raises_if_premium_table_overwrite_was_interrupted(
    sources, stored, tmp_path
):
    (tmp_path / "premiums").mkdir()
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        record_snapshot(sources, NOW, stored("06-15 09:00"), str(tmp_path / "premiums"))


def test_rerun_with_empty_input_clears_its_snapshot(spark, sources, stored):
    path = stored("06-14 10:00", "06-15 10:00")
    assert get_snapshot_times(record_snapshot(make_sources(spark), NOW, path)) == [
        "06-14 10:00"
    ]
    assert get_snapshot_times(record_snapshot(sources, NOW, path)) == [
        "06-14 10:00",
        "06-15 10:00",
    ]


@pytest.mark.parametrize(
    "moment", ["06-15 06:59", "06-15 18:00", "06-16 10:00", "2030-01-05"]
)
def test_skips_write_outside_office_hours(sources, tmp_path, moment):
    assert record_snapshot(sources, at(moment), str(tmp_path)).collect() == []
    assert not any(tmp_path.iterdir())


def test_run_after_calendar_end_raises_before_writing(sources, stored):
    path = stored("06-14 10:00")
    files_before = list_data_files(path)
    with pytest.raises(NoCurrentPeriodError):
        record_snapshot(sources, at("07-20 10:00"), path, policy=Rollover.PER_PERIOD)
    assert list_data_files(path) == files_before


@pytest.mark.parametrize(
    ("policy", "newest", "run", "survives"),
    [
        (Rollover.LITERAL, "06-20 17:00", "06-21 07:00", True),
        (Rollover.LITERAL, "06-20 23:00", "06-15 10:00", True),
        (Rollover.LITERAL, "06-21 00:00", "06-15 10:00", False),
        (Rollover.LITERAL, "12-31 00:00", "07-19 10:00", True),
        (Rollover.PER_PERIOD, "05-21 07:00", "06-20 17:00", True),
        (Rollover.PER_PERIOD, "06-20 17:00", "06-21 07:00", False),
    ],
)
def test_rollover(sources, stored, configure, policy, newest, run, survives):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    history_df = record_snapshot(sources, at(run), stored(newest), policy=policy)
    assert get_snapshot_times(history_df) == sorted(
        [newest, run] if survives else [run]
    )


def test_closing_day_resumed_after_stop_and_failure_matches_uninterrupted_run(
    sources, tmp_path, monkeypatch
):
    baseline, interrupted = (
        closing_day.DayOutputs.under(str(tmp_path / name)) for name in ("calm", "rough")
    )
    expected = closing_day.run_closing_day(sources, TODAY, baseline)
    assert get_snapshot_times(expected["volume_series"]) == [
        f"06-15 {hour:02}:00" for hour in range(7, 18)
    ]

    assert (
        closing_day.run_closing_day(sources, TODAY, interrupted, stop_after=time(9, 30))
        == {}
    )
    premium_files = list_data_files(interrupted.premiums)
    recorded_hours = []

    def record_then_fail_once(run_sources, run_time, *args):
        record_snapshot(run_sources, run_time, *args)
        recorded_hours.append(run_time.hour)
        if recorded_hours == [9, 10, 11]:
            raise ConnectionError

    monkeypatch.setattr(closing_day, "record_snapshot", record_then_fail_once)
    with pytest.raises(ConnectionError):
        closing_day.run_closing_day(sources, TODAY, interrupted)
    resumed = closing_day.run_closing_day(sources, TODAY, interrupted)

    assert recorded_hours == [9, 10, 11, *range(11, 18)]
    assert list_data_files(interrupted.premiums) == premium_files
    assert_same_rows(stack_panels(resumed), stack_panels(expected))


def test_closing_day_rereads_proposals_for_each_run(spark, tmp_path, monkeypatch):
    def write_proposals(count):
        rows = [proposal(f"P{i}") for i in range(count)]
        return write_tables(tmp_path, closing_calendar=CALENDAR_ROWS, proposals=rows)

    def record_then_update_proposals(run_sources, run_time, *args):
        record_snapshot(run_sources, run_time, *args)
        write_proposals(run_time.hour)

    monkeypatch.setattr(closing_day, "record_snapshot", record_then_update_proposals)
    outputs = closing_day.DayOutputs.under(f"{tmp_path}/day")
    closing_day.run_closing_day(
        Sources.in_folder(spark, write_proposals(1)), TODAY, outputs, time(9, 30)
    )
    assert values(HistoryStore(spark, outputs.history).read(), "proposal_count") == [
        1,
        7,
        8,
    ]


def test_closing_day_samples_hot_keys_once_and_salts_them_in_every_run(
    spark, as_if_large, tmp_path, monkeypatch
):
    rows = [proposal("A")] * 6 + [
        proposal(None),
        proposal(""),
        proposal("B"),
        proposal("B"),
    ]
    sources = make_sources(
        spark,
        proposals=rows,
        contract_links=[("A", "K")],
        nonlife_ledger=[make_posting("K")],
    )
    original_hot_keys = joins.hot_keys
    sampled_columns = []
    salted_keys = []

    def spy_hot_keys(df, key):
        sampled_columns.append(key)
        return original_hot_keys(df, key)

    def spy_salted_join(left, right, key, how, hot):
        salted_keys.append(list(hot))
        return joins.salted_join(left, right, key, how, hot)

    monkeypatch.setattr(joins, "hot_keys", spy_hot_keys)
    monkeypatch.setattr(extracts, "hot_keys", spy_hot_keys, raising=False)
    monkeypatch.setattr(extracts, "salted_join", spy_salted_join, raising=False)
    outputs = closing_day.DayOutputs.under(str(tmp_path))
    closing_day.run_closing_day(sources, TODAY, outputs, time(8, 30))
    assert_same_rows(
        HistoryStore(spark, outputs.history)
        .read()
        .select("premium_flag", "proposal_count"),
        [("I", 6), ("N", 4)] * 2,
    )
    assert sampled_columns.count("proposal_id") == 1 and salted_keys == [["A"], ["A"]]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [history_row("06-14 09:00", 3), history_row("06-14 10:00", product="")],
        [
            *(
                history_row("06-14 09:00", 2, status=status)
                for status in ("", None, "Open", "Open")
            ),
            history_row("06-14 09:00", 5, group=None, product="ONLY HIDDEN"),
            history_row("06-13 09:00", None),
            history_row(None, 7),
        ],
    ],
)
def test_closing_day_publishes_with_single_history_scan(
    spark, sources, tmp_path, monkeypatch, rows
):
    history_df = make_df(spark, HISTORY_SCHEMA, rows)
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        HistoryStore, "read", lambda _: with_read_counter(history_df, rows_read)
    )
    outputs = closing_day.DayOutputs.under(str(tmp_path))
    published = closing_day.run_closing_day(
        sources, TODAY, outputs, triggers=[time(6, 30)]
    )
    expected = {**panels(history_df), "choices": dimension_values(history_df)}
    assert_same_rows(stack_with_choices(published), stack_with_choices(expected))
    assert rows_read.value == len(rows)
