"""Tests that streaming results do not depend on micro-batch boundaries, arrival order or restarts."""

import os
import time
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from periodburn.plans.premium_refresh import rebuild_first_premiums
from periodburn.queries import streams
from periodburn.sources.inputs import Sources
from periodburn.sources.schemas import INPUT_SCHEMAS
from periodburn.streaming.counters import HourlyFlow, LiveDashboard
from periodburn.streaming.job import ROCKSDB_STATE_STORE_CONFIG
from periodburn.streaming.polls import PolledHistory, StalledProposals
from periodburn.streaming.premiums import (
    DistinctPayments,
    LifeFirstPremiums,
    NonlifeFirstPremiums,
)
from tests import odd_tables
from tests.building import (
    CALENDAR_ROWS,
    TODAY,
    allocation,
    make_arrow_table,
    at,
    list_data_files,
    day,
    make_sources,
    payment,
    make_poll,
    make_posting,
    values,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows

JOBS = {
    PolledHistory: (["proposal_polls"], streams.STREAM_HISTORY_SQL),
    StalledProposals: (["proposal_polls"], streams.STREAM_STALLED_PROPOSALS_SQL),
    NonlifeFirstPremiums: (["nonlife_ledger"], streams.STREAM_FIRST_PREMIUM_SQL),
    LifeFirstPremiums: (
        ["life_payments", "life_allocations"],
        streams.STREAM_LIFE_MATCHING_SQL,
    ),
    DistinctPayments: (["life_payments"], streams.STREAM_DISTINCT_PAYMENTS_SQL),
    LiveDashboard: (["snapshot_history"], streams.STREAM_DASHBOARD_SQL),
    HourlyFlow: (["proposals"], streams.STREAM_HOURLY_FLOW_SQL),
}


def create_job(job_type, sources, base_dir, **options):
    if job_type is PolledHistory:
        rebuild_first_premiums(sources, TODAY, f"{base_dir}/premiums")
        options.update(
            calendar_table=sources.tables["closing_calendar"],
            premium_table=f"{base_dir}/premiums",
        )
    return job_type(sources.spark, f"{base_dir}/landing", f"{base_dir}/job", **options)


def write_landing_file(job, table, rows, days_old=0):
    table_dir = f"{job.landing}/{table}"
    os.makedirs(table_dir, exist_ok=True)
    path = f"{table_dir}/{len(os.listdir(table_dir))}.parquet"
    pq.write_table(make_arrow_table(INPUT_SCHEMAS[table], rows), path)
    mtime = time.time() - days_old * 86_400
    os.utime(path, (mtime, mtime))


def ingest_and_read(job, table, *rows):
    write_landing_file(job, table, rows)
    job.catch_up()
    return job.read()


@pytest.mark.parametrize("job_type", JOBS)
def test_out_of_order_input_and_replayed_batch_match_batch_query(
    spark, odd_dir, tmp_path, monkeypatch, job_type
):
    tables, sql = JOBS[job_type]
    job = create_job(
        job_type, Sources.in_folder(spark, odd_dir), tmp_path, files_per_batch=1
    )
    assert job.read().collect() == []
    for table in tables:
        rows = odd_tables.generate_tables(seed=1)[table]
        Random(7).shuffle(rows)
        for file_index in range(3):
            write_landing_file(job, table, rows[file_index::3])

    original_apply, applied_batch_ids = job.apply, []

    def apply_then_fail_once(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise ConnectionError("stopped before saving progress")

    monkeypatch.setattr(job, "apply", apply_then_fail_once)
    with pytest.raises(StreamingQueryException, match="stopped before saving progress"):
        job.catch_up()
    job.catch_up()
    assert applied_batch_ids == [0, 1, 1, 2] and job.read().count() > 0
    assert_matches_sql(job.read(), sql, odd_dir)


def test_late_files_and_newer_polls_update_stored_snapshot(spark, tmp_path):
    job = create_job(PolledHistory, make_sources(spark), tmp_path)

    def ingest_and_get_vintage_counts(*rows):
        history_df = ingest_and_read(job, "proposal_polls", *rows)
        return dict(history_df.select("arrival_vintage", "proposal_count").collect())

    may_arrival_poll = make_poll(1, "06-14 10:05", "A", arrived="2018-05-02")
    assert ingest_and_get_vintage_counts(
        may_arrival_poll, make_poll(2, "06-14 18:00", "A")
    ) == {"Aktualis": 1}
    closed_poll = make_poll(3, "06-14 10:05", "B", closed="2018-06-02")
    assert ingest_and_get_vintage_counts(may_arrival_poll, closed_poll) == {
        "Korabbi": 1,
        "Aktualis": 1,
    }
    assert (
        ingest_and_get_vintage_counts(
            make_poll(4, "06-14 10:55", "out of scope", arrived="2018-06-09")
        )
        == {}
    )


def test_late_rows_add_and_remove_stalled_proposals(spark, tmp_path):
    job = create_job(StalledProposals, make_sources(spark), tmp_path)

    def ingest_and_get_stalled(*rows):
        return values(ingest_and_read(job, "proposal_polls", *rows), "proposal_id")

    week_ago = "06-08 09:00"
    midweek = "06-12 09:00"
    now = "06-15 09:00"
    assert ingest_and_get_stalled(
        make_poll(1, week_ago, "A"), make_poll(2, now, "A"), make_poll(3, now, "B")
    ) == ["A"]
    assert ingest_and_get_stalled(
        make_poll(4, midweek, "A", status="moved"), make_poll(5, week_ago, "B")
    ) == ["B"]
    assert ingest_and_get_stalled(
        make_poll(6, midweek, "A"), make_poll(0, now, "B", status="outdated")
    ) == ["A", "B"]
    assert ingest_and_get_stalled(make_poll(7, "06-15 10:00", "A")) == ["A"]
    assert ingest_and_get_stalled(make_poll(8, "06-15 11:00", None)) == []


def test_allocation_joins_late_payment_and_reflects_corrections(spark, tmp_path):
    job = create_job(LifeFirstPremiums, make_sources(spark), tmp_path)
    write_landing_file(
        job,
        "life_allocations",
        [allocation(1, "A"), allocation(1, "B", currency="EUR")],
    )
    assert (
        ingest_and_read(job, "life_payments", payment(1, kind="topup")).collect() == []
    )
    assert values(
        ingest_and_read(job, "life_payments", payment(1)), "first_paid_at"
    ) == [at("06-05")]
    assert_same_rows(
        ingest_and_read(job, "life_payments", payment(1, "2007-01-01", "06-30")),
        [("A", at("2007-01-01"), at("06-06"), at("06-07"), 1)],
    )
    assert values(
        ingest_and_read(job, "life_allocations", allocation(1, "C")), "proposal_id"
    ) == ["A", "C"]


def test_running_job_ingests_file_with_old_modification_time(spark, tmp_path):
    job = create_job(NonlifeFirstPremiums, make_sources(spark), tmp_path)
    ingest_and_read(job, "nonlife_ledger", make_posting("K"))
    write_landing_file(job, "nonlife_ledger", [make_posting("K")], days_old=400)
    query = job.start(every="1 second")
    try:
        assert all(
            spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONFIG
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "posting_count") == [2]


def life_rows(keys, when):
    return {
        "life_payments": [payment(key, paid=when) for key in keys],
        "life_allocations": [allocation(key, f"P{key}") for key in keys],
    }


@pytest.mark.parametrize(
    ("job_type", "rows_of"),
    [
        (
            NonlifeFirstPremiums,
            lambda keys, when: {
                "nonlife_ledger": [make_posting(f"K{n}", when) for n in keys]
            },
        ),
        (LifeFirstPremiums, life_rows),
        (
            StalledProposals,
            lambda keys, when: {
                "proposal_polls": [make_poll(n, when, f"P{n}") for n in keys]
            },
        ),
    ],
)
def test_small_late_batch_does_not_reread_input_or_rewrite_state(
    spark, tmp_path, job_type, rows_of
):
    job = create_job(job_type, make_sources(spark), tmp_path)

    def ingest_and_count_rows_per_file(keys, when):
        for table, rows in rows_of(keys, when).items():
            write_landing_file(job, table, rows * 3)
        job.catch_up()
        row_counts = {
            path: pq.read_metadata(path).num_rows
            for path in list_data_files(job.folder)
        }
        return {path: count for path, count in row_counts.items() if count}

    counts_before = ingest_and_count_rows_per_file(range(2000), "06-12")
    for landing_file in tmp_path.glob("landing/*/*.parquet"):
        landing_file.write_text("Made up for the test: no longer readable as Parquet.")
    counts_after = ingest_and_count_rows_per_file(range(0, 2000, 50), "06-11")
    assert counts_before.items() <= counts_after.items()
    assert 40 <= sum(counts_after.values()) - sum(counts_before.values()) <= 3 * 40


def test_running_history_stream_picks_up_new_calendar_row(spark, tmp_path):
    sources = Sources.in_folder(
        spark, write_tables(tmp_path, closing_calendar=CALENDAR_ROWS)
    )
    job = create_job(PolledHistory, sources, tmp_path)
    write_landing_file(job, "proposal_polls", [make_poll(1, "06-14 10:05", "A")])
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        write_tables(
            tmp_path,
            closing_calendar=[
                *CALENDAR_ROWS,
                (day("08-01"), day("08-10"), day("08-21")),
            ],
        )
        late_file = tmp_path / "late.parquet"
        pq.write_table(
            make_arrow_table(
                INPUT_SCHEMAS["proposal_polls"], [make_poll(2, "07-23 10:05", "A")]
            ),
            late_file,
        )
        late_file.rename(f"{job.landing}/proposal_polls/late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "snapshot_at") == [at("06-14 10:00"), at("07-23 10:00")]
