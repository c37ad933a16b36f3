"""End-to-end tests that run the jobs through the CLI, as a scheduler would."""

import json
import shutil

import pytest

from periodburn import cli
from periodburn.queries import backlog, closing, polls, premiums, streams
from periodburn.sources.history_csv import read_exported_csv
from periodburn.sources.inputs import Sources
from periodburn.sources.tables import SchemaMismatchError
from tests.building import at, history_row, values, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(spark, small_dir, tmp_path):
    def run_command(command: str) -> None:
        placeholders = {
            "out": tmp_path,
            "sources": f"--sources {small_dir}",
            "at": "--at 2018-06-15T10:30",
        }
        cli.main(command.format(**placeholders).split())

    return run_command


@pytest.fixture
def result(spark, tmp_path):
    return lambda name: spark.read.parquet(
        f"{tmp_path}/{name}", recursiveFileLookup=True
    )


def test_pipeline_from_sources_to_dashboard(spark, small_dir, tmp_path, run, result):
    run("load-sources {sources} --target {out}/in")
    run("refresh-premiums --sources {out}/in {at} --target {out}/premiums")
    run(
        "record-snapshot --sources {out}/in {at} --premiums {out}/premiums --history {out}/history"
    )
    assert_matches_sql(result("history"), closing.SNAPSHOT_AGGREGATE_SQL, small_dir)
    run(
        "status-extract {sources} {at} --premiums {out}/premiums --target {out}/extract"
    )
    assert_matches_sql(result("extract"), closing.STATUS_EXTRACT_SQL, small_dir)

    run("export-history --history {out}/history --csv {out}/csv")
    run(
        "merge-history --csv {out}/csv --history {out}/restored --quarantine {out}/rejected"
    )
    run("compact-history --history {out}/restored --target {out}/restored")
    assert_same_rows(read_exported_csv(spark, f"{tmp_path}/csv"), result("history"))
    assert_same_rows(result("restored"), result("history"))

    run("dashboard --history {out}/history --products ELET --target {out}/a")
    run(
        "dashboard-from-csv --csv {out}/csv --products ELET --target {out}/b --quarantine {out}/q"
    )
    assert result("a/volume").first().volume > 0
    assert_same_rows(result("a/pending"), result("b/pending"))


@pytest.mark.parametrize(
    ("command", "sql"),
    [
        ("detail-report {at} --since 2018-01-01", closing.PROPOSAL_DETAIL_SQL),
        ("backfill-backlog {at} --since 2018-01-01", backlog.BACKLOG_BACKFILL_SQL),
        ("query closing_scope {at}", closing.CLOSING_SCOPE_SQL),
    ],
    ids=["detail-report", "backfill-backlog", "query"],
)
def test_job_output_matches_reference_sql(small_dir, run, result, command, sql):
    run(command + " {sources} --target {out}/table")
    assert_matches_sql(result("table"), sql, small_dir)


def test_stream_history_reads_premiums_from_merged_table(
    small_dir, tmp_path, run, result
):
    (tmp_path / "proposal_polls").mkdir()
    shutil.copy(f"{small_dir}/proposal_polls.parquet", tmp_path / "proposal_polls")
    run("merge-premiums {sources} {at} --target {out}/premiums --load first")
    run(
        "stream-history {sources} --premiums {out}/premiums --landing {out} --target {out}/job"
    )
    assert_matches_sql(result("job/table"), streams.STREAM_HISTORY_SQL, small_dir)


def test_saved_models_score_every_open_proposal(spark, small_dir, run, result):
    run("train-models {sources} {at} --models {out}/models")
    run("score-proposals {sources} --models {out}/models --target {out}/table")
    scored_df = result("table").filter(
        "miss_probability BETWEEN 0 AND 1 AND predicted_days >= 0"
    )
    open_df = Sources.in_folder(spark, small_dir).proposals.filter("closed_at IS NULL")
    assert_same_rows(scored_df.select(open_df.columns), open_df)


def test_calendar_impact_is_empty_only_for_unchanged_calendar(
    small_dir, odd_dir, run, result
):
    for data_dir in (small_dir, odd_dir):
        corrected_option = f"--corrected {data_dir}/closing_calendar.parquet"
        run("calendar-impact {sources} --target {out}/table " + corrected_option)
        assert result("table").isEmpty() == (data_dir == small_dir)


def test_table_option_reads_source_from_catalog(spark, small_dir, run, result):
    Sources.in_folder(spark, small_dir).links.createOrReplaceTempView("links_elsewhere")
    run(
        "refresh-premiums {sources} {at} --table contract_links=links_elsewhere --target {out}/table"
    )
    assert_matches_sql(result("table"), premiums.FIRST_PAID_PREMIUM_SQL, small_dir)


def test_stream_processes_available_landing_files(small_dir, tmp_path, run, result):
    (tmp_path / "life_payments").mkdir()
    shutil.copy(f"{small_dir}/life_payments.parquet", tmp_path / "life_payments")
    run("stream distinct-payments --landing {out} --target {out}/job")
    assert_matches_sql(
        result("job/table"), streams.STREAM_DISTINCT_PAYMENTS_SQL, small_dir
    )


def test_append_export_is_idempotent_and_round_trips(tmp_path, run, result):
    rows = [
        history_row("06-14 10:00", status=text)
        for text in ("plain", 'a "quoted", word', "two\nlines")
    ]
    for stored_rows in (rows, rows, [*rows, history_row("06-14 11:00", 5)]):
        write_tables(tmp_path, snapshot_history=stored_rows)
        run(
            "export-history --history {out}/snapshot_history.parquet --csv {out}/csv --append"
        )
    run("merge-history --csv {out}/csv --history {out}/restored --quarantine {out}/q")
    assert_same_rows(result("restored"), stored_rows)
    run("dashboard-from-csv --csv {out}/csv --target {out}/panels --quarantine {out}/q")
    assert values(result("panels/volume_series"), "proposal_count") == [3, 5]
    assert_same_rows(
        result("panels/choices"), [("product_group", "ELET"), ("channel", "Halozat")]
    )


@pytest.mark.parametrize(
    "command",
    [
        "dashboard --history {out}/snapshot_history.parquet",
        "query dashboard_kpis --sources {out}",
    ],
)
def test_dashboard_raises_on_missing_column(spark, small_dir, tmp_path, run, command):
    history_df = Sources.in_folder(spark, small_dir).history
    history_df.drop("status_group").write.parquet(
        f"{tmp_path}/snapshot_history.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="status_group is missing"):
        run(command + " --target {out}/panels")


@pytest.mark.parametrize("option", ["{at}", "--products ELET"])
def test_query_rejects_unsupported_option(run, capsys, option):
    with pytest.raises(SystemExit):
        run("query closing_day_run {sources} --target {out}/table " + option)
    assert "closing_day_run takes no" in capsys.readouterr().err


def test_run_day_does_not_backfill_skipped_hours(run, result):
    for hour in ("09", "11"):
        run(f"run-day {{sources}} --at 2018-06-15T{hour}:10 --target {{out}}/day")
    timestamps = values(result("day/dashboard/volume_series"), "snapshot_at")
    assert timestamps == [at("06-15 09:00"), at("06-15 11:00")]
