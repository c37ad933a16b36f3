"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from periodburn.operators.dashboard import Selection
from periodburn.operators.proposals import find_period_changes
from periodburn.plans import (
    closing_day,
    csv_loop,
    dashboard_refresh,
    history_upkeep,
    ingest,
    model_training,
    premium_refresh,
    reports,
    snapshot_run,
)
from periodburn.queries.catalog import all_queries
from periodburn.session import get_or_create_session
from periodburn.sources import history_csv
from periodburn.sources.folders import scratch_space
from periodburn.sources.inputs import Sources
from periodburn.sources.jdbc import Database
from periodburn.sources.schemas import HISTORY_SCHEMA
from periodburn.sources.tables import read_validated_table, replace_table
from periodburn.streaming.counters import HourlyFlow, LiveDashboard
from periodburn.streaming.polls import PolledHistory, StalledProposals
from periodburn.streaming.premiums import (
    DistinctPayments,
    LifeFirstPremiums,
    NonlifeFirstPremiums,
)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

STREAMS = {
    "nonlife-premiums": NonlifeFirstPremiums,
    "life-premiums": LifeFirstPremiums,
    "distinct-payments": DistinctPayments,
    "stalled-proposals": StalledProposals,
    "dashboard": LiveDashboard,
    "hourly-flow": HourlyFlow,
}

OPTIONS = {
    "--sources": dict(
        required=True, help="folder that holds <table>.parquet for each input"
    ),
    "--table": dict(
        action="append", metavar="NAME=LOCATION", help="take one input from elsewhere"
    ),
    "--at": dict(type=datetime.fromisoformat, help="wall-clock run time; default: now"),
    "--since": dict(type=date.fromisoformat, required=True, help="first day to cover"),
    "--target": dict(required=True, help="where the result goes"),
    "--history": dict(required=True, help="folder of the snapshot history"),
    "--premiums": dict(required=True, help="the first-premium table of the daily job"),
    "--quarantine": dict(required=True, help="where rejected rows go"),
    "--csv": dict(required=True, help="folder of comma-separated history files"),
    "--corrected": dict(required=True, help="the corrected calendar table"),
    "--models": dict(required=True, help="folder of the saved models"),
    "--load": dict(
        required=True, help="name of this load; use the same one to repeat it"
    ),
    "--keep-schema": dict(action="store_true", help="refill an existing catalog table"),
    "--append": dict(
        action="store_true", help="add only the stamps that the files lack"
    ),
    "--rollover": dict(
        choices=[policy.value for policy in snapshot_run.Rollover], default="literal"
    ),
    "--products": dict(nargs="*", help="default: all"),
    "--channels": dict(nargs="*", help="default: all"),
    "--connection": dict(
        type=Path, required=True, help="JSON file with url and JDBC properties"
    ),
    "--connections": dict(type=int, default=4, help="parallel database connections"),
    "--landing": dict(
        required=True, help="folder with one subfolder of files per input table"
    ),
    "--every": dict(
        help="keep running at this interval, such as '5 minutes'; default: run once"
    ),
    "--files-per-batch": dict(type=int, help="default: all that have landed"),
    "stream": dict(choices=STREAMS),
    "query": dict(choices=all_queries(), metavar="query", help="one of: %(choices)s"),
}
INPUT_OPTIONS = ("--sources", "--table")

_commands: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name, with the given options."""

    def register(handler: Command) -> Command:
        _commands[handler] = options
        return handler

    return register


@command(*INPUT_OPTIONS, "--target")
def load_sources(spark: SparkSession, options: Options) -> None:
    """Validate and write the six source tables, along with a column profile."""
    profile_df = ingest.load_sources(_build_sources(spark, options), options.target)
    replace_table(profile_df, f"{options.target}/profile.parquet")


@command("--connection", "--connections", "--at", "--target")
def fetch_proposals(spark: SparkSession, options: Options) -> None:
    """Fetch recent proposals from a relational database over JDBC."""
    properties = json.loads(options.connection.read_text())
    database = Database(properties.pop("url"), properties)
    proposals_df = ingest.fetch_recent_proposals(
        spark, database, options.at.date(), options.connections
    )
    replace_table(proposals_df, options.target)


@command(*INPUT_OPTIONS, "--target", "--quarantine")
def screen_proposals(spark: SparkSession, options: Options) -> None:
    """Split the proposals into a clean table and a quarantine table."""
    ingest.screen_proposals(
        _build_sources(spark, options), options.target, options.quarantine
    )


@command(*INPUT_OPTIONS, "--target", "--quarantine", "--load")
def upsert_states(spark: SparkSession, options: Options) -> None:
    """Upsert a batch of polled rows into the table of latest proposal states."""
    polls_df = _build_sources(spark, options).polls
    ingest.upsert_proposal_states(
        polls_df, options.target, options.quarantine, options.load
    )


@command(*INPUT_OPTIONS, "--at", "--target", "--keep-schema")
def refresh_premiums(spark: SparkSession, options: Options) -> None:
    """Daily: rebuild the table of first premium dates."""
    sources = _build_sources(spark, options)
    run_date = options.at.date()
    if options.keep_schema:
        premium_refresh.reload_first_premiums(sources, run_date, options.target)
    else:
        premium_refresh.rebuild_first_premiums(sources, run_date, options.target)


@command(*INPUT_OPTIONS, "--at", "--target", "--load")
def merge_premiums(spark: SparkSession, options: Options) -> None:
    """Merge new ledger rows, passed with --table, into a table of first premium dates."""
    sources = _build_sources(spark, options)
    premium_refresh.merge_first_premiums(
        sources, sources.ledgers, options.at.date(), options.target, options.load
    )


@command(*INPUT_OPTIONS, "--at", "--premiums", "--target")
def status_extract(spark: SparkSession, options: Options) -> None:
    """Write the proposals in the current closing period."""
    status_df = snapshot_run.extract_status(
        _build_sources(spark, options), options.at, options.premiums
    )
    replace_table(status_df, options.target)


@command(*INPUT_OPTIONS, "--at", "--since", "--target")
def detail_report(spark: SparkSession, options: Options) -> None:
    """Write the detail report, with premium dates by contract."""
    sources = _build_sources(spark, options)
    reports.build_detail_report(
        sources, options.at.date(), options.since, options.target
    )


@command(*INPUT_OPTIONS, "--at", "--premiums", "--history", "--rollover")
def record_snapshot(spark: SparkSession, options: Options) -> None:
    """Hourly: add a snapshot of the current closing period to the history."""
    policy = snapshot_run.Rollover(options.rollover)
    sources = _build_sources(spark, options)
    snapshot_run.record_snapshot(
        sources, options.at, options.history, options.premiums, policy
    )


@command("--history", "--products", "--channels", "--target")
def dashboard(spark: SparkSession, options: Options) -> None:
    """Publish the dashboard tables and filter options from the stored history."""
    selection = Selection(options.products, options.channels)
    dashboard_refresh.refresh_dashboard(
        spark, options.history, options.target, selection
    )


@command("--csv", "--products", "--channels", "--target", "--quarantine")
def dashboard_from_csv(spark: SparkSession, options: Options) -> None:
    """Publish the dashboard tables and filter options from CSV history files."""
    selection = Selection(options.products, options.channels)
    dashboard_refresh.refresh_dashboard_from_csv(
        spark, options.csv, options.target, options.quarantine, selection
    )


@command(*INPUT_OPTIONS, "--at", "--target", "--rollover")
def run_day(spark: SparkSession, options: Options) -> None:
    """Hourly: build the day's premiums if missing, write this hour's snapshot and publish the dashboard."""
    outputs = closing_day.DayOutputs.under(options.target)
    sources = _build_sources(spark, options)
    policy = snapshot_run.Rollover(options.rollover)
    run_date = options.at.date()
    triggers = [options.at.time()]
    closing_day.run_closing_day(
        sources, run_date, outputs, policy=policy, triggers=triggers
    )


@command(
    *INPUT_OPTIONS, "--at", "--premiums", "--history", "--csv", "--target", "--rollover"
)
def run_csv_loop(spark: SparkSession, options: Options) -> None:
    """Hourly: write a snapshot, append it to the CSV files and publish the dashboard from them."""
    sources = _build_sources(spark, options)
    policy = snapshot_run.Rollover(options.rollover)
    paths = options.history, options.csv, options.target, options.premiums
    csv_loop.run_csv_loop(sources, options.at, *paths, policy)


@command(*INPUT_OPTIONS, "--at", "--since", "--target")
def backfill_backlog(spark: SparkSession, options: Options) -> None:
    """Backfill the daily backlog through the day before the run date."""
    end_date = options.at.date() - timedelta(days=1)
    reports.backfill_backlog(
        _build_sources(spark, options), options.since, end_date, options.target
    )


@command(*INPUT_OPTIONS, "--corrected", "--target")
def calendar_impact(spark: SparkSession, options: Options) -> None:
    """List the proposals whose period changes under a corrected calendar."""
    sources = _build_sources(spark, options)
    corrected = Sources(spark, {"closing_calendar": options.corrected})
    replace_table(
        find_period_changes(sources.proposals, sources.calendar, corrected.calendar),
        options.target,
    )


@command(*INPUT_OPTIONS, "--at", "--models")
def train_models(spark: SparkSession, options: Options) -> None:
    """Train, evaluate and save the missed-period and days-to-close models."""
    sources = _build_sources(spark, options)
    model_training.train_miss_model(
        sources, options.at.date(), f"{options.models}/miss"
    )
    model_training.train_days_model(sources, options.at, f"{options.models}/days")


@command(*INPUT_OPTIONS, "--models", "--target")
def score_proposals(spark: SparkSession, options: Options) -> None:
    """Score the open proposals with the saved models."""
    model_paths = f"{options.models}/miss", f"{options.models}/days"
    replace_table(
        model_training.score_open_proposals(
            _build_sources(spark, options), *model_paths
        ),
        options.target,
    )


@command(*INPUT_OPTIONS, "--history")
def import_history(spark: SparkSession, options: Options) -> None:
    """Initialize the stored history from the snapshot_history input table."""
    history_upkeep.import_history(
        _build_sources(spark, options).history, options.history
    )


@command("--csv", "--history", "--quarantine")
def merge_history(spark: SparkSession, options: Options) -> None:
    """Merge in archived or exported snapshots that are missing from the stored history."""
    snapshots_df = history_upkeep.read_history_files(
        spark, options.csv, options.quarantine
    )
    history_upkeep.merge_snapshots(snapshots_df, options.history)


@command("--history", "--target")
def compact_history(spark: SparkSession, options: Options) -> None:
    """Downsample the history to one snapshot per day; the target may be the history itself."""
    history_upkeep.compact_history(spark, options.history, options.target)


@command("--history", "--csv", "--append")
def export_history(spark: SparkSession, options: Options) -> None:
    """Export the history as CSV files."""
    history_df = read_validated_table(spark, options.history, HISTORY_SCHEMA)
    export_fn = (
        history_upkeep.export_missing_snapshots
        if options.append
        else history_csv.write_history_csv
    )
    export_fn(history_df, options.csv)


@command(
    *INPUT_OPTIONS,
    "--premiums",
    "--landing",
    "--target",
    "--every",
    "--files-per-batch",
)
def stream_history(spark: SparkSession, options: Options) -> None:
    """Incrementally update a snapshot history as poll files arrive."""
    calendar = _build_sources(spark, options).tables["closing_calendar"]
    job = PolledHistory(
        spark,
        options.landing,
        options.target,
        calendar,
        options.premiums,
        options.files_per_batch,
    )
    job.start(options.every).awaitTermination()


@command("stream", "--landing", "--target", "--every", "--files-per-batch")
def stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job by name (for the snapshot history, use stream-history)."""
    job = STREAMS[options.stream](
        spark, options.landing, options.target, options.files_per_batch
    )
    job.start(options.every).awaitTermination()


@command("query", "--sources", "--at", "--products", "--channels", "--target")
def query(spark: SparkSession, options: Options) -> None:
    """Write the result of a predefined query. Fails if given a run time or filter it does not support."""
    query_fn = all_queries()[options.query].run
    available_args = {
        "at": options.at,
        "selection": Selection(options.products, options.channels),
    }
    kwargs = {
        name: available_args[name]
        for name in inspect.signature(query_fn).parameters
        if name in available_args
    }
    if options.given_at and "at" not in kwargs:
        options.refuse(f"{options.query} takes no --at")
    if available_args["selection"] != Selection() and "selection" not in kwargs:
        options.refuse(f"{options.query} takes no --products or --channels")
    replace_table(query_fn(spark, options.sources, **kwargs), options.target)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="periodburn", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for handler, option_names in _commands.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in option_names:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(run=handler, at=None, refuse=subparser.error)
    options = parser.parse_args(argv)
    options.given_at, options.at = options.at, options.at or datetime.now()
    spark = get_or_create_session(f"periodburn {options.job}")
    with scratch_space(spark):
        options.run(spark, options)


def _build_sources(spark: SparkSession, options: Options) -> Sources:
    table_overrides = dict(table.split("=", 1) for table in options.table or ())
    return Sources.in_folder(spark, options.sources, **table_overrides)
