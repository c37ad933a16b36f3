"""Derive proposal status history from repeated polls of the proposal table.

Rows are first deduplicated to one observation per proposal and poll, using map-side aggregation.
Each proposal's window partition therefore holds one row per poll, however often its ID repeats.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from periodburn.functions.labels import fold_ascii, is_processed
from periodburn.functions.times import hour_start, in_office_hours, parse_wall_clock
from periodburn.operators.proposals import normalize_labels
from periodburn.sources.schemas import PROPOSALS_SCHEMA


def with_parsed_times(polls: DataFrame) -> DataFrame:
    """Add ``arrived_at`` and ``closed_at``, null where the source text is missing or unparseable."""
    return polls.withColumns(
        {
            "arrived_at": parse_wall_clock("arrived_text"),
            "closed_at": parse_wall_clock("closed_text"),
        }
    )


def filter_office_hour_polls(polls: DataFrame) -> DataFrame:
    """Keep rows polled in office hours and add ``snapshot_at``, the poll time truncated to the hour."""
    office_hour_polls = polls.filter(in_office_hours("polled_at"))
    return office_hour_polls.withColumn("snapshot_at", hour_start("polled_at"))


def parse_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate office-hour rows, parse their timestamps and flag parse failures."""
    key_columns = ["poll_row_id", "snapshot_at", "proposal_id"]
    deduplicated = (
        filter_office_hour_polls(polls)
        .select(*key_columns, "arrived_text", "closed_text")
        .distinct()
    )
    parse_failed = (
        "(arrived_text IS NOT NULL AND arrived_at IS NULL)"
        " OR (closed_text IS NOT NULL AND closed_at IS NULL) AS unreadable"
    )
    return with_parsed_times(deduplicated).selectExpr(
        *key_columns, "arrived_at", "closed_at", parse_failed
    )


def observations(polls: DataFrame) -> DataFrame:
    """Return each proposal's status per poll, taken from the row with the highest ``poll_row_id``.

    Rows with a null ID collapse to one observation per poll, as evidence that the poll took place.
    """
    last_row = F.max(struct("poll_row_id", "status_group", "status")).alias("last_row")
    deduplicated = polls.groupBy("proposal_id", "polled_at").agg(last_row)
    return deduplicated.select("proposal_id", "polled_at", "last_row.*")


def status_transitions(polls: DataFrame) -> DataFrame:
    """Count status transitions between a proposal's consecutive observations, including self-transitions."""
    window = _proposal_poll_window()
    transitions = observations(polls.filter("proposal_id IS NOT NULL")).select(
        lag("polled_at").over(window).alias("seen_before"),
        lag("status_group").over(window).alias("from_group"),
        lag("status").over(window).alias("from_status"),
        col("status_group").alias("to_group"),
        col("status").alias("to_status"),
    )
    label_columns = ["from_group", "from_status", "to_group", "to_status"]
    raw_counts = (
        transitions.filter("seen_before IS NOT NULL").groupBy(label_columns).count()
    )
    transition_counts = raw_counts.groupBy(
        [fold_ascii(name).alias(name) for name in label_columns]
    ).agg(F.sum("count").alias("transition_count"))
    outgoing_total = F.sum("transition_count").over(
        Window.partitionBy("from_group", "from_status")
    )
    return transition_counts.withColumn(
        "share", col("transition_count") / outgoing_total
    )


def build_status_intervals(observations_df: DataFrame) -> DataFrame:
    """Merge a proposal's consecutive ``observations`` with equal normalized labels into intervals.

    Every interval carries ``last_polled_at``, the time of the proposal's latest observation overall.
    """
    window = _proposal_poll_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = struct("status_group", "status")
    numbered = normalize_labels(observations_df).withColumns(
        {
            "continues": state.eqNullSafe(lag(state).over(window)),
            "position": row_number().over(window),
            "past_end": count("*").over(unbounded_window) + 1,
            "last_polled_at": F.max("polled_at").over(unbounded_window),
        }
    )
    next_start = coalesce(lead("position").over(window), "past_end")
    return numbered.filter("NOT continues").select(
        "proposal_id",
        col("polled_at").alias("valid_from"),
        lead("polled_at").over(window).alias("valid_to"),
        "status_group",
        "status",
        (next_start - col("position")).alias("observation_count"),
        "last_polled_at",
    )


def status_spells(polls: DataFrame) -> DataFrame:
    """Return each proposal's status intervals. Being absent from a poll does not close an interval."""
    return build_status_intervals(
        observations(polls.filter("proposal_id IS NOT NULL"))
    ).drop("last_polled_at")


def poll_churn(polls: DataFrame) -> DataFrame:
    """Count the proposals that entered, left, were processed or were reopened since the previous poll.

    To avoid a self-join, each observation records when its proposal was last seen. Proposals seen in
    the preceding poll count as retained, and entries and exits are derived from the poll totals.
    """
    proposal_window = _proposal_poll_window()
    states = polls.groupBy("proposal_id", "polled_at").agg(
        max_by(coalesce(is_processed(), lit(False)), "poll_row_id").alias("done")
    )
    transitions = states.withColumns(
        {
            "seen_before": lag("polled_at").over(proposal_window),
            "was_done": lag("done").over(proposal_window),
        }
    )
    by_poll_pair = transitions.groupBy("polled_at", "seen_before").agg(
        expr("count(proposal_id) AS proposals"),
        expr("count(proposal_id) FILTER (WHERE done AND NOT was_done) AS finished"),
        expr("count(proposal_id) FILTER (WHERE was_done AND NOT done) AS reopened"),
    )
    by_poll = by_poll_pair.groupBy("polled_at").agg(
        expr("sum(proposals) AS observed"),
        expr("max(struct(seen_before, proposals, finished, reopened)) AS nearest"),
    )
    poll_window = Window.orderBy("polled_at")
    with_previous = by_poll.withColumns(
        {
            "previous_polled_at": lag("polled_at").over(poll_window),
            "observed_before": lag("observed").over(poll_window),
        }
    ).withColumn(
        "stayed", expr("if(nearest.seen_before = previous_polled_at, nearest, NULL)")
    )
    return with_previous.filter("previous_polled_at IS NOT NULL").selectExpr(
        "polled_at",
        "previous_polled_at",
        "observed - coalesce(stayed.proposals, 0) AS entered_count",
        "observed_before - coalesce(stayed.proposals, 0) AS left_count",
        "coalesce(stayed.finished, 0) AS finished_count",
        "coalesce(stayed.reopened, 0) AS reopened_count",
    )


def get_latest_polled_states(polls: DataFrame) -> DataFrame:
    """Return the latest row for each polled proposal, with parsed timestamps and its first poll time."""
    valid_polls = polls.filter("proposal_id IS NOT NULL").drop("landed_at")
    latest_states = get_latest_states(
        valid_polls.withColumn("first_polled_at", col("polled_at"))
    )
    return with_parsed_times(latest_states).select(
        *PROPOSALS_SCHEMA.names, "polled_at", "first_polled_at", "poll_row_id"
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Deduplicate to the latest state for each proposal, regardless of input order."""
    state_columns = [
        name
        for name in states.columns
        if name not in ("proposal_id", "first_polled_at")
    ]
    merged = states.groupBy("proposal_id").agg(
        max_by(struct(state_columns), struct("polled_at", "poll_row_id")).alias(
            "newest"
        ),
        F.min("first_polled_at").alias("first_polled_at"),
    )
    return merged.select("proposal_id", "newest.*", "first_polled_at")


def _proposal_poll_window() -> WindowSpec:
    return Window.partitionBy("proposal_id").orderBy("polled_at")
