"""Queries for parsed poll rows, latest proposal states and status transitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from periodburn.operators import polls
from periodburn.plans.ingest import upsert_proposal_states
from periodburn.queries import sql_parts as sql
from periodburn.sources.folders import generate_output_path
from periodburn.sources.inputs import Sources
from periodburn.sources.tables import replace_table
from periodburn.streaming.replay import split_by_time

# Landing dates on which the second and third incremental loads of the state table start.
LOAD_SPLIT_DATES = (date(2018, 5, 29), date(2018, 6, 8))


def parse_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the rows polled during office hours, and add their snapshot hour."""
    return polls.parse_polls(_read_polls(spark, data_dir))


TYPED_POLLS_SQL = f"""
    SELECT DISTINCT *, {sql.parse_timestamp("arrived_text")} AS arrived_at,
           {sql.parse_timestamp("closed_text")} AS closed_at
    FROM proposal_polls
"""
PARSE_POLLS_SQL = f"""
    SELECT poll_row_id, date_trunc('hour', polled_at) AS snapshot_at,
           nullif(proposal_id, '') AS proposal_id, arrived_at, closed_at,
           coalesce((arrived_text <> '' AND arrived_at IS NULL)
                    OR (closed_text <> '' AND closed_at IS NULL), false) AS unreadable
    FROM ({TYPED_POLLS_SQL}) WHERE {sql.IN_OFFICE_HOURS}
"""


def proposal_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three successive batches into the table of each proposal's latest state."""
    output_dir = generate_output_path(spark, "proposal-states")
    batches = split_by_time(_read_polls(spark, data_dir), "landed_at", LOAD_SPLIT_DATES)
    for batch_id, batch_df in enumerate(batches):
        states_df = upsert_proposal_states(
            batch_df, f"{output_dir}/states", f"{output_dir}/quarantine", str(batch_id)
        )
    return states_df


PROPOSAL_STATE_UPSERT_SQL = f"""
    SELECT proposal_id, nullif(product_group, '') AS product_group,
           nullif(channel_code, '') AS channel_code, nullif(status_group, '') AS status_group,
           nullif(status, '') AS status, arrived_at, closed_at, turnaround_days, polled_at,
           min(polled_at) OVER (PARTITION BY proposal_id) AS first_polled_at
    FROM ({TYPED_POLLS_SQL}) WHERE proposal_id <> ''
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY polled_at DESC, poll_row_id DESC) = 1
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each proposal status transition between consecutive polls."""
    return polls.status_transitions(_read_polls(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
    WITH seen AS ({sql.OBSERVATIONS}),
    moves AS (
        SELECT a.status_group AS from_group, a.status AS from_status,
               b.status_group AS to_group, b.status AS to_status, count(*) AS transition_count
        FROM seen b ASOF JOIN seen a ON b.proposal_id = a.proposal_id AND b.polled_at > a.polled_at
        GROUP BY ALL
    )
    SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY from_group, from_status)
                  AS share
    FROM moves
"""


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each proposal's status history as SCD Type 2 validity intervals."""
    intervals_df = polls.status_spells(_read_polls(spark, data_dir))
    return replace_table(intervals_df, generate_output_path(spark, "status-spells"))


STATUS_SPELLS_SQL = f"""
    WITH runs AS (
        SELECT *, row_number() OVER (PARTITION BY proposal_id ORDER BY polled_at)
                  - row_number() OVER (PARTITION BY proposal_id, status_group, status
                                       ORDER BY polled_at) AS run
        FROM ({sql.OBSERVATIONS})
    )
    SELECT proposal_id, min(polled_at) AS valid_from,
           lead(min(polled_at)) OVER (PARTITION BY proposal_id ORDER BY min(polled_at)) AS valid_to,
           status_group, status, count(*) AS observation_count
    FROM runs GROUP BY proposal_id, status_group, status, run
"""


def poll_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the proposals added, removed, processed or reopened since the previous poll."""
    return polls.poll_churn(_read_polls(spark, data_dir))


POLL_CHURN_SQL = f"""
    WITH seen AS (
        SELECT proposal_id, polled_at AS seen_at, coalesce(status_group = 'Feldolgozott', false) AS done
        FROM ({sql.OBSERVATIONS})
    ),
    steps AS (
        SELECT polled_at, lag(polled_at) OVER (ORDER BY polled_at) AS previous_polled_at
        FROM (SELECT DISTINCT polled_at FROM proposal_polls) QUALIFY previous_polled_at IS NOT NULL
    ),
    compared AS (
        SELECT polled_at, previous_polled_at, proposal_id,
               any_value(done) FILTER (seen_at = polled_at) AS is_done,
               any_value(done) FILTER (seen_at = previous_polled_at) AS was_done
        FROM steps LEFT JOIN seen ON seen_at IN (polled_at, previous_polled_at) GROUP BY ALL
    )
    SELECT polled_at, previous_polled_at,
           count(is_done) FILTER (was_done IS NULL) AS entered_count,
           count(was_done) FILTER (is_done IS NULL) AS left_count,
           count(*) FILTER (is_done AND NOT was_done) AS finished_count,
           count(*) FILTER (was_done AND NOT is_done) AS reopened_count
    FROM compared GROUP BY ALL
"""


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.in_folder(spark, data_dir).polls
