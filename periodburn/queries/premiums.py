"""Queries for first premium dates by proposal and by contract."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from periodburn.operators import premiums
from periodburn.operators.joins import filter_by_keys
from periodburn.operators.proposals import filter_current_closing
from periodburn.plans import premium_refresh
from periodburn.queries import sql_parts as sql
from periodburn.queries.standard_run import FIRST_RUN_OF_NEXT_PERIOD, RUN_DAY, RUN_TIME
from periodburn.sources.folders import generate_output_path
from periodburn.sources.inputs import Ledgers, Sources
from periodburn.sources.schemas import FIRST_PREMIUMS_SCHEMA
from periodburn.sources.tables import create_table
from periodburn.streaming.replay import split_by_time

# Ledger rows booked on or after this date form the second incremental load of the merged table.
SECOND_LOAD_START_DATE = date(2018, 6, 1)


def eligible_life_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid life premium allocations to the distinct versions of their payments."""
    sources = Sources.in_folder(spark, data_dir)
    return premiums.eligible_life_payments(sources.allocations, sources.payments)


ELIGIBLE_LIFE_PAYMENTS_SQL = f"""
    SELECT payment_id, nullif(proposal_id, '') AS proposal_id, payment_mode, payment_type,
           movement_code, paid_at, received_at, booked_at
    FROM life_allocations JOIN (SELECT DISTINCT * FROM ({sql.PAYMENT_ROWS})) USING (payment_id)
    WHERE entity_type = 'Premium' AND allocation_status = 'normal' AND country = 'HU'
      AND currency = 'HUF' AND payment_type IN ('propprem', 'reguprem')
"""


def premium_cohort(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Load recent proposals with their contract and the ledger that their product maps to."""
    table_name = _create_temp_table(
        spark, "premium_cohort", premium_refresh.COHORT_SCHEMA
    )
    return premium_refresh.load_premium_cohort(
        Sources.in_folder(spark, data_dir), at.date(), table_name
    )


def _cohort_sql(run_time: str) -> str:
    return f"""
        SELECT DISTINCT proposal_id, product_group, nullif(contract_id, '') AS contract_id,
               CASE WHEN product_group = 'ELET' THEN 'life'
                    WHEN product_group <> 'ELET' THEN 'nonlife' END AS ledger
        FROM ({sql.proposals_with_periods(run_time)}) LEFT JOIN contract_links USING (proposal_id)
        WHERE arrived_at >= current_period - INTERVAL 9 MONTH
    """


PREMIUM_COHORT_SQL = _cohort_sql(sql.RUN_TIME)


def first_paid_premium(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the table of first premium dates for recent proposals."""
    target_path = generate_output_path(spark, "first-premiums")
    return premium_refresh.rebuild_first_premiums(
        Sources.in_folder(spark, data_dir), at.date(), target_path
    )


def build_daily_premium_table(sources: Sources, run_day: date = RUN_DAY) -> str:
    """Write the daily job's output to a new table and return its path for downstream jobs."""
    target_path = generate_output_path(sources.spark, "first-premiums")
    premium_refresh.rebuild_first_premiums(sources, run_day, target_path)
    return target_path


def first_premiums_sql(run_time: str) -> str:
    return f"""
        WITH cohort AS ({_cohort_sql(run_time)}),
        matches AS (
            SELECT cohort.*, paid_at, received_at, booked_at
            FROM cohort JOIN nonlife_ledger USING (contract_id) WHERE ledger = 'nonlife'
            UNION ALL
            SELECT cohort.*, paid_at, received_at, booked_at
            FROM cohort JOIN ({ELIGIBLE_LIFE_PAYMENTS_SQL}) USING (proposal_id) WHERE ledger = 'life'
        )
        SELECT DISTINCT proposal_id, contract_id, {sql.FIRST_DATE_AGGREGATES}
        FROM matches GROUP BY proposal_id, contract_id, ledger
    """


FIRST_PAID_PREMIUM_SQL = first_premiums_sql(sql.RUN_TIME)


def first_paid_premium_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload an existing first-premium table on the run day and again in the next period."""
    sources = Sources.in_folder(spark, data_dir)
    table_name = _create_temp_table(spark, "first_premiums", FIRST_PREMIUMS_SCHEMA)
    premium_refresh.reload_first_premiums(sources, RUN_DAY, table_name)
    return premium_refresh.reload_first_premiums(
        sources, FIRST_RUN_OF_NEXT_PERIOD.date(), table_name
    )


FIRST_PAID_PREMIUM_RELOAD_SQL = first_premiums_sql("DATE '2018-06-21'")


def first_premium_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load first premiums from the older ledger rows, then incrementally merge in the newer rows."""
    sources = Sources.in_folder(spark, data_dir)
    target_path = generate_output_path(spark, "merged-premiums")
    postings = split_by_time(
        sources.nonlife_ledger, "booked_at", [SECOND_LOAD_START_DATE]
    )
    allocations = split_by_time(
        sources.allocations, "booked_at", [SECOND_LOAD_START_DATE]
    )
    older, newer = (
        Ledgers(posting_df, sources.payments, alloc_df)
        for posting_df, alloc_df in zip(postings, allocations)
    )
    premium_refresh.merge_first_premiums(sources, older, RUN_DAY, target_path, "older")
    return premium_refresh.merge_first_premiums(
        sources, newer, RUN_DAY, target_path, "newer"
    )


FIRST_PREMIUM_INCREMENTAL_SQL = f"""
    WITH first_load AS (
        WITH nonlife_ledger AS (FROM main.nonlife_ledger WHERE booked_at < '2018-06-01'),
             life_allocations AS (FROM main.life_allocations WHERE booked_at < '2018-06-01')
        FROM ({FIRST_PAID_PREMIUM_SQL})
    ),
    merged AS ({FIRST_PAID_PREMIUM_SQL})
    SELECT *, 'unchanged' AS merge_action FROM (FROM merged INTERSECT FROM first_load)
    UNION ALL
    SELECT *, if(proposal_id IN (SELECT proposal_id FROM first_load), 'updated', 'inserted')
    FROM (FROM merged EXCEPT FROM first_load)
"""


def first_premium_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first premium dates per contract and ledger, across proposals from all periods."""
    return premiums.unpivot_by_ledger(
        _get_contract_premiums(Sources.in_folder(spark, data_dir))
    )


def contract_dates_sql(proposals_sql: str) -> str:
    return f"""
        WITH linked AS (
            SELECT DISTINCT proposal_id, product_group, contract_id
            FROM ({proposals_sql}) JOIN contract_links USING (proposal_id) WHERE contract_id <> ''
        )
        SELECT contract_id, 'nonlife' AS ledger, {sql.FIRST_DATE_AGGREGATES} FROM nonlife_ledger
        WHERE contract_id IN (SELECT contract_id FROM linked WHERE product_group <> 'ELET')
        GROUP BY contract_id
        UNION ALL
        SELECT contract_id, 'life', {sql.FIRST_DATE_AGGREGATES}
        FROM linked JOIN ({ELIGIBLE_LIFE_PAYMENTS_SQL}) USING (proposal_id)
        WHERE product_group = 'ELET' GROUP BY contract_id
    """


FIRST_PREMIUM_BY_CONTRACT_SQL = contract_dates_sql(sql.LABELLED_PROPOSALS)


def premium_ledger_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose first premium dates differ between ledgers, which makes the detail report fail."""
    return premiums.find_ledger_conflicts(
        _get_contract_premiums(Sources.in_folder(spark, data_dir))
    )


PREMIUM_LEDGER_CONFLICTS_SQL = f"""
    WITH dates AS ({FIRST_PREMIUM_BY_CONTRACT_SQL})
    SELECT contract_id, l.first_paid_at AS life_paid_at, l.first_received_at AS life_received_at,
           l.first_booked_at AS life_booked_at, n.first_paid_at AS nonlife_paid_at,
           n.first_received_at AS nonlife_received_at, n.first_booked_at AS nonlife_booked_at
    FROM dates l JOIN dates n USING (contract_id)
    WHERE l.ledger = 'life' AND n.ledger = 'nonlife'
      AND (life_paid_at IS DISTINCT FROM nonlife_paid_at
           OR life_received_at IS DISTINCT FROM nonlife_received_at
           OR life_booked_at IS DISTINCT FROM nonlife_booked_at)
"""


def unbooked_premium_reasons(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Assign a reason code to each proposal in the current closing period that has no booked premium."""
    sources = Sources.in_folder(spark, data_dir)
    in_scope_df = filter_current_closing(sources.proposals, sources.calendar, at.date())
    # The daily job routes a proposal using all its recent rows, including those outside the closing period.
    recent_df = premiums.filter_recent_proposals(
        sources.proposals, sources.calendar, at.date()
    )
    routes_df = premiums.build_linked_routes(
        filter_by_keys(recent_df, in_scope_df, "proposal_id"), sources.links
    )
    return premiums.classify_unbooked(routes_df, sources.ledgers)


UNBOOKED_PREMIUM_REASONS_SQL = f"""
    WITH closing AS (
        SELECT proposal_id, ledger = 'life' AS wants_life, contract_id FROM ({PREMIUM_COHORT_SQL})
        WHERE proposal_id IN (SELECT proposal_id FROM ({sql.PROPOSALS_WITH_PERIODS}) WHERE {sql.IN_SCOPE})
    ),
    allocated AS (
        SELECT proposal_id,
               entity_type = 'Premium' AND allocation_status = 'normal' AND country = 'HU'
                   AND currency = 'HUF' AS is_valid,
               payment_id IN (SELECT payment_id FROM life_payments
                              WHERE payment_type IN ('propprem', 'reguprem')) AS is_paid
        FROM life_allocations
    ),
    entries AS (
        SELECT proposal_id, true AS in_life, booked_at IS NOT NULL AS booked
        FROM ({ELIGIBLE_LIFE_PAYMENTS_SQL})
        UNION
        SELECT proposal_id, false, booked_at IS NOT NULL FROM closing JOIN nonlife_ledger USING (contract_id)
    )
    SELECT proposal_id, contract_id,
           CASE WHEN count(wants_life) = 0 THEN 'no_product'
                WHEN bool_or(in_life = wants_life) THEN 'not_booked'
                WHEN count(in_life) > 0 THEN 'other_ledger'
                WHEN contract_id IS NULL AND NOT bool_and(wants_life) THEN 'no_contract'
                WHEN proposal_id IN (SELECT proposal_id FROM allocated WHERE is_paid AND is_valid IS NOT TRUE)
                    THEN 'allocation_rejected'
                WHEN proposal_id IN (SELECT proposal_id FROM allocated WHERE is_valid AND is_paid IS NOT TRUE)
                    THEN 'payment_missing'
                ELSE 'not_paid' END AS reason
    FROM closing LEFT JOIN entries USING (proposal_id)
    GROUP BY proposal_id, contract_id HAVING bool_or(in_life = wants_life AND booked) IS NOT TRUE
"""


def _get_contract_premiums(sources: Sources) -> DataFrame:
    return premiums.build_contract_premiums(
        sources.proposals, sources.links, sources.ledgers
    )


def _create_temp_table(spark: SparkSession, prefix: str, schema: StructType) -> str:
    table_name = f"{prefix}_{uuid.uuid4().hex}"
    create_table(spark, table_name, schema, generate_output_path(spark, prefix))
    return table_name
