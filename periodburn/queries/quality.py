"""Data-quality reports on proposals, the calendar and the ledgers."""

from pyspark.sql import DataFrame, SparkSession

from periodburn.operators import quality
from periodburn.plans.ingest import screen_proposals
from periodburn.queries import sql_parts as sql
from periodburn.sources.folders import generate_output_path
from periodburn.sources.inputs import Sources


def proposal_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split proposals into clean and quarantine tables and return the quarantined rows' failed checks."""
    sources = Sources.in_folder(spark, data_dir)
    output_dir = generate_output_path(spark, "screened-proposals")
    quarantined_df = screen_proposals(
        sources, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )
    return quarantined_df.select("proposal_id", "arrived_at", "closed_at", "problems")


PROPOSAL_QUARANTINE_SQL = f"""
    SELECT proposal_id, arrived_at, closed_at, concat_ws(',',
        if(proposal_id IS NULL, 'missing_id', NULL),
        if(count(proposal_id) OVER (PARTITION BY proposal_id) > 1, 'repeated_id', NULL),
        if(product_group IS NULL, 'missing_product', NULL),
        if(status_group IS NULL, 'missing_status_group', NULL),
        if(arrival_period IS NULL, 'no_arrival_period', NULL),
        if(closed_at < arrived_at, 'closed_before_arrival', NULL),
        if(closed_at IS NOT NULL AND closing_period IS NULL, 'no_closing_period', NULL),
        if(status_group = 'Feldolgozott' AND closed_at IS NULL, 'processed_not_closed', NULL),
        if(status_group <> 'Feldolgozott' AND closed_at IS NOT NULL, 'closed_not_processed', NULL)
    ) AS problems
    FROM ({sql.PROPOSALS_WITH_PERIODS}) QUALIFY problems <> ''
"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled product and status labels that split report categories, with their most common spelling."""
    return quality.label_variants(Sources.in_folder(spark, data_dir).proposals)


LABEL_VARIANTS_SQL = rf"""
    WITH written AS (
        SELECT column_name, text, regexp_replace(text, '\pM|^[\s\v]+|[\s\v]+$', '', 'g') AS bare
        FROM proposals UNPIVOT (text FOR column_name IN (product_group, status_group, status))
        WHERE text <> ''
    ),
    labels AS (
        SELECT column_name, {sql.fold_to_ascii("text")} AS label, lower({sql.fold_to_ascii("bare")}) AS gist,
               count(*) AS proposal_count
        FROM written GROUP BY ALL
    )
    SELECT column_name, label,
           arg_min(label, (-proposal_count, label)) OVER (PARTITION BY column_name, gist) AS usual_label,
           proposal_count
    FROM labels QUALIFY label <> usual_label
"""


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data-quality issues and proposal counts for each calendar period."""
    sources = Sources.in_folder(spark, data_dir)
    return quality.audit_calendar(sources.stored("closing_calendar"), sources.proposals)


CALENDAR_AUDIT_SQL = f"""
    WITH dated AS ({sql.PROPOSALS_WITH_PERIODS})
    SELECT period, count(*) AS calendar_rows,
           least(count(arrival_cutoff), count(dispatch_cutoff)) < count(*) AS missing_cutoff,
           coalesce(bool_or({sql.truncate_to_month("dispatch_cutoff")} <> period), false) AS off_month,
           (SELECT count(*) FROM dated WHERE arrival_period = period) AS arrival_count,
           (SELECT count(*) FROM dated WHERE closing_period = period) AS closing_count
    FROM closing_calendar WHERE period IS NOT NULL GROUP BY period
"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unmatched join keys across proposals, links and ledgers."""
    sources = Sources.in_folder(spark, data_dir)
    return quality.find_orphan_keys(sources.proposals, sources.links, sources.ledgers)


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, count(*) AS child_rows,
           count(*) FILTER (id IS NULL) AS null_key_rows,
           count(id) FILTER (partner IS NULL) AS orphan_rows,
           count(DISTINCT id) FILTER (partner IS NULL) AS orphan_key_count
    FROM (SELECT nullif({join_key}::VARCHAR, '') AS id FROM {child_table})
    LEFT JOIN (SELECT DISTINCT {join_key}::VARCHAR AS partner FROM {parent_table}) ON id = partner
    """
    for relation, child_table, parent_table, join_key in [
        ("proposal_to_link", "proposals", "contract_links", "proposal_id"),
        ("link_to_proposal", "contract_links", "proposals", "proposal_id"),
        ("ledger_to_link", "nonlife_ledger", "contract_links", "contract_id"),
        ("allocation_to_proposal", "life_allocations", "proposals", "proposal_id"),
        ("allocation_to_payment", "life_allocations", "life_payments", "payment_id"),
    ]
)


def payment_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find life payments that still have multiple versions after exact duplicates are removed."""
    return quality.find_payment_version_conflicts(
        Sources.in_folder(spark, data_dir).payments
    )


PAYMENT_VERSION_CONFLICTS_SQL = f"""
    SELECT payment_id, count(*) AS row_count, count(DISTINCT payment) AS version_count,
           count(DISTINCT row(payment_type)) > 1 AS type_differs,
           count(DISTINCT (paid_at, received_at)) > 1 AS dates_differ
    FROM ({sql.PAYMENT_ROWS}) payment WHERE payment_id IS NOT NULL
    GROUP BY payment_id HAVING version_count > 1
"""


def allocation_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count life allocations by month and outcome: eligible, or the first premium rule they fail."""
    sources = Sources.in_folder(spark, data_dir)
    return quality.count_allocation_rejections(sources.allocations, sources.payments)


ALLOCATION_REJECTIONS_SQL = f"""
    SELECT booked_month, outcome, count(*) AS allocation_count FROM (
        SELECT {sql.truncate_to_month("booked_at")} AS booked_month,
               CASE WHEN entity_type IS DISTINCT FROM 'Premium' THEN 'entity'
                    WHEN allocation_status IS DISTINCT FROM 'normal' THEN 'status'
                    WHEN country IS DISTINCT FROM 'HU' THEN 'country'
                    WHEN currency IS DISTINCT FROM 'HUF' THEN 'currency'
                    WHEN payment_id IN (SELECT payment_id FROM life_payments
                                        WHERE payment_type IN ('propprem', 'reguprem')) THEN 'eligible'
                    WHEN payment_id IN (SELECT payment_id FROM life_payments) THEN 'payment_type'
                    ELSE 'no_payment' END AS outcome
        FROM life_allocations
    ) GROUP BY ALL
"""


def late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-life premiums paid before a dispatch cut-off but booked after it or never booked."""
    sources = Sources.in_folder(spark, data_dir)
    return quality.late_bookings(sources.nonlife_ledger, sources.calendar)


LATE_BOOKINGS_SQL = f"""
    SELECT paid_period, count(*) AS posting_count,
           count(*) FILTER (booked_period IS NULL) AS unbooked_count,
           count(*) FILTER (booked_period > paid_period) AS late_count,
           count(DISTINCT nullif(contract_id, '')) FILTER (booked_period > paid_period)
               AS late_contracts
    FROM (SELECT contract_id, {sql.lookup_period("paid_at", "dispatch_cutoff")} AS paid_period,
                 {sql.lookup_period("booked_at", "dispatch_cutoff")} AS booked_period
          FROM nonlife_ledger)
    WHERE paid_period IS NOT NULL GROUP BY ALL
"""
