"""Proposal-level extracts of the current closing, and the snapshots aggregated from them."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    spark_partition_id,
    when,
)

from periodburn import rules
from periodburn.functions.calendar import ClosingCalendar
from periodburn.functions.labels import booked_label, is_processed
from periodburn.functions.numbers import sum_where
from periodburn.functions.times import wall_clock, truncate_to_hour
from periodburn.operators.joins import (
    hot_keys,
    skew_join_lookup,
    filter_by_keys,
    salted_join,
)
from periodburn.operators.premiums import (
    LedgerDates,
    reconcile_ledger_dates,
    aggregate_cohort_dates,
    first_premiums,
    build_ledger_routes,
    build_linked_routes,
    premiums_by_contract,
)
from periodburn.operators.proposals import (
    filter_arrived_since,
    filter_current_closing,
    normalize_labels,
    filter_closing_scope,
    with_channel,
    with_current_period,
    with_periods,
    filter_within_lookback,
)
from periodburn.sources.folders import materialize
from periodburn.sources.inputs import Ledgers
from periodburn.sources.schemas import HISTORY_KEYS, PREMIUM_DATES_SCHEMA

_IDENTITY = ["proposal_id", "product_group", "channel", "status_group", "status"]
_TIMELINE = ["arrived_at", "closed_at", "arrival_period", "closing_period"]
EXTRACT_COLUMNS = [
    "snapshot_at",
    *_IDENTITY,
    "turnaround_days",
    *_TIMELINE,
    *PREMIUM_DATES_SCHEMA.names,
]
DETAIL_COLUMNS = [
    *_IDENTITY,
    *_TIMELINE,
    "contract_id",
    *PREMIUM_DATES_SCHEMA.names,
    "premium_label",
]


def attach_first_premium(
    proposals: DataFrame,
    premiums: DataFrame,
    keys_from: DataFrame | None = None,
    hot_ids: dict | None = None,
) -> DataFrame:
    """Left-join the daily job's premium dates. A proposal with a row from each ledger appears twice.

    Pass ``hot_ids`` from ``hot_proposal_ids`` to skip sampling the proposals for hot keys.
    """
    premium_dates = premiums.select("proposal_id", *PREMIUM_DATES_SCHEMA.names)
    if hot_ids is not None:
        return salted_join(proposals, premium_dates, "proposal_id", "left", hot_ids)
    return skew_join_lookup(
        proposals, premium_dates, "proposal_id", keys_from=keys_from
    )


def hot_proposal_ids(
    proposals: DataFrame, calendar: ClosingCalendar, run_day: date
) -> dict:
    """Return the current closing's ``hot_keys``. They only affect partitioning, so extracts can share them."""
    return hot_keys(filter_current_closing(proposals, calendar, run_day), "proposal_id")


def build_closing_rows(
    proposals: DataFrame,
    premiums: DataFrame,
    calendar: ClosingCalendar,
    run_time: datetime,
    hot_ids: dict | None = None,
) -> DataFrame:
    """Build the status extract's rows for aggregation, without normalizing labels or sorting."""
    in_scope = with_channel(
        filter_current_closing(proposals, calendar, run_time.date())
    )
    snapshot_at = wall_clock(truncate_to_hour(run_time))
    return attach_first_premium(in_scope, premiums, hot_ids=hot_ids).withColumn(
        "snapshot_at", snapshot_at
    )


def build_polled_closing_rows(
    polled_proposals: DataFrame, premiums: DataFrame, calendar: ClosingCalendar
) -> DataFrame:
    """Like ``build_closing_rows``, but for many polls at once, each as of its own ``snapshot_at``.

    Rows identical in all columns, including ``poll_row_id``, come from replayed files and are deduplicated.
    """
    with_period = polled_proposals.withColumn(
        "current_period", calendar.current_period.of("snapshot_at")
    )
    recent_proposals = filter_within_lookback(with_period, rules.STATUS_LOOKBACK_MONTHS)
    in_scope = with_channel(
        filter_closing_scope(with_periods(recent_proposals, calendar)).distinct()
    )
    return attach_first_premium(in_scope, premiums, keys_from=polled_proposals)


def status_extract(closing_rows: DataFrame) -> DataFrame:
    """Sort the output of ``build_closing_rows`` by arrival, oldest first, and normalize labels to ASCII."""
    # Materialize because a global sort evaluates its input twice, first to sample the range boundaries.
    extract = materialize(closing_rows.select(EXTRACT_COLUMNS))
    # The extra sort keys spread a bulk load with a single arrival time across many range partitions.
    sorted_extract = extract.withColumn("part", spark_partition_id()).orderBy(
        "arrived_at", "proposal_id", "part"
    )
    return normalize_labels(sorted_extract.drop("part"))


def aggregate_snapshots(closing_rows: DataFrame) -> DataFrame:
    """Aggregate ``build_closing_rows`` output or a status extract into one history snapshot per timestamp.

    A group's mean turnaround is null if any of its rows has a null turnaround. Arrivals count as an
    earlier vintage only if some proposal in the same snapshot has closed in a later period.
    """
    group_keys = [name for name in HISTORY_KEYS if name != "arrival_vintage"]
    flagged = closing_rows.withColumn("premium_flag", booked_label(rules.PREMIUM_FLAGS))
    raw_totals = flagged.groupBy(group_keys).agg(
        expr("count(*) AS members"),
        expr("count(turnaround_days) AS measured"),
        expr("sum(turnaround_days) AS days"),
    )
    totals = materialize(normalize_labels(raw_totals))
    # Safe to broadcast: one row per hour, regardless of snapshot size.
    last_closed = totals.groupBy("snapshot_at").agg(
        F.max("closing_period").alias("last_closed")
    )
    vintage = when(expr("arrival_period < last_closed"), rules.EARLIER_VINTAGE)
    return (
        totals.join(broadcast(last_closed), "snapshot_at")
        .withColumn("arrival_vintage", vintage.otherwise(rules.CURRENT_VINTAGE))
        .groupBy(HISTORY_KEYS)
        .agg(
            expr("sum(members) AS proposal_count"),
            expr(
                "CASE WHEN sum(measured) = sum(members) THEN sum(days) / sum(members) END"
                " AS avg_turnaround_days"
            ),
        )
    )


def commission_readiness(closing_rows: DataFrame) -> DataFrame:
    """Count ``build_closing_rows`` output per product and channel, split by processed and premium booked."""
    raw_counts = (
        closing_rows.filter("status_group IS NOT NULL")
        .withColumn("booked", isnotnull("first_booked_at"))
        .groupBy("product_group", "channel", "status_group", "booked")
        .count()
    )
    processed = is_processed()
    booked = col("booked")
    return (
        normalize_labels(raw_counts)
        .groupBy("product_group", "channel")
        .agg(
            sum_where(processed & booked, "count").alias("processed_booked"),
            sum_where(processed & ~booked, "count").alias("processed_unbooked"),
            sum_where(~processed & booked, "count").alias("pending_booked"),
            sum_where(~processed & ~booked, "count").alias("pending_unbooked"),
        )
    )


def filter_detail_scope(
    proposals: DataFrame, calendar: ClosingCalendar, run_day: date, start_day: date
) -> DataFrame:
    """Return the current closing's proposals that have arrived since ``start_day``."""
    arrivals = with_periods(filter_arrived_since(proposals, start_day), calendar)
    return filter_closing_scope(with_current_period(arrivals, calendar, run_day))


def proposal_detail(
    scoped_proposals: DataFrame, links: DataFrame, ledgers: Ledgers
) -> DataFrame:
    """Add contract-level premium dates to the output of ``filter_detail_scope``.

    Unlike in the daily premium table, proposals that share a contract share its dates, and a life
    proposal without a contract has none.
    """
    routes = materialize(build_linked_routes(scoped_proposals, links))
    contract_dates = reconcile_ledger_dates(
        premiums_by_contract(routes, aggregate_cohort_dates(ledgers, routes))
    )
    contracts = routes.select("proposal_id", "contract_id")
    detail = skew_join_lookup(
        scoped_proposals,
        skew_join_lookup(contracts, contract_dates, "contract_id"),
        "proposal_id",
    )
    labelled = with_channel(detail).withColumn(
        "premium_label", booked_label(rules.PREMIUM_LABELS)
    )
    return normalize_labels(labelled.select(DETAIL_COLUMNS))


def first_bookings(premiums: DataFrame) -> DataFrame:
    """Return the earliest ``first_booked_at`` of each booked proposal in the daily premium table."""
    booked = premiums.filter("first_booked_at IS NOT NULL")
    return booked.groupBy("proposal_id").agg(
        F.min("first_booked_at").alias("first_booked_at")
    )


def find_booking_differences(
    scoped_proposals: DataFrame,
    recent_proposals: DataFrame,
    links: DataFrame,
    ledgers: Ledgers,
) -> DataFrame:
    """Find ``filter_detail_scope`` proposals whose contract-level first booking differs from the daily table's.

    The daily job builds its routes from ``recent_proposals``. Both calculations share one scan of the ledgers.
    """
    routes = materialize(build_linked_routes(scoped_proposals, links))
    ledger_dates = LedgerDates(
        *map(materialize, aggregate_cohort_dates(ledgers, routes))
    )
    contracts = routes.select("proposal_id", "contract_id")
    contract_bookings = skew_join_lookup(
        contracts,
        reconcile_ledger_dates(premiums_by_contract(routes, ledger_dates)),
        "contract_id",
    )
    contract_bookings = contract_bookings.selectExpr(
        *contracts.columns, "first_booked_at AS booked_by_contract"
    )
    daily_routes = build_ledger_routes(
        filter_by_keys(recent_proposals, routes, "proposal_id")
    ).join(contracts, "proposal_id")
    premiums = first_premiums(daily_routes, ledger_dates, keys_from=routes)
    proposal_bookings = first_bookings(premiums).withColumnRenamed(
        "first_booked_at", "booked_by_proposal"
    )
    difference_type = (
        when(isnull("booked_by_proposal"), "contract_only")
        .when(isnull("booked_by_contract"), "proposal_only")
        .otherwise("other_time")
    )
    return (
        contract_bookings.join(proposal_bookings, "proposal_id", "left")
        .filter("booked_by_contract IS DISTINCT FROM booked_by_proposal")
        .withColumn("difference", difference_type)
    )
