"""Compute first premium dates from the life and non-life ledgers.

Each ledger is aggregated to one row per key before it is joined. A fleet contract with millions
of postings therefore shuffles only one row per input partition, and duplicate rows never cause
join fan-out. The three dates are independent minima and may come from different rows.
"""

from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    format_string,
    inline,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from periodburn import rules
from periodburn.functions.calendar import ClosingCalendar
from periodburn.functions.labels import is_life
from periodburn.operators.joins import (
    skew_join_lookup,
    skew_join_many_to_many,
    filter_by_keys,
)
from periodburn.operators.proposals import with_current_period, filter_within_lookback
from periodburn.session import run_concurrently
from periodburn.sources.folders import materialize
from periodburn.sources.inputs import Ledgers
from periodburn.sources.schemas import LIFE_PAYMENTS_SCHEMA
from periodburn.sources.tables import empty_strings_to_null

LEDGER_DATES = ("paid_at", "received_at", "booked_at")


class LedgerDates(NamedTuple):
    """First premium date structs: ``life`` keyed by ``proposal_id``, ``nonlife`` by ``contract_id``."""

    life: DataFrame
    nonlife: DataFrame

    @classmethod
    def of(cls, life_payments: DataFrame, postings: DataFrame) -> "LedgerDates":
        return cls(_life_dates(life_payments), _nonlife_dates(postings))


def first_date_aggregates() -> list[Column]:
    """Return aggregate expressions for ``first_paid_at``, ``first_received_at`` and ``first_booked_at``."""
    return [expr(f"min({name}) AS first_{name}") for name in LEDGER_DATES]


def is_premium_payment() -> Column:
    return col("payment_type").isin(*rules.PREMIUM_PAYMENT_TYPES)


def is_premium_allocation() -> Column:
    return reduce(
        and_, (col(name) == value for name, value in rules.ALLOCATION_RULES.values())
    )


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Drop exact duplicates. Corrections, which reuse an ID with different values, are all kept."""
    return empty_strings_to_null(payments).distinct()


def eligible_life_payments(allocations: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each valid premium allocation to every version of its premium payment."""
    valid_allocations = allocations.filter(is_premium_allocation())
    joined = skew_join_many_to_many(
        valid_allocations.select("payment_id", "proposal_id", "booked_at"),
        empty_strings_to_null(payments.filter(is_premium_payment())),
        "payment_id",
        distinct_right=True,
    )
    return joined.select(
        "payment_id", "proposal_id", *LIFE_PAYMENTS_SCHEMA.names[1:], "booked_at"
    )


def with_payment_dates(allocations: DataFrame, payments: DataFrame) -> DataFrame:
    """Keep allocations with a matching payment and add its earliest paid and received timestamps."""
    earliest_dates = payments.groupBy("payment_id").agg(
        F.min("paid_at").alias("paid_at"), F.min("received_at").alias("received_at")
    )
    bookings = allocations.select("payment_id", "proposal_id", "booked_at")
    return skew_join_lookup(bookings, earliest_dates, "payment_id", "inner")


def aggregate_ledger_dates(ledgers: Ledgers) -> LedgerDates:
    """Aggregate first premium dates over the full ledgers, for jobs that need most of the keys."""
    allocations = ledgers.allocations.filter(is_premium_allocation())
    life_payments = with_payment_dates(
        allocations, ledgers.payments.filter(is_premium_payment())
    )
    return LedgerDates.of(life_payments, ledgers.nonlife)


def aggregate_cohort_dates(ledgers: Ledgers, cohort: DataFrame) -> LedgerDates:
    """Aggregate first premium dates for a small cohort, filtering out other rows before any join."""

    def build_life_dates() -> DataFrame:
        valid_allocations = ledgers.allocations.filter(is_premium_allocation())
        allocations = filter_by_keys(
            valid_allocations.select("payment_id", "proposal_id", "booked_at"),
            cohort,
            "proposal_id",
        )
        allocations = materialize(allocations)
        payments = filter_by_keys(
            ledgers.payments.filter(is_premium_payment()), allocations, "payment_id"
        )
        return _life_dates(with_payment_dates(allocations, payments))

    def build_nonlife_dates() -> DataFrame:
        # Spark pushes this filter below the aggregate only if it is a broadcast join, so raw postings
        # are never shuffled.
        return filter_by_keys(_nonlife_dates(ledgers.nonlife), cohort, "contract_id")

    return LedgerDates(
        *run_concurrently(cohort.sparkSession, build_life_dates, build_nonlife_dates)
    )


def filter_recent_proposals(
    proposals: DataFrame,
    calendar: ClosingCalendar,
    run_date: date,
    lookback_months: int = rules.PREMIUM_LOOKBACK_MONTHS,
) -> DataFrame:
    """Keep proposals within the lookback window of the daily first premium job."""
    return filter_within_lookback(
        with_current_period(proposals, calendar, run_date), lookback_months
    )


def build_ledger_routes(proposals: DataFrame) -> DataFrame:
    """Flag whether each non-null ``proposal_id`` routes to the life and the non-life ledger.

    A proposal stored under two products can route to both; one without a product routes to neither.
    """
    is_life_product = is_life()
    return (
        proposals.filter("proposal_id IS NOT NULL")
        .groupBy("proposal_id")
        .agg(
            bool_or(is_life_product).alias("is_life"),
            bool_or(~is_life_product).alias("is_nonlife"),
        )
    )


def attach_contract(
    proposals: DataFrame, links: DataFrame, unique_ids: bool = False
) -> DataFrame:
    """Add each row's ``contract_id``, or null if the proposal has no link.

    The job fails if an input proposal has multiple links, even identical ones, rather than silently
    picking one. Set ``unique_ids`` when proposal IDs are unique, so there are no hot keys to handle.
    """
    link_counts = links.groupBy("proposal_id").agg(
        F.max("contract_id").alias("contract_id"), count("*").alias("link_count")
    )
    if unique_ids:
        joined = proposals.join(link_counts, "proposal_id", "left")
    else:
        joined = skew_join_lookup(proposals, link_counts, "proposal_id")
    message = format_string("proposal %s has several contract links", "proposal_id")
    return _fail_where(joined, expr("link_count > 1"), message).drop("link_count")


def build_linked_routes(proposals: DataFrame, links: DataFrame) -> DataFrame:
    """Return the output of ``build_ledger_routes`` with each proposal's ``contract_id``."""
    return attach_contract(build_ledger_routes(proposals), links, unique_ids=True)


def join_ledger_dates(
    routes: DataFrame, dates: LedgerDates, keys_from: DataFrame | None = None
) -> DataFrame:
    """Join both ledgers' dates to the output of ``build_linked_routes``, regardless of routing flags.

    Life premiums are allocated directly to the proposal, so they need no contract.
    """
    with_life = routes.join(dates.life, "proposal_id", "left")
    return skew_join_lookup(
        with_life, dates.nonlife, "contract_id", keys_from=keys_from or routes
    )


def premiums_by_proposal(
    routes: DataFrame, dates: LedgerDates, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return ``contract_id`` and the ``life`` and ``nonlife`` first dates per proposal with a premium."""
    routed = join_ledger_dates(routes, dates, keys_from).selectExpr(
        "proposal_id",
        "contract_id",
        "CASE WHEN is_life THEN life END AS life",
        "CASE WHEN is_nonlife THEN nonlife END AS nonlife",
    )
    return routed.filter("life IS NOT NULL OR nonlife IS NOT NULL")


def distinct_date_sets() -> Column:
    """Return an array of a row's distinct ``life`` and ``nonlife`` date structs (at most two)."""
    return expr(
        "array_distinct(array(coalesce(life, nonlife), coalesce(nonlife, life)))"
    )


def first_premiums(
    routes: DataFrame, dates: LedgerDates, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return one row of first dates per proposal and matching ledger, deduplicating identical rows."""
    by_proposal = premiums_by_proposal(routes, dates, keys_from)
    return by_proposal.select(
        "proposal_id", "contract_id", inline(distinct_date_sets())
    )


def classify_unbooked(routes: DataFrame, ledgers: Ledgers) -> DataFrame:
    """Assign the first matching ``reason`` to each ``build_linked_routes`` row with no booked premium.

    - ``no_product``: the proposal has no product, so it routes to neither ledger.
    - ``not_booked``: its ledger has a premium, but no booking timestamp.
    - ``other_ledger``: only the ledger for the other product type has a premium.
    - ``no_contract``: a non-life proposal has no contract to look up.
    - ``allocation_rejected``: a premium was paid, but its allocation violates a rule.
    - ``payment_missing``: a valid allocation has no matching premium payment.
    - ``not_paid``: none of the above. This is the only reason that the client must resolve.
    """
    routes = materialize(routes)
    allocations = materialize(
        filter_by_keys(ledgers.allocations, routes, "proposal_id")
    )
    payments = ledgers.payments.filter(is_premium_payment()).drop(
        "payment_mode", "movement_code"
    )
    payments = materialize(filter_by_keys(payments, allocations, "payment_id"))
    paid_ids = payments.selectExpr("payment_id", "true AS is_paid").distinct()
    allocation_flags = (
        skew_join_lookup(allocations, paid_ids, "payment_id")
        .groupBy("proposal_id")
        .agg(
            bool_or("is_paid").alias("any_paid"),
            bool_or(is_premium_allocation()).alias("any_valid"),
        )
    )
    is_booked = (
        "(is_life AND life.first_booked_at IS NOT NULL)"
        " OR (is_nonlife AND nonlife.first_booked_at IS NOT NULL)"
    )
    reason = """
        CASE WHEN is_life IS NULL THEN 'no_product'
             WHEN (is_life AND life IS NOT NULL) OR (is_nonlife AND nonlife IS NOT NULL) THEN 'not_booked'
             WHEN life IS NOT NULL OR nonlife IS NOT NULL THEN 'other_ledger'
             WHEN is_nonlife AND contract_id IS NULL THEN 'no_contract'
             WHEN any_paid THEN 'allocation_rejected'
             WHEN any_valid THEN 'payment_missing'
             ELSE 'not_paid' END AS reason
    """
    dates = aggregate_cohort_dates(
        Ledgers(ledgers.nonlife, payments, allocations), routes
    )
    unbooked = join_ledger_dates(routes, dates).filter(f"({is_booked}) IS NOT TRUE")
    return unbooked.join(allocation_flags, "proposal_id", "left").selectExpr(
        "proposal_id", "contract_id", reason
    )


def premiums_by_contract(routes: DataFrame, dates: LedgerDates) -> DataFrame:
    """Return the ``life`` and ``nonlife`` first dates for each contract in ``routes``.

    ``routes`` is the output of ``build_ledger_routes`` joined to contracts. Only these proposals
    determine which ledgers a contract is looked up in, and only their life premiums count toward it.
    """
    linked_routes = routes.filter("contract_id IS NOT NULL")
    with_life = linked_routes.join(dates.life, "proposal_id", "left").selectExpr(
        "contract_id", "is_nonlife", "CASE WHEN is_life THEN life END AS life"
    )
    earliest_dates = [
        expr(f"min(life.first_{name}) AS first_{name}") for name in LEDGER_DATES
    ]
    contracts = with_life.groupBy("contract_id").agg(
        bool_or("is_nonlife").alias("is_nonlife"),
        when(count("life") > 0, struct(earliest_dates)).alias("life"),
    )
    return contracts.join(dates.nonlife, "contract_id", "left").selectExpr(
        "contract_id", "life", "CASE WHEN is_nonlife THEN nonlife END AS nonlife"
    )


def build_contract_premiums(
    proposals: DataFrame, links: DataFrame, ledgers: Ledgers
) -> DataFrame:
    """Compute ``premiums_by_contract`` for every contract linked to one of the proposals."""
    return premiums_by_contract(
        build_ledger_routes(proposals).join(links, "proposal_id"),
        aggregate_ledger_dates(ledgers),
    )


def unpivot_by_ledger(by_contract: DataFrame) -> DataFrame:
    """Unpivot the output of ``premiums_by_contract`` to one row per contract and matching ``ledger``."""
    unpivoted = by_contract.unpivot(
        "contract_id", ["life", "nonlife"], "ledger", "dates"
    )
    return unpivoted.filter("dates IS NOT NULL").select(
        "contract_id", "ledger", "dates.*"
    )


def find_ledger_conflicts(by_contract: DataFrame) -> DataFrame:
    """Return contracts whose first dates differ between the two ledgers, with both sets of dates."""
    date_columns = [
        f"{ledger}.first_{name} AS {ledger}_{name}"
        for ledger in ("life", "nonlife")
        for name in LEDGER_DATES
    ]
    return by_contract.filter(_ledgers_disagree()).selectExpr(
        "contract_id", *date_columns
    )


def reconcile_ledger_dates(by_contract: DataFrame) -> DataFrame:
    """Return one set of first dates per contract, failing the job if its ledgers conflict."""
    message = format_string(
        "contract %s has two different sets of premium dates", "contract_id"
    )
    validated = _fail_where(by_contract, _ledgers_disagree(), message)
    return validated.selectExpr(
        "contract_id", "coalesce(life, nonlife) AS dates"
    ).select("contract_id", "dates.*")


def _life_dates(life_payments: DataFrame) -> DataFrame:
    return life_payments.groupBy("proposal_id").agg(
        struct(first_date_aggregates()).alias("life")
    )


def _nonlife_dates(postings: DataFrame) -> DataFrame:
    return postings.groupBy("contract_id").agg(
        struct(first_date_aggregates()).alias("nonlife")
    )


def _ledgers_disagree() -> Column:
    # Struct comparison is null-safe for each field, but returns null if either struct is null.
    return expr("life <> nonlife")


def _fail_where(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Pass rows through unchanged, failing the job on the first row that matches ``condition``."""
    # A filter is evaluated regardless of column pruning. The always-true partition ID check makes
    # it nondeterministic, so the optimizer can neither push it down to rows that were never looked
    # up nor push a later filter below it and hide rows from the check.
    nondeterministic_condition = condition & (spark_partition_id() >= 0)
    return df.filter(
        when(nondeterministic_condition, raise_error(message)).otherwise(True)
    )
