"""Data quality checks for rows that the closing reports would silently drop or miscount."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    struct,
    trunc,
    when,
)

from periodburn.functions.calendar import ClosingCalendar
from periodburn.functions.labels import fold_ascii, is_processed
from periodburn.operators.joins import skew_join_lookup
from periodburn.operators.premiums import is_premium_payment
from periodburn.operators.proposals import LABEL_COLUMNS, with_periods
from periodburn.rules import ALLOCATION_RULES
from periodburn.sources.folders import materialize
from periodburn.sources.inputs import Ledgers
from periodburn.sources.tables import empty_strings_to_null


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, in one pass per table."""
    profiles = []
    for table_name, table in tables.items():
        metric_exprs = ", ".join(
            f"struct('{name}' AS column_name, count(*) AS row_count,"
            f" count(*) - count(`{name}`) AS null_count, count(DISTINCT `{name}`) AS distinct_count)"
            for name in table.columns
        )
        summary = table.selectExpr(f"array({metric_exprs}) AS figures")
        profiles.append(
            summary.select(lit(table_name).alias("table_name"), inline("figures"))
        )
    return reduce(DataFrame.unionByName, profiles)


def with_rule_violations(proposals: DataFrame, calendar: ClosingCalendar) -> DataFrame:
    """Add ``problems``: the comma-separated names of the rules a row violates, empty if none."""
    id_counts = (
        proposals.filter("proposal_id IS NOT NULL").groupBy("proposal_id").count()
    )
    duplicate_ids = materialize(id_counts.filter("count > 1"))
    processed = is_processed()
    violations = {
        "missing_id": isnull("proposal_id"),
        "repeated_id": isnotnull("count"),
        "missing_product": isnull("product_group"),
        "missing_status_group": isnull("status_group"),
        "no_arrival_period": isnull("arrival_period"),
        "closed_before_arrival": expr("closed_at < arrived_at"),
        "no_closing_period": expr("closed_at IS NOT NULL AND closing_period IS NULL"),
        "processed_not_closed": isnull("closed_at") & processed,
        "closed_not_processed": isnotnull("closed_at") & ~processed,
    }
    problems = concat_ws(
        ",", *(when(condition, name) for name, condition in violations.items())
    )
    enriched = with_periods(
        skew_join_lookup(proposals, duplicate_ids, "proposal_id"), calendar
    )
    return enriched.select(*proposals.columns, problems.alias("problems"))


def label_variants(proposals: DataFrame) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, outer whitespace or combining accents.

    ASCII folding does not fix these, so each becomes a separate category in the reports: a variant of the
    life product is looked up in the wrong ledger, and a variant of the processed group counts as pending.
    """
    raw_counts = (
        proposals.unpivot([], list(LABEL_COLUMNS), "column_name", "text")
        .filter("text IS NOT NULL")
        .groupBy("column_name", "text")
        .count()
        .withColumn("bare", regexp_replace("text", r"\p{M}|\A\s+|\s+\z", ""))
    )
    label_counts = raw_counts.groupBy(
        "column_name",
        lower(fold_ascii("bare")).alias("gist"),
        fold_ascii("text").alias("label"),
    ).agg(F.sum("count").alias("proposal_count"))
    frequency_window = Window.partitionBy("column_name", "gist").orderBy(
        desc("proposal_count"), "label"
    )
    canonical_label = first("label").over(frequency_window).alias("usual_label")
    return label_counts.select(
        "column_name", "label", canonical_label, "proposal_count"
    ).filter("label <> usual_label")


def audit_calendar(calendar_df: DataFrame, proposals: DataFrame) -> DataFrame:
    """Report each period's calendar errors, along with its arrival and closing counts.

    ``off_month`` flags a dispatch cut-off outside the period's month. While that is the next cut-off,
    the current period differs from the period assigned to its closings.
    """
    period_checks = (
        calendar_df.filter("period IS NOT NULL")
        .groupBy("period")
        .agg(
            expr("count(*) AS calendar_rows"),
            expr(
                "bool_or(arrival_cutoff IS NULL OR dispatch_cutoff IS NULL) AS missing_cutoff"
            ),
            expr(
                "count_if(trunc(dispatch_cutoff, 'month') <> period) > 0 AS off_month"
            ),
        )
    )
    event_counts = (
        with_periods(proposals, ClosingCalendar.from_table(calendar_df))
        .unpivot([], ["arrival_period", "closing_period"], "event", "period")
        .groupBy("period")
        .agg(
            expr("count_if(event = 'arrival_period') AS arrival_count"),
            expr("count_if(event = 'closing_period') AS closing_count"),
        )
    )
    return period_checks.join(event_counts, "period", "left").fillna(
        0, ["arrival_count", "closing_count"]
    )


def find_orphan_keys(
    proposals: DataFrame, links: DataFrame, ledgers: Ledgers
) -> DataFrame:
    """Check referential integrity by counting child rows and keys with no parent in each relation."""
    by_proposal = _count_orphans(
        "proposal_id",
        {"proposal": proposals, "link": links, "allocation": ledgers.allocations},
        [("proposal", "link"), ("link", "proposal"), ("allocation", "proposal")],
    )
    by_contract = _count_orphans(
        "contract_id", {"ledger": ledgers.nonlife, "link": links}, [("ledger", "link")]
    )
    by_payment = _count_orphans(
        "payment_id",
        {"allocation": ledgers.allocations, "payment": ledgers.payments},
        [("allocation", "payment")],
    )
    return by_proposal.unionByName(by_contract).unionByName(by_payment)


def find_payment_version_conflicts(payments: DataFrame) -> DataFrame:
    """Find payments with multiple versions after deduplication, flagging type and date differences."""
    valid_payments = empty_strings_to_null(payments.filter("payment_id IS NOT NULL"))
    versions = valid_payments.groupBy(valid_payments.columns).count()
    summary = versions.groupBy("payment_id").agg(
        expr("sum(count) AS row_count"),
        expr("count(*) AS version_count"),
        _has_multiple_values("payment_type").alias("type_differs"),
        _has_multiple_values("paid_at", "received_at").alias("dates_differ"),
    )
    return summary.filter("version_count > 1")


def count_allocation_rejections(
    allocations: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count life allocations per booking month by the first premium rule they fail, if any."""
    payment_flags = payments.groupBy("payment_id").agg(
        (count_if(is_premium_payment()) > 0).alias("is_premium")
    )
    failed_rules = [
        when(~col(column).eqNullSafe(value), name)
        for name, (column, value) in ALLOCATION_RULES.items()
    ]
    rule_results = allocations.select(
        "payment_id",
        trunc("booked_at", "month").alias("booked_month"),
        coalesce(*failed_rules).alias("failed_rule"),
    )
    payment_outcome = expr(
        "CASE is_premium WHEN true THEN 'eligible' WHEN false THEN 'payment_type'"
        " ELSE 'no_payment' END"
    )
    return (
        skew_join_lookup(rule_results, payment_flags, "payment_id")
        .groupBy(
            "booked_month", coalesce("failed_rule", payment_outcome).alias("outcome")
        )
        .agg(count("*").alias("allocation_count"))
    )


def late_bookings(ledger: DataFrame, calendar: ClosingCalendar) -> DataFrame:
    """Count non-life premiums paid by each period's dispatch cut-off but booked later or never."""
    posting_periods = ledger.select(
        "contract_id",
        calendar.closing_period.of("paid_at").alias("paid_period"),
        calendar.closing_period.of("booked_at").alias("booked_period"),
    )
    # Keep the contract ID only for late rows, so map-side aggregation collapses the rest before the shuffle.
    late_contract_id = expr(
        "CASE WHEN booked_period > paid_period THEN contract_id END"
    )
    posting_counts = posting_periods.groupBy(
        "paid_period", "booked_period", late_contract_id.alias("contract_id")
    ).count()
    return (
        posting_counts.filter("paid_period IS NOT NULL")
        .groupBy("paid_period")
        .agg(
            expr("sum(count) AS posting_count"),
            expr("sum(if(booked_period IS NULL, count, 0)) AS unbooked_count"),
            expr("sum(if(booked_period > paid_period, count, 0)) AS late_count"),
            expr("count(DISTINCT contract_id) AS late_contracts"),
        )
    )


def _has_multiple_values(*columns: str) -> Column:
    """Check whether a group has multiple distinct values, using a struct so that null counts as a value."""
    values = struct(*columns)
    return F.min(values) != F.max(values)


def _count_orphans(
    key: str, tables: Mapping[str, DataFrame], relations: list[tuple[str, str]]
) -> DataFrame:
    """Count orphans for all (child, parent) relations on ``key`` with one shuffle and no join."""
    tagged_tables = [
        table.selectExpr(
            key, *(f"{int(name == source_name)} AS {name}" for name in tables)
        )
        for source_name, table in tables.items()
    ]
    rows_per_key = (
        reduce(DataFrame.unionByName, tagged_tables)
        .groupBy(key)
        .agg(*(expr(f"sum({name}) AS {name}") for name in tables))
    )
    metric_exprs = []
    for child, parent in relations:
        is_orphan = f"{key} IS NOT NULL AND {child} > 0 AND {parent} = 0"
        metric_exprs.append(f"""struct(
                '{child}_to_{parent}' AS relation,
                coalesce(sum({child}), 0) AS child_rows,
                coalesce(sum({child}) FILTER (WHERE {key} IS NULL), 0) AS null_key_rows,
                coalesce(sum({child}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows,
                count_if({is_orphan}) AS orphan_key_count)""")
    summary = rows_per_key.selectExpr(f"array({', '.join(metric_exprs)}) AS figures")
    return summary.select(inline("figures"))
