"""Tests for period assignment and closing scope."""

from datetime import date, datetime, time, timedelta
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from periodburn.functions.calendar import DaySteps
from periodburn.operators import proposals
from periodburn.sources.schemas import TIMESTAMP_NTZ, make_schema
from tests.building import (
    CALENDAR_ROWS,
    JULY,
    JUNE,
    MAY,
    TODAY,
    day,
    make_df,
    make_sources,
    proposal,
    values,
)
from tests.comparing import assert_same_rows

DAYS = st.dates(date(2018, 1, 1), date(2018, 2, 15))


def smallest_ahead(cutoffs, lookup_date):
    return min(
        (value for cutoff, value in cutoffs if value and cutoff >= lookup_date),
        default=None,
    )


@given(st.lists(st.tuples(DAYS, st.none() | DAYS)), DAYS)
def test_date_lookup_returns_min_over_remaining_cutoffs(cutoffs, lookup_date):
    assert DaySteps.smallest_ahead(cutoffs).on(lookup_date) == smallest_ahead(
        cutoffs, lookup_date
    )


@pytest.mark.parametrize("months", [0, 1, 20, 600])
def test_column_lookup_matches_reference_for_any_calendar_length(spark, months):
    rng, start = Random(months), date(2000, 1, 1)
    periods = [start + timedelta(days=30 * n) for n in range(months)]
    cutoffs = [
        (period + timedelta(days=rng.randrange(50)), period) for period in periods
    ]
    steps = DaySteps.smallest_ahead(cutoffs)
    days = [cutoff + timedelta(days=n) for cutoff, _ in cutoffs for n in (0, 1)] + [
        date(1990, 1, 1)
    ]
    timestamps = [datetime.combine(d, t) for d in days for t in (time.min, time.max)]
    df = make_df(
        spark, make_schema(moment=TIMESTAMP_NTZ), [(ts,) for ts in [*timestamps, None]]
    )
    for ts, value in df.select("moment", steps.of("moment")).collect():
        assert value == (ts and smallest_ahead(cutoffs, ts.date()))


def test_accepts_open_ended_last_cutoff(spark):
    sources = make_sources(
        spark,
        closing_calendar=[*CALENDAR_ROWS, (day("08-01"), date.max, date.max)],
        proposals=[proposal("A", arrived="2081-04-03")],
    )
    periods_df = proposals.with_periods(sources.proposals, sources.calendar)
    assert values(periods_df, "arrival_period") == [day("08-01")]


def test_long_open_ended_calendar_builds_shallow_lookup_expression(spark):
    periods = [date(2010 + n // 12, n % 12 + 1, 1) for n in range(120)]
    cutoffs = [(period.replace(day=20), period) for period in periods[:-1]] + [
        (date.max, periods[-1])
    ]
    lookup = DaySteps.smallest_ahead(cutoffs).of("moment")
    nesting_depths = accumulate({"(": 1, ")": -1}.get(char, 0) for char in str(lookup))
    assert max(nesting_depths) <= 10 and "array" not in str(lookup)
    df = make_df(
        spark,
        make_schema(moment=TIMESTAMP_NTZ),
        [(datetime(2018, 6, 21),), (datetime(9000, 1, 1),)],
    )
    assert values(df.select(lookup.alias("period")), "period") == [JULY, periods[-1]]


def test_current_period_includes_dispatch_cutoff_day(spark):
    current_period = make_sources(spark).calendar.current_period
    assert [current_period.on(day(text)) for text in ("06-20", "06-21", "07-20")] == [
        JUNE,
        JULY,
        None,
    ]


def test_current_period_uses_cutoff_month_instead_of_period_column(spark):
    for period in (JUNE, None):
        calendar = make_sources(
            spark, closing_calendar=[(period, None, day("07-02"))]
        ).calendar
        assert calendar.current_period.on(TODAY) == JULY


def test_closing_deadline_is_dispatch_cutoff_of_arrival_period(spark):
    deadline = make_sources(spark).calendar.closing_deadline()
    assert [deadline.on(day("06-08")), deadline.on(day("06-09"))] == [
        day("06-20"),
        day("07-19"),
    ]


def test_current_closing_scope_and_reason_counts(spark):
    in_scope = [
        proposal("first day of the lookback", arrived="02-01"),
        proposal("end of the arrival cut-off day", arrived="06-08 23:59:59"),
        proposal("closed in the period", arrived="05-02", closed="05-19"),
        proposal("closed past the calendar", arrived="05-02", closed="08-01"),
    ]
    out_of_scope = [
        proposal("too old", arrived="01-31 23:59:59"),
        proposal("arrives later", arrived="06-09"),
        proposal("closed before", arrived="05-02", closed="05-18 23:59:59"),
        proposal("closed after", arrived="05-02", closed="06-21"),
        proposal("no arrival", arrived=None),
    ]
    sources = make_sources(spark, proposals=in_scope + out_of_scope)
    closing_df = proposals.filter_current_closing(
        sources.proposals, sources.calendar, TODAY
    )
    assert values(closing_df, "proposal_id") == sorted(row[0] for row in in_scope)
    reasons_df = proposals.count_scope_reasons(
        sources.proposals, sources.calendar, TODAY
    )
    assert dict(reasons_df.select("reason", "proposal_count").collect()) == {
        "in_scope": 4,
        "too_old": 1,
        "arrives_later": 1,
        "closed_other_period": 2,
        "no_arrival_period": 1,
    }


def test_calendar_correction_reports_only_proposals_with_changed_periods(spark):
    rows = [
        proposal("moves", arrived="06-08"),
        proposal("stays", arrived="06-06"),
        proposal("falls off", arrived="05-02", closed="07-19"),
    ]
    sources = make_sources(spark, proposals=rows)
    shifted_rows = [
        (period, *(cutoff - timedelta(days=2) for cutoff in cutoffs))
        for period, *cutoffs in CALENDAR_ROWS
    ]
    corrected_calendar = make_sources(spark, closing_calendar=shifted_rows).calendar
    assert_same_rows(
        proposals.find_period_changes(
            sources.proposals, sources.calendar, corrected_calendar
        ),
        [("moves", JUNE, JULY, None, None), ("falls off", MAY, MAY, JULY, None)],
    )
