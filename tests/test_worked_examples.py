"""Tests that compare reports on small inputs with hand-calculated expected values."""

import pytest

from periodburn.queries.catalog import all_queries
from tests.building import (
    CALENDAR_ROWS,
    JULY,
    JUNE,
    MAY,
    at,
    day,
    history_row,
    make_poll,
    make_posting,
    proposal,
    write_tables,
)
from tests.comparing import assert_same_rows

QUERIES = all_queries()
PROCESSED = "Feldolgozott"
WAITING = ("Fuggo", "Dijra var")
FINISHED = (PROCESSED, "Dijra var")

# A is processed on the 13th. B is processed, missing from the second poll and reopened. C is seen once.
THREE_POLLS = [
    *[make_poll(1, "06-11", "A")] * 2,
    make_poll(2, "06-11", "B", PROCESSED),
    make_poll(3, "06-12", "A", PROCESSED),
    make_poll(4, "06-12", "A"),
    make_poll(5, "06-12", "C"),
    make_poll(6, "06-13", "A", PROCESSED),
    make_poll(7, "06-13", "B"),
]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name].run(
        spark, write_tables(tmp_path, closing_calendar=CALENDAR_ROWS, **tables)
    )


def make_snapshot_rows(*snapshots):
    """Build history rows from (timestamp, backlog, processed volume) tuples."""
    return [
        history_row(timestamp, count, group)
        for timestamp, *counts in snapshots
        for count, group in zip(counts, ("Fuggo", PROCESSED))
    ]


def test_poll_churn(report):
    assert_same_rows(
        report("poll_churn", proposal_polls=[*THREE_POLLS, make_poll(8, "06-14", "A")]),
        [
            (at("06-12"), at("06-11"), 1, 1, 0, 0),
            (at("06-13"), at("06-12"), 1, 1, 1, 0),
            (at("06-14"), at("06-13"), 0, 1, 0, 1),
        ],
    )


def test_status_transitions(report):
    assert_same_rows(
        report("status_transitions", proposal_polls=THREE_POLLS),
        [
            (*WAITING, *WAITING, 1, 0.5),
            (*WAITING, *FINISHED, 1, 0.5),
            (*FINISHED, *WAITING, 1, 1.0),
        ],
    )


def test_status_spells(report):
    assert_same_rows(
        report("status_spells", proposal_polls=THREE_POLLS),
        [
            ("A", at("06-11"), at("06-13"), *WAITING, 2),
            ("A", at("06-13"), None, *FINISHED, 1),
            ("B", at("06-11"), at("06-13"), *FINISHED, 1),
            ("B", at("06-13"), None, *WAITING, 1),
            ("C", at("06-12"), None, *WAITING, 1),
        ],
    )


def test_processing_chance(report):
    assert_same_rows(
        report("processing_chance", proposal_polls=THREE_POLLS),
        [(*WAITING, num_polls, 1 - 0.5**num_polls) for num_polls in range(1, 11)],
    )


def stays(*days_and_groups):
    """Build two polls per (days, group) pair: one waiting on 1 May, and one `days` later in status group `group`."""
    return [
        row
        for n, (days, group) in enumerate(days_and_groups)
        for row in (
            make_poll(2 * n, "05-01", f"P{n}"),
            make_poll(2 * n + 1, f"05-{1 + days:02}", f"P{n}", group),
        )
    ]


def test_dwell_time_percentiles_are_null_when_most_spells_are_ongoing(report):
    polls = stays((1, PROCESSED), *[(29, "Függő")] * 9)
    dwell_times_df = report("status_dwell_times", proposal_polls=polls)
    assert_same_rows(dwell_times_df, [(*WAITING, 1, 9, None, None, 29.0, 29)])


def test_dwell_times_treat_ongoing_spells_as_right_censored(report):
    # Survival is 4/5 after day 1, 4/5 * 3/4 after day 2, half of that after day 6, and 0 after day 9.
    polls = stays(
        (1, PROCESSED), (2, PROCESSED), (4, "Függő"), (6, PROCESSED), (9, PROCESSED)
    )
    assert_same_rows(
        report("status_dwell_times", proposal_polls=polls),
        [(*WAITING, 4, 1, 6, 9, 4.0, 4)],
    )


def test_closing_survival(report):
    proposals = [
        proposal("A", closed="06-03"),
        proposal("open for four days", arrived="06-11"),
        proposal("C", closed="06-07"),
        proposal("closes after the run", closed="06-18"),
        proposal("impossible", closed="05-01"),
    ]
    assert_same_rows(
        report("closing_survival", proposals=proposals),
        [("LAKAS", 2, 4, 1, 0.75), ("LAKAS", 6, 2, 1, 0.375)],
    )


def test_period_roll_forward(report):
    closing_dates = ["05-03", "05-19", None]
    proposals = [
        *(proposal("A", arrived="05-02", closed=closed) for closed in closing_dates),
        proposal("D"),
    ]
    assert_same_rows(
        report("period_roll_forward", proposals=proposals),
        [
            (MAY, "Halozat", 0, 3, 1, 2),
            (JUNE, "Halozat", 2, 1, 1, 2),
            (JULY, "Halozat", 2, 0, 0, 2),
        ],
    )


def test_burn_velocity(report):
    history = make_snapshot_rows(
        ("06-14 09:00", 10, 0), ("06-14 11:00", 4, 6), ("06-15 07:00", 9, 6)
    )
    assert_same_rows(
        report("burn_velocity", snapshot_history=history).drop(
            "product_group", "channel", "snapshot_at"
        ),
        [(10, None, None), (4, 6, 3.0), (9, -5, -0.25)],
    )


def test_burn_by_days_to_cutoff(report):
    history = make_snapshot_rows(
        ("05-16 09:00", 4, 0),
        ("05-16 17:00", 1, 3),
        ("06-18 09:00", 1, 1),
        ("06-19", 0, 2),
    )
    assert_same_rows(
        report("burn_by_days_to_cutoff", snapshot_history=history).drop(
            "product_group"
        ),
        [
            (day("05-18"), 2, 0.25, None),
            (day("06-20"), 2, 0.5, 0.25),
            (day("06-20"), 1, 0.0, None),
        ],
    )


def test_burn_trend_forecast(report):
    history = make_snapshot_rows(
        ("05-17", 1, 9), ("06-11", 9, 1), ("06-13", 8, 2), ("06-15", 7, 3)
    )
    assert_same_rows(
        report("burn_trend_forecast", snapshot_history=history),
        [("ELET", 3, -0.05, 0.4)],
    )


def test_late_bookings(report):
    booking_times = ["05-18 23:00", "05-19", "06-25", None]
    ledger = [make_posting("K", "05-17", booked=booked) for booked in booking_times]
    ledger += [make_posting("L"), make_posting("L", None)]
    assert_same_rows(
        report("late_bookings", nonlife_ledger=ledger),
        [(MAY, 4, 1, 2, 1), (JUNE, 1, 0, 0, 0)],
    )


def test_premium_lag_percentiles(report):
    booking_dates = {"A": "05-31", "B": "06-03", "C": "06-13", "unbooked": None}
    lags_df = report(
        "premium_lag_percentiles",
        proposals=[proposal(key) for key in booking_dates],
        contract_links=[(key, key) for key in booking_dates],
        nonlife_ledger=[
            make_posting(key, booked=booked_at)
            for key, booked_at in booking_dates.items()
        ],
    )
    assert_same_rows(lags_df, [("LAKAS", "Halozat", 3, 2.0, 10.0)])


def test_label_variants(report):
    products = [
        "ÉLET",
        "ÉLET",
        "ELET",
        "élet",
        "ÉLET ",
        "E\N{COMBINING ACUTE ACCENT}LET",
        "LAKÁS",
    ]
    assert_same_rows(
        report(
            "label_variants", proposals=[proposal("A", product) for product in products]
        ),
        [
            ("product_group", variant, "ELET", 1)
            for variant in ("elet", "ELET ", "E?LET")
        ],
    )
