"""Tests for the daily premium job (rebuild, reload and merge) and the detail report."""

import pytest

from periodburn.plans import premium_refresh, reports
from periodburn.queries.closing import status_extract
from periodburn.queries.premiums import unbooked_premium_reasons
from periodburn.sources.schemas import (
    FIRST_PREMIUMS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from periodburn.sources.tables import create_table
from tests.building import (
    CALENDAR_ROWS,
    TODAY,
    allocation,
    at,
    day,
    make_sources,
    payment,
    make_posting,
    proposal,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows

NONLIFE_DATES = (at("06-02"), at("06-03"), at("06-04"))
LIFE_DATES = (at("06-05"), at("06-06"), at("06-07"))

# Proposal A has rows in both ledgers; its product determines which ledger is used.
BOTH_LEDGERS = {
    "contract_links": [("A", "K")],
    "nonlife_ledger": [make_posting("K")],
    "life_payments": [payment(1)],
    "life_allocations": [allocation(1, "A")],
}


def first_premiums(spark, **tables):
    return premium_refresh.build_first_premium_rows(
        make_sources(spark, **BOTH_LEDGERS | tables), TODAY
    )


def detail(spark, **tables):
    return reports.build_detail_rows(
        make_sources(spark, **BOTH_LEDGERS | tables), TODAY, day("01-01")
    )


@pytest.mark.parametrize(
    ("products", "expected"),
    [
        (["ÉLET"], [LIFE_DATES]),
        (["LAKÁS", "élet"], [NONLIFE_DATES]),
        (["ÉLET", "LAKÁS"], [LIFE_DATES, NONLIFE_DATES]),
        ([None, ""], []),
    ],
)
def test_product_determines_ledger(spark, products, expected):
    result_df = first_premiums(
        spark, proposals=[proposal("A", product) for product in products]
    )
    assert_same_rows(result_df, [("A", "K", *dates) for dates in expected])


def test_deduplicates_identical_rows_across_ledgers(spark):
    result_df = first_premiums(
        spark,
        proposals=[proposal("A", "ÉLET"), proposal("A")],
        nonlife_ledger=[make_posting("K", "06-05", "06-06", None)],
        life_allocations=[allocation(1, "A", booked=None)],
    )
    assert_same_rows(result_df, [("A", "K", at("06-05"), at("06-06"), None)])


def test_takes_min_per_date_column_and_keeps_matches_with_null_dates(spark):
    result_df = first_premiums(
        spark,
        proposals=[proposal("A"), proposal("B")],
        contract_links=[("A", "K"), ("B", "L")],
        nonlife_ledger=[
            make_posting("K", "03-01", "03-09", None),
            make_posting("K", "03-05", "03-06", "03-10"),
            make_posting("L", None, None, None),
        ],
    )
    assert_same_rows(
        result_df,
        [
            ("A", "K", at("03-01"), at("03-06"), at("03-10")),
            ("B", "L", None, None, None),
        ],
    )


@pytest.mark.parametrize("report", [first_premiums, detail])
@pytest.mark.parametrize("product", ["LAKÁS", None])
def test_raises_on_duplicate_links_for_in_scope_proposal(spark, report, product):
    with pytest.raises(Exception, match="proposal A has several contract links"):
        report(
            spark, proposals=[proposal("A", product)], contract_links=[("A", "K")] * 2
        ).count()


@pytest.mark.parametrize("report", [first_premiums, detail])
def test_ignores_duplicate_links_for_out_of_scope_proposals(spark, as_if_large, report):
    result_df = report(
        spark,
        proposals=[proposal("A"), proposal("old", arrived="2017-08-31")],
        contract_links=[("A", "K"), *[("old", "K"), ("unknown", "K"), ("", "K")] * 2],
    )
    assert values(result_df, "proposal_id") == ["A"]


def test_failed_rebuild_preserves_existing_table(spark, tmp_path):
    tables = {**BOTH_LEDGERS, "proposals": [proposal("A")]}
    premium_refresh.rebuild_first_premiums(
        make_sources(spark, **tables), TODAY, str(tmp_path)
    )
    invalid_sources = make_sources(
        spark, **tables | {"contract_links": [("A", "K"), ("A", "L")]}
    )
    with pytest.raises(Exception, match="several contract links"):
        premium_refresh.rebuild_first_premiums(invalid_sources, TODAY, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [("A", "K", *NONLIFE_DATES)])


def test_reload_preserves_schema_and_drops_proposals_outside_window(spark, tmp_path):
    schema = make_schema(
        **dict.fromkeys(reversed(FIRST_PREMIUMS_SCHEMA.names[2:]), TIMESTAMP_NTZ),
        contract_id=STRING,
        proposal_id=STRING
    )
    create_table(spark, "reloaded_premiums", schema, str(tmp_path / "table"))
    sources = make_sources(
        spark,
        proposals=[proposal("A"), proposal("leaves", arrived="2017-09-15")],
        contract_links=[("A", "K"), ("leaves", "K")],
        nonlife_ledger=[make_posting("K")],
    )
    assert (
        premium_refresh.reload_first_premiums(
            sources, TODAY, "reloaded_premiums"
        ).count()
        == 2
    )
    reloaded_df = premium_refresh.reload_first_premiums(
        sources, day("06-21"), "reloaded_premiums"
    )
    assert reloaded_df.schema == schema
    assert_same_rows(reloaded_df, [(*reversed(NONLIFE_DATES), "K", "A")])


def test_merge_keeps_earliest_dates_and_is_idempotent(spark, tmp_path):
    sources = make_sources(
        spark,
        proposals=[proposal(key) for key in "ABCD"] + [proposal("A", "ÉLET")],
        contract_links=[(key, key.lower()) for key in "ABCD"],
    )

    def merge(load_name, **ledger_rows):
        ledgers = make_sources(spark, life_payments=[payment(1)], **ledger_rows).ledgers
        return premium_refresh.merge_first_premiums(
            sources, ledgers, TODAY, str(tmp_path), load_name
        )

    initial_df = merge(
        "one",
        nonlife_ledger=[
            make_posting("a"),
            make_posting("b", booked=None),
            make_posting("c"),
        ],
    )
    assert values(initial_df, "merge_action") == ["inserted"] * 3
    updates = {
        "nonlife_ledger": [
            make_posting("b", "06-01", "06-30"),
            make_posting("c", paid="06-30"),
            make_posting("d"),
        ],
        "life_allocations": [allocation(1, "A")],
    }
    expected = [
        ("A", "a", *NONLIFE_DATES, "unchanged"),
        ("A", "a", *LIFE_DATES, "updated"),
        ("B", "b", at("06-01"), at("06-03"), at("06-04"), "updated"),
        ("C", "c", *NONLIFE_DATES, "unchanged"),
        ("D", "d", *NONLIFE_DATES, "inserted"),
    ]
    assert_same_rows(merge("two", **updates), expected)
    assert_same_rows(merge("two", **updates), expected)
    assert_same_rows(merge("three"), [(*row[:-1], "unchanged") for row in expected])
    stored_df = premium_refresh.read_first_premiums(spark, str(tmp_path))
    assert_same_rows(stored_df, [row[:-1] for row in expected])


def test_incremental_merges_match_rebuild_when_inputs_change_between_loads(
    spark, tmp_path
):
    links = [("A", "K"), ("new", "K"), ("leaves", "K")]
    initial_proposals = [
        proposal("A"),
        proposal("life", "ÉLET"),
        proposal("leaves", arrived="2017-09-15"),
    ]
    older_load = {
        "nonlife_ledger": [make_posting("K", "03-02", "03-03")],
        "life_allocations": [allocation(1, "life")],
    }
    newer_load = {"nonlife_ledger": [make_posting("K")], "life_payments": [payment(1)]}

    def merge(load_name, proposals, run_day, ledger_rows):
        sources = make_sources(
            spark, proposals=proposals, contract_links=links, **ledger_rows
        )
        return premium_refresh.merge_first_premiums(
            sources, sources.ledgers, run_day, str(tmp_path), load_name
        )

    assert values(
        merge("older", initial_proposals, TODAY, older_load), "proposal_id"
    ) == ["A", "leaves"]
    earliest_dates = (at("03-02"), at("03-03"), at("06-04"))
    assert_same_rows(
        merge("newer", [*initial_proposals, proposal("new")], day("06-21"), newer_load),
        [
            ("A", "K", *earliest_dates, "unchanged"),
            ("new", "K", *earliest_dates, "inserted"),
            ("life", None, *LIFE_DATES, "inserted"),
        ],
    )


def test_unbooked_proposals_get_first_matching_reason(spark, tmp_path):
    life_reasons = [
        "other_ledger",
        "allocation_rejected",
        "payment_missing",
        "not_paid",
    ]
    data_dir = write_tables(
        tmp_path,
        closing_calendar=CALENDAR_ROWS,
        proposals=[
            proposal("no_product", None),
            *(
                proposal(key)
                for key in (
                    "not_booked",
                    "no_contract",
                    "booked",
                    "booked by an older row",
                )
            ),
            *(proposal(key, "ÉLET") for key in life_reasons),
            proposal("booked by an older row", "ÉLET", arrived="2017-12-01"),
        ],
        contract_links=[
            ("not_booked", "U"),
            ("other_ledger", "K"),
            ("booked", "K"),
            ("no_product", "K"),
        ],
        nonlife_ledger=[make_posting("K"), make_posting("U", booked=None)],
        life_payments=[payment(1), payment(2, kind="topup")],
        life_allocations=[
            allocation(1, "allocation_rejected", currency="EUR"),
            allocation(9, "payment_missing"),
            allocation(2, "not_paid", currency="EUR"),
            allocation(1, "booked by an older row"),
        ],
    )
    reasons_df = unbooked_premium_reasons(spark, data_dir).select(
        "proposal_id", "reason"
    )
    assert_same_rows(
        reasons_df,
        [
            (key, key)
            for key in ["no_product", "not_booked", "no_contract", *life_reasons]
        ],
    )


def test_reasons_cover_exactly_the_unbooked_proposals_in_status_extract(spark, odd_dir):
    extract_df = status_extract(spark, odd_dir).filter("proposal_id IS NOT NULL")
    booked_df = extract_df.filter("first_booked_at IS NOT NULL").select("proposal_id")
    unbooked_df = unbooked_premium_reasons(spark, odd_dir).select("proposal_id")
    assert_same_rows(unbooked_df, extract_df.select("proposal_id").subtract(booked_df))


def test_detail_report_joins_dates_by_contract(spark):
    tables = {
        "proposals": [
            proposal("A", "ÉLET"),
            proposal("sharing", None),
            proposal("unlinked", "ÉLET"),
        ],
        "contract_links": [("A", "K"), ("sharing", "K")],
        "life_allocations": [allocation(1, "A"), allocation(1, "unlinked")],
    }
    assert_same_rows(
        detail(spark, **tables).select(
            "proposal_id", "first_booked_at", "premium_label"
        ),
        [
            ("A", at("06-07"), "Van konyvelt dij"),
            ("sharing", at("06-07"), "Van konyvelt dij"),
            ("unlinked", None, "Nincs konyvelt dij"),
        ],
    )
    assert values(first_premiums(spark, **tables), "proposal_id") == ["A", "unlinked"]


def test_detail_report_raises_only_on_conflicting_ledger_dates(spark):
    tables = {
        "proposals": [proposal("A", "ÉLET"), proposal("B")],
        "contract_links": [("A", "K"), ("B", "K")],
        "nonlife_ledger": [make_posting("K", "06-05", "06-06", None)],
    }
    with pytest.raises(
        Exception, match="contract K has two different sets of premium dates"
    ):
        detail(spark, **tables).collect()
    consistent_df = detail(
        spark, **tables, life_allocations=[allocation(1, "A", booked=None)]
    )
    assert values(consistent_df, "first_paid_at") == [at("06-05")] * 2
