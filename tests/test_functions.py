"""Tests for the label, time and number column functions. The malformed inputs are synthetic."""

from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from periodburn.functions import labels, numbers, times
from periodburn.rules import ChannelRule
from periodburn.sources.schemas import DOUBLE, STRING, TIMESTAMP_NTZ, LONG, make_schema
from tests.building import at, make_df


def apply_column_function(spark, function, data_type, inputs) -> dict:
    df = make_df(spark, make_schema(value=data_type), [(value,) for value in inputs])
    return dict(df.select("value", function("value")).collect())


def test_fold_ascii_strips_hungarian_accents_and_masks_other_non_ascii(spark):
    expected = {
        "ÉLET": "ELET",
        "árvíztűrő TÜKÖRFÚRÓGÉP": "arvizturo TUKORFUROGEP",
        "E\u0301LET": "E?LET",
        "€ä🙂": "???",
        " a\n": " a\n",
        None: None,
    }
    assert apply_column_function(spark, labels.fold_ascii, STRING, expected) == expected


def test_is_life_requires_exact_match_after_ascii_folding(spark):
    expected = {
        "ÉLET": True,
        "ELÉT": True,
        "élet": False,
        "ÉLET ": False,
        "ELET\n": False,
        None: None,
    }
    assert apply_column_function(spark, labels.is_life, STRING, expected) == expected


def test_sales_channel_matches_prefix_or_exact_code(spark):
    codes_by_channel = {
        "Halozat": ["U1", "O"],
        "Alfa": ["DUF"],
        "Alkusz": ["B07", "I", "SF"],
        "Alternativ": ["PRF", "WF"],
        "Premium": ["PSF"],
        "Direkt": ["DUFX", "PRF2", "u1", " U1", "", None],
    }
    expected = {
        code: channel for channel, codes in codes_by_channel.items() for code in codes
    }
    assert (
        apply_column_function(spark, labels.sales_channel, STRING, expected) == expected
    )


def test_sales_channel_uses_first_matching_rule(spark):
    custom_rules = [
        ChannelRule("Bank", codes=("U9",)),
        ChannelRule("Agents", prefixes=("U",)),
    ]
    channels = apply_column_function(
        spark,
        lambda column: labels.sales_channel(column, custom_rules),
        STRING,
        ["U9", "U1"],
    )
    assert channels == {"U9": "Bank", "U1": "Agents"}


def test_timestamp_parsing_is_strict(spark):
    valid = {
        "2018-06-15 10:00:00.0": at("06-15 10:00"),
        "2018-06-15 10:00:00.123456": at("06-15 10:00:00.123456"),
        "2018-06-01": at("06-01"),
        "2018-03-25 02:30:00": at("03-25 02:30"),
    }
    invalid = [
        *[
            "junk",
            "",
            "2018-02-30",
            "2018-6-1",
            "2018-06-01 ",
            "2018-06-01\n",
            "0000-01-01",
        ],
        *[
            "2018-06-15 10:00",
            "2018-06-15 24:00:00",
            "2018-06-15 10:00:00.1234567",
            "２０１８-06-01",
        ],
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert (
        apply_column_function(spark, times.parse_wall_clock, STRING, expected)
        == expected
    )


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    in_dst_gap = at("03-25 02:30")
    after_dst_gap = at("03-25 04:00:00.5")
    assert apply_column_function(
        spark, times.hour_start, TIMESTAMP_NTZ, [in_dst_gap]
    ) == {in_dst_gap: at("03-25 02:00")}

    def seconds_since_midnight(column):
        return times.seconds_between(times.wall_clock(at("03-25")), col(column))

    assert apply_column_function(
        spark, seconds_since_midnight, TIMESTAMP_NTZ, [after_dst_gap]
    ) == {after_dst_gap: 4 * 3600 + 0.5}


def test_spark_and_python_office_hour_checks_agree(spark):
    expected = {
        at("06-15 06:59:59"): False,
        at("06-15 07:00"): True,
        at("06-15 17:59:59"): True,
        at("06-15 18:00"): False,
        at("06-16 10:00"): False,
        at("06-17 10:00"): False,
        at("06-18 10:00"): True,
    }
    assert (
        apply_column_function(spark, times.in_office_hours, TIMESTAMP_NTZ, expected)
        == expected
    )
    assert {ts: times.is_office_time(ts) for ts in expected} == expected


def test_office_hour_numbers_are_consecutive(spark):
    hours = [at("03-20") + timedelta(hours=n) for n in range(24 * 15)]
    office_hours = list(filter(times.is_office_time, hours))
    number_by_hour = apply_column_function(
        spark, times.office_hour_number, TIMESTAMP_NTZ, hours
    )
    for hour in hours:
        assert number_by_hour[hour] - number_by_hour[hours[0]] == sum(
            office_hour < hour for office_hour in office_hours
        )
    start_by_number = apply_column_function(
        spark, times.office_hour_start, LONG, number_by_hour.values()
    )
    assert [
        start_by_number[number_by_hour[hour]] for hour in office_hours
    ] == office_hours


def test_percentage_is_exact_and_rounds_half_to_even(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (3, 32, 4000, 8 * 10**11)
        for numerator in range(0, 60)
    ]
    df = make_df(spark, make_schema(part=LONG, whole=LONG), [*pairs, (1, 0)])
    for numerator, denominator, result in df.select(
        "*", numbers.percentage("part", "whole")
    ).collect():
        assert result == (
            float(round(Fraction(100 * numerator, denominator), 2))
            if denominator
            else None
        )


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (
            numbers.parse_count,
            {"007": 7, "9" * 18: 10**18 - 1, "1" * 19: None, "-1": None, "1 ": None},
        ),
        (
            numbers.parse_number,
            {"-2.5": -2.5, "+1E2": 100.0, "NaN": None, "1d": None, "1e": None},
        ),
    ],
)
def test_number_parsing_is_strict(spark, parse, expected):
    assert apply_column_function(spark, parse, STRING, expected) == expected


def test_is_finite_excludes_infinity_nan_and_null(spark):
    inputs = [1.5, -1e308, float("inf"), float("-inf"), float("nan"), None]
    actual = apply_column_function(spark, numbers.is_finite, DOUBLE, inputs)
    assert {value for value, is_finite in actual.items() if is_finite} == {1.5, -1e308}
