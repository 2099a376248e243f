"""Tests for column expressions against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from creditloom.functions import (
    categories,
    dates,
    distances,
    json_values,
    numbers,
    text,
)
from creditloom.sources.tables import create_local_table
from tests.support import day, parse_timestamp


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = create_local_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_non_finite_and_sentinel_values_become_null(evaluate):
    values = [1.5, 0.0, -9999.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite_or_null("x", [-9999]), "double", values) == [
        1.5,
        0.0,
        *[None] * 5,
    ]


def test_missing_values_are_filled_with_extreme_sentinels(evaluate):
    filled = evaluate(
        numbers.fill_missing("x"), "double", [2.0, None, math.nan, -math.inf, math.inf]
    )
    assert filled == [2.0, -9999999, -9999999, -9999999, 9999999]


def test_safe_divide_never_returns_infinity(evaluate):
    quotients = evaluate(
        numbers.safe_divide(F.lit(1e300), "x"), "double", [1e300, 0.0, None, 1e-300]
    )
    assert quotients == [1.0, None, None, None]
    assert evaluate(numbers.safe_divide("x", F.lit(3), digits=3), "double", [2.0]) == [
        0.667
    ]


def test_rounds_half_to_even(evaluate):
    assert evaluate(numbers.round_half_even("x"), "double", [0.5, 1.5, 2.5]) == [
        0,
        2,
        2,
    ]
    assert evaluate(numbers.round_half_even("x", 3), "double", [0.5015]) == [0.501]


def test_clamp_maps_null_to_upper_bound(evaluate):
    clamped = numbers.clamp("x", F.lit(1.0), F.lit(9.0))
    assert evaluate(clamped, "double", [0.0, 5.0, 10.0, None]) == [1, 5, 9, 9]


def test_logit_is_finite_at_bounds_and_sigmoid_inverts_it(evaluate):
    round_trip = numbers.sigmoid(numbers.logit("x"))
    assert evaluate(round_trip, "double", [0.0, 0.3, 1.0, None]) == [
        pytest.approx(1e-10),
        pytest.approx(0.3),
        pytest.approx(1 - 1e-10, abs=1e-15),
        None,
    ]


def test_two_digit_years_pivot_at_69(evaluate):
    texts = [
        "31-12-68",
        "01-01-69",
        "29-02-96",
        "31-02-19",
        "00-00-00",
        "XNA",
        "",
        None,
    ]
    parsed = evaluate(
        dates.parse_date("x", dates.DAY_MONTH_SHORT_YEAR), "string", texts
    )
    assert parsed == [
        day("2068-12-31"),
        day("1969-01-01"),
        day("1996-02-29"),
        *[None] * 5,
    ]


def test_month_names_are_case_insensitive_and_four_digit_years_are_preserved(evaluate):
    texts = ["05MAR2019", "05mar2070", "31FEB2019", "."]
    parsed = evaluate(
        dates.parse_date("x", dates.COMPACT_DAY_MONTH_NAME_YEAR), "string", texts
    )
    assert parsed == [day("2019-03-05"), day("2070-03-05"), None, None]


def test_calendar_fields(evaluate):
    fields = F.struct(*dates.extract_calendar_fields("x").values())
    actual = evaluate(
        fields,
        "timestamp_ntz",
        [parse_timestamp("2017-01-01 23:59"), parse_timestamp("2019-12-30")],
    )
    assert actual == [(day("2017-01-01"), 52, 6, 1, 1), (day("2019-12-01"), 1, 0, 0, 3)]


def test_age_counts_elapsed_days_not_calendar_days(evaluate):
    timestamps = [
        parse_timestamp("2019-03-10"),
        parse_timestamp("2019-03-09 00:01"),
        parse_timestamp("2019-03-09"),
    ]
    ages = evaluate(
        dates.full_days_between("x", F.lit(day("2019-03-10"))),
        "timestamp_ntz",
        timestamps,
    )
    assert ages == [0, 0, 1]


def test_month_range_crosses_years():
    months = dates.month_range(day("2019-11-30"), day("2020-01-02"))
    assert months == [day("2019-11-01"), day("2019-12-01"), day("2020-01-01")]


def test_normalize_phone(evaluate):
    # These phone numbers are synthetic.
    phones = [" +001234567890 ", "123", "  ", "009999999999", None]
    assert evaluate(text.normalize_phone("x"), "string", phones) == [
        "1234567890",
        "123",
        None,
        None,
        None,
    ]


def test_only_plain_amounts_are_parsed_from_notes(evaluate):
    notes = [
        "Verified_Income- 19 500",
        "120.5",
        "verified_income-na",
        "9-12",
        "1,200",
        "5\n",
        "1e3",
    ]
    amounts = evaluate(text.parse_amount("x", "Verified_Income-"), "string", notes)
    assert amounts == [19500, 120.5, *[None] * 5]


def test_map_values_and_one_hot_encode_require_exact_match(evaluate):
    values = ["a", "A", "b", None]
    recoded = categories.map_values("x", {"a": "one", "b": "two"}, "other")
    assert evaluate(recoded, "string", values) == ["one", "other", "two", "other"]
    flags = evaluate(
        F.array(*categories.one_hot_encode("x", ["a", "b"], "1")), "string", values
    )
    assert flags == [[1, 0], [0, 0], [0, 1], [0, 0]]


def test_bands_are_right_closed_and_reject_negatives(evaluate):
    bands = categories.Bands((3, 6, 9), ("low", "mid", "high", "top"), (2, 5, 8, 11))
    values = [None, 0.0, 3.0, 4.0, 10.0, -1.0]
    assert evaluate(bands.value("x"), "double", values) == [0, 0, 2, 5, 11, None]
    assert evaluate(bands.label("x"), "double", values) == [
        "0",
        "0",
        "low",
        "mid",
        "top",
        None,
    ]


def test_distances_along_the_equator(evaluate):
    zero = F.lit(0.0)
    great_circle_km = evaluate(
        distances.haversine_km(zero, zero, zero, "x"), "double", [0.0, 1.0, 180.0]
    )
    assert great_circle_km == pytest.approx([0, 111.194927, math.pi * 6371])
    assert evaluate(
        distances.equirectangular_km(zero, zero, zero, "x"), "double", [1.0]
    ) == [111.319]


def test_json_parsing_requires_exactly_one_valid_value(spark, evaluate):
    malformed = [
        '{"a": 1} x',
        '{"a": 1}, {}',
        '{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        "",
        None,
    ]
    number = json_values.number_at(json_values.parse_json_variant(spark, "x"), "$.a")
    assert evaluate(number, "string", [' {"a": 1}\n', *malformed]) == [
        1,
        *[None] * len(malformed),
    ]


def test_json_fields_are_read_by_type(spark, evaluate):
    values = ["7", '"007"', "7.5", '"-7.5"', "true", '"NaN"', '"7d"', "[7]", "null"]
    documents = [f'{{"A": 1, "a": {value}}}' for value in values]

    def read_field(extractor):
        return evaluate(
            extractor(json_values.parse_json_variant(spark, "x"), "$.a"),
            "string",
            documents,
        )

    assert read_field(json_values.number_at) == [7, 7, 7.5, -7.5, *[None] * 5]
    assert read_field(json_values.integer_at) == [7, 7, *[None] * 7]
    assert read_field(json_values.text_at) == [
        None,
        "007",
        None,
        "-7.5",
        None,
        "NaN",
        "7d",
        None,
        None,
    ]
