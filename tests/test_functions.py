"""Test column expressions on edge cases that break a simple cast or regex."""

from __future__ import annotations

import datetime
import decimal
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import day, evaluate_expression, moment
from tickerloom.functions import (
    arrays,
    categories,
    dates,
    numbers,
    periods,
    text,
    tickers,
)


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(request, spark, set_conf):
    """Return a helper that asserts an expression's results, with and without ANSI mode."""
    set_conf("spark.sql.ansi.enabled", request.param)

    def assert_results(expression, data_type, cases, invalid=()):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        cases += [(value, None) for value in (*invalid, None)]
        inputs = [value for value, _ in cases]
        assert (
            list(zip(inputs, evaluate_expression(spark, expression, data_type, inputs)))
            == cases
        )

    return assert_results


def test_parse_decimal(check):
    valid = {" 12 ": 12.0, "-1.5e3": -1500.0, "+.5": 0.5, "7.": 7.0}
    invalid = [
        "",
        "-",
        ".",
        "NaN",
        "Infinity",
        "12d",
        "1,200",
        "1 2",
        "1\n",
        "0x1p3",
        "1e999",
    ]
    check(numbers.parse_decimal("x"), "string", valid, invalid)


def test_extract_first_number(check):
    valid = {"1,234.50 TL": 1234.5, "about -3 or 4": -3.0, "5.": 5.0, "- 6": 6.0}
    check(
        numbers.extract_first_number("x"),
        "string",
        valid,
        ["", "...", "-", " (D)", "٣"],
    )


def test_finite_or_null_and_truncate(check):
    infinities = [math.inf, -math.inf]
    check(numbers.finite_or_null("x"), "double", {-1.5: -1.5}, infinities)
    check(numbers.truncate("x"), "double", {1.9: 1, -1.9: -1}, [*infinities, 1e30])


def test_format_thousands_uses_shortest_round_trip_representation(check):
    rng = random.Random(0)
    values = [0.0, 1000.0, 1234567.5, 1e21, 1e-9, 0.1 + 0.2, 2e-3, 2.0**-44]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 15), n % 12)
        for n in range(3000)
    ]
    expected = {
        x + 0.0: f"{decimal.Decimal(repr(x + 0.0)).normalize():,f}" for x in values
    }
    check(numbers.format_thousands("x"), "double", expected)


def test_magnitude_bucket_is_monotonic(spark):
    positive = [5e-324, 1e-300, 0.5, math.nextafter(1, 0), 1.0, 1.5, 1.7e308]
    values = [*(-x for x in reversed(positive)), 0.0, *positive]
    buckets = evaluate_expression(
        spark, numbers.magnitude_bucket("x", 2**30), "double", values
    )
    assert buckets == sorted(buckets)


def test_parse_mixed_date(check):
    date_strings = [
        "2024-05-06",
        " 2024-05-06 23:59:59 ",
        "6/5/2024",
        "06-05-2024",
        "6.5.24",
    ]
    date_strings += ["6 May 2024", "MAY 06, 2024"]
    valid = {
        **dict.fromkeys(date_strings, day("2024-05-06")),
        "1.1.68": day("2068-01-01"),
        "1.1.69": day("1969-01-01"),
        "29 february 2024": day("2024-02-29"),
        "Dec 31, 2024": day("2024-12-31"),
    }
    invalid = [
        "",
        "...",
        "2024",
        "2024-5-6",
        "5/16/2024",
        "6/5/24",
        "6/5-2024",
        "29.2.23",
    ]
    invalid += [
        "2024-05-06 24:00:00",
        "2024-05-06\n",
        "Sept 1, 2024",
        "1/0/2024",
        "0000-01-01",
    ]
    check(dates.parse_mixed_date("x"), "string", valid, invalid)


def test_parse_mixed_date_with_custom_formats(check):
    month_first = dates.DateFormat("([0-9]+)/([0-9]+)/([0-9]{4})", "mdy")
    parsed = dates.parse_mixed_date("x", [month_first])
    check(parsed, "string", {"5/16/2024": day("2024-05-16")}, ["16/5/2024"])


def test_calendar_offsets(check):
    january_end = day("2024-01-31")
    leap_day = day("2024-02-29")
    check(
        dates.next_month_end("x"),
        "date",
        {day("2024-01-30"): january_end, january_end: leap_day},
    )
    check(
        periods.reported_quarter_end("x", 30), "date", {january_end: day("2023-12-31")}
    )
    check(dates.years_since("x", day("2025-01-01")), "date", {day("2024-12-31"): 1})
    check(dates.format_day_first("x"), "date", {leap_day: "29-02-2024"})


def test_epoch_seconds_ignores_session_time_zone_and_rounds_down(check):
    dst_gap_time = moment("2025-03-09 02:30:00")
    utc_seconds = int(dst_gap_time.replace(tzinfo=datetime.timezone.utc).timestamp())
    cases = {dst_gap_time: utc_seconds, moment("1969-12-31 23:59:59.5"): -1}
    check(dates.epoch_seconds("x"), "timestamp_ntz", cases)


@pytest.mark.parametrize(
    ("span", "inside"),
    [
        ("2024", "1111."),
        ("2024-02", ".11.."),
        ("2024-12:", "...11"),
        (":2024-01", "1...."),
    ],
)
def test_in_date_span(spark, span, inside):
    days = map(
        day, ["2024-01-31", "2024-02-01", "2024-02-29", "2024-12-31", "2025-01-01"]
    )
    assert evaluate_expression(spark, dates.in_date_span("x", span), "date", days) == [
        x == "1" for x in inside
    ]


def test_to_symbol_strips_only_trailing_exchange_suffix(check):
    check(
        tickers.to_symbol("x"),
        "string",
        {"A.ISB.IS": "A.ISB", "AXIS": "AXIS", ".IS": ""},
    )


def test_text_helpers(check):
    check(
        text.strip_annotations("x"), "string", {" A*\xa0(b [c) d] [1]E (f": "A d] E (f"}
    )
    check(text.text_after("x", "_"), "string", {"a_b_c": "b_c", "a_": ""}, ["a"])
    check(text.match_position("x", "b+"), "string", {"😀abb": 3, "b": 1}, ["a"])
    check(text.split_lines("x"), "string", {"\ufeffa\r\nb\rc\n": ["a", "b\rc", ""]})
    is_holding = text.like_ignoring_case("x", "_ %holding")
    check(
        is_holding, "string", {"X HOLDING": True, "X HOLDİNG": False, "holdıng": False}
    )


def test_level_rank_and_tier(check):
    check(
        categories.level_rank("x", ["low", "high"]),
        "string",
        {"high": 2, "low": 1},
        ["LOW"],
    )
    size_tier = categories.tier("x", {"mid": 10, "large": 100})
    check(size_tier, "double", {10.0: "mid", 99.9: "mid", 100.0: "large"}, [9.9])


def test_bins_include_upper_bound(check):
    five_bins = categories.bin_number("x", F.lit(0.0), F.lit(10.0), 5)
    check(five_bins, "double", {0.0: 1, 2.0: 1, 2.001: 2, 8.0: 4, 10.0: 5})
    check(categories.bin_number("x", F.lit(3.0), F.lit(3.0), 5), "double", {3.0: 1})


def test_array_arithmetic_skips_null_elements(check):
    data_type = "array<double>"
    values = [1.0, None, 0.0, 5.0]
    empty_inputs = [[], [None]]
    check(arrays.array_sum("x"), data_type, [(values, 6.0)], empty_inputs)
    check(arrays.array_mean("x"), data_type, [(values, 2.0)], empty_inputs)
    check(
        arrays.dot_product("x", F.reverse("x")),
        data_type,
        [(values, 10.0)],
        empty_inputs,
    )
    check(
        arrays.divide_elements("x", "x"), data_type, [(values, [1.0, None, None, 1.0])]
    )
    check(
        arrays.filter_by_mask("x", F.lit([True, True, False, None])),
        data_type,
        [(values, [1.0])],
    )
