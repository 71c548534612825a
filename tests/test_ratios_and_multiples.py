"""Test financial ratios and the selection of the report used for each day's valuation."""

from __future__ import annotations

import pytest

from tests.builders import day, create_df
from tests.comparison import assert_rows_equal
from tickerloom.finance.ratios import compute_report_ratios
from tickerloom.finance.valuation import (
    compute_daily_multiples,
    with_published_report,
    with_same_quarter_report,
)
from tickerloom.jobs.derived import build_multiple_table, build_ratio_table
from tickerloom.operators.checks import KeyViolationError
from tickerloom.tables import FINANCIAL, MULTIPLE, PRICE, RATIO


def make_report(year, month, **fields):
    return {"company_id": 1, "period_year": year, "period_month": month, **fields}


def days(spark, *dates):
    rows = [
        {"company_id": 1, "date": day(date), "market_cap": 1200.0} for date in dates
    ]
    return create_df(spark, PRICE, rows)


def get_report_periods(df, date_col="date"):
    return [
        (row.period_year, row.period_month) for row in df.orderBy(date_col).collect()
    ]


def test_report_takes_effect_46_days_after_quarter_end(spark):
    reports = [
        make_report(2024, 12),
        make_report(2025, 3),
        make_report(2025, 6),
        make_report(2025, 9),
    ]
    dates = [
        "2025-05-15",
        "2025-05-16",
        "2025-08-14",
        "2025-08-15",
        "2025-11-14",
        "2025-11-15",
    ]
    multiples_df = compute_daily_multiples(
        days(spark, *dates), create_df(spark, FINANCIAL, reports)
    )
    expected = [(2024, 12), (2025, 3), (2025, 3), (2025, 6), (2025, 6), (2025, 9)]
    assert get_report_periods(multiples_df, "date_of_price") == expected


def test_multiples_do_not_fall_back_to_older_report(spark):
    price_df = days(spark, "2025-05-16")
    financial_df = create_df(spark, FINANCIAL, [make_report(2024, 12)])
    assert_rows_equal(
        compute_daily_multiples(price_df, financial_df),
        [(1, day("2025-05-16"), *[None] * 8)],
    )
    assert compute_daily_multiples(
        price_df, financial_df, drop_unmatched=True
    ).isEmpty()
    assert (
        compute_daily_multiples(price_df, financial_df, lag_days=60).first().period_year
        == 2024
    )


def test_multiples_match_known_values_with_periods_sorted_numerically(spark):
    metrics = {
        "net_income_ttm": 120.0,
        "equity": -600.0,
        "revenue_ttm": 0.0,
        "gross_debt": 500.0,
        "cash_and_cash_equivalents": 100.0,
        "ebitda_ttm": 200.0,
        "dividend_ttm": 60.0,
    }
    prior_reports = [
        make_report(2024, month, net_income_ttm=97.0 + month) for month in (12, 3, 6, 9)
    ]
    financial_df = create_df(
        spark, FINANCIAL, [*prior_reports, make_report(2025, 3, **metrics)]
    )
    assert_rows_equal(
        compute_daily_multiples(days(spark, "2025-06-02"), financial_df),
        [(1, day("2025-06-02"), 2025, 3, 10.0, -2.0, None, 8.0, 0.05, 0.5)],
    )


def test_late_filing_takes_precedence_and_unpublished_reports_are_ignored(spark):
    reports = [
        make_report(2024, 3, date_of_publish=day("2024-12-01")),
        make_report(2024, 6, date_of_publish=day("2024-11-01"), equity=1.0),
        make_report(2024, 9, date_of_publish=day("2024-11-01")),
        make_report(2024, 12),
    ]
    price_df = days(spark, "2024-10-31", "2024-11-01", "2025-06-01")
    joined_df = with_published_report(price_df, create_df(spark, FINANCIAL, reports))
    assert get_report_periods(joined_df) == [(None, None), (2024, 9), (2024, 3)]
    assert joined_df.filter("equity IS NOT NULL").isEmpty()


def test_with_same_quarter_report_uses_matching_quarter_or_latest_report(spark):
    financial_df = create_df(
        spark,
        FINANCIAL,
        [make_report(2024, 3), make_report(2024, 9), make_report(2024, 11)],
    )
    price_df = days(spark, "2024-01-02", "2024-05-02", "2025-06-01")
    assert get_report_periods(with_same_quarter_report(price_df, financial_df)) == [
        (2024, 3),
        (2024, 9),
    ]


def test_growth_uses_previous_report_or_previous_calendar_quarter(spark):
    revenues = {3: 0.0, 6: -10.0, 12: 5.0}
    financial_df = create_df(
        spark,
        FINANCIAL,
        [make_report(2024, m, revenue_q=x) for m, x in revenues.items()],
    )
    for by_calendar, december_growth in ((False, -1.5), (True, None)):
        ratios_df = compute_report_ratios(financial_df, by_calendar)
        growth_df = ratios_df.select("period_month", "revenue_growth_q_qoq")
        assert_rows_equal(growth_df, [(3, None), (6, None), (12, december_growth)])


@pytest.fixture
def market(spark, store):
    store.replace(FINANCIAL, create_df(spark, FINANCIAL, [make_report(2024, 12)]))
    store.replace(PRICE, days(spark, "2025-03-03", "2025-04-01"))
    return store


def test_rebuild_does_not_duplicate_rows(market):
    for _ in range(2):
        build_ratio_table(market)
        build_multiple_table(market)
    assert (market.read(RATIO).count(), market.read(MULTIPLE).count()) == (1, 2)


def test_rebuild_from_date_preserves_earlier_days_and_partitions(spark, market):
    build_multiple_table(market)
    march_files = {
        path for path in market.read(MULTIPLE).inputFiles() if "part=202503" in path
    }
    market.append(PRICE, days(spark, "2025-04-02"))
    market.replace(
        FINANCIAL, create_df(spark, FINANCIAL, [make_report(2024, 12, equity=600.0)])
    )
    for _ in range(2):
        build_multiple_table(market, first_date=day("2025-04-02"))
    assert_rows_equal(
        market.read(MULTIPLE).select("date_of_price", "pb"),
        [
            (day("2025-03-03"), None),
            (day("2025-04-01"), None),
            (day("2025-04-02"), 2.0),
        ],
    )
    assert march_files and march_files < set(market.read(MULTIPLE).inputFiles())


@pytest.mark.parametrize("bad_row", [make_report(2024, 12), make_report(2024, None)])
def test_invalid_report_keys_fail_both_jobs_before_writing(spark, market, bad_row):
    market.append(FINANCIAL, create_df(spark, FINANCIAL, [bad_row]))
    for job in (build_ratio_table, build_multiple_table):
        with pytest.raises(KeyViolationError, match="financial"):
            job(market)
    assert not market.has(RATIO) and not market.has(MULTIPLE)


def test_duplicate_price_key_fails_valuation_job(spark, market):
    market.append(PRICE, days(spark, "2025-03-03"))
    with pytest.raises(KeyViolationError, match="price"):
        build_multiple_table(market)
