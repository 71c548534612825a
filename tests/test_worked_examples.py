"""Tests with hand-calculated expected values, independent of SQL. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import day, evaluate_expression, create_df, write_tables
from tests.comparison import assert_rows_equal
from tickerloom.finance.backtests import backtest_earnings_yield
from tickerloom.finance.holdings import (
    compute_daily_holdings,
    compute_monthly_liquidity,
)
from tickerloom.finance.prices import compute_share_count_changes
from tickerloom.finance.ratios import compute_report_ratios
from tickerloom.functions.arrays import modulo_elements, elementwise_min
from tickerloom.functions.categories import replace_values
from tickerloom.operators.checks import flag_orphans, profile_nulls
from tickerloom.operators.reshape import pivot_with_totals, transpose
from tickerloom.operators.windows import forward_fill, rolling_sum, running_sum
from tickerloom.plans.audits.stored import reconcile_prices, store_health
from tickerloom.tables import (
    CHECKED_QUOTES,
    COMPANY,
    FINANCIAL,
    PORTFOLIO,
    PRICE,
    PRICE_VALUE_COLUMNS,
    RATIO_MEASURES,
    REPORT_KEY,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (day(f"2025-09-0{n}") for n in (1, 2, 3, 4))


def make_report(company_id, year, month, **values):
    return {**dict(zip(REPORT_KEY, (company_id, year, month))), **values}


def make_quote(company_id, date, **values):
    return {"company_id": company_id, "date": date, **values}


def test_computes_all_28_ratios(spark):
    prior_year = dict(
        revenue_ttm=800,
        net_income_ttm=200,
        eps_ttm=4,
        revenue_q=100,
        net_income_q=-15,
        eps_q=0.5,
    )
    latest = {
        **dict(revenue_ttm=1000, revenue_q=250, revenue_c=500),
        **dict(gross_profit_ttm=410, gross_profit_q=110, gross_profit_c=215),
        **dict(operating_profit_ttm=220, operating_profit_q=60, operating_profit_c=115),
        **dict(
            net_income_ttm=130, net_income_q=30, net_income_c=70, eps_ttm=6, eps_q=2
        ),
        **dict(
            current_assets=700,
            fixed_assets=1300,
            short_term_debt=400,
            long_term_debt=333,
        ),
        **dict(gross_debt=600, net_debt=111, equity=500, cash_and_cash_equivalents=77),
        **dict(ebitda_ttm=320, effective_tax_rate_ttm=0.25),
    }
    reports = [
        make_report(1, 2024, 6, **prior_year),
        *(make_report(1, 2024, month) for month in (9, 12)),
        make_report(1, 2025, 3, revenue_q=125, net_income_q=50, eps_q=2.5),
        make_report(1, 2025, 6, **latest),
    ]
    ratios_df = compute_report_ratios(create_df(spark, FINANCIAL, reports)).filter(
        "period_year = 2025 AND period_month = 6"
    )
    assert ratios_df.select(*RATIO_MEASURES).first().asDict() == pytest.approx(
        {
            "current_ratio": 1.75,
            "debt_to_equity": 1.2,
            "debt_to_assets": 0.3,
            "debt_to_ebitda": 1.875,
            "net_income_margin_ttm": 0.13,
            "net_income_margin_q": 0.12,
            "net_income_margin_c": 0.14,
            "gross_profit_margin_ttm": 0.41,
            "gross_profit_margin_q": 0.44,
            "gross_profit_margin_c": 0.43,
            "operating_margin_ttm": 0.22,
            "operating_margin_q": 0.24,
            "operating_margin_c": 0.23,
            "roe_ttm": 0.26,
            "roe_q": 0.06,
            "roa_ttm": 0.065,
            "roa_q": 0.015,
            "roic_ttm": 0.15,
            "asset_turnover": 0.5,
            "revenue_growth_ttm_yoy": 0.25,
            "revenue_growth_q_yoy": 1.5,
            "revenue_growth_q_qoq": 1.0,
            "net_income_growth_ttm_yoy": -0.35,
            "net_income_growth_q_yoy": -3.0,
            "net_income_growth_q_qoq": -0.4,
            "eps_growth_ttm_yoy": 0.5,
            "eps_growth_q_yoy": 3.0,
            "eps_growth_q_qoq": -0.2,
        }
    )


def test_reconciliation_fails_at_exact_tolerance(spark, tmp_path):
    stored_prices = {
        MONDAY: (101, 99, 101, 99, 105, 95),
        TUESDAY: (100.99, 99.01, 100, 100, 104, 95.01),
    }
    reference_quotes = [
        (MONDAY, 100),
        (TUESDAY, 100),
        (WEDNESDAY, 100),
        (MONDAY, 0),
        (MONDAY, None),
    ]
    tables = {
        PRICE: [(None, 1, date, *values) for date, values in stored_prices.items()],
        CHECKED_QUOTES: [
            (n, 1, date, *[value] * 6)
            for n, (date, value) in enumerate(reference_quotes)
        ],
    }
    statuses = ["fail", "pass", "missing_row", "not_comparable", "not_comparable"]
    assert_rows_equal(
        reconcile_prices(spark, write_tables(tmp_path, tables)).select(
            "check_id", "field", "status"
        ),
        [
            (n, field, status)
            for n, status in enumerate(statuses)
            for field in PRICE_VALUE_COLUMNS
        ],
    )


def test_rolling_sum_running_sum_and_forward_fill(spark):
    values = [None, 1, 2, 4, None, 8]
    df = create_df(
        spark,
        "key int, n int, x int",
        [(2, 9, 16), *((1, *row) for row in enumerate(values))],
    )
    window = Window.partitionBy("key").orderBy("n")
    assert_rows_equal(
        df.select(
            "n",
            rolling_sum("x", window, 3),
            running_sum("x", window),
            forward_fill("x", window),
        ),
        [
            (0, None, None, None),
            (1, None, 1, 1),
            (2, None, 3, 2),
            (3, 7, 7, 4),
            (4, None, None, 4),
            (5, None, 15, 8),
            (9, None, 16, 16),
        ],
    )


def test_profiles_nulls_and_flags_orphans(spark):
    df = create_df(
        spark, "owner int, x int", [(1, None), (1, None), (2, 5), (3, None), (None, 5)]
    )
    assert_rows_equal(
        profile_nulls(df, "owner"), [("owner", 5, 1, 0.2, 1), ("x", 5, 3, 0.6, 2)]
    )
    flagged_df = flag_orphans(
        df, create_df(spark, "owner int", [(2,), (2,), (3,), (None,)]), "owner"
    )
    assert_rows_equal(
        flagged_df.drop("x"),
        [(1, True), (1, True), (2, False), (3, False), (None, False)],
    )


def test_pivot_totals_use_source_rows_and_transpose_swaps_axes(spark):
    df = create_df(
        spark,
        "k string, q int, x int",
        [("a", 1, 1), ("a", 1, 3), ("a", 2, 8), ("b", 2, 4), ("b", 3, 99)],
    )
    assert_rows_equal(
        pivot_with_totals(df, "k", "q", [1, 2], "x", {"mean": "avg"}),
        [
            ("a", False, 2.0, 8.0, 4.0),
            ("b", False, None, 4.0, 4.0),
            (None, True, 2.0, 6.0, 4.0),
        ],
    )
    quarterly_df = create_df(
        spark,
        "year int, q int, sales int, cost int",
        [(2025, 1, 10, 6), (2025, 2, 20, None)],
    )
    transposed_df = transpose(
        quarterly_df, ["year"], "q", {1: "q1", 2: "q2"}, "measure"
    )
    assert_rows_equal(transposed_df, [(2025, "sales", 10, 20), (2025, "cost", 6, None)])


def test_holdings_start_at_first_lot_and_skip_non_trading_days(spark):
    lots_df = create_df(
        spark, PORTFOLIO, [(1, 1, TUESDAY, 10, 2.0), (2, 1, WEDNESDAY, 5, 4.0)]
    )
    closes = [
        (1, MONDAY, 1.0),
        (1, TUESDAY, 3.0),
        (1, THURSDAY, 5.0),
        (2, THURSDAY, 7.0),
    ]
    price_df = create_df(spark, "company_id bigint, date date, close double", closes)
    assert_rows_equal(
        compute_daily_holdings(lots_df, price_df),
        [(1, TUESDAY, 10, 20.0, 30.0), (1, THURSDAY, 15, 40.0, 75.0)],
    )


def test_implied_share_count_skips_invalid_prices(spark):
    price_rows = [
        (1, MONDAY, 2, 200),
        (1, TUESDAY, 0, 200),
        (1, WEDNESDAY, 2, None),
        (1, THURSDAY, 4, 600),
    ]
    price_df = create_df(
        spark,
        "company_id bigint, date date, close double, market_cap double",
        price_rows,
    )
    assert_rows_equal(
        compute_share_count_changes(price_df),
        [
            (1, MONDAY, None, 100.0, None, None),
            (1, THURSDAY, MONDAY, 150.0, 100.0, 0.5),
        ],
    )


def test_store_health_reports_duplicate_row_ids(spark, tmp_path):
    tables = {
        COMPANY: [],
        PRICE: [(7, 1, MONDAY), (7, 1, TUESDAY), (8, 2, MONDAY)],
        FINANCIAL: [(7, 1, 2025, 3)],
    }
    health_df = store_health(spark, write_tables(tmp_path, tables)).filter(
        "rule_name = 'id_invalid'"
    )
    assert_rows_equal(health_df.drop("rule_name"), [("price", 2), ("financial", 0)])


def test_replace_values_maps_once_and_keeps_unmapped_values(spark):
    values = ["a", "b", "c", "...", None]
    replace_expr = replace_values("x", {"a": "b", "b": "a", "...": None})
    assert evaluate_expression(spark, replace_expr, "string", values) == [
        "b",
        "a",
        "c",
        None,
        None,
    ]
    assert (
        evaluate_expression(spark, replace_values("x", {}), "string", values) == values
    )


def test_elementwise_modulo_and_min(spark):
    def evaluate(expression):
        return evaluate_expression(
            spark, expression, "array<double>", [[7, -7, 6, None]]
        )[0]

    assert evaluate(modulo_elements("x", 3)) == [1, 2, 0, None]
    assert evaluate(modulo_elements("x", -3)) == [-2, -1, 0, None]
    assert evaluate(modulo_elements("x", 0)) == [None] * 4
    assert evaluate(elementwise_min("x", F.reverse("x"))) == [None, -7, -7, None]


def test_monthly_liquidity_compares_purchases_with_volume(spark):
    lots = [
        (1, 1, day("2025-01-02"), 130),
        (2, 1, day("2025-01-02"), 130),
        (3, 1, day("2025-03-01"), 5),
    ]
    volumes = {
        "2025-01-02": 20_000,
        "2025-01-03": 5_099,
        "2025-02-03": 900,
        "2024-03-01": 700,
    }
    price_df = create_df(
        spark,
        PRICE,
        [make_quote(1, day(date), volume=n) for date, n in volumes.items()],
    )
    null_months = [None] * 10
    assert compute_monthly_liquidity(
        create_df(spark, PORTFOLIO, lots), price_df
    ).first().asDict() == {
        "company_id": 1,
        "purchase_year": 2025,
        "bought": [260, 0, 5, *[0] * 9],
        "capacity": [250, 9, *null_months],
        "odd_shares": [60, 0, 5, *[0] * 9],
        "fillable": [250, 0, *null_months],
        "over_capacity": [True, False, *null_months],
    }


def test_backtest_adjusts_for_splits_and_uses_only_published_reports(spark):
    # Company 1 has a stock split, 2 a market cap in the wrong unit, 3 stops trading, 4 files late.
    quotes = {
        1: [(10, 100), (6, 120), (6.6, 132)],
        2: [(10, 100), (9, 90_000), (9, 90)],
        3: [(10, 100)],
        4: [(10, 100), (50, 500), (50, 500)],
    }
    price_rows = [
        make_quote(
            company_id, day(f"2025-0{month}-28"), close=close, market_cap=market_cap
        )
        for company_id, monthly_quotes in quotes.items()
        for month, (close, market_cap) in enumerate(monthly_quotes, start=5)
    ]
    reports = [
        make_report(company_id, 2025, 3, net_income_ttm=10 - company_id)
        for company_id in quotes
    ]
    reports[3]["date_of_publish"] = day("2025-06-29")
    may, june = day("2025-05-01"), day("2025-06-01")
    assert_rows_equal(
        backtest_earnings_yield(
            create_df(spark, PRICE, price_rows), create_df(spark, FINANCIAL, reports), 2
        ),
        [
            (may, 1, 2, 0.05, 0.1 / 3, 1.05),
            (may, 2, 1, 0.0, 0.1 / 3, 1.0),
            (june, 1, 1, 0.1, 0.05, 1.155),
            (june, 2, 1, 0.0, 0.05, 1.0),
        ],
    )
