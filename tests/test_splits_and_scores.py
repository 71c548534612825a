"""Tests for stock split detection and company scoring, using known splits and rankings."""

from __future__ import annotations

import datetime
import itertools
import math
import random

import pytest

from tests.builders import day, create_df
from tests.comparison import assert_rows_equal
from tickerloom.finance.holdings import compute_current_positions
from tickerloom.finance.scores import DEFAULT_WEIGHTS, score_companies
from tickerloom.finance.splits import adjust_for_splits, with_split_ratios
from tickerloom.plans.companies.screens import company_score
from tickerloom.tables import COMPANY, FINANCIAL, PORTFOLIO, PRICE, PRICE_FEED


def nth_day(offset):
    return day("2025-01-01") + datetime.timedelta(days=offset)


@pytest.mark.parametrize("with_caps", [True, False])
def test_split_adjustment_restores_continuous_price_history(spark, with_caps):
    rng = random.Random(0)
    splits = {1: {}, 2: {20: 2.0}, 3: {10: 5.0, 40: 3.0}, 4: {30: 0.1}}
    fractional_ratios = [
        3 / 2,
        5 / 2,
        4 / 3,
        5 / 3,
        *([6 / 5, 8 / 5, 1.137] if with_caps else []),
    ]
    splits |= {
        10 + n: {15: ratio, 45: 1 / ratio} for n, ratio in enumerate(fractional_ratios)
    }
    if with_caps:
        splits |= {6: {1: 2.0, 59: 4.0}}
    unadjusted_rows, expected = [], []
    for company_id, ratios in splits.items():
        close = 20.0
        for offset in range(60):
            close *= math.exp(rng.gauss(0, 0.02))
            factor = math.prod(
                ratio for split_day, ratio in ratios.items() if split_day > offset
            )
            market_cap = close * 1e6 if with_caps else None
            key = (company_id, nth_day(offset))
            unadjusted_rows.append(
                (None, *key, *[close * factor] * 4, round(1200 / factor), market_cap)
            )
            expected.append((*key, *[close] * 4, 1200, market_cap, ratios.get(offset)))
    adjusted_df = adjust_for_splits(create_df(spark, PRICE, unadjusted_rows))
    assert_rows_equal(
        adjusted_df.drop("unadjusted_close", "adjustment_factor"), expected
    )


def test_split_detection_rejects_false_positives_and_handles_missing_quotes(spark):
    baseline = [(10, 1000, 100)] * 2
    baseline_no_caps = [(10, None, 100)] * 2
    histories = {
        "crash": [*baseline, (5, 500, 200), (5, 500, 200)],
        "share issue": [*baseline, (10, 2000), (10, 2000)],
        "cap in the wrong unit": [*baseline, (10, 1e6), (10, 1000)],
        "bad quote": [*baseline, (5, 1000), (10, 1000), (10, 1000)],
        "bad quote without caps": [
            *baseline_no_caps,
            (5, None, 200),
            *baseline_no_caps,
        ],
        "unconfirmed last day": [*baseline, (5, None, 200)],
        "uneven fall": [*baseline_no_caps, (2.9, None, 345), (2.9, None, 345)],
        "halving on the usual volume": [*baseline_no_caps, *[(5, None, 100)] * 4],
        "halving in a panic": [
            *baseline_no_caps,
            *((5, None, n) for n in (900, 500, 200, 100, 100, 100)),
        ],
        "split behind blanks": [*baseline, (None, None), (0, 0), (5, 1000), (5, 1000)],
        "split with a wrong cap": [*baseline, (5, 1e6, 200), (5, 1000, 200)],
    }
    rows = [
        (name, nth_day(offset), *values)
        for name, history in histories.items()
        for offset, values in enumerate(history)
    ]
    rows += [
        ("long pause", nth_day(n), *((10, None, 1) if n < 9 else (5, None, 2)))
        for n in (0, 1, 50, 51)
    ]
    schema = (
        "company_id string, date date, close double, market_cap double, volume bigint"
    )
    detected_df = with_split_ratios(create_df(spark, schema, rows)).filter(
        "evidence IS NOT NULL"
    )
    assert_rows_equal(
        detected_df.select("company_id", "split_ratio", "evidence"),
        [
            ("split behind blanks", 2.0, "share_count"),
            ("split with a wrong cap", 2.0, "volume"),
            ("uneven fall", None, "unexplained"),
            ("halving on the usual volume", None, "unexplained"),
            ("halving in a panic", None, "unexplained"),
        ],
    )


def test_positions_use_split_adjusted_share_counts(spark):
    quotes = [(20.0, 100), (20.0, 100), (10.0, 200), (11.0, 200), (None, None)]
    prices = [
        {"company_id": 1, "date": nth_day(2 * n), "close": close, "volume": volume}
        for n, (close, volume) in enumerate(quotes)
    ]
    prices += [
        {"company_id": company_id, "date": nth_day(0), "close": 5.0}
        for company_id in (2, 9)
    ]
    lots = [
        (1, 1, 10, 20.0),
        (1, 1, 10, 20.0),
        (1, 4, 10, 10.0),
        (2, 7, 90, 0.0),
        (3, 0, 1, 4.0),
    ]
    portfolio = [
        (None, company_id, nth_day(offset), *lot) for company_id, offset, *lot in lots
    ]
    assert_rows_equal(
        compute_current_positions(
            create_df(spark, PORTFOLIO, portfolio), create_df(spark, PRICE, prices)
        ),
        [
            (1, 50.0, 500.0, nth_day(6), 11.0, 550.0, 0.1, 0.55),
            (2, 90.0, 0.0, nth_day(0), 5.0, 450.0, None, 0.45),
            (3, 1.0, 4.0, None, None, None, None, None),
        ],
    )


def make_report(company_id, year, strength, published=None):
    higher_is_better_cols = [
        "net_income_ttm",
        "operating_profit_ttm",
        "ebitda_ttm",
        "dividend_ttm",
    ]
    return {
        **{"company_id": company_id, "period_year": year, "period_month": 9},
        **dict.fromkeys(higher_is_better_cols, 10.0 * strength),
        **dict.fromkeys(["revenue_ttm", "equity", "current_assets"], 100.0 + strength),
        **dict.fromkeys(["fixed_assets", "short_term_debt", "gross_debt"], 50.0),
        **{"cash_and_cash_equivalents": 0.0, "date_of_publish": published},
    }


def test_scores_rank_companies_on_point_in_time_data(spark):
    strengths = {1: 1, 2: 3, 3: -2, 4: 9}
    reports = [make_report(company_id, 2023, 1) for company_id in strengths]
    reports += [
        make_report(company_id, 2024, strength)
        for company_id, strength in strengths.items()
    ]
    reports += [make_report(3, 2025, 99, published=nth_day(301))]
    last_dates = {1: nth_day(300), 2: nth_day(290), 3: nth_day(300), 4: nth_day(200)}
    prices = [
        {"company_id": n, "date": date, "market_cap": 500.0}
        for n, date in last_dates.items()
    ]
    prices += [{"company_id": 2, "date": nth_day(280), "market_cap": 500.0}]
    prices += [{"company_id": 2, "date": nth_day(295), "market_cap": 500_000.0}]
    scores_df = score_companies(
        create_df(spark, COMPANY, [(company_id,) for company_id in range(1, 6)]),
        create_df(spark, PRICE, prices),
        create_df(spark, FINANCIAL, reports),
    )
    assert_rows_equal(
        scores_df.select(
            "company_id", "period_year", "measures_used", "score", "score_rank"
        ),
        [(2, 2024, 12, 250 / 3, 1), (1, 2024, 12, 50.0, 2), (3, 2024, 12, 50 / 3, 3)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_scores_are_weighted_means_and_ranked_without_gaps(spark, request, folder):
    rows = (
        company_score(spark, request.getfixturevalue(folder))
        .orderBy("score_rank")
        .collect()
    )
    assert [row.score_rank for row in rows] == list(range(1, len(rows) + 1)) != []
    assert all(100 > a.score >= b.score > 0 for a, b in itertools.pairwise(rows))
    for row in rows:
        weighted_scores = (
            weight * row[f"{name}_score"] for name, weight in DEFAULT_WEIGHTS.items()
        )
        assert row.score == pytest.approx(sum(weighted_scores))
