"""Tests for the financial statement load jobs. All symbols are fictional."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.errors import AnalysisException

from tests.builders import create_df, statement_feed, write_parquet
from tests.comparison import assert_rows_equal
from tests.stops import run_with_commit_limit
from tickerloom.finance.quarters import with_quarterly_and_trailing
from tickerloom.jobs.statements import (
    load_statement_feed,
    load_typed_files,
    restate_from_feed,
)
from tickerloom.sources.feeds import read_statement_feed, read_statement_labels
from tickerloom.tables import (
    COMPANY,
    FINANCIAL,
    LANDED_FILES,
    MANUAL_FIGURE,
    QUARANTINE,
)

QUARTERS_2024 = ("2024/3", "2024/6", "2024/9", "2024/12")

# One year of statements in the provider's format. Two line items share a name, and the cash label
# contains non-breaking spaces.
FULL_YEAR_LINES = [
    ("Net Sales", 147238000000, 330113000000, 551928000000, 869722479782),
    ("GROSS PROFIT (LOSS)", 16140000000, 51386000000, 112325000000, 166736380533),
    ("OPERATING PROFITS", 1203000000, 20307000000, 65355000000, 93797672910),
    ("NET PROFIT AFTER TAXES", 6918000000, 37309000000, 88831000000, 132258067345),
    (
        "PROFIT BEFORE TAX FROM CONTINUING OPERATIONS",
        5095000000,
        32778000000,
        89465000000,
        141666653096,
    ),
    (
        "Taxation on Continuing Operations",
        1823000000,
        4531000000,
        -634000000,
        -9408585752,
    ),
    ("Diluted Earnings per Share", 0, 0, 0, 0),
    ("Dividends Paid", 0, 0, 0, 0),
    (
        "Marketing Selling & Distrib. Expenses (-)",
        -13716000000,
        -28840000000,
        -43636000000,
        -70334545496,
    ),
    (
        "General Administrative Expenses (-)",
        -3332000000,
        -6942000000,
        -12533000000,
        -21788856512,
    ),
    ("Research & Development Expenses (-)", 0, 0, 0, 0),
    ("Depreciation & Amortization", 16408000000, 33961000000, 52497000000, 84362252154),
    ("TOTAL ASSETS", 1165976000000, 1233843000000, 1353669000000, 1632975331069),
    ("CURRENT ASSETS", 275598000000, 312030000000, 338882000000, 398919835615),
    (
        "Cash\xa0and\xa0Cash\xa0Equivalents",
        27162000000,
        33184000000,
        62644000000,
        111997639321,
    ),
    (
        "Short-Term Financial Investments",
        155783000000,
        157193000000,
        150125000000,
        137710240115,
    ),
    ("SHORT TERM LIABILITIES", 306574000000, 331593000000, 348022000000, 396146496288),
    ("LONG TERM LIABILITIES", 343881000000, 344483000000, 386956000000, 443432106822),
    ("SHAREHOLDERS EQUITY", 515521000000, 557767000000, 618691000000, 793396727958),
    (
        "Short-Term Financial Loans",
        105944000000,
        100395000000,
        127784000000,
        152154472705,
    ),
    (
        "Long-Term Financial Loans",
        325479000000,
        325193000000,
        367179000000,
        419476615422,
    ),
    ("Other Short-Term Financial Liabilities", 0, 0, 1000000, 0),
    ("Other Short-Term Financial Liabilities", 0, 0, 0, 0),
    ("Short-Term Loans from Financial Operations", 0, 0, 0, 0),
    ("Long-Term Loans from Financial Operations", 0, 0, 0, 0),
]

# Expected output for FULL_YEAR_LINES, one value per quarter.
EXPECTED_RESULTS = {
    "revenue_q": [147238000000, 182875000000, 221815000000, 317794479782],
    "gross_profit_q": [16140000000, 35246000000, 60939000000, 54411380533],
    "operating_profit_q": [1203000000, 19104000000, 45048000000, 28442672910],
    "net_income_q": [6918000000, 30391000000, 51522000000, 43427067345],
    "ebitda_c": [15500000000, 49565000000, 108653000000, 158975230679],
    "ebitda_q": [15500000000, 34065000000, 59088000000, 50322230679],
    "revenue_ttm": [None, None, None, 869722479782],
    "ebitda_ttm": [None, None, None, 158975230679],
    "net_income_ttm": [None, None, None, 132258067345],
    "effective_tax_rate_ttm": [None, None, None, 132258067344],
    "fixed_assets": [890378000000, 921813000000, 1014787000000, 1234055495454],
    "gross_debt": [431423000000, 425588000000, 494963500000, 571631088127],
    "net_debt": [248478000000, 235211000000, 282194500000, 321923208691],
}


@pytest.fixture
def market(spark, store):
    store.replace(COMPANY, create_df(spark, COMPANY, [(1, "AAA.IS"), (2, "BBB.IS")]))
    store.create(FINANCIAL)
    return store


def create_statement_feeds(spark, line_items, periods=QUARTERS_2024, symbols=("AAA",)):
    rows = [
        (symbol, name, *map(str, amounts))
        for symbol in symbols
        for name, *amounts in line_items
    ]
    return create_df(spark, statement_feed(*periods), rows), read_statement_labels(
        spark
    )


def read_financial_history(store):
    return (
        store.read(FINANCIAL)
        .orderBy("period_year", "period_month")
        .toArrow()
        .to_pydict()
    )


def test_full_year_load_matches_expected_results_despite_duplicates(spark, market):
    load_statement_feed(
        market, *create_statement_feeds(spark, FULL_YEAR_LINES, symbols=("AAA", "AAA"))
    )
    stored = read_financial_history(market)
    assert {name: stored[name] for name in EXPECTED_RESULTS} == EXPECTED_RESULTS
    assert math.copysign(1, stored["dividend_ttm"][3]) == 1


def test_options_enable_true_tax_rate_and_simple_formulas(spark, market):
    load_statement_feed(
        market,
        *create_statement_feeds(spark, FULL_YEAR_LINES),
        true_tax_rate=True,
        simple=True,
    )
    stored = read_financial_history(market)
    assert stored["effective_tax_rate_ttm"][3] == pytest.approx(
        9408585752 / 141666653096
    )
    assert stored["ebitda_c"][0] == 1203000000 + 16408000000
    assert stored["net_debt"][2] == 127784000000 + 367179000000 - 62644000000


def test_dividends_are_negated_and_missing_items_are_null(spark, market):
    line_items = [
        ("Diluted Earnings per Share", 9, 20, 23, 36),
        ("Dividends Paid", 0, -1, -13, -80),
    ]
    load_statement_feed(market, *create_statement_feeds(spark, line_items))
    stored = read_financial_history(market)
    assert stored["eps_q"] == [9, 11, 3, 13]
    assert (stored["eps_ttm"][3], stored["dividend_ttm"][3]) == (36, 80)
    assert stored["ebitda_c"] == stored["date_of_publish"] == [None] * 4


def test_existing_periods_and_unknown_symbols_are_reported_and_skipped(spark, market):
    load_statement_feed(
        market, *create_statement_feeds(spark, [("Net Sales", 1)], ["2024/3"])
    )
    feeds = create_statement_feeds(
        spark, [("Net Sales", 5, 7)], ["2023/3", "2024/3"], ("AAA", "ZZZ", None)
    )
    result = load_statement_feed(market, *feeds)
    assert_rows_equal(result.added.select("period_year", "revenue_c"), [(2023, 5.0)])
    assert_rows_equal(result.already_stored, [(1, 2024, 3)])
    assert_rows_equal(result.unknown_symbols, [("ZZZ", 1), (None, 1)])

    assert load_statement_feed(market, *feeds).added.isEmpty()
    assert read_financial_history(market)["revenue_c"] == [5, 1]
    reasons_df = market.read(QUARANTINE).select("reason")
    assert_rows_equal(reasons_df, [("symbol_unknown",), ("symbol_missing",)])


def test_year_range_filters_period_columns(spark, market):
    feeds = create_statement_feeds(
        spark, [("Net Sales", 1, 2, 3)], ["p2022_3", "p2023_3", "p2024_3"]
    )
    assert load_statement_feed(market, *feeds, first_year=2030).added.isEmpty()
    load_statement_feed(market, *feeds, first_year=2023, last_year=2023)
    assert read_financial_history(market)["revenue_c"] == [2]


def test_feed_merges_schemas_of_files_with_different_periods(spark, market, tmp_path):
    for name, period in (("a", "2024/3"), ("b", "2031/6")):
        schema = f"SYMBOL string, FINANCIAL_ITEM_NAME_EN string, {period} string"
        write_parquet(tmp_path / "feed" / name, schema, [("AAA", "Net Sales", "4")])
    feed_df = read_statement_feed(spark, str(tmp_path / "feed"))
    load_statement_feed(market, feed_df, read_statement_labels(spark))
    assert read_financial_history(market)["period_year"] == [2024, 2031]


def test_empty_directory_loads_nothing_and_missing_directory_raises(
    spark, market, tmp_path
):
    (tmp_path / "feed").mkdir()
    feed_df = read_statement_feed(spark, str(tmp_path / "feed"))
    assert load_statement_feed(
        market, feed_df, read_statement_labels(spark)
    ).added.isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_statement_feed(spark, str(tmp_path / "absent"))


def test_restatement_backfills_ttm_and_preserves_other_columns(spark, market):
    line_items = [("Net Sales", 10, 30, 60, 100), ("Shareholders Equity", 5, 5, 5, 5)]
    load_statement_feed(market, *create_statement_feeds(spark, line_items))
    updated_feeds = create_statement_feeds(
        spark,
        [("Net Sales", 110, 20), ("Shareholders Equity", 9, 9)],
        ["2024/12", "2025/3"],
    )
    load_statement_feed(market, *updated_feeds)
    before = read_financial_history(market)
    assert before["revenue_ttm"][3:] == [100, None]

    for _ in range(2):
        restate_from_feed(market, *updated_feeds)
        after = read_financial_history(market)
        assert after["revenue_q"] == [10, 20, 30, 50, 20]
        assert after["revenue_ttm"][3:] == [110, 120]
        assert after["equity"] == before["equity"]
        assert after["financial_id"] == before["financial_id"]


def compute_quarterly_and_ttm(spark, ytd_values, by_calendar=False):
    periods = [(year, month) for year in (2023, 2024) for month in (3, 6, 9, 12)]
    rows = [
        (1, *period, value)
        for period, value in zip(periods, ytd_values)
        if value != "skipped"
    ]
    reports_df = create_df(
        spark, "company_id bigint, period_year int, period_month int, x_c double", rows
    )
    result_df = with_quarterly_and_trailing(reports_df, ["x"], by_calendar)
    columns = result_df.orderBy("period_year", "period_month").toArrow().to_pydict()
    return columns["x_q"], columns["x_ttm"]


@pytest.mark.parametrize("by_calendar", [False, True])
def test_quarterly_values_reset_each_year_and_ttm_spans_years(spark, by_calendar):
    ytd_values = [100, 250, 450, 700, 200, 300, 350, 700]
    assert compute_quarterly_and_ttm(spark, ytd_values, by_calendar) == (
        [100, 150, 200, 250, 200, 100, 50, 350],
        [None, None, None, 700, 800, 750, 600, 700],
    )


def test_missing_quarter_uses_previous_report_by_default_and_null_in_calendar_mode(
    spark,
):
    ytd_values = [100, "skipped", 450, 700, 200]
    assert compute_quarterly_and_ttm(spark, ytd_values) == (
        [100, 350, 250, 200],
        [None, None, None, 900],
    )
    assert compute_quarterly_and_ttm(spark, ytd_values, True) == (
        [100, None, 250, 200],
        [None] * 4,
    )


def test_first_quarterly_value_is_null_without_march_report(spark):
    ytd_values = ["skipped"] * 3 + [700, "skipped", 300, 350]
    assert compute_quarterly_and_ttm(spark, ytd_values)[0] == [None, None, 50]


def typed(file_id, file_name, *lines):
    return (
        file_id,
        "manual",
        file_name,
        None,
        "\n".join(["Symbol;Period;Item;Amount", *lines]),
    )


def test_manual_file_replaces_previous_version_across_loads(spark, store):
    first_batch = [
        typed(1, "a", "A;2024/3;equity;1", "A;2024/6;equity;2"),
        typed(2, "b", "B;;;3"),
    ]
    second_batch = [
        typed(3, "a", 'A;2024/3;equity;"1,004"', "too;few"),
        (4, "manual", "b", None, None),
    ]
    for files in (first_batch, second_batch, first_batch, second_batch):
        load_typed_files(store, create_df(spark, LANDED_FILES, files))
    assert_rows_equal(
        store.read(MANUAL_FIGURE).select("file_id", "amount"), [(2, 3.0), (3, 1004.0)]
    )
    quarantined = store.read(QUARANTINE).collect()
    assert sorted(
        (row.reason, json.loads(row.record).get("line")) for row in quarantined
    ) == [
        ("body_lost", None),
        ("line_malformed", "too;few"),
    ]


def test_interrupted_manual_load_keeps_old_rows_until_rerun(spark, store):
    old_df, new_df = (
        create_df(spark, LANDED_FILES, [typed(n, "a", f"A;;;{n}")]) for n in (1, 2)
    )
    load_typed_files(store, old_df)
    assert not run_with_commit_limit(1, lambda: load_typed_files(store, new_df))
    assert_rows_equal(store.read(MANUAL_FIGURE).select("amount"), [(1.0,)])
    load_typed_files(store, new_df)
    assert_rows_equal(store.read(MANUAL_FIGURE).select("amount"), [(2.0,)])
