"""Test the price load jobs. All tickers and prices are synthetic."""

from __future__ import annotations

import json
import math

import pytest

from tests.builders import day, create_df, write_parquet
from tests.comparison import assert_rows_equal
from tests.stops import run_with_commit_limit
from tickerloom.jobs.prices import load_price_feed, load_price_sheets
from tickerloom.operators.checks import KeyViolationError
from tickerloom.sources.feeds import melt_price_download, read_market_cap_feed
from tickerloom.sources.ticker_maps import read_ticker_map
from tickerloom.tables import (
    COMPANY,
    FEED_FIELD_TO_COLUMN,
    LANDED_FILES,
    MARKET_CAP_FEED,
    PRICE,
    PRICE_FEED,
    QUARANTINE,
    SHEET_PRICE,
)

MONDAY = day("2025-09-01")
TUESDAY = day("2025-09-02")
STORED_PRICES = [
    (1, MONDAY, 50.0, 51.0, 52.0, 49.0, 100, 1.0),
    (2, MONDAY, 30.0, 31.0, 32.0, 29.0, 200, 2.0),
    (2, day("2025-07-01"), 20.0, 20.0, 20.0, 20.0, 0, None),
]


@pytest.fixture
def market(spark, store):
    store.replace(COMPANY, create_df(spark, COMPANY, [(1, "AAA.IS"), (2, "B_B.IS")]))
    store.replace(
        PRICE, create_df(spark, PRICE, [(None, *row) for row in STORED_PRICES])
    )
    return store


def make_bar_cells(fetch_id, date, ticker, *values):
    return [
        (fetch_id, None, date, ticker, *cell)
        for cell in zip(FEED_FIELD_TO_COLUMN, values)
    ]


def load(store, cells, market_caps=(), **options):
    cap_rows = [(index, None, *row) for index, row in enumerate(market_caps)]
    feeds = create_df(store.spark, PRICE_FEED, cells), create_df(
        store.spark, MARKET_CAP_FEED, cap_rows
    )
    return load_price_feed(store, *feeds, **options)


def prices(store):
    return store.read(PRICE).drop("price_id")


def test_upsert_inserts_new_days_and_updates_only_revised_days(market):
    cells = [
        *make_bar_cells(1, MONDAY, "AAA.IS", 48, 51, 52, 49, 100),
        *make_bar_cells(1, MONDAY, "B_B.IS", 30, 31, 32, 29, 200),
        *make_bar_cells(1, TUESDAY, "AAA.IS", 54, 53, 53.5, 52, 150),
        *make_bar_cells(1, TUESDAY, "B_B.IS", 32, 34, 33.5, 33, 250),
    ]
    market_caps = [("AAA", MONDAY, 1.0), ("B_B", MONDAY, 2.0), ("AAA", TUESDAY, 1.5)]
    result = load(market, cells, market_caps)
    assert_rows_equal(
        result.already_stored, [(1, MONDAY, "update"), (2, MONDAY, "unchanged")]
    )
    assert_rows_equal(
        prices(market),
        [
            (1, MONDAY, 48.0, 51.0, 52.0, 49.0, 100, 1.0),
            *STORED_PRICES[1:],
            (1, TUESDAY, 54.0, 53.0, 53.5, 52.0, 150, 1.5),
            (2, TUESDAY, 32.0, 34.0, 33.5, 33.0, 250, None),
        ],
    )


def test_empty_feed_is_noop(market):
    assert load(market, []).rows.isEmpty()
    assert_rows_equal(prices(market), STORED_PRICES)


def test_duplicates_are_averaged_and_latest_valid_fetch_replaces_entire_row(market):
    cells = [
        *make_bar_cells(1, MONDAY, "AAA.IS", 9, 9, 9, 9, 9),
        *make_bar_cells(2, MONDAY, "AAA.IS", 1, math.nan, None, math.inf, 1),
        *make_bar_cells(2, MONDAY, "AAA.IS", 2, 4, None, None, 2),
        *make_bar_cells(3, MONDAY, "AAA.IS", 7, 7, 7, 7, -0.5),
    ]
    load(market, cells, [("AAA", MONDAY, 5.0), ("AAA", MONDAY, math.nan)])
    assert_rows_equal(
        prices(market), [(1, MONDAY, 1.5, 4.0, None, None, 1, None), *STORED_PRICES[1:]]
    )


def test_change_detection_distinguishes_null_from_minus_one(market):
    july_date = STORED_PRICES[2][1]
    result = load(
        market,
        make_bar_cells(1, july_date, "B_B.IS", 20, 20, 20, 20, 0),
        [("B_B", july_date, -1.0)],
    )
    assert result.rows.first().outcome == "update"


def test_rejected_bars_are_quarantined_once_with_reason(market):
    cells = [
        *make_bar_cells(1, None, "AAA.IS", 1),
        *make_bar_cells(2, MONDAY, None, 1),
        *make_bar_cells(3, MONDAY, "aaa.is", 1),
        *make_bar_cells(4, MONDAY, "AAA.IS", math.nan),
        *make_bar_cells(5, MONDAY, "AAA.IS", 1, -1),
    ]
    load(market, cells)
    load(market, cells)
    quarantined = market.read(QUARANTINE).collect()
    assert sorted(
        (json.loads(row.record)["fetch_id"], row.reason) for row in quarantined
    ) == [
        (1, "date_missing"),
        (2, "ticker_missing"),
        (3, "ticker_unknown"),
        (4, "no_usable_value"),
        (5, "negative_value"),
    ]
    assert_rows_equal(prices(market), STORED_PRICES)


def test_revision_rewrites_only_its_partition(market):
    files_before = set(prices(market).inputFiles())
    load(market, make_bar_cells(1, MONDAY, "AAA.IS", 1))
    assert files_before & set(prices(market).inputFiles()) == {
        p for p in files_before if "=202507" in p
    }


def test_insert_and_reload_do_not_rewrite_files(market):
    cells = make_bar_cells(1, TUESDAY, "AAA.IS", 1, 2, 3, 1, 4)
    files_before = set(prices(market).inputFiles())
    load(market, cells)
    files_after = set(prices(market).inputFiles())
    assert files_before < files_after
    assert load(market, cells).rows.first().outcome == "unchanged"
    assert set(prices(market).inputFiles()) == files_after


@pytest.mark.parametrize("changes", [1, 2])
def test_rerun_completes_interrupted_load(market, changes):
    cells = [
        *make_bar_cells(1, TUESDAY, "AAA.IS", 1),
        *make_bar_cells(1, TUESDAY, "ZZZ.IS", 1),
    ]
    assert not run_with_commit_limit(changes, lambda: load(market, cells))
    load(market, cells)
    assert_rows_equal(
        prices(market),
        [*STORED_PRICES, (1, TUESDAY, 1.0, None, None, None, None, None)],
    )
    assert market.read(QUARANTINE).count() == 1


def test_date_range_is_inclusive(market):
    dates = [day(f"2025-09-0{day_of_month}") for day_of_month in range(2, 6)]
    cells = [cell for date in dates for cell in make_bar_cells(1, date, "AAA.IS", 1)]
    result = load(market, cells, first_date=dates[1], last_date=dates[2])
    assert_rows_equal(result.rows.select("date"), [(dates[1],), (dates[2],)])


def test_new_days_only_leaves_earlier_days_untouched(market):
    cells = [
        cell
        for date in (STORED_PRICES[2][1], MONDAY, TUESDAY)
        for cell in make_bar_cells(1, date, "B_B.IS", 7)
    ]
    for _ in range(2):
        load(market, cells, new_days_only=True)
        open_prices_df = prices(market).filter("company_id = 2").select("date", "open")
        assert_rows_equal(
            open_prices_df, [(STORED_PRICES[2][1], 20.0), (MONDAY, 7.0), (TUESDAY, 7.0)]
        )


def test_loads_wide_format_download_with_json_ticker_map(spark, market, tmp_path):
    (tmp_path / "map.json").write_text('{"B_B.IS": 2, "ABSENT.IS": 3}')
    download_df = create_df(
        spark,
        "Date date, Close_B_B.IS double, Volume_B_B.IS bigint, Close_AAA.IS double",
        [(TUESDAY, 3.5, 10, 1.0)] * 2,
    )
    key_only_schema = "HGDG_HS_KODU string, HGDG_TARIH date"
    caps_path = write_parquet(tmp_path / "caps", key_only_schema, [("B_B", TUESDAY)])
    tickers_df = read_ticker_map(spark, str(tmp_path / "map.json"))
    load_price_feed(
        market,
        melt_price_download(download_df, 1),
        read_market_cap_feed(spark, caps_path),
        tickers_df,
    )
    assert_rows_equal(
        prices(market), [*STORED_PRICES, (2, TUESDAY, None, 3.5, None, None, 10, None)]
    )


def test_missing_ticker_map_reads_as_empty(spark, tmp_path):
    assert read_ticker_map(spark, str(tmp_path / "absent.json")).isEmpty()


def test_ticker_map_with_duplicate_company_id_raises(spark, market):
    tickers_df = create_df(
        spark, "ticker string, company_id bigint", [("A.IS", 1), ("B.IS", 1)]
    )
    with pytest.raises(KeyViolationError, match="ticker map"):
        load(market, [], tickers=tickers_df)


def test_sheet_load_is_independent_of_arrival_order(spark, market):
    newer = (2, "prices", "b", None, "Date,Close_AAA.IS\n2024-01-02,2\nyesterday,3\n")
    older = (1, "prices", "a", None, "Date,Close_AAA.IS\n2024-01-02,1\n2024-01-03,1\n")
    for sheet in (newer, older, newer):
        load_price_sheets(market, create_df(spark, LANDED_FILES, [sheet]))
    close_prices_df = market.read(SHEET_PRICE).select(
        "date", "company_id", "file_id", "close"
    )
    assert_rows_equal(
        close_prices_df,
        [(day("2024-01-02"), 1, 2, 2.0), (day("2024-01-03"), 1, 1, 1.0)],
    )
    (rejected,) = market.read(QUARANTINE).collect()
    assert json.loads(rejected.record) == {
        "file_id": 2,
        "line_no": 3,
        "line": "yesterday,3",
    }
