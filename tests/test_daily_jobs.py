"""Test sheet and manual entry loads, sector standardization and job logging on synthetic data."""

from __future__ import annotations

import pytest

from tests.builders import day, create_df, moment, write_parquet
from tests.comparison import assert_rows_equal
from tests.stops import run_with_commit_limit
from tickerloom.jobs.companies import standardize_stored_sectors
from tickerloom.jobs.derived import build_multiple_table, build_ratio_table
from tickerloom.jobs.journal import summarize_job_health
from tickerloom.jobs.prices import load_sheet_prices
from tickerloom.jobs.statements import load_typed_entries
from tickerloom.operators.checks import KeyViolationError
from tickerloom.session import get_shuffle_partitions
from tickerloom.streaming.logs import stream_hourly_counts
from tickerloom.tables import (
    APP_LOGS,
    COMPANY,
    FINANCIAL,
    LANDED_FILES,
    MANUAL_ENTRIES,
    MARKET_CAP_FEED,
    PRICE,
    QUARANTINE,
)

MONDAY = day("2025-09-01")
TUESDAY = day("2025-09-02")


@pytest.fixture
def market(spark, store):
    company_rows = [
        (1, "A.IS", "Enerji Gıda", " ... "),
        (2, "B.IS", "Finans", " pROPERTY"),
        (3, "C.IS", "x"),
    ]
    store.replace(COMPANY, create_df(spark, COMPANY, company_rows))
    return store


def test_sheet_price_load_recovers_after_crash(spark, market):
    market.replace(PRICE, create_df(spark, PRICE, [(7, 1, MONDAY, 1.0, 1.0)]))
    file_contents = [
        "Date,Close_A.IS,Volume_A.IS,Close_X.IS\r\n2025-09-01,2,5,1\r\n2025-09-01,3,6\r\nsoon,1",
        "Date,Open_A.IS,Adj_A.IS\n2025-09-01,-1,1\n2025-09-02,4,1\n2025-09-03,,1\n2025-09-09,9",
        None,
        "",
    ]
    files_df = create_df(
        spark,
        LANDED_FILES,
        [(n, "prices", "f", None, content) for n, content in enumerate(file_contents)],
    )
    market_caps_df = create_df(spark, MARKET_CAP_FEED, [(1, None, "A", TUESDAY, 50.0)])

    def load():
        return load_sheet_prices(
            market, files_df, market_caps_df, last_date=day("2025-09-05")
        )

    assert not run_with_commit_limit(2, load)
    assert_rows_equal(load().already_stored, [(1, MONDAY, "update")])
    assert_rows_equal(
        market.read(PRICE).select("date", "open", "close", "volume", "market_cap"),
        [(MONDAY, None, 2.5, 5, None), (TUESDAY, 4.0, None, None, 50.0)],
    )
    reasons_df = market.read(QUARANTINE).select("reason")
    assert_rows_equal(
        reasons_df, [("date_invalid",), ("negative_value",), ("ticker_unknown",)]
    )
    assert_rows_equal(
        market.read(APP_LOGS).select("action", "level"), [("load_sheets", "INFO")]
    )


def test_manual_entries_upsert_financials_idempotently(spark, market):
    key_schema = "company_id bigint, period_year int, period_month int"
    schema = f"{key_schema}, revenue_c double, revenue_q double, eps_c double"
    existing_rows = [
        (1, 2025, 3, 10, 10, 0.5),
        (1, 2025, 9, 60, 50, 0.7),
        (2, 2025, 3, 1, 99, 0.1),
    ]
    market.replace(FINANCIAL, create_df(spark, schema, existing_rows))
    entry_rows = [
        (None, "A", "2025/6", "revenue", "20"),
        (None, " a ", "2025/06", "revenue", "25 TL"),
        (None, "A", "2025/6", "revenue", "1,000"),
        (3, "A", "2025/6", "revenue", "..."),
        (None, "A", "2025/7", "equity", "1"),
        (None, None, "2025/6", "equity", "1"),
        (None, "B", "2025/3", "Revenue", "1"),
    ]
    entries_df = create_df(
        spark,
        MANUAL_ENTRIES,
        [(n, row[0], None, *row[1:]) for n, row in enumerate(entry_rows, 1)],
    )
    load_typed_entries(market, entries_df)
    assert_rows_equal(
        market.read(FINANCIAL).select(
            "company_id", "period_month", "revenue_c", "revenue_q", "eps_c"
        ),
        [
            (1, 3, 10.0, 10.0, 0.5),
            (1, 6, 25.0, 15.0, None),
            (1, 9, 60.0, 35.0, 0.7),
            (2, 3, 1.0, 99.0, 0.1),
        ],
    )
    folders_before_rerun = market.folders(FINANCIAL)
    load_typed_entries(market, entries_df)
    assert market.folders(FINANCIAL) == folders_before_rerun
    expected_reasons = [
        "corrected",
        "amount_invalid",
        "period_invalid",
        "symbol_unknown",
        "item_unknown",
    ]
    assert_rows_equal(market.read(QUARANTINE).select("reason"), zip(expected_reasons))


def test_sectors_are_standardized_and_filled_from_first_listed_alias(market):
    assert_rows_equal(
        standardize_stored_sectors(market).drop("old_sector"),
        [
            (1, "Consumer", "Gıda", True),
            (2, "Real estate", None, True),
            (3, None, None, False),
        ],
    )
    assert standardize_stored_sectors(market).filter("changed").isEmpty()
    standardize_stored_sectors(market, {"Consumer": None}, {})
    stored_df = market.read(COMPANY).select("ticker", "sector")
    assert_rows_equal(
        stored_df, [("A.IS", None), ("B.IS", "Real estate"), ("C.IS", None)]
    )


def test_standalone_jobs_log_outcome_and_failed_step(spark, market):
    market.create(FINANCIAL)
    market.replace(PRICE, create_df(spark, PRICE, [(None, 1, MONDAY)] * 2))
    build_ratio_table(market)
    with pytest.raises(KeyViolationError):
        build_multiple_table(market)
    multiples, ratios = summarize_job_health(market).orderBy("action").collect()
    assert ratios.last_success and not ratios.open_errors and multiples.open_errors == 1
    assert multiples.last_error_message.startswith(
        "failed in step 'check the keys of price'"
    )


def test_open_errors_count_only_errors_after_last_success_per_company(spark, market):
    def at_hour(hour):
        return moment(f"2025-09-01 0{hour}:00")

    log_rows = [
        (at_hour(2), "load", "INFO", "A.IS,A.IS done"),
        (at_hour(2), "load", "ERROR", "A.IS;B.IS"),
        (at_hour(3), "load", "ERROR", "A.IS first"),
        (at_hour(3), "load", "ERROR", "A.IS second"),
        (at_hour(1), "load", "ERROR", "a.is A.IS."),
        (at_hour(4), "web", "INFO", "A.IS"),
        (None, "load", "INFO", "B.IS"),
    ]
    market.replace(
        APP_LOGS,
        create_df(spark, APP_LOGS, [(n, *row) for n, row in enumerate(log_rows)]),
    )
    assert_rows_equal(
        summarize_job_health(market).drop("action"),
        [
            (1, 4, at_hour(2), at_hour(3), "A.IS second", 2),
            (2, 1, None, at_hour(2), "A.IS;B.IS", 1),
            (None, 1, None, at_hour(1), "a.is A.IS.", 1),
        ],
    )


def test_stream_state_partitions_leave_session_shuffle_partitions_unchanged(
    spark, store, tmp_path
):
    original_partitions = get_shuffle_partitions(spark)
    write_parquet(
        tmp_path / "landing" / "0.parquet", APP_LOGS, [(1, moment("2025-09-01 10:00"))]
    )
    stream_hourly_counts(
        store, f"{tmp_path}/landing", f"{tmp_path}/progress", state_partitions=3
    )
    assert len(list((tmp_path / "progress/state/0").glob("[0-9]*"))) == 3
    assert get_shuffle_partitions(spark) == original_partitions
