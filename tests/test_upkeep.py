"""Tests for store initialization, refresh, backup and cleanup. All companies are fictional."""

from __future__ import annotations

import itertools
import math

import pytest

from tests.builders import day, create_df, moment, statement_feed
from tests.comparison import assert_rows_equal
from tests.stops import run_with_commit_limit
from tickerloom import Store
from tickerloom.jobs.backup import export_tables, restore_tables
from tickerloom.jobs.companies import (
    find_dormant_companies,
    remove_companies,
    initialize_store,
)
from tickerloom.jobs.refresh import RefreshFeeds, refresh, build_store_inventory
from tickerloom.operators.checks import KeyViolationError
from tickerloom.plans.audits.stored import store_health
from tickerloom.sources.csv_files import read_csv
from tickerloom.sources.feeds import read_statement_labels
from tickerloom.tables import (
    APP_LOGS,
    COMPANY,
    FINANCIAL,
    MARKET_CAP_FEED,
    MULTIPLE,
    PORTFOLIO,
    PRICE,
    PRICE_FEED,
    QUARANTINE,
    RATIO,
    STORE_TABLES,
)

LISTING_SCHEMA = "ticker string, company_name string, sector string"
TODAY = day("2025-09-03")


def test_initialize_store_creates_all_tables_and_registers_only_new_tickers(
    spark, store
):
    initialize_store(
        store,
        create_df(spark, LISTING_SCHEMA, [("B.IS", "Beta", None)] * 2),
        day("2025-01-01"),
    )
    listing = [
        ("B.IS", "Renamed", "Food"),
        ("b.IS", " b ", ""),
        (None, "No ticker"),
        ("N.IS",),
    ]
    initialize_store(store, create_df(spark, LISTING_SCHEMA, listing), TODAY)
    assert all(store.has(table) for table in STORE_TABLES)
    assert_rows_equal(
        store.read(COMPANY),
        [
            (1, "B.IS", "Beta", None, moment("2025-01-01 00:00")),
            (2, "b.IS", " b ", "", moment("2025-09-03 00:00")),
        ],
    )
    assert_rows_equal(
        store.read(QUARANTINE).select("reason"),
        [("ticker_missing",), ("name_missing",)],
    )


def test_new_company_does_not_reuse_id_of_orphaned_rows(spark, store):
    store.replace(PRICE, create_df(spark, PRICE, [(1, 41, TODAY)]))
    initialize_store(store, create_df(spark, LISTING_SCHEMA, [("A.IS", "Alfa")]))
    assert store.read(COMPANY).first().company_id == 42
    assert store.read(PRICE).count() == 1


@pytest.fixture
def market(spark, store):
    """Return a store where company 1 is active and companies 2, 3 and 9 are dormant.

    Company 3 is held in the portfolio, and company 9 is missing from the company table.
    """
    last_dates = {
        1: TODAY,
        2: day("2025-06-04"),
        3: day("2025-01-02"),
        9: day("2025-01-02"),
    }
    rows_by_table = {
        COMPANY: [
            (company_id, f"T{company_id}.IS", "Name") for company_id in (1, 2, 3)
        ],
        PRICE: [(None, *row) for row in last_dates.items()],
        MULTIPLE: list(last_dates.items()),
        FINANCIAL: [(None, company_id, 2024, 12) for company_id in last_dates],
        RATIO: [(company_id, 2024, 12) for company_id in last_dates],
        PORTFOLIO: [(1, 3, TODAY, 10, 1.0)],
    }
    for table, rows in rows_by_table.items():
        store.replace(table, create_df(spark, table, rows))
    return store


def remove_dormant(store):
    return remove_companies(store, find_dormant_companies(store.read(PRICE)))


@pytest.mark.parametrize("changes", [1, 3, 5, 6])
def test_interrupted_removal_completes_on_rerun(market, changes):
    assert not run_with_commit_limit(changes, lambda: remove_dormant(market))
    result_df = remove_dormant(market)
    assert_rows_equal(
        result_df, [(2, "T2.IS", "deleted", 0, 1, 1), (3, "T3.IS", "blocked", 1, 0, 0)]
    )
    assert_rows_equal(market.read(COMPANY).select("company_id"), [(1,), (3,)])
    for table in (PRICE, FINANCIAL, RATIO, MULTIPLE):
        assert_rows_equal(market.read(table).select("company_id"), [(1,), (3,), (9,)])


def test_dormancy_threshold_is_exclusive(market):
    assert_rows_equal(
        find_dormant_companies(market.read(PRICE), quiet_days=91), [(3,), (9,)]
    )


def test_store_health_counts_violations_per_rule(spark, market):
    market.append(PRICE, create_df(spark, PRICE, [(None, 1, TODAY, -1.0)]))
    market.append(PORTFOLIO, create_df(spark, PORTFOLIO, [(2, None, TODAY, 0, 1.0)]))
    market.append(COMPANY, create_df(spark, COMPANY, [(4, "T1.IS", "Name")]))
    violations_df = store_health(spark, market.root).filter(
        "rows > 0 AND rule_name <> 'company_unknown'"
    )
    assert_rows_equal(
        violations_df,
        [
            ("company", "ticker_repeated", 2),
            ("price", "key_invalid", 2),
            ("price", "id_invalid", 2),
            ("price", "negative_open", 1),
            ("portfolio", "company_missing", 1),
            ("portfolio", "shares_not_positive", 1),
        ],
    )


@pytest.fixture
def feeds(spark, store):
    initialize_store(store, create_df(spark, LISTING_SCHEMA, [("A.IS", "Alfa")]))
    return RefreshFeeds(
        create_df(spark, PRICE_FEED, [(1, None, TODAY, "A.IS", "Close", 2.0)]),
        create_df(spark, MARKET_CAP_FEED, [(1, None, "A", TODAY, 50.0)]),
        create_df(
            spark, statement_feed("p2025_6"), [("A", "Shareholders Equity", "10")]
        ),
        read_statement_labels(spark),
    )


@pytest.mark.parametrize("changes", [1, 4, 7])
def test_interrupted_refresh_resumes_without_data_loss_or_duplicates(
    store, feeds, changes
):
    assert not run_with_commit_limit(
        changes, lambda: refresh(store, feeds, run_id="monday")
    )
    refresh(store, feeds, run_id="monday")
    assert_rows_equal(build_store_inventory(store), [(1, 1, 1, 1, 1, 1, TODAY)])
    assert store.read(MULTIPLE).first().pb == 5
    logged_actions = [
        row.action for row in store.read(APP_LOGS).orderBy("log_id").collect()
    ]
    assert logged_actions == [
        "load_prices",
        "load_statements",
        "build_ratios",
        "build_multiples",
    ]


def test_failed_job_is_logged_and_aborts_refresh(spark, store, feeds):
    store.append(FINANCIAL, create_df(spark, FINANCIAL, [(None, 1, 2020, 3)] * 2))
    with pytest.raises(KeyViolationError):
        refresh(store, feeds)
    assert_rows_equal(
        store.read(APP_LOGS).select("action", "level"),
        [
            ("load_prices", "INFO"),
            ("load_statements", "INFO"),
            ("build_ratios", "ERROR"),
        ],
    )


def test_backup_round_trip_preserves_all_values(spark, store, tmp_path):
    tokens = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r",
        "\\",
        "#",
        "\t",
        "\0",
        "\ufeff",
        "ş😀",
        "\\N",
    ]
    texts = [
        None,
        *sorted({"".join(parts) for parts in itertools.product(tokens, repeat=3)}),
    ]
    timestamps = [
        None,
        moment("2025-03-09 02:30:00.000001"),
        moment("0001-01-01 00:00"),
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, math.inf]
    rows_by_table = {
        COMPANY: [
            (n, text, "x", text, timestamps[n % 3]) for n, text in enumerate(texts)
        ],
        PRICE: [
            (2**63 - 1 - n, n, TODAY, x, x, x, x, None, x)
            for n, x in enumerate(numbers)
        ],
        PORTFOLIO: [],
    }
    for table, rows in rows_by_table.items():
        store.replace(table, create_df(spark, table, rows))
    export_tables(store, rows_by_table, str(tmp_path / "backup"))

    restored = Store(spark, str(tmp_path / "restored"))
    restored.replace(PORTFOLIO, create_df(spark, PORTFOLIO, [(1,)]))
    for _ in range(2):
        assert restore_tables(restored, rows_by_table, str(tmp_path / "backup")) == []
    for table, rows in rows_by_table.items():
        assert sorted(map(tuple, restored.read(table).collect())) == sorted(rows)


def test_restore_skips_missing_and_incomplete_exports(market, tmp_path):
    (tmp_path / "backup" / "price.csv" / "_temporary").mkdir(parents=True)
    skipped = restore_tables(market, [PRICE, FINANCIAL], str(tmp_path / "backup"))
    assert skipped == [PRICE, FINANCIAL]
    assert market.read(PRICE).count() == market.read(FINANCIAL).count() == 4


@pytest.mark.parametrize(
    "text", ["a,b,c,d,e\n1,2,,3,4", ",".join(PORTFOLIO.columns) + "\nx,,,,"]
)
def test_restoring_corrupt_export_raises_and_leaves_table_unchanged(
    market, tmp_path, text
):
    (tmp_path / "portfolio.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        restore_tables(market, [PORTFOLIO], str(tmp_path))
    assert market.read(PORTFOLIO).count() == 1


def test_read_csv_handles_bom_semicolons_and_crlf(spark, tmp_path):
    (tmp_path / "states.csv").write_bytes(
        '\ufeffname;code\r\n"A;B";1\r\nC;\r\n'.encode()
    )
    df = read_csv(spark, str(tmp_path / "states.csv"), "name string, code int", ";")
    assert_rows_equal(df, [("A;B", 1), ("C", None)])
