"""Test that incremental loads stay cheap regardless of history size. All data is synthetic."""

from __future__ import annotations

import datetime
import re
from pathlib import Path

import pytest

from tests.builders import create_df, write_parquet, write_tables
from tests.comparison import assert_rows_equal
from tests.executed import executed
from tickerloom import Store
from tickerloom.finance.valuation import compute_daily_multiples
from tickerloom.jobs.derived import build_multiple_table, update_multiple_table
from tickerloom.jobs.prices import load_price_feed
from tickerloom.scratch import get_checkpoint_root
from tickerloom.streaming.prices import stream_prices
from tickerloom.tables import (
    COMPANY,
    FINANCIAL,
    MARKET_CAP_FEED,
    MULTIPLE,
    PRICE,
    PRICE_FEED,
)

DAYS = [
    datetime.date(year, month, 15)
    for year in (2022, 2023, 2024)
    for month in (1, 6, 11, 12)
]
PRICE_HISTORY = [
    {"company_id": 1, "date": date, "close": 2.0, "market_cap": 50.0} for date in DAYS
]
NEW_DAY = datetime.date(2024, 12, 16)
NEW_CELL = (1, None, NEW_DAY, "A.IS", "Close", 3.0)


def make_report(year, month, equity):
    return {
        "company_id": 1,
        "period_year": year,
        "period_month": month,
        "equity": equity,
    }


@pytest.fixture
def market(spark, store):
    store.replace(COMPANY, create_df(spark, COMPANY, [(1, "A.IS"), (2, "NEVER.IS")]))
    store.replace(PRICE, create_df(spark, PRICE, PRICE_HISTORY))
    store.replace(FINANCIAL, create_df(spark, FINANCIAL, [make_report(2023, 9, 10.0)]))
    return store


def get_partition_months(paths):
    return sorted({re.search(r"part=(\d+)", path)[1] for path in paths})


def corrupt_other_partitions(store, table, month):
    """Corrupt the files outside the given month's partition, so reading one fails the test."""
    for file in store.read(table).inputFiles():
        if f"part={month}" not in file:
            Path(file.removeprefix("file:")).write_bytes(b"not Parquet")


def load(store, cells, **options):
    feeds = create_df(store.spark, PRICE_FEED, cells), create_df(
        store.spark, MARKET_CAP_FEED
    )
    return load_price_feed(store, *feeds, **options)


def test_new_day_reads_and_writes_only_its_partition(spark, market, set_conf, tmp_path):
    set_conf("spark.sql.maxMetadataStringLength", 2000)
    update_multiple_table(market)
    dirs_before = {table: set(market.folders(table)) for table in (PRICE, MULTIPLE)}
    for table in dirs_before:
        corrupt_other_partitions(market, table, "202412")
    late_revision = (1, None, DAYS[0], "A.IS", "Close", 9.0)
    path = write_parquet(tmp_path / "feed", PRICE_FEED, [NEW_CELL, late_revision])
    with executed(spark, tmp_path) as run:
        result = load_price_feed(
            market,
            spark.read.parquet(path),
            create_df(spark, MARKET_CAP_FEED),
            new_days_only=True,
        )
    assert "GreaterThanOrEqual(date,2024-12-15)" in "".join(run.all_plans)
    assert_rows_equal(
        result.rows.select("date", "high_water", "outcome"),
        [(NEW_DAY, DAYS[-1], "insert")],
    )
    update_multiple_table(market)
    assert market.read_days(MULTIPLE, DAYS[-1], None).count() == 2
    build_multiple_table(market, first_date=NEW_DAY)
    assert all(
        get_partition_months(old_dirs ^ set(market.folders(table))) == ["202412"]
        for table, old_dirs in dirs_before.items()
    )


def test_streaming_reads_only_affected_partition_and_cleans_up_checkpoints(
    spark, market, tmp_path
):
    corrupt_other_partitions(market, PRICE, "202412")
    write_parquet(tmp_path / "landing" / "0.parquet", PRICE_FEED, [NEW_CELL])
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    checkpoints_before = set(checkpoint_root.iterdir())
    stream_prices(
        market,
        f"{tmp_path}/landing",
        f"{tmp_path}/progress",
        create_df(spark, MARKET_CAP_FEED),
    )
    assert_rows_equal(market.read_days(PRICE, NEW_DAY, None).select("close"), [(3.0,)])
    assert set(checkpoint_root.iterdir()) == checkpoints_before


def test_update_multiples_handles_changed_reports_deleted_days_and_changed_lag(
    spark, market
):
    def update_and_get_changed_months(lag_days=45):
        dirs_before = set(market.folders(MULTIPLE))
        update_multiple_table(market, lag_days)
        expected_df = compute_daily_multiples(
            market.read(PRICE), market.read(FINANCIAL), lag_days
        )
        assert_rows_equal(market.read(MULTIPLE), expected_df.collect())
        return get_partition_months(dirs_before ^ set(market.folders(MULTIPLE)))

    update_multiple_table(market)
    assert update_and_get_changed_months() == []
    market.append(FINANCIAL, create_df(spark, FINANCIAL, [make_report(2024, 9, 25.0)]))
    market.delete(PRICE, create_df(spark, "date date", [(DAYS[0],)]))
    assert update_and_get_changed_months() == [
        "202201",
        "202401",
        "202406",
        "202411",
        "202412",
    ]
    assert len(update_and_get_changed_months(lag_days=100)) == len(DAYS) - 1


def test_plain_parquet_export_is_not_rewritten_unless_rows_change(spark, tmp_path):
    store = Store(
        spark, write_tables(tmp_path, {COMPANY: [(1, "A.IS")], PRICE: PRICE_HISTORY})
    )
    (export_path,) = store.folders(PRICE)
    load(store, [])
    store.upsert(PRICE, create_df(spark, PRICE, PRICE_HISTORY))
    store.delete(PRICE, create_df(spark, "company_id bigint", [(9,)]))
    assert not (tmp_path / PRICE.name).exists()
    load(store, [NEW_CELL])
    assert export_path in store.folders(PRICE) and get_partition_months(
        set(store.folders(PRICE)) - {export_path}
    ) == ["202412"]
