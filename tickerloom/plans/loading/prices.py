"""Dry runs of the price load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.finance.prices import (
    aggregate_download_bars,
    build_incoming_prices,
    validate_bars,
)
from tickerloom.jobs.prices import (
    PriceLoadResult,
    load_price_feed,
    load_price_sheets,
    load_sheet_prices,
)
from tickerloom.plans.inputs import read_table, read_tables, create_scratch_store
from tickerloom.sources.store import Store
from tickerloom.tables import (
    COMPANY,
    DAY_KEY,
    LANDED_FILES,
    MARKET_CAP_FEED,
    PRICE,
    PRICE_FEED,
    PRICE_VALUE_COLUMNS,
    SHEET_PRICE,
)


def prices_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price load's incoming rows without reading or writing the price table."""
    price_feed, market_caps, company = read_tables(
        spark, data_dir, PRICE_FEED, MARKET_CAP_FEED, COMPANY
    )
    incoming = build_incoming_prices(
        validate_bars(aggregate_download_bars(price_feed)), market_caps, company
    )
    return incoming.na.drop(subset="company_id").select(*DAY_KEY, *PRICE_VALUE_COLUMNS)


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load and return the price table with each row's upsert outcome.

    ``outcome`` is ``insert``, ``update``, ``unchanged``, or ``kept`` for an existing row that is
    absent from the feed.
    """
    store = create_scratch_store(spark, data_dir, COMPANY, PRICE)
    result = load_price_feed(
        store, *read_tables(spark, data_dir, PRICE_FEED, MARKET_CAP_FEED)
    )
    return _read_prices_with_outcomes(store, result)


def load_sheets_into_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed wide-format sheets and return the price table with each row's ``outcome``.

    All values for a day come from the latest file that has no negative values for that day.
    """
    store = create_scratch_store(spark, data_dir, COMPANY, PRICE)
    result = load_sheet_prices(
        store, *read_tables(spark, data_dir, LANDED_FILES, MARKET_CAP_FEED)
    )
    return _read_prices_with_outcomes(store, result)


def _read_prices_with_outcomes(store: Store, result: PriceLoadResult) -> DataFrame:
    return (
        store.read(PRICE)
        .select(*DAY_KEY, *PRICE_VALUE_COLUMNS)
        .join(result.rows.select(*DAY_KEY, "outcome"), list(DAY_KEY), "left")
        .na.fill({"outcome": "kept"})
    )


def load_new_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows loaded incrementally from each company's last stored date (``high_water``)."""
    store = create_scratch_store(spark, data_dir, COMPANY, PRICE)
    feeds = read_tables(spark, data_dir, PRICE_FEED, MARKET_CAP_FEED)
    result = load_price_feed(store, *feeds, new_days_only=True)
    return result.rows.select(*DAY_KEY, "high_water", *PRICE_VALUE_COLUMNS)


def load_wide_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed wide-format sheets as one row per ticker and day, from the latest file."""
    store = create_scratch_store(spark, data_dir, COMPANY)
    load_price_sheets(store, read_table(spark, data_dir, LANDED_FILES))
    return store.read(SHEET_PRICE)
