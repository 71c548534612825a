"""Dry runs of the streaming jobs. Each stops after processing all available feed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.inputs import (
    get_landing_pattern,
    read_table,
    create_scratch_store,
)
from tickerloom.scratch import scratch_folder
from tickerloom.streaming.logs import stream_hourly_counts
from tickerloom.streaming.multiples import stream_valuations
from tickerloom.streaming.prices import stream_prices
from tickerloom.tables import (
    APP_LOGS,
    COMPANY,
    FINANCIAL,
    HOURLY_LOG_COUNT,
    LIVE_MULTIPLE,
    MARKET_CAP_FEED,
    PRICE,
    PRICE_FEED,
)


def stream_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price feed into the price table and return the updated table."""
    store = create_scratch_store(spark, data_dir, COMPANY, PRICE)
    market_caps = read_table(spark, data_dir, MARKET_CAP_FEED)
    stream_prices(
        store,
        get_landing_pattern(data_dir, PRICE_FEED),
        scratch_folder(spark, "stream"),
        market_caps,
    )
    return store.read(PRICE).drop(PRICE.row_id)


def stream_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the market cap feed and return each company's daily multiples."""
    store = create_scratch_store(spark, data_dir, COMPANY, FINANCIAL)
    stream_valuations(
        store,
        get_landing_pattern(data_dir, MARKET_CAP_FEED),
        scratch_folder(spark, "stream"),
    )
    return store.read(LIVE_MULTIPLE).drop("line_id")


def stream_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application logs and return line, warning and error counts per hour and job."""
    store = create_scratch_store(spark, data_dir)
    stream_hourly_counts(
        store, get_landing_pattern(data_dir, APP_LOGS), scratch_folder(spark, "stream")
    )
    return store.read(HOURLY_LOG_COUNT)
