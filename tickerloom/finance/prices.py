"""Transform the raw price feed into one price bar per company and day.

A bar holds the open, close, high, low and volume for one ticker and date. The feed is deduplicated
by ticker and date before any join, so a ticker that appears in every download still contributes at
most one row per day and cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.categories import first_matching_condition
from tickerloom.functions.columns import any_not_null
from tickerloom.functions.numbers import finite_or_null, growth, truncate
from tickerloom.functions.tickers import to_ticker
from tickerloom.operators.aggregates import get_latest_per_key
from tickerloom.operators.reshape import build_pivot_columns
from tickerloom.tables import (
    BAR_COLUMNS,
    DAY_KEY,
    FEED_FIELD_TO_COLUMN,
    PRICE_VALUE_COLUMNS,
)

TICKER_DATE_KEY = ["ticker", "date"]


def price_window() -> WindowSpec:
    """Return a per-company window ordered by date. One row per day bounds the partition size."""
    return Window.partitionBy("company_id").orderBy("date")


def previous_value(column: str) -> Column:
    """Return the value from the company's previous row, regardless of gaps between dates."""
    return F.lag(column).over(price_window())


def turnover() -> Column:
    """Return the daily traded value: close times volume."""
    return F.col("close") * F.col("volume")


def aggregate_download_bars(
    price_feed_df: DataFrame, download_col: str = "fetch_id"
) -> DataFrame:
    """Pivot to one bar per download, ticker and date, averaging each field's finite values."""
    cleaned_df = price_feed_df.withColumn("value", finite_or_null("value"))
    return cleaned_df.groupBy(download_col, *TICKER_DATE_KEY).agg(
        *build_pivot_columns("field", "value", FEED_FIELD_TO_COLUMN)
    )


def validate_bars(bars_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid bars."""
    reason = first_matching_condition(
        {
            "date_missing": F.col("date").isNull(),
            "ticker_missing": F.col("ticker").isNull(),
            "no_usable_value": ~any_not_null(BAR_COLUMNS),
            "negative_value": F.least(*BAR_COLUMNS) < 0,
        }
    )
    return bars_df.withColumn("reason", reason)


def get_latest_bars(bars_df: DataFrame, download_col: str = "fetch_id") -> DataFrame:
    """Keep the latest download's entire bar per ticker and date, truncating its volume."""
    return get_latest_per_key(bars_df, TICKER_DATE_KEY, download_col).withColumn(
        "volume", truncate("volume")
    )


def get_latest_market_caps(feed_df: DataFrame) -> DataFrame:
    """Return the last received ``market_cap`` per ticker and date, even if it is null."""
    market_caps_df = feed_df.filter(
        F.col("hgdg_hs_kodu").isNotNull() & F.col("hgdg_tarih").isNotNull()
    ).select(
        to_ticker("hgdg_hs_kodu").alias("ticker"),
        F.col("hgdg_tarih").alias("date"),
        finite_or_null("pd").alias("market_cap"),
        "line_id",
    )
    return get_latest_per_key(market_caps_df, TICKER_DATE_KEY, "line_id")


def get_latest_valid_bars(validated_bars_df: DataFrame) -> DataFrame:
    """Return the latest valid bar per ticker and date."""
    return get_latest_bars(
        validated_bars_df.filter(F.col("reason").isNull()).drop("reason")
    )


def build_incoming_prices(
    validated_bars_df: DataFrame, market_cap_feed_df: DataFrame, tickers_df: DataFrame
) -> DataFrame:
    """Left join the latest valid bars to ``market_cap`` and the columns of ``tickers_df``."""
    return (
        get_latest_valid_bars(validated_bars_df)
        .join(get_latest_market_caps(market_cap_feed_df), TICKER_DATE_KEY, "left")
        .join(tickers_df, "ticker", "left")
        .select(*tickers_df.columns, "date", *PRICE_VALUE_COLUMNS, "fetch_id")
    )


def compute_share_count_changes(price_df: DataFrame) -> DataFrame:
    """Compute the daily implied share count (market cap / close) and its relative change, ``jump``.

    Days with a null or non-positive close or market cap are excluded.
    """
    return (
        price_df.filter((F.col("close") > 0) & (F.col("market_cap") > 0))
        .withColumn("implied_shares", F.try_divide("market_cap", "close"))
        .select(
            *DAY_KEY,
            previous_value("date").alias("previous_date"),
            "implied_shares",
            previous_value("implied_shares").alias("previous_shares"),
        )
        .withColumn("jump", growth("implied_shares", "previous_shares"))
    )
