"""Portfolio and purchase lot queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.finance.holdings import (
    compute_current_positions,
    compute_daily_holdings,
    get_dated_lots,
    compute_monthly_liquidity,
)
from tickerloom.functions.categories import (
    select_column_by_value,
    first_matching_condition,
)
from tickerloom.operators.aggregates import count_by_source
from tickerloom.operators.joins import salted_join, with_totals
from tickerloom.operators.reshape import explode_variants
from tickerloom.plans.inputs import read_tables
from tickerloom.tables import CHECKED_QUOTES, DAY_KEY, PORTFOLIO, PRICE

# Lot prices are recorded in whole cents, so differences within half a cent are rounding error.
_PRICE_TOLERANCE = 0.005


def portfolio_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shares held, cost basis and market value per company and trading day.

    A lot bought on a day with no price is included from the next day that has one. Values are not
    split-adjusted.
    """
    return compute_daily_holdings(*read_tables(spark, data_dir, PORTFOLIO, PRICE))


def portfolio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's current split-adjusted value, gain and portfolio weight."""
    return compute_current_positions(*read_tables(spark, data_dir, PORTFOLIO, PRICE))


def lots_outside_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase lots priced outside the day's low-high range, with their excess cost."""
    portfolio, price = read_tables(spark, data_dir, PORTFOLIO, PRICE)
    purchase_price = F.col("purchase_price")
    side = first_matching_condition(
        {
            "below": purchase_price < F.col("low") - _PRICE_TOLERANCE,
            "above": purchase_price > F.col("high") + _PRICE_TOLERANCE,
        }
    )
    bound = select_column_by_value("side", {"below": "low", "above": "high"})
    daily_ranges = price.select(*DAY_KEY, "low", "high").na.drop()
    return (
        salted_join(get_dated_lots(portfolio), daily_ranges, DAY_KEY, "inner")
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .select(
            "portfolio_id",
            "company_id",
            "date_purchased",
            "purchase_price",
            "low",
            "high",
            "side",
            (F.col("shares") * (purchase_price - bound)).alias("excess_cost"),
        )
    )


def held_above_average_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio companies whose market cap exceeds the market mean on the latest date."""
    price, portfolio = read_tables(spark, data_dir, PRICE, PORTFOLIO)
    latest_prices = price.filter(F.col("date") == price.agg(F.max("date")).scalar())
    market_mean = latest_prices.agg(F.avg("market_cap").alias("market_mean"))
    return (
        with_totals(latest_prices.select(*DAY_KEY, "market_cap"), market_mean)
        .filter(F.col("market_cap") > F.col("market_mean"))
        .join(portfolio.select("company_id").distinct(), "company_id", "left_semi")
    )


def purchase_check_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union, intersection and difference of purchase days and manually checked days.

    All three are derived from per-source row counts, so only one shuffle is needed.
    """
    portfolio, checked_quotes = read_tables(spark, data_dir, PORTFOLIO, CHECKED_QUOTES)
    day_counts = count_by_source(
        {
            "bought": get_dated_lots(portfolio),
            "checked": checked_quotes.na.drop(subset=DAY_KEY),
        },
        DAY_KEY,
    )
    one = F.lit(1).cast("bigint")
    counts_by_set = {
        "either": one,
        "both": F.least("bought", "checked", one),
        "unchecked": F.col("bought") - F.col("checked"),
    }
    set_rows = explode_variants(
        {"set_name": F.lit(name), "copies": count}
        for name, count in counts_by_set.items()
    )
    return (
        day_counts.select(*DAY_KEY, set_rows)
        .filter("copies > 0")
        .select("set_name", *DAY_KEY, "copies")
    )


def purchase_liquidity(
    spark: SparkSession, data_dir: str, volume_percent: int = 1, round_lot: int = 100
) -> DataFrame:
    """Compare monthly purchases with ``volume_percent`` percent of the traded volume.

    Returns 12-element arrays per company and year. ``fillable`` is the quantity the market could
    have filled, and ``odd_shares`` is the remainder after round lots.
    """
    tables = read_tables(spark, data_dir, PORTFOLIO, PRICE)
    return compute_monthly_liquidity(*tables, volume_percent, round_lot)
