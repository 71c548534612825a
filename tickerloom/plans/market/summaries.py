"""Market-wide aggregates by day, size tier and sector."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.finance.prices import turnover
from tickerloom.finance.snapshots import with_sector
from tickerloom.functions.categories import tier
from tickerloom.operators.aggregates import get_top_n
from tickerloom.plans.inputs import read_table, read_tables
from tickerloom.scratch import materialize
from tickerloom.tables import COMPANY, PRICE

# Minimum market cap for each size tier.
_SIZE_TIERS = {"large": 10e9, "mid": 1e9, "small": -math.inf}


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the price table in a single row, as a post-load sanity check."""
    return read_table(spark, data_dir, PRICE).agg(
        F.count("*").alias("price_rows"),
        F.count_distinct("company_id").alias("companies"),
        F.count_distinct("date").alias("trading_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("volume").alias("total_volume"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.avg("close").alias("mean_close"),
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and flat stocks per day, with mean up and down volume."""
    open_price = F.col("open")
    close_price = F.col("close")
    is_up = close_price > open_price
    is_down = close_price < open_price
    return (
        read_table(spark, data_dir, PRICE)
        .groupBy("date")
        .agg(
            F.count_if(is_up).alias("risers"),
            F.count_if(is_down).alias("fallers"),
            F.count_if(close_price == open_price).alias("flat"),
            F.try_divide(F.count_if(is_up), F.count(is_up)).alias("rise_rate"),
            F.avg(F.when(is_up, F.col("volume"))).alias("riser_volume"),
            F.avg(F.when(is_down, F.col("volume"))).alias("faller_volume"),
        )
    )


def size_tier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of companies, and volume stats, per day and market cap tier."""
    size_tier = F.coalesce(tier("market_cap", _SIZE_TIERS), F.lit("unknown")).alias(
        "tier"
    )
    company_count = F.count("*")
    return (
        read_table(spark, data_dir, PRICE)
        .groupBy("date", size_tier)
        .agg(
            company_count.alias("companies"),
            (
                company_count / F.sum(company_count).over(Window.partitionBy("date"))
            ).alias("share"),
            F.sum("volume").alias("volume_sum"),
            F.avg("volume").alias("volume_mean"),
            F.stddev_samp("volume").alias("volume_std"),
        )
    )


def top_turnover_days(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` company-days by turnover (traded value)."""
    price, company = read_tables(spark, data_dir, PRICE, COMPANY)
    daily_turnover = price.select(
        "company_id", "date", turnover().alias("turnover")
    ).na.drop()
    order_by = [F.desc("turnover"), "date", "company_id"]
    top_days = materialize(get_top_n(daily_turnover, order_by, count, "list_position"))
    # Semi-join the companies first so both sides of the outer join have at most ``count`` rows.
    top_companies = company.join(top_days, "company_id", "left_semi")
    return top_companies.join(top_days, "company_id", "right").select(
        "list_position", "company_id", "ticker", "date", "turnover"
    )


def sector_month_turnover(
    spark: SparkSession, data_dir: str, min_turnover: float = 100e6
) -> DataFrame:
    """Return trading activity per sector and month where total turnover exceeds ``min_turnover``."""
    price, company = read_tables(spark, data_dir, PRICE, COMPANY)
    # A day-of-month bitmap makes the exact distinct day count mergeable, so prices can be
    # pre-aggregated by company and month before the join.
    day_bit = F.expr("shiftleft(1L, day(date))")
    company_months = (
        price.filter(F.col("close").isNotNull() & (F.col("volume") > 0))
        .groupBy("company_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.bit_or(day_bit).alias("day_bits"),
            F.count("*").alias("days"),
            F.sum(turnover()).alias("total"),
            F.max(turnover()).alias("highest"),
        )
    )
    return (
        with_sector(company_months, company)
        .groupBy("sector", "month_start")
        .agg(
            F.count("*").alias("companies"),
            F.bit_count(F.bit_or("day_bits")).cast("bigint").alias("trading_days"),
            F.sum("days").alias("price_rows"),
            F.sum("total").alias("total_turnover"),
            (F.sum("total") / F.sum("days")).alias("mean_turnover"),
            F.max("highest").alias("max_turnover"),
        )
        .filter(F.col("total_turnover") > min_turnover)
    )


def liquid_month_mean_cap(
    spark: SparkSession, data_dir: str, min_volume: float = 1e6
) -> DataFrame:
    """Average the monthly mean market caps per sector, over high-volume company-months."""
    price, company = read_tables(spark, data_dir, PRICE, COMPANY)
    liquid_months = (
        price.groupBy("company_id", F.trunc("date", "month"))
        .agg(F.avg("volume").alias("volume"), F.avg("market_cap").alias("market_cap"))
        .filter((F.col("volume") > min_volume) & F.col("market_cap").isNotNull())
    )
    return (
        with_sector(liquid_months, company)
        .groupBy("sector")
        .agg(
            F.count("*").alias("company_months"), F.avg("market_cap").alias("mean_cap")
        )
    )
