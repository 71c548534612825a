"""Backtests of stock selection strategies on historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.finance.backtests import backtest_earnings_yield
from tickerloom.plans.inputs import read_tables
from tickerloom.tables import FINANCIAL, PRICE


def value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-month forward returns for each month's earnings yield quintiles and the market.

    Quintile 1 contains the cheapest stocks. Only reports already published at the time are used.
    """
    tables = read_tables(spark, data_dir, PRICE, FINANCIAL)
    return backtest_earnings_yield(*tables).withColumnRenamed("group", "quintile")
