"""Backtests of valuation-based stock selection, using point-in-time data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.finance.valuation import REPORT_LAG_DAYS, with_lagged_report
from tickerloom.operators.aggregates import get_latest_per_key
from tickerloom.operators.joins import salted_join
from tickerloom.operators.ranking import add_row_numbers
from tickerloom.operators.windows import cumulative_window
from tickerloom.scratch import materialize


def compute_monthly_quotes(price_df: DataFrame) -> DataFrame:
    """Return each company's last valid quote per month, with the one-month forward ``next_return``.

    Stock splits distort the close-based return and unit errors distort the market-cap-based return,
    so the one with the smaller absolute value is used. The return is 0 if there is no quote in the
    next calendar month.
    """
    valid_df = price_df.filter((F.col("close") > 0) & (F.col("market_cap") > 0)).select(
        "company_id",
        F.trunc("date", "month").alias("month_start"),
        "date",
        "close",
        "market_cap",
    )
    month_window = Window.partitionBy("company_id").orderBy("month_start")
    close_return, cap_return = (
        F.lead(name).over(month_window) / F.col(name) - 1
        for name in ("close", "market_cap")
    )
    min_abs_return = F.when(
        F.abs(cap_return) < F.abs(close_return), cap_return
    ).otherwise(close_return)
    has_next_month = F.lead("month_start").over(month_window) == F.add_months(
        "month_start", 1
    )
    return get_latest_per_key(
        valid_df, ["company_id", "month_start"], "date"
    ).withColumn("next_return", F.when(has_next_month, min_abs_return).otherwise(0.0))


def backtest_earnings_yield(
    price_df: DataFrame,
    financial_df: DataFrame,
    num_groups: int = 5,
    lag_days: int = REPORT_LAG_DAYS,
) -> DataFrame:
    """Compute forward returns per month and earnings-yield quantile (``group`` 1 is the highest).

    Each company is ranked using the report due ``lag_days`` after quarter end, and is excluded if
    that report is missing or was published after the quote date. ``growth`` compounds the group's
    mean returns. The last month of price data has no forward return and is excluded.
    """
    last_month = price_df.agg(F.trunc(F.max("date"), "month")).scalar()
    is_published = ~(F.col("date") < F.col("date_of_publish")).eqNullSafe(True)
    yields_df = materialize(
        with_lagged_report(
            compute_monthly_quotes(price_df), financial_df, lag_days, "inner"
        )
        .filter(
            is_published
            & F.isnotnull("net_income_ttm")
            & (F.col("month_start") < last_month)
        )
        .withColumn("yield", F.col("net_income_ttm") / F.col("market_cap"))
        .select("month_start", "company_id", "yield", "next_return")
    )
    ranked_df = add_row_numbers(
        yields_df, [F.desc("yield"), "company_id"], "rank", ["month_start"]
    )
    market_df = yields_df.groupBy("month_start").agg(
        F.count("*").alias("ranked"), F.avg("next_return").alias("market_return")
    )
    group = F.expr(f"int({int(num_groups)} * (rank - 1) div ranked + 1)").alias("group")
    running_window = cumulative_window(
        Window.partitionBy("group").orderBy("month_start")
    )
    return (
        salted_join(ranked_df, market_df, ["month_start"], "inner")
        .groupBy("month_start", group)
        .agg(
            F.count("*").alias("companies"),
            F.avg("next_return").alias("mean_return"),
            F.max("market_return").alias("market_return"),
        )
        .withColumn("growth", F.product(1 + F.col("mean_return")).over(running_window))
    )
