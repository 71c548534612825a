"""Portfolio holdings, positions and liquidity derived from purchase lots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.finance.prices import price_window
from tickerloom.finance.splits import cumulative_split_factor, with_split_ratios
from tickerloom.functions.arrays import modulo_elements, elementwise_min
from tickerloom.functions.numbers import growth
from tickerloom.operators.reshape import build_pivot_columns
from tickerloom.operators.sets import union_all
from tickerloom.scratch import materialize
from tickerloom.tables import DAY_KEY


def get_dated_lots(portfolio_df: DataFrame) -> DataFrame:
    """Copy each lot's purchase date to ``date``, the join key used with prices."""
    return portfolio_df.withColumn("date", F.col("date_purchased"))


def aggregate_daily_purchases(portfolio_df: DataFrame) -> DataFrame:
    """Sum the ``shares`` purchased and their ``cost`` per company and date.

    A company can have any number of lots; aggregating limits it to one row per day.
    """
    cost = F.sum(F.col("shares") * F.col("purchase_price")).alias("cost")
    return (
        get_dated_lots(portfolio_df)
        .groupBy(*DAY_KEY)
        .agg(F.sum("shares").alias("shares"), cost)
    )


def compute_daily_holdings(portfolio_df: DataFrame, price_df: DataFrame) -> DataFrame:
    """Compute ``shares_held``, ``cost`` and ``market_value`` per trading day from the first lot."""
    held_prices_df = price_df.join(
        portfolio_df.select("company_id").distinct(), "company_id", "left_semi"
    )
    trading_days_df = held_prices_df.select(
        *DAY_KEY, "close", F.lit(True).alias("is_trading_day")
    )
    # The default range frame includes all rows for the current date, so same-day purchases count.
    window = price_window()
    running_totals = {
        "shares_held": F.sum("shares").over(window),
        "cost": F.sum("cost").over(window),
    }
    return (
        union_all([trading_days_df, aggregate_daily_purchases(portfolio_df)])
        .withColumns(running_totals)
        .filter(F.col("is_trading_day") & F.col("shares_held").isNotNull())
        .withColumn("market_value", F.col("shares_held") * F.col("close"))
        .select(*DAY_KEY, "shares_held", "cost", "market_value")
    )


def compute_current_positions(
    portfolio_df: DataFrame, price_df: DataFrame
) -> DataFrame:
    """Value each position at its latest close, using split-adjusted share counts.

    ``weight`` is the position's fraction of the portfolio's market value. The market value is null
    for a company without a close.
    """
    held_prices_df = price_df.join(
        portfolio_df.select("company_id").distinct(), "company_id", "left_semi"
    )
    daily_prices_df = with_split_ratios(held_prices_df).select(
        *DAY_KEY, "close", "split_ratio"
    )
    valid_close_date = F.when(F.col("close") > 0, F.col("date"))
    positions_df = materialize(
        daily_prices_df.join(
            aggregate_daily_purchases(portfolio_df), list(DAY_KEY), "full"
        )
        .withColumn("shares", F.col("shares") * cumulative_split_factor())
        .groupBy("company_id")
        .agg(
            F.sum("shares").alias("shares_held"),
            F.sum("cost").alias("cost"),
            F.max(valid_close_date).alias("close_date"),
            F.max_by("close", valid_close_date).alias("close"),
        )
        .withColumn("market_value", F.col("shares_held") * F.col("close"))
    )
    total_value = positions_df.agg(F.sum("market_value")).scalar()
    return positions_df.withColumns(
        {
            "gain": growth("market_value", "cost"),
            "weight": F.try_divide("market_value", total_value),
        }
    )


def compute_monthly_liquidity(
    portfolio_df: DataFrame,
    price_df: DataFrame,
    volume_percent: int = 1,
    round_lot: int = 100,
) -> DataFrame:
    """Compare purchases with traded volume, as 12-month arrays per company and purchase year.

    ``capacity`` is ``volume_percent`` of the month's volume, rounded down, or null for a month
    without volume data. ``odd_shares`` is the remainder after whole round lots.
    """
    keys = ["company_id", "purchase_year"]

    def sum_by_month(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        dated_df = df.withColumns(
            {"purchase_year": F.year("date"), "month": F.month("date")}
        )
        monthly_sums = build_pivot_columns(
            "month", value_col, {month: str(month) for month in range(1, 13)}, "sum"
        )
        return dated_df.groupBy(*keys).agg(F.array(*monthly_sums).alias(output_col))

    purchases_df = sum_by_month(get_dated_lots(portfolio_df), "shares", "bought")
    capacity_sql = f"traded[month] * {int(volume_percent)} div 100"
    yearly_df = purchases_df.join(
        sum_by_month(price_df, "volume", "traded"), keys, "left"
    ).select(
        *keys,
        F.transform("bought", lambda shares: F.coalesce(shares, F.lit(0))).alias(
            "bought"
        ),
        F.expr(f"transform(bought, (_, month) -> {capacity_sql})").alias("capacity"),
    )
    return yearly_df.withColumns(
        {
            "odd_shares": modulo_elements("bought", round_lot),
            "fillable": elementwise_min("bought", "capacity"),
            "over_capacity": F.zip_with(
                "bought", "capacity", lambda bought, capacity: bought > capacity
            ),
        }
    )
