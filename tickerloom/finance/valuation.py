"""Valuation multiples, and three strategies for joining trading days to financial reports.

Each strategy takes ``daily_df``, with ``company_id``, ``date`` and ``market_cap``, and adds the
report's columns. A trading day matches at most one report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.finance.ratios import ratio
from tickerloom.functions.columns import alias_columns
from tickerloom.functions.periods import (
    is_quarter_end,
    period_end,
    reported_quarter_end,
)
from tickerloom.operators.joins import asof_join
from tickerloom.tables import DAY_KEY, MULTIPLE_MEASURES, PERIOD_COLUMNS, REPORT_KEY

# Filing deadline for a quarterly report, in days after quarter end.
REPORT_LAG_DAYS = 45

VALUATION_COLUMNS = (
    "net_income_ttm",
    "equity",
    "revenue_ttm",
    "gross_debt",
    "cash_and_cash_equivalents",
    "ebitda_ttm",
    "dividend_ttm",
)

# (numerator, denominator) SQL for each multiple. Enterprise value nets cash but not investments.
_MULTIPLE_DEFINITIONS = {
    "pe": ("market_cap", "net_income_ttm"),
    "pb": ("market_cap", "equity"),
    "ps": ("market_cap", "revenue_ttm"),
    "ev_ebitda": ("market_cap + gross_debt - cash_and_cash_equivalents", "ebitda_ttm"),
    "dividend_yield": ("dividend_ttm", "market_cap"),
}


def multiple(name: str) -> Column:
    """Compute the named multiple from market cap and report columns. Negative values are kept."""
    return F.try_divide(*map(F.expr, _MULTIPLE_DEFINITIONS[name]))


def multiples(*names: str) -> list[Column]:
    """Return the named multiples as aliased columns for ``select``. Defaults to all five."""
    return alias_columns({name: multiple(name) for name in names or MULTIPLE_MEASURES})


def with_lagged_report(
    daily_df: DataFrame,
    reports_df: DataFrame,
    lag_days: int = REPORT_LAG_DAYS,
    how: str = "left",
) -> DataFrame:
    """Join each day to the report for the last quarter that ended more than ``lag_days`` earlier.

    If that report is missing, there is no fallback to an older one.
    """
    keyed_daily_df = daily_df.withColumn(
        "period_end", reported_quarter_end("date", lag_days)
    )
    keyed_reports_df = reports_df.withColumn("period_end", period_end())
    return keyed_daily_df.join(keyed_reports_df, ["company_id", "period_end"], how)


def with_published_report(daily_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """As-of join each day to the latest report published by that date, avoiding look-ahead bias."""
    published_df = reports_df.select(*REPORT_KEY, "date_of_publish", *VALUATION_COLUMNS)
    return asof_join(
        daily_df,
        published_df,
        ["company_id"],
        "date",
        "date_of_publish",
        tie_break=PERIOD_COLUMNS,
    )


def with_same_quarter_report(daily_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Join each day to the report for its own quarter. This introduces look-ahead bias.

    Days after the company's latest report use that report. Other unmatched days are dropped.
    """
    quarter_end = F.col("period_end")
    quarterly_df = reports_df.filter(is_quarter_end()).withColumn(
        "period_end", period_end()
    )
    periods_df = quarterly_df.select(
        *REPORT_KEY,
        *VALUATION_COLUMNS,
        quarter_end,
        F.trunc(quarter_end, "quarter").alias("period_start"),
        (
            quarter_end == F.max(quarter_end).over(Window.partitionBy("company_id"))
        ).alias("is_last"),
    )
    joined_df = asof_join(daily_df, periods_df, ["company_id"], "date", "period_start")
    return joined_df.filter((F.col("date") <= quarter_end) | F.col("is_last"))


def compute_daily_multiples(
    price_df: DataFrame,
    financial_df: DataFrame,
    lag_days: int = REPORT_LAG_DAYS,
    drop_unmatched: bool = False,
) -> DataFrame:
    """Compute rows for the multiple table, one per price row.

    PEG uses net income growth because, unlike EPS growth, it is not distorted by share issuance.
    Growth is computed at the quarterly grain, before the join fans reports out to daily rows.
    """
    reports_df = financial_df.select(
        *REPORT_KEY,
        *VALUATION_COLUMNS,
        ratio("net_income_growth_ttm_yoy").alias("growth"),
    )
    daily_df = price_df.select(*DAY_KEY, "market_cap")
    how = "inner" if drop_unmatched else "left"
    return with_lagged_report(daily_df, reports_df, lag_days, how).select(
        "company_id",
        F.col("date").alias("date_of_price"),
        *PERIOD_COLUMNS,
        *multiples(),
        (F.try_divide(multiple("pe"), "growth") / 100).alias("peg"),
    )
