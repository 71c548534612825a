"""Composite company scores based on valuation, profitability, growth and balance sheet factors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.finance.quarters import QUARTERS_PER_YEAR, earlier
from tickerloom.finance.ratios import ratio_with_positive_denominator
from tickerloom.finance.snapshots import build_company_snapshots
from tickerloom.finance.valuation import REPORT_LAG_DAYS
from tickerloom.functions.columns import alias_columns
from tickerloom.functions.numbers import total
from tickerloom.functions.periods import period_end
from tickerloom.operators.ranking import add_row_numbers, compute_percentile_ranks
from tickerloom.scratch import materialize
from tickerloom.tables import PERIOD_COLUMNS

# Metrics that make up each factor. Higher is always better: multiples are inverted into yields
# so that a loss-making company ranks last instead of looking like the cheapest stock.
FACTORS = {
    "value": (
        "earnings_yield",
        "book_yield",
        "sales_yield",
        "ebitda_yield",
        "dividend_yield",
    ),
    "quality": ("roe_ttm", "roa_ttm", "operating_margin_ttm"),
    "growth": ("revenue_change", "net_income_change"),
    "safety": ("current_ratio", "unborrowed_share"),
}
DEFAULT_WEIGHTS = {"value": 0.35, "quality": 0.30, "growth": 0.15, "safety": 0.20}

# Stocks with no price within this many days of the latest trading date are excluded as stale.
MAX_PRICE_AGE_DAYS = 30


def _yoy_growth(column: str) -> Column:
    """Return year-over-year growth, dividing by the absolute base so a narrowing loss is positive."""
    base = earlier(column, QUARTERS_PER_YEAR, by_calendar=True)
    return F.try_divide(F.col(column) - base, F.abs(base))


def _compute_factor_metrics(
    company_df: DataFrame, price_df: DataFrame, financial_df: DataFrame
) -> DataFrame:
    """Compute factor metrics for active companies, using data public as of the latest trading date.

    Market caps that differ from the company's recent median by 10x or more are dropped as unit
    errors.
    """
    as_of_date = price_df.agg(F.max("date")).scalar()
    market_cap = F.col("market_cap")
    recent_df = price_df.filter(
        (market_cap > 0) & (F.col("date") >= F.date_sub(as_of_date, MAX_PRICE_AGE_DAYS))
    )
    median_cap = F.median(market_cap).over(Window.partitionBy("company_id"))
    recent_df = recent_df.withColumn(
        "off_by", F.abs(F.log10(market_cap / median_cap))
    ).filter("off_by < 1")
    publish_date = F.coalesce(
        "date_of_publish", F.date_add(period_end(), REPORT_LAG_DAYS + 1)
    )
    reports_df = financial_df.filter(publish_date <= as_of_date).withColumns(
        {
            f"{item}_change": _yoy_growth(f"{item}_ttm")
            for item in ("revenue", "net_income")
        }
    )
    enterprise_value = (
        market_cap + F.col("gross_debt") - F.col("cash_and_cash_equivalents")
    )
    metrics = {
        "earnings_yield": F.try_divide("net_income_ttm", market_cap),
        "book_yield": F.try_divide("equity", market_cap),
        "sales_yield": F.try_divide("revenue_ttm", market_cap),
        "ebitda_yield": F.when(
            enterprise_value > 0, F.try_divide("ebitda_ttm", enterprise_value)
        ),
        "dividend_yield": F.try_divide("dividend_ttm", market_cap),
        **{
            name: ratio_with_positive_denominator(name)
            for name in (*FACTORS["quality"], "current_ratio")
        },
        **{name: F.col(name) for name in FACTORS["growth"]},
        "unborrowed_share": 1 - ratio_with_positive_denominator("debt_to_assets"),
    }
    return build_company_snapshots(company_df, recent_df, reports_df, "inner").select(
        "company_id",
        "ticker",
        "sector",
        "last_date",
        *PERIOD_COLUMNS,
        *alias_columns(metrics),
    )


def score_companies(
    company_df: DataFrame,
    price_df: DataFrame,
    financial_df: DataFrame,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score actively traded companies from 0 to 100 and rank them, with 1 as the best.

    Each metric is converted to a percentile rank over its non-null values, so outliers cannot
    dominate. A factor score is the mean of its percentiles, and ``score`` is the weighted mean of
    the factor scores. Missing metrics are imputed at the 50th percentile, so sparse data cannot
    put a company at the top.
    """
    metric_names = [name for metrics in FACTORS.values() for name in metrics]
    metrics_df = materialize(
        _compute_factor_metrics(company_df, price_df, financial_df)
    )
    percentiles_df = compute_percentile_ranks(metrics_df, "company_id", metric_names)
    factor_scores = {
        f"{factor}_score": 100
        * total(F.nvl(name, F.lit(0.5)) for name in metrics)
        / len(metrics)
        for factor, metrics in FACTORS.items()
    }
    weighted_sum = total(
        weight * F.col(f"{factor}_score") for factor, weight in weights.items()
    )
    scores_df = percentiles_df.select(
        "company_id",
        F.array_size(F.array_compact(F.array(*metric_names))).alias("measures_used"),
        *alias_columns(factor_scores),
    ).withColumn("score", weighted_sum / sum(weights.values()))
    result_df = metrics_df.drop(*metric_names).join(scores_df, "company_id")
    return add_row_numbers(result_df, [F.desc("score"), "company_id"], "score_rank")
