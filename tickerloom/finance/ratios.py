"""Leverage, margin, return and growth ratios. A null operand or zero denominator yields null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.finance.quarters import QUARTERS_PER_YEAR, growth_over_quarters
from tickerloom.tables import RATIO_MEASURES, REPORT_KEY

TOTAL_ASSETS_EXPR = "fixed_assets + current_assets"
INVESTED_CAPITAL_EXPR = "gross_debt + equity"

_MARGINS = {
    "net_income_margin": "net_income",
    "gross_profit_margin": "gross_profit",
    "operating_margin": "operating_profit",
}

# Single-report ratios as (numerator, denominator) SQL expressions. Return ratios use closing
# balances, and quarterly ones are not annualized. short_term_debt is all current liabilities.
RATIO_DEFINITIONS = {
    "current_ratio": ("current_assets", "short_term_debt"),
    "debt_to_equity": ("gross_debt", "equity"),
    "debt_to_assets": ("gross_debt", TOTAL_ASSETS_EXPR),
    "debt_to_ebitda": ("gross_debt", "ebitda_ttm"),
    **{
        f"{margin}_{basis}": (f"{profit}_{basis}", f"revenue_{basis}")
        for margin, profit in _MARGINS.items()
        for basis in ("ttm", "q", "c")
    },
    **{f"roe_{basis}": (f"net_income_{basis}", "equity") for basis in ("ttm", "q")},
    **{
        f"roa_{basis}": (f"net_income_{basis}", TOTAL_ASSETS_EXPR)
        for basis in ("ttm", "q")
    },
    "roic_ttm": (
        "operating_profit_ttm * (1 - effective_tax_rate_ttm)",
        INVESTED_CAPITAL_EXPR,
    ),
    "asset_turnover": ("revenue_ttm", TOTAL_ASSETS_EXPR),
}

# Maps each growth suffix to (basis to compare, lag in quarters).
_GROWTH_SPANS = {
    "ttm_yoy": ("ttm", QUARTERS_PER_YEAR),
    "q_yoy": ("q", QUARTERS_PER_YEAR),
    "q_qoq": ("q", 1),
}


def ratio(name: str, by_calendar: bool = False) -> Column:
    """Return the expression that computes the named ratio from the financial table."""
    if name in RATIO_DEFINITIONS:
        return F.try_divide(*map(F.expr, RATIO_DEFINITIONS[name]))
    if name not in RATIO_MEASURES:
        raise KeyError(f"no ratio is called {name}")
    item, _, span = name.partition("_growth_")
    basis, quarters = _GROWTH_SPANS[span]
    return growth_over_quarters(f"{item}_{basis}", quarters, by_calendar)


def ratio_with_positive_denominator(name: str) -> Column:
    """Return a ratio from ``RATIO_DEFINITIONS``, or null unless its denominator is positive.

    Use this to compare companies: a loss divided by negative equity would look like a high return.
    """
    return F.when(F.expr(RATIO_DEFINITIONS[name][1]) > 0, ratio(name))


def compute_report_ratios(
    financial_df: DataFrame, by_calendar: bool = False
) -> DataFrame:
    """Compute all ratios for the ratio table, with one row per report."""
    ratio_columns = (ratio(name, by_calendar).alias(name) for name in RATIO_MEASURES)
    return financial_df.select(*REPORT_KEY, "date_of_publish", *ratio_columns)
