"""Latest price and report snapshots per company, and sector enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.functions.periods import period_sort_key
from tickerloom.operators.aggregates import get_latest_per_key


def get_latest_prices(price_df: DataFrame) -> DataFrame:
    """Return the latest price row for each company, with ``date`` renamed to ``last_date``."""
    return get_latest_per_key(price_df, ["company_id"], "date").withColumnRenamed(
        "date", "last_date"
    )


def get_latest_reports(financial_df: DataFrame) -> DataFrame:
    """Return the latest report for each company, by period year and month."""
    return get_latest_per_key(financial_df, ["company_id"], period_sort_key())


def build_company_snapshots(
    company_df: DataFrame,
    price_df: DataFrame,
    financial_df: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Join each company to its latest price and report. Nulls are not filled from older rows."""
    company_price_df = company_df.join(get_latest_prices(price_df), "company_id", how)
    return company_price_df.join(get_latest_reports(financial_df), "company_id", how)


def with_sector(df: DataFrame, company_df: DataFrame, how: str = "inner") -> DataFrame:
    """Add the company's ``sector``. By default, rows with no matching company are dropped."""
    return df.join(company_df.select("company_id", "sector"), "company_id", how)
