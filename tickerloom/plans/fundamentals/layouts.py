"""Queries that reshape the stored financial reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.arrays import (
    array_mean,
    array_sum,
    divide_elements,
    dot_product,
    gather,
    filter_by_mask,
)
from tickerloom.functions.periods import QUARTER_MONTHS, is_quarter_end
from tickerloom.operators.reshape import stack, transpose
from tickerloom.plans.inputs import read_table
from tickerloom.tables import FINANCIAL, INCOME_ITEMS, PERIOD_COLUMNS, REPORT_KEY

_COMPANY_YEAR_KEY = ("company_id", "period_year")


def _collect_by_quarter(column: str) -> Column:
    """Aggregate a company-year's four quarterly values into an ordered array, null where missing."""
    month = F.col("period_month")
    return F.array(
        *(
            F.max(F.when(month == quarter_month, F.col(column)))
            for quarter_month in QUARTER_MONTHS
        )
    )


def financial_by_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per report and line item, with cumulative, quarterly and TTM values."""
    financial = read_table(spark, data_dir, FINANCIAL)
    return stack(
        financial, REPORT_KEY, "item", [*INCOME_ITEMS, "eps"], ["c", "q", "ttm"]
    )


def quarter_totals_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market-wide totals with measures as rows and quarters as columns."""
    sum_exprs = (F.sum(f"{item}_q").alias(f"{item}_q") for item in INCOME_ITEMS)
    totals = (
        read_table(spark, data_dir, FINANCIAL).groupBy(*PERIOD_COLUMNS).agg(*sum_exprs)
    )
    month_columns = {month: f"month_{month}" for month in QUARTER_MONTHS}
    return transpose(totals, ["period_year"], "period_month", month_columns, "measure")


def quarter_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue as an array per company and year, with margins and summary stats."""
    company_years = (
        read_table(spark, data_dir, FINANCIAL)
        .groupBy(*_COMPANY_YEAR_KEY)
        .agg(
            _collect_by_quarter("revenue_q").alias("revenue"),
            _collect_by_quarter("net_income_q").alias("income"),
        )
    )
    profitable_mask = F.transform("income", lambda income: income > 0)
    return company_years.select(
        *_COMPANY_YEAR_KEY,
        "revenue",
        divide_elements("income", "revenue").alias("margins"),
        gather("revenue", [2, 3]).alias("second_half"),
        filter_by_mask("revenue", profitable_mask).alias("profitable_revenue"),
        F.array_min("revenue").alias("revenue_min"),
        F.array_max("revenue").alias("revenue_max"),
        array_sum("revenue").alias("revenue_sum"),
        array_mean("revenue").alias("revenue_mean"),
        dot_product("revenue", "income").alias("dot_product"),
    )


def profitable_every_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-years profitable in all four quarters, with net income and weakest quarter."""
    weakest_quarter = F.min(F.struct("net_income_q", "period_month"))
    return (
        read_table(spark, data_dir, FINANCIAL)
        .filter(is_quarter_end() & (F.col("net_income_q") > 0))
        .groupBy(*_COMPANY_YEAR_KEY)
        .agg(
            F.count("*").alias("quarters"),
            F.sum("net_income_q").alias("net_income"),
            weakest_quarter["period_month"].alias("weakest_month"),
        )
        .filter(F.col("quarters") == len(QUARTER_MONTHS))
        .drop("quarters")
    )
