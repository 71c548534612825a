"""Statistical significance tests on financial reports and stock returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.finance.prices import previous_value
from tickerloom.finance.ratios import ratio, ratio_with_positive_denominator
from tickerloom.finance.snapshots import with_sector
from tickerloom.finance.valuation import REPORT_LAG_DAYS
from tickerloom.functions.numbers import growth
from tickerloom.functions.periods import QUARTER_MONTHS, is_quarter_end, period_end
from tickerloom.operators.reshape import build_pivot_columns
from tickerloom.operators.statistics import (
    fit_linear_regression,
    paired_ttests,
    two_sample_ttests,
)
from tickerloom.plans.inputs import read_table, read_tables
from tickerloom.tables import COMPANY, DAY_KEY, FINANCIAL, PRICE

# Metrics used to compare early and late filers, mapped to their ratio names.
_FILER_MEASURES = {
    "gross_margin": "gross_profit_margin_q",
    "operating_margin": "operating_margin_q",
    "net_margin": "net_income_margin_q",
    "current_ratio": "current_ratio",
    "debt_to_equity": "debt_to_equity",
}


def leverage_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and p-value between leverage and return on assets per sector."""
    ratios_df = with_sector(*read_tables(spark, data_dir, FINANCIAL, COMPANY)).select(
        "sector",
        ratio_with_positive_denominator("debt_to_assets").alias("leverage"),
        ratio_with_positive_denominator("roa_ttm").alias("roa"),
    )
    return fit_linear_regression(ratios_df, ["sector"], "leverage", "roa").drop("slope")


def early_filer_ttests(
    spark: SparkSession, data_dir: str, alpha: float = 0.1
) -> DataFrame:
    """Run a two-sample t-test per ratio, comparing reports published within 45 days to the rest.

    Reports without a publish date count as late. ``significant_share`` is the fraction of the five
    tests with a p-value of at most ``alpha``; under the null hypothesis it is about ``alpha``.
    """
    is_early = F.datediff("date_of_publish", period_end()) <= REPORT_LAG_DAYS
    reports_df = (
        read_table(spark, data_dir, FINANCIAL)
        .filter(is_quarter_end())
        .select(
            F.coalesce(is_early, F.lit(False)).alias("is_early"),
            *(ratio(name).alias(measure) for measure, name in _FILER_MEASURES.items()),
        )
    )
    ttests_df = two_sample_ttests(
        reports_df, "is_early", list(_FILER_MEASURES), sides=("early", "late")
    )
    # The unpartitioned window is safe because it covers only the five result rows.
    significant_share = F.avg(F.col("significant").cast("int")).over(
        Window.partitionBy()
    )
    is_significant = F.coalesce(F.col("p_value") <= alpha, F.lit(False))
    return ttests_df.withColumn("significant", is_significant).withColumn(
        "significant_share", significant_share
    )


def seasonal_paired_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test on company gross margins for each pair of quarters of the year."""
    month_columns = {month: f"month_{month}" for month in QUARTER_MONTHS}
    margins_df = (
        read_table(spark, data_dir, FINANCIAL)
        .withColumn("margin", ratio_with_positive_denominator("gross_profit_margin_q"))
        .groupBy("company_id")
        .agg(*build_pivot_columns("period_month", "margin", month_columns))
    )
    return paired_ttests(margins_df, month_columns).withColumnsRenamed(
        {"a": "month_a", "b": "month_b"}
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's beta against the equal-weighted market from daily returns."""
    returns_df = (
        read_table(spark, data_dir, PRICE)
        .filter(F.col("close") > 0)
        .select(*DAY_KEY, growth("close", previous_value("close")).alias("own"))
        .filter(F.col("own").isNotNull())
    )
    # One row per date is small enough to broadcast. The broadcast join keeps the returns
    # partitioned by company, so the regression needs no additional shuffle.
    market_df = returns_df.groupBy("date").agg(F.avg("own").alias("market"))
    regression_df = fit_linear_regression(
        returns_df.join(F.broadcast(market_df), "date"), ["company_id"], "market", "own"
    )
    return regression_df.select("company_id", "n", F.col("slope").alias("beta"), "r")
