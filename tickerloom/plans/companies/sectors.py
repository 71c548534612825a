"""Sector benchmarks. Sector names are matched exactly, and null is treated as its own sector.

The data is skewed toward a few large sectors, so these queries avoid sorting or collecting a whole
sector in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.finance.ratios import ratio, ratio_with_positive_denominator
from tickerloom.finance.snapshots import with_sector
from tickerloom.functions.categories import bin_edge, bin_number
from tickerloom.functions.periods import QUARTER_MONTHS
from tickerloom.operators.aggregates import get_top_n_per_group
from tickerloom.operators.joins import with_group_values, with_totals
from tickerloom.operators.medians import compute_mean_and_median
from tickerloom.operators.outliers import clip_outliers
from tickerloom.operators.reshape import (
    explode_variants,
    build_pivot_columns,
    pivot_with_totals,
)
from tickerloom.plans.inputs import read_tables
from tickerloom.scratch import materialize
from tickerloom.tables import COMPANY, FINANCIAL, PERIOD_COLUMNS, REPORT_KEY

_PEER_GROUP_KEY = ("sector", *PERIOD_COLUMNS)
_MAIN_RATIOS = (
    "current_ratio",
    "debt_to_equity",
    "net_income_margin_ttm",
    "roe_ttm",
    "asset_turnover",
)


def _read_reports_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_sector(*read_tables(spark, data_dir, FINANCIAL, COMPANY))


def _read_reports_with_ratio(
    spark: SparkSession, data_dir: str, output_col: str, ratio_name: str
) -> DataFrame:
    """Read reports whose ratio is non-null with a positive denominator, adding it as ``output_col``."""
    ratio_col = ratio_with_positive_denominator(ratio_name).alias(output_col)
    reports = _read_reports_with_sector(spark, data_dir).select(
        *REPORT_KEY, "sector", ratio_col
    )
    return reports.filter(F.col(output_col).isNotNull())


def sector_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and exact median of the main ratios per sector and period."""
    ratios = explode_variants(
        {"ratio_name": F.lit(name), "value": ratio(name)} for name in _MAIN_RATIOS
    )
    ratio_values = _read_reports_with_sector(spark, data_dir).select(
        *_PEER_GROUP_KEY, ratios
    )
    return compute_mean_and_median(
        ratio_values, [*_PEER_GROUP_KEY, "ratio_name"], "value"
    )


def roe_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report's return on equity with its peer group, for groups with a positive mean.

    A peer group is the reports with positive equity in one sector and period. ``distance`` is the
    absolute deviation from the peer mean, and ``high_flag`` is 1 at or above the peer median.
    """
    reports = materialize(_read_reports_with_ratio(spark, data_dir, "roe", "roe_ttm"))
    peer_stats = materialize(
        compute_mean_and_median(reports, _PEER_GROUP_KEY, "roe").filter(
            F.col("mean") > 0
        )
    )
    roe = F.col("roe")
    return with_group_values(reports, peer_stats, _PEER_GROUP_KEY).select(
        *reports.columns,
        F.col("mean").alias("peer_mean"),
        F.col("median").alias("peer_median"),
        F.abs(roe - F.col("mean")).alias("distance"),
        (roe >= F.col("median")).cast("int").alias("high_flag"),
    )


def margin_bins(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Return a histogram of gross margin per sector, using ``bins`` equal-width bins."""
    reports = _read_reports_with_ratio(
        spark, data_dir, "margin", "gross_profit_margin_ttm"
    )
    bounds = reports.agg(F.min("margin").alias("low"), F.max("margin").alias("high"))
    bin_spec = (F.col("low"), F.col("high"), bins)
    return (
        with_totals(reports, bounds)
        .groupBy(
            "sector", bin_number("margin", *bin_spec).alias("bin_no"), "low", "high"
        )
        .agg(F.count("*").alias("reports"))
        .select(
            "sector",
            "bin_no",
            bin_edge(F.col("bin_no") - 1, *bin_spec).alias("lower_edge"),
            bin_edge(F.col("bin_no"), *bin_spec).alias("upper_edge"),
            "reports",
        )
    )


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest and third-largest company by TTM revenue per sector and period."""
    reports = _read_reports_with_sector(spark, data_dir).filter(
        F.col("revenue_ttm").isNotNull()
    )
    company_counts = reports.groupBy(*_PEER_GROUP_KEY).agg(
        F.count("*").alias("companies")
    )
    top_three = get_top_n_per_group(
        reports, _PEER_GROUP_KEY, [F.desc("revenue_ttm"), "company_id"], 3, "place"
    )
    leaders = top_three.groupBy(*_PEER_GROUP_KEY).agg(
        *build_pivot_columns(
            "place", "company_id", {1: "leader_id", 3: "third_id"}, "max"
        ),
        *build_pivot_columns(
            "place", "revenue_ttm", {1: "leader_revenue", 3: "third_revenue"}, "max"
        ),
    )
    return with_group_values(company_counts, leaders, _PEER_GROUP_KEY).select(
        *_PEER_GROUP_KEY,
        "companies",
        "leader_id",
        "leader_revenue",
        "third_id",
        "third_revenue",
    )


def sector_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean and maximum quarterly revenue by sector and quarter, with row and column totals."""
    reports = _read_reports_with_sector(spark, data_dir).filter(
        F.col("revenue_q").isNotNull()
    )
    return pivot_with_totals(
        reports,
        index="sector",
        label="period_month",
        labels=QUARTER_MONTHS,
        value="revenue_q",
        aggregates={"mean": "avg", "max": "max"},
    )


def clipped_sector_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's mean net margin after iteratively removing all three-sigma outliers."""
    reports = _read_reports_with_ratio(spark, data_dir, "margin", "net_income_margin_q")
    return clip_outliers(reports, ["sector"], "margin").withColumnsRenamed(
        {"passes": "rounds", "mean": "mean_margin", "std": "std_margin"}
    )
