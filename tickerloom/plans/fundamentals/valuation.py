"""Daily valuation multiples, using different rules for joining prices to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.finance.prices import get_latest_market_caps
from tickerloom.finance.snapshots import with_sector
from tickerloom.finance.statements import with_flow_columns
from tickerloom.finance.valuation import (
    multiple,
    multiples,
    with_lagged_report,
    with_published_report,
    with_same_quarter_report,
)
from tickerloom.jobs.derived import build_multiple_table
from tickerloom.plans.inputs import (
    read_statement_items,
    read_tables,
    create_scratch_store,
)
from tickerloom.tables import (
    COMPANY,
    DAY_KEY,
    FINANCIAL,
    MARKET_CAP_FEED,
    MULTIPLE,
    PERIOD_COLUMNS,
    PRICE,
    REPORT_KEY,
)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def calc_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the multiple table: daily P/E, P/B, P/S, EV/EBITDA, yield and PEG with a 45-day lag."""
    store = create_scratch_store(spark, data_dir, PRICE, FINANCIAL)
    build_multiple_table(store)
    return store.read(MULTIPLE)


def multiples_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time multiples from the latest report published as of each day."""
    price, financial = read_tables(spark, data_dir, PRICE, FINANCIAL)
    report_age = F.datediff("date", "date_of_publish").alias("report_age_days")
    return with_published_report(price, financial).select(
        *DAY_KEY, *PERIOD_COLUMNS, report_age, *multiples()
    )


def multiples_same_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute look-ahead multiples from the same quarter's report, falling back to the last one."""
    price, financial = read_tables(spark, data_dir, PRICE, FINANCIAL)
    looks_ahead = (F.col("period_end") > F.col("date")).alias("looks_ahead")
    return with_same_quarter_report(price, financial).select(
        *DAY_KEY, *PERIOD_COLUMNS, looks_ahead, *multiples()
    )


def multiples_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily P/E, P/B and P/S directly from the raw feeds, without stored history."""
    market_caps, company = read_tables(spark, data_dir, MARKET_CAP_FEED, COMPANY)
    daily_caps = get_latest_market_caps(market_caps).join(company, "ticker")
    reports = with_flow_columns(
        read_statement_items(spark, data_dir), ["net_income", "revenue"]
    )
    return with_lagged_report(daily_caps, reports).select(
        *DAY_KEY, "market_cap", *multiples("pe", "pb", "ps")
    )


def reports_used_before_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-filed reports that the 45-day lag joins to dates before their publication.

    The affected dates introduce look-ahead bias into any analysis of the multiple table.
    """
    price, financial = read_tables(spark, data_dir, PRICE, FINANCIAL)
    return (
        with_lagged_report(price, financial, how="inner")
        .filter(F.col("date") < F.col("date_of_publish"))
        .groupBy(*REPORT_KEY, "date_of_publish")
        .agg(
            F.count("*").alias("early_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def approx_pe_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate P/E quantiles of profitable companies per sector and month."""
    price, financial, company = read_tables(spark, data_dir, PRICE, FINANCIAL, COMPANY)
    # Join the sector onto the quarterly reports, which are about 60x smaller than the daily prices.
    reports = with_sector(financial.filter(F.col("net_income_ttm") > 0), company)
    prices_with_reports = with_lagged_report(
        price.filter(F.col("market_cap") > 0), reports, how="inner"
    )
    percentiles = (10, 50, 90)
    pe_quantiles = F.percentile_approx(
        multiple("pe"), [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return prices_with_reports.groupBy(
        "sector", F.trunc("date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("n"),
        *(
            pe_quantiles[index].alias(f"pe_p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )
