"""Audits of the raw provider feeds, including comparisons with the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.finance.prices import TICKER_DATE_KEY, aggregate_download_bars
from tickerloom.finance.statements import (
    HEADLINE_COLUMNS,
    differs_materially,
    normalized_line_label,
)
from tickerloom.functions.numbers import finite_or_null
from tickerloom.functions.tickers import to_ticker
from tickerloom.jobs.companies import check_ticker_maps
from tickerloom.jobs.prices import check_price_feed
from tickerloom.operators.aggregates import count_by_source
from tickerloom.operators.checks import find_duplicate_keys
from tickerloom.operators.reshape import explode_variants, build_pivot_columns
from tickerloom.operators.sets import union_with_source
from tickerloom.plans.inputs import (
    read_statement_items,
    read_table,
    read_tables,
    create_scratch_store,
)
from tickerloom.tables import (
    BAR_COLUMNS,
    COMPANY,
    DAY_KEY,
    FEED_FIELD_TO_COLUMN,
    FINANCIAL,
    LANDED_FILES,
    MARKET_CAP_FEED,
    PRICE,
    PRICE_FEED,
    REPORT_KEY,
    STATEMENT_FEED,
    STATEMENT_LABELS,
)

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def price_feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per downloaded price cell and validation rule that it violates."""
    feed_df = read_table(spark, data_dir, PRICE_FEED)
    return check_price_feed(create_scratch_store(spark, data_dir, COMPANY), feed_df)


def _find_duplicate_cells(feed_df: DataFrame) -> DataFrame:
    """Find duplicate price cells like ``find_duplicate_keys``, but shuffle one row per bar, not five."""
    field = F.col("field")
    bars_df = (
        feed_df.na.drop(subset=[*TICKER_DATE_KEY, "field"])
        .groupBy(
            "fetch_id",
            *TICKER_DATE_KEY,
            F.when(~field.isin(*FEED_FIELD_TO_COLUMN), field).alias("other"),
        )
        .agg(
            F.count("*").alias("cells"),
            *build_pivot_columns("field", "field", FEED_FIELD_TO_COLUMN, "count"),
        )
    )
    known_fields = (
        {"field": F.lit(name), "copies": column}
        for name, column in FEED_FIELD_TO_COLUMN.items()
    )
    field_counts = explode_variants(
        [*known_fields, {"field": "other", "copies": "cells"}]
    )
    return bars_df.select("fetch_id", *TICKER_DATE_KEY, field_counts).filter(
        "copies > 1 AND field IS NOT NULL"
    )


def duplicate_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in each of the three feeds.

    ``code`` is the ticker or symbol, and ``label`` is the field or line item name. Columns outside
    a feed's key are null. Keys that contain a null are never counted as duplicates.
    """
    cells_df, caps_df, line_items_df = read_tables(
        spark, data_dir, PRICE_FEED, MARKET_CAP_FEED, STATEMENT_FEED
    )
    caps_df = caps_df.selectExpr("hgdg_hs_kodu AS code", "hgdg_tarih AS date")
    line_items_df = line_items_df.selectExpr(
        "symbol AS code", "financial_item_name_en AS label"
    )
    column_renames = {"ticker": "code", "field": "label"}
    duplicates_by_feed = {
        PRICE_FEED.name: _find_duplicate_cells(cells_df).withColumnsRenamed(
            column_renames
        ),
        MARKET_CAP_FEED.name: find_duplicate_keys(caps_df, caps_df.columns),
        STATEMENT_FEED.name: find_duplicate_keys(line_items_df, line_items_df.columns),
    }
    return union_with_source(duplicates_by_feed, "feed")


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per ticker, the days covered by both the price and market cap feeds or by only one."""
    price_feed_df, cap_feed_df = read_tables(
        spark, data_dir, PRICE_FEED, MARKET_CAP_FEED
    )
    closes_df = price_feed_df.filter(
        (F.col("field") == "Close") & finite_or_null("value").isNotNull()
    )
    caps_df = cap_feed_df.filter(finite_or_null("pd").isNotNull()).select(
        to_ticker("hgdg_hs_kodu").alias("ticker"), F.col("hgdg_tarih").alias("date")
    )
    daily_df = count_by_source(
        {"closes": closes_df, "caps": caps_df}, TICKER_DATE_KEY
    ).na.drop(subset=TICKER_DATE_KEY)
    has_close = F.col("closes") > 0
    has_cap = F.col("caps") > 0
    return daily_df.groupBy("ticker").agg(
        F.count_if(has_close & has_cap).alias("both_days"),
        F.count_if(~has_cap).alias("price_only_days"),
        F.count_if(~has_close).alias("cap_only_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def approx_feed_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid cells and estimate distinct tickers and ticker days for each fetch date.

    Both estimates use HyperLogLog sketches, so shuffle size does not grow with the ticker count.
    """
    feed_df = read_table(spark, data_dir, PRICE_FEED)
    valid_df = feed_df.na.drop(subset=TICKER_DATE_KEY).filter(
        finite_or_null("value").isNotNull()
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        ).alias(name)
        for name, columns in {
            "tickers": ["ticker"],
            "ticker_days": TICKER_DATE_KEY,
        }.items()
    )
    fetch_date = F.col("fetched_at").cast("date").alias("fetch_date")
    return valid_df.groupBy(fetch_date).agg(F.count("*").alias("cells"), *estimates)


def price_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored prices with overlapping downloads field by field and flag revisions.

    ``feed_value`` is the latest download's value, and ``lowest`` and ``highest`` span all
    downloads. Unlike in a load, negative values are kept and volumes are not truncated.
    """
    feed_df, company_df, price_df = read_tables(
        spark, data_dir, PRICE_FEED, COMPANY, PRICE
    )
    # Most feed rows are newer than the last stored date; this filter drops them at the scan.
    bars_df = aggregate_download_bars(
        feed_df.filter(F.col("date") <= price_df.agg(F.max("date")).scalar())
    )
    agg_funcs = {
        "downloads": F.count,
        "feed_value": lambda value: F.max_by(
            value, F.when(value.isNotNull(), F.col("fetch_id"))
        ),
        "lowest": F.min,
        "highest": F.max,
    }
    daily_df = bars_df.groupBy(*TICKER_DATE_KEY).agg(
        *(
            agg_func(F.col(column)).alias(f"{column}_{name}")
            for column in BAR_COLUMNS
            for name, agg_func in agg_funcs.items()
        )
    )
    exploded_fields = explode_variants(
        {
            "field": F.lit(field),
            "downloads": f"{column}_downloads",
            "stored_value": F.col(column).cast("double"),
            **{
                name: f"{column}_{name}" for name in ("feed_value", "lowest", "highest")
            },
        }
        for field, column in FEED_FIELD_TO_COLUMN.items()
    )
    return (
        daily_df.join(company_df, "ticker")
        .join(price_df, list(DAY_KEY))
        .select(*DAY_KEY, exploded_fields)
        .filter(F.col("downloads") > 0)
        .withColumn("revised", ~F.col("stored_value").eqNullSafe(F.col("feed_value")))
    )


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored figures with those resent in the statement feed and flag restatements."""
    items_df = read_statement_items(spark, data_dir, list(HEADLINE_COLUMNS))
    exploded_items = explode_variants(
        {"item": F.lit(item), "stored_value": column, "feed_value": f"fed_{item}"}
        for item, column in HEADLINE_COLUMNS.items()
    )
    stored_value = F.col("stored_value")
    feed_value = F.col("feed_value")
    return (
        items_df.withColumnsRenamed({item: f"fed_{item}" for item in HEADLINE_COLUMNS})
        .join(read_table(spark, data_dir, FINANCIAL), list(REPORT_KEY))
        .select(*REPORT_KEY, exploded_items)
        .filter(feed_value.isNotNull())
        .withColumn(
            "deviation", F.try_divide(feed_value - stored_value, F.abs(stored_value))
        )
        .withColumn("restated", differs_materially(stored_value, feed_value))
    )


def unlabelled_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items with no matching label, which reveals renamed lines that a load would drop."""
    feed_df, labels_df = read_tables(spark, data_dir, STATEMENT_FEED, STATEMENT_LABELS)
    return (
        feed_df.filter(F.col("financial_item_name_en").isNotNull())
        .groupBy(normalized_line_label().alias("label"))
        .agg(F.count("*").alias("lines"), F.count_distinct("symbol").alias("symbols"))
        .join(labels_df, "label", "left_anti")
    )


def ticker_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's id in the landed JSON maps with its registered id.

    ``status`` is ``ok``, ``wrong_id``, ``unmapped`` (not in any map) or ``unregistered`` (only in
    a map).
    """
    files_df = read_table(spark, data_dir, LANDED_FILES)
    return check_ticker_maps(create_scratch_store(spark, data_dir, COMPANY), files_df)
