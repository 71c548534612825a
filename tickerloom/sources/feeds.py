"""Readers for the three provider feeds: prices, market caps and financial statements."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.text import text_after, text_before
from tickerloom.operators.reshape import normalize_column_names
from tickerloom.tables import (
    MARKET_CAP_FEED,
    PRICE_FEED,
    STATEMENT_FEED,
    STATEMENT_LABELS,
)

# Statement period columns are named like 2024/6, or p2024_6 where slashes are not allowed.
PERIOD_COLUMN_PATTERN = r"^p?([0-9]{4})[/_]([0-9]{1,2})$"

# Maps the lowercase English line labels of the standard statement layout to item names.
STANDARD_LABELS = {
    "current assets": "current_assets",
    "cash and cash equivalents": "cash_and_cash_equivalents",
    "short-term financial investments": "investments",
    "total assets": "total_assets",
    "short term liabilities": "short_term_debt",
    "long term liabilities": "long_term_debt",
    "short-term financial loans": "loan1",
    "long-term financial loans": "loan2",
    "other short-term financial liabilities": "loan3",
    "short-term loans from financial operations": "loan4",
    "long-term loans from financial operations": "loan5",
    "shareholders equity": "equity",
    "net sales": "revenue",
    "gross profit (loss)": "gross_profit",
    "marketing selling & distrib. expenses (-)": "marketing",
    "general administrative expenses (-)": "admin",
    "research & development expenses (-)": "research",
    "operating profits": "operating_profit",
    "profit before tax from continuing operations": "pretax",
    "taxation on continuing operations": "tax",
    "net profit after taxes": "net_income",
    "diluted earnings per share": "eps",
    "depreciation & amortization": "depreciation",
    "dividends paid": "dividend",
}


def read_price_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read price downloads from Parquet, with one row per download, date, ticker and field."""
    return spark.read.schema(PRICE_FEED.ddl).parquet(path)


def read_market_cap_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read daily market caps from Parquet. Files missing a required column yield no market caps."""
    return spark.read.schema(MARKET_CAP_FEED.ddl).parquet(path)


def read_statement_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read wide-format statements from Parquet, merging the period columns of all files.

    An empty folder yields an empty DataFrame.
    """
    try:
        raw_df = spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(STATEMENT_FEED.ddl).parquet(path)
    feed_df = normalize_column_names(raw_df)
    output_cols = [*STATEMENT_FEED.columns, *get_period_columns(feed_df)]
    return feed_df.select(*(feed_df[name].cast("string") for name in output_cols))


def get_period_columns(
    feed_df: DataFrame, first_year: int | None = None, last_year: int | None = None
) -> dict[str, int]:
    """Map a statement feed's period columns to their years, optionally within a year range."""
    matches = filter(
        None, (re.match(PERIOD_COLUMN_PATTERN, name) for name in feed_df.columns)
    )
    year_range = range(first_year or 0, (last_year or 9999) + 1)
    return {
        match.string: int(match[1]) for match in matches if int(match[1]) in year_range
    }


def read_statement_labels(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the label-to-item mapping from Parquet, or use ``STANDARD_LABELS`` by default."""
    if path is not None:
        return spark.read.schema(STATEMENT_LABELS.ddl).parquet(path)
    label_map = F.map_from_arrays(
        F.lit(list(STANDARD_LABELS)), F.lit(list(STANDARD_LABELS.values()))
    )
    return spark.range(1).select(F.explode(label_map).alias(*STATEMENT_LABELS.columns))


def melt_price_download(
    download_df: DataFrame, fetch_id: int, date_col: str = "Date"
) -> DataFrame:
    """Unpivot a download with columns such as ``Close_ABC.IS`` into the price feed schema.

    Column names are split on the first underscore, so tickers may contain underscores.
    """
    value_cols = [name for name in download_df.columns if name != date_col]
    typed_df = download_df.select(
        F.col(date_col).cast("date").alias("date"),
        *(F.col(f"`{name}`").try_cast("double").alias(name) for name in value_cols),
    )
    return typed_df.unpivot("date", None, "header", "value").select(
        F.lit(fetch_id).cast("bigint").alias("fetch_id"),
        "date",
        text_after("header", "_").alias("ticker"),
        text_before("header", "_").alias("field"),
        "value",
    )
