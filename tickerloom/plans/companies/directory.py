"""Per-company summaries and event timelines."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.finance.snapshots import get_latest_prices
from tickerloom.functions.dates import years_since
from tickerloom.functions.numbers import format_thousands
from tickerloom.functions.text import text_after
from tickerloom.functions.tickers import to_symbol
from tickerloom.operators.joins import with_totals
from tickerloom.operators.ranking import add_row_numbers
from tickerloom.operators.sets import union_with_source
from tickerloom.plans.inputs import AS_OF, read_table, read_tables
from tickerloom.sources.store import Store
from tickerloom.sources.views import SNAPSHOT_VIEW, run_sql
from tickerloom.tables import CHECKED_QUOTES, COMPANY, FINANCIAL, PORTFOLIO, PRICE


def company_labels(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Build company display fields: symbol, codes, caption, years on file and market cap."""
    company_df, price_df = read_tables(spark, data_dir, COMPANY, PRICE)
    latest_caps_df = get_latest_prices(price_df.filter(F.col("market_cap").isNotNull()))
    symbol = to_symbol("ticker")
    short_code = F.concat(F.substring(symbol, 1, 4), F.substring("sector", 1, 2))
    caption = F.concat(F.trim("company_name"), F.lit(" "), F.trim("sector"))
    return company_df.join(latest_caps_df, "company_id", "left").select(
        "company_id",
        symbol.alias("symbol"),
        text_after(symbol, "_").alias("share_class"),
        F.lower(short_code).alias("short_code"),
        F.upper(caption).alias("caption"),
        years_since("created_at", as_of).alias("years_on_file"),
        format_thousands("market_cap").alias("cap_text"),
    )


def company_snapshot_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL view of each company's latest price and latest report."""
    return run_sql(Store(spark, data_dir), f"SELECT * FROM {SNAPSHOT_VIEW}")


def companies_not_in_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies missing from the portfolio and those missing from the checked quotes.

    ``certain`` is false if the table contains a null ``company_id``, which could refer to any
    company. SQL's NOT IN would return only the rows where ``certain`` is true.
    """
    company_df = read_table(spark, data_dir, COMPANY).select("company_id", "ticker")
    missing_by_table = {}
    for table in (PORTFOLIO, CHECKED_QUOTES):
        ids_df = read_table(spark, data_dir, table).select("company_id")
        null_ids_df = ids_df.filter(F.col("company_id").isNull())
        missing_by_table[table.name] = with_totals(
            company_df.join(ids_df.distinct(), "company_id", "left_anti"),
            null_ids_df.agg((F.count("*") == 0).alias("certain")),
        )
    return union_with_source(missing_by_table, "list_name")


def company_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union registration, publication and purchase events, numbered in date order per company."""
    company_df, financial_df, portfolio_df = read_tables(
        spark, data_dir, COMPANY, FINANCIAL, PORTFOLIO
    )

    def select_events(
        df: DataFrame, id_col: str, date_col: str, detail_col: str
    ) -> DataFrame:
        event_date = F.col(date_col).cast("date").alias("event_date")
        return df.select(
            F.col(id_col).alias("row_id"), "company_id", event_date, detail_col
        )

    events_df = union_with_source(
        {
            COMPANY.name: select_events(
                company_df, "company_id", "created_at", "ticker"
            ),
            FINANCIAL.name: select_events(
                financial_df, "financial_id", "date_of_publish", "net_income_q"
            ),
            PORTFOLIO.name: select_events(
                portfolio_df, "portfolio_id", "date_purchased", "shares"
            ),
        },
        "source",
    )
    order_by = [F.asc_nulls_last("event_date"), "source", "row_id"]
    return add_row_numbers(events_df, order_by, "event_no", keys=["company_id"]).select(
        "source",
        "row_id",
        "company_id",
        "event_date",
        "event_no",
        "ticker",
        "net_income_q",
        "shares",
    )
