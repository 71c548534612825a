"""Completeness, consistency and reconciliation checks for the stored tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.finance.holdings import get_dated_lots
from tickerloom.finance.prices import compute_share_count_changes
from tickerloom.finance.quarters import with_quarterly_and_trailing
from tickerloom.finance.statements import HEADLINE_COLUMNS, differs_materially
from tickerloom.functions.categories import (
    select_column_by_value,
    first_matching_condition,
)
from tickerloom.functions.columns import alias_columns
from tickerloom.functions.dates import format_day_first
from tickerloom.functions.numbers import extract_first_number
from tickerloom.functions.periods import parse_period
from tickerloom.functions.text import ascii_upper
from tickerloom.functions.tickers import to_symbol, to_ticker
from tickerloom.operators.aggregates import count_by_source
from tickerloom.operators.checks import (
    count_rule_violations,
    find_duplicate_keys,
    flag_orphans,
    find_invalid_keys,
    profile_nulls,
    reconcile,
)
from tickerloom.operators.joins import salted_join, with_totals
from tickerloom.operators.reshape import explode_variants
from tickerloom.operators.sets import union_all, union_with_source
from tickerloom.plans.inputs import AS_OF, read_table, read_tables
from tickerloom.sources.store import Store
from tickerloom.tables import (
    CHECKED_QUOTES,
    COMPANY,
    DAY_KEY,
    FINANCIAL,
    INCOME_ITEMS,
    MANUAL_ENTRIES,
    PERIOD_COLUMNS,
    PORTFOLIO,
    PRICE,
    QUOTE_COLUMNS,
    REPORT_KEY,
    STORE_TABLES,
    TableSpec,
)

# Sources round volumes and market caps more coarsely than prices.
_TOLERANCES = {**dict.fromkeys(QUOTE_COLUMNS, 0.01), "volume": 0.05, "market_cap": 0.05}


def _count_violations(store: Store, table: TableSpec) -> DataFrame:
    """Count the rows that violate each of the table's constraints."""
    df = store.read(table)
    counts = {
        "key_invalid": find_invalid_keys(df, table.key).agg(
            F.zeroifnull(F.sum("copies"))
        )
    }
    if table.row_id is not None:
        counts["id_invalid"] = find_invalid_keys(df, [table.row_id]).agg(
            F.zeroifnull(F.sum("copies"))
        )
    if table is COMPANY:
        duplicates_df = find_duplicate_keys(df, ["ticker"])
        counts["ticker_repeated"] = duplicates_df.agg(F.zeroifnull(F.sum("copies")))
    elif "company_id" in table.columns:
        company_counts_df = df.groupBy("company_id").count().na.drop()
        orphans_df = company_counts_df.join(
            store.read(COMPANY), "company_id", "left_anti"
        )
        counts["company_unknown"] = orphans_df.agg(F.zeroifnull(F.sum("count")))
    key_violations_df = union_with_source(
        {name: count_df.toDF("rows") for name, count_df in counts.items()}, "rule_name"
    )
    return (
        union_all([key_violations_df, count_rule_violations(df, table.rules)])
        if table.rules
        else key_violations_df
    )


def store_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each key, foreign key and rule of the stored tables.

    Parquet enforces none of these constraints, so run this check after a restore or a manual edit.
    """
    store = Store(spark, data_dir)
    existing_tables = [table for table in STORE_TABLES if store.has(table)]
    violations_by_table = {
        table.name: _count_violations(store, table) for table in existing_tables
    }
    return union_with_source(violations_by_table, "table_name")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose company is not registered. The store does not enforce foreign keys."""
    child_dfs = {
        table.name: read_table(spark, data_dir, table).select(
            F.col(table.columns[0]).alias("row_id"), "company_id"
        )
        for table in (PRICE, FINANCIAL, PORTFOLIO, CHECKED_QUOTES)
    }
    company_df = read_table(spark, data_dir, COMPANY)
    flagged_df = flag_orphans(
        union_with_source(child_dfs, "table_name"), company_df, "company_id"
    )
    return flagged_df.filter("is_orphan").select("table_name", "row_id", "company_id")


def reconcile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored prices against manually checked quotes.

    The tolerance is 1% for prices and 5% for volume and market cap. Returns one row per check and
    field. ``status`` is ``pass``, ``fail``, ``missing_row`` if the day is not stored, or
    ``not_comparable`` if either value is missing or the expected value is not positive.
    """
    checks_df, price_df = read_tables(spark, data_dir, CHECKED_QUOTES, PRICE)
    return reconcile(checks_df, price_df, DAY_KEY, _TOLERANCES).select(
        "check_id", "field", *DAY_KEY, "expected", "actual", "deviation", "status"
    )


def reconcile_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative deviation of stored figures from those entered manually from filings.

    Entries superseded by a correction are excluded.
    """
    entries_df, company_df, financial_df = read_tables(
        spark, data_dir, MANUAL_ENTRIES, COMPANY, FINANCIAL
    )
    superseded_ids_df = entries_df.select(
        F.col("corrects_entry_id").alias("entry_id")
    ).distinct()
    filed_df = entries_df.filter(F.col("item").isin(*HEADLINE_COLUMNS)).select(
        "entry_id",
        to_ticker(ascii_upper(F.trim("symbol"))).alias("ticker"),
        *alias_columns(parse_period("period_text")),
        "item",
        extract_first_number("amount_text").alias("filed"),
    )
    stored_value = select_column_by_value("item", HEADLINE_COLUMNS)
    deviation = F.try_divide(F.abs(stored_value - F.col("filed")), F.abs("filed"))
    reports_df = financial_df.join(company_df, "company_id")
    return (
        salted_join(
            filed_df.na.drop(subset="filed"),
            reports_df,
            ["ticker", *PERIOD_COLUMNS],
            "inner",
        )
        .join(superseded_ids_df, "entry_id", "left_anti")
        .withColumns({"stored_value": stored_value, "deviation": deviation})
        .select("entry_id", *REPORT_KEY, "item", "filed", "stored_value", "deviation")
    )


def stale_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored quarterly and trailing figures that disagree with the stored year-to-date ones.

    These occur when a load processed a different set of periods than the store holds. The result
    shows what a restatement over the full history would change.
    """
    derived_cols = [
        f"{item}_{basis}" for item in INCOME_ITEMS for basis in ("q", "ttm")
    ]
    reports_df = read_table(spark, data_dir, FINANCIAL).withColumnsRenamed(
        {name: f"stored_{name}" for name in derived_cols}
    )
    exploded_measures = explode_variants(
        {
            "measure": F.lit(name),
            "stored_value": f"stored_{name}",
            "rebuilt_value": name,
        }
        for name in derived_cols
    )
    stored_value = F.col("stored_value")
    rebuilt_value = F.col("rebuilt_value")
    return (
        with_quarterly_and_trailing(reports_df, INCOME_ITEMS)
        .select(*REPORT_KEY, exploded_measures)
        .filter(
            rebuilt_value.isNotNull() & differs_materially(stored_value, rebuilt_value)
        )
    )


def implied_share_jumps(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Find days on which the implied share count changes by more than ``threshold``.

    The share count is derived from close and market cap. The threshold is relative: 0.1 is 10%.
    """
    changes_df = compute_share_count_changes(read_table(spark, data_dir, PRICE))
    return changes_df.filter(F.abs("jump") > threshold)


def financial_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and companies with a null in each column of the stored reports."""
    profile_df = profile_nulls(read_table(spark, data_dir, FINANCIAL), "company_id")
    return profile_df.withColumnRenamed("owners", "companies")


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods that each company is missing but other companies have reported.

    ``reason`` is ``no_reports``, ``before_first``, ``after_last``, or ``gap`` between two reports.
    """
    company_df, financial_df = read_tables(spark, data_dir, COMPANY, FINANCIAL)
    # Both collected sets are bounded by the number of periods, regardless of the company count.
    periods = F.collect_set(F.struct(*PERIOD_COLUMNS))
    reported_df = financial_df.groupBy("company_id").agg(periods.alias("reported"))
    company_periods_df = with_totals(
        company_df.join(reported_df, "company_id", "left"),
        financial_df.agg(periods.alias("expected")),
    )
    missing_periods = F.coalesce(F.array_except("expected", "reported"), "expected")
    reason = first_matching_condition(
        {
            "no_reports": F.col("reported").isNull(),
            "before_first": F.col("period") < F.array_min("reported"),
            "after_last": F.col("period") > F.array_max("reported"),
            "gap": F.lit(True),
        }
    )
    return company_periods_df.withColumn("period", F.explode(missing_periods)).select(
        "company_id", "period.*", "ticker", reason.alias("reason")
    )


def price_fetch_plan(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Build the next incremental download request for each company, in each provider's format.

    A request starts at the company's last stored date, which may have been revised, or at the
    store's earliest date if the company has no prices. The price provider takes tickers and ISO
    dates; the market cap provider takes symbols and day-first dates.
    """
    company_df, price_df = read_tables(spark, data_dir, COMPANY, PRICE)
    watermarks_df = price_df.groupBy("company_id").agg(
        F.max("date").alias("high_water")
    )
    end_date = F.lit(as_of)
    start_date = F.coalesce(
        "high_water", price_df.agg(F.min("date")).scalar(), end_date
    )
    return (
        company_df.join(watermarks_df, "company_id", "left")
        .withColumn("start_date", start_date)
        .filter(F.col("start_date") <= end_date)
        .select(
            "company_id",
            "ticker",
            "start_date",
            end_date.alias("end_date"),
            to_symbol("ticker").alias("symbol"),
            format_day_first("start_date").alias("start_text"),
            format_day_first(end_date).alias("end_text"),
        )
    )


def company_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices, reports, lots and checks per company, including companies with none."""
    company_df, price_df, financial_df, portfolio_df, checks_df = read_tables(
        spark, data_dir, COMPANY, PRICE, FINANCIAL, PORTFOLIO, CHECKED_QUOTES
    )
    source_dfs = {
        "price_days": price_df,
        "reports": financial_df,
        "lots": portfolio_df,
        "checks": checks_df,
        "priced_lots": salted_join(
            get_dated_lots(portfolio_df), price_df, DAY_KEY, "left_semi"
        ),
    }
    counts_df = count_by_source(source_dfs, ["company_id"])
    return (
        company_df.select("company_id", "ticker")
        .join(counts_df, "company_id", "left")
        .na.fill(0)
    )
