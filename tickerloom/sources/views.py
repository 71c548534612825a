"""Expose a store's tables as SQL views for ad hoc queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickerloom.finance.snapshots import build_company_snapshots
from tickerloom.sources.store import Store
from tickerloom.tables import (
    ALL_TABLES,
    COMPANY,
    FINANCIAL,
    PRICE,
    STORE_TABLES,
    TableSpec,
)

SNAPSHOT_VIEW = "company_snapshot"
SNAPSHOT_COLUMNS = (
    "company_id",
    "ticker",
    "last_date",
    "close",
    "market_cap",
    "period_year",
    "period_month",
    "revenue_ttm",
    "net_income_ttm",
)


def register_views(
    store: Store, tables: Iterable[TableSpec] = STORE_TABLES
) -> list[str]:
    """Register the current state of each stored table as a temporary view; return the view names.

    Each view is named after its table. The additional ``company_snapshot`` view holds each
    company's latest price and latest report.
    """
    views = {table.name: store.read(table) for table in tables if store.has(table)}
    source_dfs = [views.get(table.name) for table in (COMPANY, PRICE, FINANCIAL)]
    if all(source_df is not None for source_df in source_dfs):
        views[SNAPSHOT_VIEW] = build_company_snapshots(*source_dfs).select(
            *SNAPSHOT_COLUMNS
        )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(store: Store, query: str) -> DataFrame:
    """Run a Spark SQL query against the store's tables and ``company_snapshot``."""
    # Reading a table lists its files, so only register feeds and auxiliary tables the query names.
    referenced_tables = (table for table in ALL_TABLES if table.name in query.lower())
    register_views(store, {*STORE_TABLES, *referenced_tables})
    return store.spark.sql(query)
