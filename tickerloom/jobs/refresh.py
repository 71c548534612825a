"""End-to-end refresh: load prices and statements, then build the derived tables."""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.finance.valuation import REPORT_LAG_DAYS
from tickerloom.jobs.derived import (
    build_multiple_table,
    build_ratio_table,
    update_multiple_table,
)
from tickerloom.jobs.journal import logged, was_logged
from tickerloom.jobs.prices import load_price_feed, load_sheet_prices
from tickerloom.jobs.statements import load_statement_feed
from tickerloom.operators.sets import union_with_source
from tickerloom.scratch import scratch_scope
from tickerloom.sources.store import Store
from tickerloom.tables import FINANCIAL, MULTIPLE, PRICE, RATIO, STORE_TABLES


@dataclass(frozen=True)
class RefreshFeeds:
    """The inputs to a refresh. See ``sources.feeds`` and ``sources.landed`` for the readers.

    Prices can be supplied as a feed of cells, as wide-format ``sheets``, or both. If a day appears
    in both, the sheets take precedence.
    """

    prices: DataFrame | None
    market_caps: DataFrame
    statements: DataFrame
    statement_labels: DataFrame
    sheets: DataFrame | None = None


def refresh(
    store: Store,
    feeds: RefreshFeeds,
    lag_days: int = REPORT_LAG_DAYS,
    run_id: str | None = None,
    *,
    tickers: DataFrame | None = None,
    first_date: datetime.date | None = None,
    last_date: datetime.date | None = None,
    incremental: bool = False,
    by_calendar: bool = False,
    **statement_options: int | bool | None,
) -> None:
    """Run the loads, build the derived tables, and log each outcome to the store's ``app_logs``.

    Every job is idempotent, so an interrupted refresh can simply be rerun. Reusing the same
    ``run_id`` skips the jobs that already completed.

    Args:
        tickers: The ``ticker`` to ``company_id`` mapping for all loads. Defaults to the store's
            companies.
        first_date: The first trading day to load. Defaults to the earliest available.
        last_date: The last trading day to load. Defaults to the latest available.
        incremental: Recompute multiples only for stale months. Suitable for daily runs.
        by_calendar: Produce nulls after a missing reporting period, in both reports and ratios.
        statement_options: The year range and report options passed to ``load_statement_feed``.
    """
    for table in STORE_TABLES:
        store.create(table)
    date_range = {"first_date": first_date, "last_date": last_date}
    price_loads = {
        "load_prices": (load_price_feed, feeds.prices),
        "load_sheets": (load_sheet_prices, feeds.sheets),
    }
    statement_args = feeds.statements, feeds.statement_labels, tickers
    build_multiples = update_multiple_table if incremental else build_multiple_table
    jobs = {
        **{
            action: partial(
                loader, store, prices, feeds.market_caps, tickers, **date_range
            )
            for action, (loader, prices) in price_loads.items()
            if prices is not None
        },
        "load_statements": partial(
            load_statement_feed,
            store,
            *statement_args,
            by_calendar=by_calendar,
            **statement_options,
        ),
        "build_ratios": partial(build_ratio_table, store, by_calendar),
        "build_multiples": partial(build_multiples, store, lag_days),
    }
    success_message = "finished" if run_id is None else f"finished in run {run_id}"
    for action, run_job in jobs.items():
        if run_id is None or not was_logged(store, action, success_message):
            with logged(store, action, success_message), scratch_scope():
                run_job()


def build_store_inventory(store: Store) -> DataFrame:
    """Summarize the stored data for each company.

    Returns the row count in each of the four data tables, the number of days matched to a report,
    and the latest price date.
    """
    rows = union_with_source(
        {
            PRICE.name: store.read(PRICE).select("company_id", "date"),
            FINANCIAL.name: store.read(FINANCIAL).select("company_id"),
            RATIO.name: store.read(RATIO).select("company_id"),
            MULTIPLE.name: store.read(MULTIPLE).select("company_id", "period_year"),
        },
        "table",
    )
    counts = (
        F.count_if(F.col("table") == table.name).alias(f"{table.name}_rows")
        for table in (PRICE, FINANCIAL, RATIO, MULTIPLE)
    )
    return rows.groupBy("company_id").agg(
        *counts,
        F.count("period_year").alias("matched_rows"),
        F.max("date").alias("last_date"),
    )
