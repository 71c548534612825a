"""Jobs for loading and validating price downloads."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.finance.prices import (
    aggregate_download_bars,
    build_incoming_prices,
    validate_bars,
    get_latest_bars,
)
from tickerloom.functions.columns import any_not_null
from tickerloom.functions.dates import in_date_range
from tickerloom.functions.numbers import finite_or_null
from tickerloom.jobs.companies import ticker_map
from tickerloom.jobs.journal import logged_job, step
from tickerloom.jobs.quarantine import quarantine
from tickerloom.operators.changes import (
    classify_changes,
    filter_from_high_water_mark,
    get_high_water_marks,
)
from tickerloom.operators.checks import find_rule_violations, flag_orphans
from tickerloom.scratch import materialize
from tickerloom.sources.price_sheets import parse_sheet_cells, find_undated_lines
from tickerloom.sources.store import Store, partition_expr
from tickerloom.tables import (
    BAR_COLUMNS,
    DAY_KEY,
    FEED_FIELD_TO_COLUMN,
    PRICE,
    PRICE_FEED,
    PRICE_FEED_QUARANTINE,
    SHEET_PRICE,
)


@dataclass(frozen=True)
class PriceLoadResult:
    """The result of a price load.

    Attributes:
        rows: The daily price rows with their ``outcome``: ``insert``, ``update`` or ``unchanged``.
        rejected: The quarantined bars, with their ``reason``.
    """

    rows: DataFrame
    rejected: DataFrame

    @property
    def already_stored(self) -> DataFrame:
        """The keys that already existed before the load, with their ``outcome``."""
        return self.rows.filter(F.col("outcome") != "insert").select(
            *DAY_KEY, "outcome"
        )


@logged_job("load_prices")
def load_price_feed(
    store: Store,
    price_feed: DataFrame,
    market_cap_feed: DataFrame,
    tickers: DataFrame | None = None,
    *,
    first_date: datetime.date | None = None,
    last_date: datetime.date | None = None,
    new_days_only: bool = False,
) -> PriceLoadResult:
    """Upsert new and revised daily prices into the price table.

    Args:
        store: The target store.
        price_feed: The downloaded price cells.
        market_cap_feed: The daily market caps. Days with no match get a null market cap.
        tickers: The ``ticker`` to ``company_id`` mapping. Defaults to the store's companies.
        first_date: The first trading day to load. Defaults to the earliest available.
        last_date: The last trading day to load. Defaults to the latest available.
        new_days_only: Load each company from its high-water mark (its last stored date, returned
            as ``high_water``) and ignore revisions to earlier days. Cells before the earliest
            high-water mark are not read.
    """
    cells = price_feed.filter(in_date_range("date", first_date, last_date))
    market_caps = market_cap_feed.filter(
        in_date_range("hgdg_tarih", first_date, last_date)
    )
    tickers = ticker_map(store, tickers)
    if new_days_only:
        feed_tickers = tickers.join(cells.select("ticker").distinct(), "ticker")
        tickers = _with_high_water_mark(store, feed_tickers)
        # Nulls sort first, so no lower bound is applied if any company has no stored prices.
        earliest = tickers.orderBy("high_water").first()
        if earliest and earliest.high_water:
            cells = cells.filter(
                F.isnull("date") | in_date_range("date", earliest.high_water, None)
            )
            market_caps = market_caps.filter(
                in_date_range("hgdg_tarih", earliest.high_water, None)
            )
        cells = filter_from_high_water_mark(
            cells, tickers.select("ticker", "high_water"), ["ticker"], "date"
        )
    result = prepare_price_load(
        store, aggregate_download_bars(cells), market_caps, tickers
    )
    write_price_changes(store, result)
    return result


@step("find each company's last stored day")
def _with_high_water_mark(store: Store, tickers: DataFrame) -> DataFrame:
    """Add ``high_water``, reading older partitions only if a company is missing from the latest."""

    def join_high_water_marks(months: list[str] | None) -> DataFrame:
        high_water_marks = get_high_water_marks(
            store.read(PRICE, months), ["company_id"], "date"
        )
        return materialize(tickers.join(high_water_marks, "company_id", "left"))

    partitions = filter(None, store.folders(PRICE).values())
    latest_month = max(filter(str.isdigit, partitions), key=int, default=None)
    if latest_month is not None:
        latest_marks = join_high_water_marks([latest_month])
        not_in_latest = ~partition_expr(PRICE).eqNullSafe(latest_month)
        if (
            latest_marks.withColumn("date", F.col("high_water"))
            .filter(not_in_latest)
            .isEmpty()
        ):
            return latest_marks
    return join_high_water_marks(None)


@logged_job("load_sheets")
def load_sheet_prices(
    store: Store,
    files: DataFrame,
    market_cap_feed: DataFrame,
    tickers: DataFrame | None = None,
    *,
    first_date: datetime.date | None = None,
    last_date: datetime.date | None = None,
) -> PriceLoadResult:
    """Load landed wide-format sheets into the price table using ``load_price_feed``.

    Each file is treated as one download, and a higher ``file_id`` is more recent. Lines without a
    valid date are quarantined. Missing or empty files have no effect.
    """
    _quarantine_undated_lines(store, files)
    cells = parse_sheet_cells(files).withColumnRenamed("file_id", "fetch_id")
    valid_cells = cells.filter(
        F.col("field").isin(*FEED_FIELD_TO_COLUMN) & finite_or_null("value").isNotNull()
    )
    return load_price_feed(
        store,
        valid_cells,
        market_cap_feed,
        tickers,
        first_date=first_date,
        last_date=last_date,
    )


def prepare_price_load(
    store: Store, bars: DataFrame, market_cap_feed: DataFrame, tickers: DataFrame
) -> PriceLoadResult:
    """Quarantine invalid bars, and compare the deduplicated valid bars with the price table."""
    with step("read the downloads"):
        validated = materialize(validate_bars(bars))
    with step("add market caps and compare with stored days"):
        existing = store.read(PRICE, near=validated.filter(F.col("reason").isNull()))
        incoming = build_incoming_prices(validated, market_cap_feed, tickers)
        changes = materialize(classify_changes(incoming, existing, DAY_KEY))

    is_matched = F.col("company_id").isNotNull()
    unmatched = changes.filter(~is_matched).select(
        *bars.columns, F.lit("ticker_unknown").alias("reason")
    )
    rejected = validated.filter(F.col("reason").isNotNull()).unionByName(unmatched)
    quarantine(store, PRICE_FEED.name, rejected)
    return PriceLoadResult(changes.filter(is_matched), rejected)


@step("write prices")
def write_price_changes(store: Store, load_result: PriceLoadResult) -> None:
    """Write the inserts and updates of a prepared load. See ``Store.apply`` for details."""
    store.apply(PRICE, load_result.rows)


def _quarantine_undated_lines(store: Store, files: DataFrame) -> None:
    undated = find_undated_lines(files).withColumn("reason", F.lit("date_invalid"))
    quarantine(store, "price_sheet", undated)


@logged_job("collect_sheets")
def load_price_sheets(store: Store, files: DataFrame) -> None:
    """Upsert landed wide-format sheets into ``sheet_price``, using the latest file for each day."""
    _quarantine_undated_lines(store, files)
    bars = aggregate_download_bars(parse_sheet_cells(files), "file_id").filter(
        any_not_null(BAR_COLUMNS)
    )
    latest_bars = get_latest_bars(bars, "file_id").join(
        ticker_map(store), "ticker", "left"
    )
    store.upsert(SHEET_PRICE, latest_bars, version="file_id")


def check_price_feed(store: Store, price_feed: DataFrame) -> DataFrame:
    """Overwrite and return ``price_feed_quarantine``, with one row per cell and violated rule."""
    cells = price_feed.withColumn("value", F.nanvl("value", F.lit(None)))
    rules = {**PRICE_FEED.rules, "ticker_unknown": "NOT is_orphan"}
    violations = find_rule_violations(
        flag_orphans(cells, ticker_map(store), "ticker"), rules
    )
    store.replace(
        PRICE_FEED_QUARANTINE, violations.select(*PRICE_FEED_QUARANTINE.columns)
    )
    return store.read(PRICE_FEED_QUARANTINE)
