"""Jobs for initializing a store and for registering and removing companies."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.categories import (
    first_matching_phrase,
    first_matching_condition,
    recode,
    replace_values,
)
from tickerloom.functions.columns import all_of
from tickerloom.functions.text import ascii_capitalize
from tickerloom.jobs.journal import logged_job
from tickerloom.jobs.quarantine import quarantine
from tickerloom.operators.aggregates import count_by_source
from tickerloom.operators.checks import find_rule_violations, require_valid_keys
from tickerloom.operators.ranking import add_row_numbers
from tickerloom.operators.sets import union_all
from tickerloom.scratch import materialize
from tickerloom.sources.store import Store
from tickerloom.sources.ticker_maps import parse_ticker_mappings, find_unreadable_maps
from tickerloom.tables import (
    COMPANY,
    COMPANY_DEPENDENTS,
    FINANCIAL,
    PENDING_REMOVAL,
    PORTFOLIO,
    PRICE,
    STORE_TABLES,
)

# Maps sector variants to their canonical names, and placeholder values to null.
SECTOR_REPLACEMENTS = {
    "Banking": "Financials",
    "Property": "Real estate",
    "": None,
    "...": None,
}

# Turkish industry keywords used to infer the sector from a company name, in order of precedence.
SECTOR_ALIASES = {
    "Finans": "Financials",
    "Makine": "Industrials",
    "Gıda": "Consumer",
    "Çimento": "Materials",
    "Yazılım": "Technology",
    "Enerji": "Energy",
}


def initialize_store(
    store: Store, listing: DataFrame, today: datetime.date | None = None
) -> None:
    """Create any of the seven store tables that are missing, and register the listed companies."""
    for table in STORE_TABLES:
        store.create(table)
    register_companies(store, listing, today)


def register_companies(
    store: Store, listing: DataFrame, today: datetime.date | None = None
) -> None:
    """Insert the companies in ``listing`` (ticker, company_name, sector) whose ticker is new.

    Rows missing a ticker or name are quarantined. New ids start above the highest id in use,
    including in orphaned rows, so that a new company is never linked to another company's history.
    """
    listing = listing.select("ticker", "company_name", "sector")
    rejected = find_rule_violations(listing, COMPANY.rules).withColumnRenamed(
        "rule_name", "reason"
    )
    if not rejected.isEmpty():
        quarantine(store, COMPANY.name, rejected.distinct())

    valid_rows = listing.filter(all_of(map(F.expr, COMPANY.rules.values())))
    unregistered = valid_rows.join(store.read(COMPANY), "ticker", "left_anti")
    if unregistered.isEmpty():
        return
    new_companies = (
        unregistered.groupBy("ticker")
        .agg(F.max(F.struct("company_name", "sector")).alias("entry"))
        .select("ticker", "entry.*")
    )
    id_tables = (COMPANY, PORTFOLIO, *COMPANY_DEPENDENTS)
    ids_in_use = union_all(
        store.read(t).select("company_id") for t in id_tables if store.has(t)
    )
    max_id = ids_in_use.agg(F.greatest(F.max("company_id"), F.lit(0))).scalar()
    generated_columns = {
        "company_id": F.col("company_id") + max_id,
        "created_at": F.lit(today or datetime.date.today()).cast("timestamp_ntz"),
    }
    store.append(
        COMPANY,
        add_row_numbers(new_companies, ["ticker"], "company_id").withColumns(
            generated_columns
        ),
    )


@logged_job("standardize_sectors")
def standardize_stored_sectors(
    store: Store,
    replacements: Mapping[str, str | None] = SECTOR_REPLACEMENTS,
    aliases: Mapping[str, str] = SECTOR_ALIASES,
) -> DataFrame:
    """Normalize and recode stored sectors, and infer missing ones from the company name.

    ``replacements`` are applied after trimming and capitalizing. If the result is null, the first
    of ``aliases`` found in the name determines the sector. Returns each company's ``old_sector``,
    new ``sector``, ``matched_alias`` and a ``changed`` flag.
    """
    recoded = replace_values(ascii_capitalize(F.trim("old_sector")), replacements)
    alias = F.when(
        recoded.isNull(), first_matching_phrase("company_name", aliases)
    ).cast("string")
    sectors = (
        store.read(COMPANY)
        .withColumnRenamed("sector", "old_sector")
        .withColumn("matched_alias", alias)
        .withColumn("sector", F.coalesce(recoded, recode("matched_alias", aliases)))
        .withColumn("changed", ~F.col("sector").eqNullSafe(F.col("old_sector")))
    )
    store.upsert(COMPANY, sectors.filter("changed").select("company_id", "sector"))
    return sectors.select(
        "company_id", "old_sector", "sector", "matched_alias", "changed"
    )


def ticker_map(store: Store, tickers: DataFrame | None = None) -> DataFrame:
    """Return the ``ticker`` to ``company_id`` mapping from ``tickers``, or else from the store.

    A supplied mapping must be one-to-one, otherwise a load would write duplicate keys.
    """
    if tickers is None:
        return store.read(COMPANY).select("ticker", "company_id")
    for key in ("ticker", "company_id"):
        require_valid_keys(tickers, [key], "the ticker map")
    return tickers.select("ticker", "company_id")


def check_ticker_maps(store: Store, files: DataFrame) -> DataFrame:
    """Reconcile the landed JSON ticker maps with the registered ids, adding a ``status`` column.

    Missing and unreadable maps are treated as empty and quarantined.
    """
    quarantine(store, "ticker_map", find_unreadable_maps(files))
    mapped_id = F.col("mapped_id")
    registered_id = F.col("company_id")
    status = first_matching_condition(
        {
            "unmapped": mapped_id.isNull(),
            "unregistered": registered_id.isNull(),
            "ok": mapped_id == registered_id,
            "wrong_id": mapped_id != registered_id,
        }
    )
    joined = parse_ticker_mappings(files).join(ticker_map(store), "ticker", "full")
    return joined.withColumn("status", status)


def find_dormant_companies(prices: DataFrame, quiet_days: int = 90) -> DataFrame:
    """Return company ids whose last price is over ``quiet_days`` before the latest market date."""
    last_dates = prices.groupBy("company_id").agg(F.max("date").alias("last_date"))
    days_inactive = F.datediff(prices.agg(F.max("date")).scalar(), "last_date")
    return last_dates.filter(days_inactive > quiet_days).select("company_id")


def remove_companies(store: Store, company_ids: DataFrame) -> DataFrame:
    """Delete registered companies and their dependent rows, unless they are held in the portfolio.

    The request is persisted first, so the next run can complete an interrupted removal even if the
    rows that triggered it are already deleted. Returns each company's ``outcome`` (``deleted`` or
    ``blocked``), its number of ``lots`` and the deleted row counts.
    """
    requested = store.read(COMPANY).join(company_ids, "company_id", "left_semi")
    row_counts = count_by_source(
        {"price_rows": store.read(PRICE), "financial_rows": store.read(FINANCIAL)},
        ["company_id"],
    )
    request = requested.join(row_counts, "company_id", "left").na.fill(0)
    store.insert_missing(PENDING_REMOVAL, request.select(*PENDING_REMOVAL.columns))

    lots = store.read(PORTFOLIO).groupBy("company_id").agg(F.count("*").alias("lots"))
    pending = materialize(
        store.read(PENDING_REMOVAL).join(lots, "company_id", "left").na.fill(0)
    )
    is_deletable = F.col("lots") == 0
    ids_to_delete = pending.filter(is_deletable).select("company_id")
    if not ids_to_delete.isEmpty():
        # Delete from the company table last so that dependent rows are never orphaned.
        for table in (*COMPANY_DEPENDENTS, COMPANY):
            if store.has(table):
                store.delete(table, ids_to_delete)
    store.clear(PENDING_REMOVAL)

    return pending.select(
        "company_id",
        "ticker",
        F.when(is_deletable, "deleted").otherwise("blocked").alias("outcome"),
        "lots",
        F.when(is_deletable, F.col("price_rows")).otherwise(0).alias("price_deleted"),
        F.when(is_deletable, F.col("financial_rows"))
        .otherwise(0)
        .alias("financial_deleted"),
    )
