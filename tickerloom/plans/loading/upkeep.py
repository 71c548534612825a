"""Dry runs of store maintenance: initialization, refresh, restore and cleanup."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.numbers import remove_commas
from tickerloom.jobs.backup import export_tables, restore_tables
from tickerloom.jobs.companies import (
    find_dormant_companies,
    remove_companies,
    initialize_store,
    standardize_stored_sectors,
)
from tickerloom.jobs.refresh import RefreshFeeds, refresh, build_store_inventory
from tickerloom.plans.inputs import (
    AS_OF,
    read_statements,
    read_table,
    read_tables,
    create_scratch_store,
)
from tickerloom.scratch import scratch_folder
from tickerloom.sources.store import Store
from tickerloom.tables import (
    COMPANY,
    FINANCIAL,
    MANUAL_ENTRIES,
    MARKET_CAP_FEED,
    PORTFOLIO,
    PRICE,
    PRICE_FEED,
)


def init_store(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Initialize a new store twice, to demonstrate idempotency, and return its company table."""
    store = create_scratch_store(spark, data_dir)
    companies = read_table(spark, data_dir, COMPANY)
    initialize_store(store, companies, as_of)
    initialize_store(store, companies, as_of)
    return store.read(COMPANY)


def refresh_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both loads, build both derived tables and return the store's per-company inventory."""
    store = create_scratch_store(spark, data_dir, COMPANY, PRICE, FINANCIAL)
    daily_feeds = read_tables(spark, data_dir, PRICE_FEED, MARKET_CAP_FEED)
    refresh(store, RefreshFeeds(*daily_feeds, *read_statements(spark, data_dir)))
    return build_store_inventory(store)


def restore_tables_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a CSV backup and restore round trip, and return each company with its totals.

    The financial table is requested but not backed up, so the restore must skip it.
    """
    backup_dir = scratch_folder(spark, "backup")
    export_tables(Store(spark, data_dir), [COMPANY, PRICE, PORTFOLIO], backup_dir)
    store = create_scratch_store(spark, data_dir)
    restore_tables(store, [COMPANY, PRICE, FINANCIAL, PORTFOLIO], backup_dir)

    price = store.read(PRICE)
    portfolio = store.read(PORTFOLIO)
    price_totals = price.groupBy("company_id").agg(
        F.count("*").alias("price_rows"),
        F.sum("close").alias("close_sum"),
        F.max("date").alias("last_date"),
    )
    share_totals = portfolio.groupBy("company_id").agg(F.sum("shares").alias("shares"))
    return (
        store.read(COMPANY)
        .join(price_totals, "company_id", "left")
        .join(share_totals, "company_id", "left")
        .na.fill(0, ["price_rows", "shares"])
    )


def delete_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete companies that have had no price for over 90 days and return the outcome."""
    store = create_scratch_store(spark, data_dir, COMPANY, PRICE, FINANCIAL, PORTFOLIO)
    return remove_companies(store, find_dormant_companies(store.read(PRICE)))


def strip_amount_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove commas from manual entry amounts and return all entries, flagging those changed."""
    store = create_scratch_store(spark, data_dir, MANUAL_ENTRIES)
    has_comma = F.col("amount_text").contains(",")
    changed_ids = store.read(MANUAL_ENTRIES).filter(has_comma).select("entry_id")
    store.update(
        MANUAL_ENTRIES, {"amount_text": remove_commas("amount_text")}, where=has_comma
    )
    return (
        store.read(MANUAL_ENTRIES)
        .join(changed_ids.withColumn("was_changed", F.lit(True)), "entry_id", "left")
        .na.fill({"was_changed": False})
    )


def standardize_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize sectors, inferring blanks from company names, and return old and new values."""
    return standardize_stored_sectors(create_scratch_store(spark, data_dir, COMPANY))
