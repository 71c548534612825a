"""Helpers for reading query inputs from a data directory."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.finance.statements import STATEMENT_ITEMS, pivot_statement_items
from tickerloom.scratch import scratch_folder
from tickerloom.sources.feeds import read_statement_feed
from tickerloom.sources.store import Store
from tickerloom.tables import COMPANY, STATEMENT_FEED, STATEMENT_LABELS, TableSpec

# Default as-of date for queries. A fixed date keeps results reproducible.
AS_OF = datetime.date(2025, 9, 3)


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read one table from the data directory."""
    return Store(spark, data_dir).read(table)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> list[DataFrame]:
    """Read multiple tables from the data directory, in the order given."""
    store = Store(spark, data_dir)
    return [store.read(table) for table in tables]


def read_statements(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the statement feed, with all available periods, and its label table."""
    feed = read_statement_feed(spark, f"{data_dir}/{STATEMENT_FEED.name}.parquet")
    return feed, read_table(spark, data_dir, STATEMENT_LABELS)


def read_statement_items(
    spark: SparkSession, data_dir: str, items: Sequence[str] = STATEMENT_ITEMS
) -> DataFrame:
    """Pivot the statement feed to one row per registered company and period, one column per item."""
    feed, labels = read_statements(spark, data_dir)
    return pivot_statement_items(
        feed, labels, read_table(spark, data_dir, COMPANY), items
    )


def get_landing_pattern(data_dir: str, table: TableSpec) -> str:
    """Return a glob for streaming the table's export, whether it is a file or a directory."""
    return f"{data_dir}/{{{table.name}.parquet}}"


def create_scratch_store(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Store:
    """Create a scratch store seeded with a zero-copy clone of the given tables."""
    return Store(spark, data_dir).clone(scratch_folder(spark, "store"), tables)
