"""Dry runs of the financial statement load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.finance.statements import build_reports, pivot_statement_items
from tickerloom.finance.typed_entries import MANUAL_FIGURE_COLUMNS
from tickerloom.jobs.statements import (
    load_statement_feed,
    load_typed_entries,
    load_typed_files,
    restate_from_feed,
)
from tickerloom.plans.inputs import read_statements, read_table, create_scratch_store
from tickerloom.tables import (
    COMPANY,
    FINANCIAL,
    LANDED_FILES,
    MANUAL_ENTRIES,
    REPORT_KEY,
)


def financials_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every report in the feed as the statement load would, including those already stored."""
    feed, labels = read_statements(spark, data_dir)
    company = read_table(spark, data_dir, COMPANY)
    return build_reports(
        pivot_statement_items(feed, labels, company, any_line_counts=True)
    )


def load_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statement load and return the reports appended for periods not already stored."""
    store = create_scratch_store(spark, data_dir, COMPANY, FINANCIAL)
    result = load_statement_feed(store, *read_statements(spark, data_dir))
    return result.added.drop(FINANCIAL.row_id)


def repair_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restated income figures for every feed period, recomputed over the full history."""
    store = create_scratch_store(spark, data_dir, COMPANY, FINANCIAL)
    return restate_from_feed(store, *read_statements(spark, data_dir))


def load_manual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each manual-entry file's latest version, with values for accepted lines."""
    files = read_table(spark, data_dir, LANDED_FILES)
    return load_typed_files(create_scratch_store(spark, data_dir), files).drop("line")


def load_manual_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the financial table after overriding provider values with manual entries from filings.

    Entries superseded by a correction are ignored, and the latest entry per report and item is
    used. Revenue and net income are recomputed for all periods of each affected company.
    ``typed_items`` is the number of items set manually.
    """
    store = create_scratch_store(spark, data_dir, COMPANY, FINANCIAL)
    overrides = load_typed_entries(store, read_table(spark, data_dir, MANUAL_ENTRIES))
    return (
        store.read(FINANCIAL)
        .join(overrides.select(*REPORT_KEY, "typed_items"), list(REPORT_KEY), "left")
        .select(
            *REPORT_KEY,
            F.zeroifnull("typed_items").alias("typed_items"),
            *MANUAL_FIGURE_COLUMNS,
        )
    )
