"""Jobs for loading financial statements from the provider feed and from manually entered data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.finance.statements import (
    REPORTED_INCOME_ITEMS,
    build_reports,
    restate_income,
    pivot_statement_items,
)
from tickerloom.finance.typed_entries import validate_entries, apply_manual_entries
from tickerloom.functions.tickers import to_ticker
from tickerloom.jobs.companies import ticker_map
from tickerloom.jobs.journal import logged_job, step
from tickerloom.jobs.quarantine import quarantine
from tickerloom.operators.changes import filter_new_rows, filter_existing_rows
from tickerloom.scratch import materialize
from tickerloom.sources.feeds import get_period_columns
from tickerloom.sources.manual_files import (
    parse_figure_lines,
    get_latest_versions,
    find_unreadable_files,
)
from tickerloom.sources.store import Store
from tickerloom.tables import (
    FINANCIAL,
    MANUAL_ENTRIES,
    MANUAL_FIGURE,
    MANUAL_FILE,
    REPORT_KEY,
    STATEMENT_FEED,
)


@dataclass(frozen=True)
class StatementLoadResult:
    """The result of a statement load.

    Attributes:
        added: The reports that were appended.
        already_stored: The keys of the reports that already existed and were skipped.
        unknown_symbols: The quarantined symbols, with their row counts in ``lines``.
    """

    added: DataFrame
    already_stored: DataFrame
    unknown_symbols: DataFrame


@logged_job("load_statements")
def load_statement_feed(
    store: Store,
    feed: DataFrame,
    labels: DataFrame,
    tickers: DataFrame | None = None,
    *,
    first_year: int | None = None,
    last_year: int | None = None,
    **report_options: bool,
) -> StatementLoadResult:
    """Append the feed's new periods to the financial table. Existing periods are never updated.

    Trailing figures are computed only from the periods being loaded, so they are null for a
    company's first three. Use ``restate_from_feed`` to backfill them from the stored history.

    Args:
        store: The target store.
        feed: Wide-format statements, with any set of period columns.
        labels: The mapping from statement lines to items.
        tickers: The ``ticker`` to ``company_id`` mapping. Defaults to the store's companies.
        first_year: The first year to load. Defaults to the earliest available.
        last_year: The last year to load. Defaults to the latest available.
        report_options: Options passed to ``build_reports``.
    """
    tickers = ticker_map(store, tickers)
    unmatched = (
        feed.groupBy("symbol")
        .agg(F.count("*").alias("lines"))
        .join(tickers, to_ticker("symbol") == F.col("ticker"), "left_anti")
    )
    reason = F.when(F.col("symbol").isNull(), "symbol_missing").otherwise(
        "symbol_unknown"
    )
    quarantine(store, STATEMENT_FEED.name, unmatched.withColumn("reason", reason))

    periods = get_period_columns(feed, first_year, last_year)
    feed_in_range = feed.select(*STATEMENT_FEED.columns, *periods)
    items = pivot_statement_items(feed_in_range, labels, tickers, any_line_counts=True)
    reports = build_reports(items, **report_options)
    years = set(periods.values())
    existing = store.read(FINANCIAL, list(map(str, years))).filter(
        F.col("period_year").isin(*years)
    )
    with step("build and append reports"):
        added = store.append(FINANCIAL, filter_new_rows(reports, existing, REPORT_KEY))
    return StatementLoadResult(
        added,
        filter_existing_rows(items.select(*REPORT_KEY), existing, REPORT_KEY),
        unmatched,
    )


@logged_job("restate")
def restate_from_feed(
    store: Store, feed: DataFrame, labels: DataFrame, tickers: DataFrame | None = None
) -> DataFrame:
    """Recompute the income figures of the feed's periods over the full history and upsert them.

    Other columns and periods are unchanged. Load the feed first: a period inserted here gets only
    its income figures, and later loads will skip it. Returns the output of ``restate_income``.
    """
    items = pivot_statement_items(
        feed, labels, ticker_map(store, tickers), REPORTED_INCOME_ITEMS
    )
    with step("rebuild reports"):
        restated = materialize(restate_income(store.read(FINANCIAL), items))
    with step("write reports"):
        store.upsert(FINANCIAL, restated.drop("was_stored"))
    return restated


@logged_job("load_typed_entries")
def load_typed_entries(
    store: Store, entries: DataFrame, tickers: DataFrame | None = None
) -> DataFrame:
    """Upsert manually entered figures into the financial table.

    Superseded or unparseable entries are quarantined. Other columns and companies are unchanged,
    and a missing period is inserted with only the entered figures. Returns the output of
    ``apply_manual_entries``.
    """
    with step("read entries"):
        validated = materialize(validate_entries(entries, ticker_map(store, tickers)))
    is_valid = F.col("reason").isNull()
    quarantine(
        store,
        MANUAL_ENTRIES.name,
        validated.filter(~is_valid).select(*entries.columns, "reason"),
    )
    with step("rebuild reports"):
        reports = materialize(
            apply_manual_entries(store.read(FINANCIAL), validated.filter(is_valid))
        )
    with step("write reports"):
        store.upsert(FINANCIAL, reports.drop("typed_items"))
    return reports


@logged_job("load_typed_files")
def load_typed_files(store: Store, files: DataFrame) -> DataFrame:
    """Load manual-entry files into ``manual_figure`` and return their accepted and rejected lines.

    A file replaces all rows from its earlier versions, and is ignored if a newer version is already
    loaded. Malformed lines, missing files and files without a header are quarantined.
    """
    store.upsert(MANUAL_FILE, get_latest_versions(files), version="file_id")
    latest_file_ids = store.read(MANUAL_FILE).select("file_id")
    lines = materialize(
        parse_figure_lines(files.join(latest_file_ids, "file_id", "left_semi"))
    )

    malformed = lines.filter(~F.col("accepted")).select(
        "file_id",
        "file_name",
        "line_no",
        "line",
        F.lit("line_malformed").alias("reason"),
    )
    quarantine(store, MANUAL_FILE.name, malformed, find_unreadable_files(files))

    figures = lines.filter("accepted").select(*MANUAL_FIGURE.columns)
    retained_file_ids = latest_file_ids.join(files, "file_id", "left_anti")
    store.rewrite(
        MANUAL_FIGURE,
        lambda df: df.join(retained_file_ids, "file_id", "left_semi").unionByName(
            figures
        ),
    )
    return lines
