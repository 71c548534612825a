"""Figures entered manually from filings, which override the provider's values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.finance.quarters import with_quarterly_and_trailing
from tickerloom.finance.statements import HEADLINE_COLUMNS
from tickerloom.functions.categories import first_matching_condition
from tickerloom.functions.numbers import finite_or_null, extract_first_number, total
from tickerloom.functions.periods import is_quarter_end, parse_period
from tickerloom.functions.text import ascii_upper
from tickerloom.functions.tickers import to_ticker
from tickerloom.operators.aggregates import get_latest_per_key
from tickerloom.operators.joins import salted_join
from tickerloom.operators.reshape import unstack
from tickerloom.tables import REPORT_KEY

MANUAL_FLOW_ITEMS = ("revenue", "net_income")
MANUAL_FIGURE_COLUMNS = (
    *(f"{flow}_{basis}" for flow in MANUAL_FLOW_ITEMS for basis in ("c", "q", "ttm")),
    "equity",
)


def validate_entries(entries_df: DataFrame, tickers_df: DataFrame) -> DataFrame:
    """Add each entry's report key, parsed ``amount`` and rejection ``reason`` (null if valid)."""
    superseded_df = entries_df.selectExpr(
        "corrects_entry_id AS entry_id", "true AS corrected"
    ).distinct()
    parsed_df = entries_df.withColumns(
        {
            "ticker": to_ticker(ascii_upper(F.trim("symbol"))),
            **parse_period("period_text"),
            "amount": finite_or_null(extract_first_number("amount_text")),
        }
    )
    rejection_reason = first_matching_condition(
        {
            "corrected": F.col("corrected"),
            "item_unknown": ~F.col("item").isin(*HEADLINE_COLUMNS).eqNullSafe(True),
            "symbol_unknown": F.isnull("company_id"),
            "period_invalid": ~is_quarter_end().eqNullSafe(True),
            "amount_invalid": F.isnull("amount"),
        }
    )
    return (
        salted_join(parsed_df, tickers_df, ["ticker"])
        .join(superseded_df, "entry_id", "left")
        .select(
            *entries_df.columns, *REPORT_KEY, "amount", rejection_reason.alias("reason")
        )
    )


def apply_manual_entries(
    financial_df: DataFrame, valid_entries_df: DataFrame
) -> DataFrame:
    """Apply manual overrides and return all periods of the affected companies.

    The latest entry per report and item takes precedence. Quarterly and trailing values are then
    recomputed over the merged stored and manual periods. The result has the report key,
    ``typed_items`` (the number of manually entered items) and ``MANUAL_FIGURE_COLUMNS``.
    """
    entries_df = valid_entries_df.select(
        *REPORT_KEY, "item", "entry_id", F.col("amount").alias("value_typed")
    )
    latest_df = get_latest_per_key(entries_df, [*REPORT_KEY, "item"], "entry_id")
    overrides_df = unstack(
        latest_df, REPORT_KEY, "item", list(HEADLINE_COLUMNS), ["typed"]
    )
    stored_df = financial_df.join(
        entries_df.select("company_id").distinct(), "company_id", "left_semi"
    )
    history_df = stored_df.join(overrides_df, list(REPORT_KEY), "full").withColumns(
        {
            column: F.coalesce(f"{item}_typed", column)
            for item, column in HEADLINE_COLUMNS.items()
        }
    )
    override_count = total(
        F.isnotnull(f"{item}_typed").cast("int") for item in HEADLINE_COLUMNS
    )
    return with_quarterly_and_trailing(history_df, MANUAL_FLOW_ITEMS).select(
        *REPORT_KEY, override_count.alias("typed_items"), *MANUAL_FIGURE_COLUMNS
    )
