"""Transform wide year-to-date statements into one report per company and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.finance.quarters import with_quarterly_and_trailing
from tickerloom.functions.numbers import parse_decimal, total
from tickerloom.functions.text import NO_BREAK_SPACE, extract_fields
from tickerloom.functions.tickers import to_ticker
from tickerloom.operators.joins import join_with_indicator
from tickerloom.operators.reshape import build_pivot_columns
from tickerloom.sources.feeds import (
    PERIOD_COLUMN_PATTERN,
    STANDARD_LABELS,
    get_period_columns,
)
from tickerloom.tables import (
    FINANCIAL_MEASURES,
    INCOME_ITEMS,
    PERIOD_COLUMNS,
    REPORT_KEY,
)

STATEMENT_ITEMS = tuple(STANDARD_LABELS.values())
BORROWING_ITEMS = ("loan1", "loan2", "loan3", "loan4", "loan5")

# Items that accumulate over the year. The rest are closing balances.
FLOW_ITEMS = (*INCOME_ITEMS, "tax", "pretax", "eps", "dividend")

# Income items that are stored exactly as reported, so they can be restated individually.
REPORTED_INCOME_ITEMS = ("revenue", "gross_profit", "operating_profit", "net_income")

# Items that are reconciled against other sources, mapped to their stored columns.
HEADLINE_COLUMNS = {
    "revenue": "revenue_c",
    "net_income": "net_income_c",
    "equity": "equity",
}


def differs_materially(stored: Column, other: Column) -> Column:
    """Check whether the stored value is null or differs by more than whole-unit rounding error."""
    return stored.isNull() | (F.abs(other - stored) > 0.5)


def normalized_line_label() -> Column:
    """Normalize a line item's English name to match the label lookup table."""
    return F.lower(
        F.replace("financial_item_name_en", F.lit(NO_BREAK_SPACE), F.lit(" "))
    )


def pivot_statement_items(
    feed_df: DataFrame,
    labels_df: DataFrame,
    tickers_df: DataFrame,
    items: Sequence[str] = STATEMENT_ITEMS,
    any_line_counts: bool = False,
) -> DataFrame:
    """Pivot the feed to one row per known company and period, with one column per item.

    Each item is the mean of its numeric values, so duplicate lines and lines that share a label
    are averaged. A period needs a value for at least one of ``items`` to produce a row. With
    ``any_line_counts``, a numeric value on any named line is enough.
    """
    period_cols = list(get_period_columns(feed_df))
    if not period_cols:
        feed_df, period_cols = feed_df.withColumn(
            "_none", F.lit(None).cast("string")
        ), ["_none"]
    # Safe to broadcast: with one label per item, this lookup has a few dozen rows at most.
    item_lookup_df = labels_df.filter(F.col("item").isin(*items)).select(
        "label", F.array_position(F.lit(list(items)), F.col("item")).alias("item_no")
    )
    lines_df = (
        feed_df.filter(F.col("financial_item_name_en").isNotNull())
        .withColumn("label", normalized_line_label())
        .join(
            F.broadcast(item_lookup_df), "label", "left" if any_line_counts else "inner"
        )
    )
    pivot_cols = build_pivot_columns(
        "item_no", "value", dict(enumerate(items, start=1))
    )
    period_fields = extract_fields("period", PERIOD_COLUMN_PATTERN, PERIOD_COLUMNS)
    return (
        lines_df.unpivot(
            ["symbol", "item_no"],
            [lines_df[name] for name in period_cols],
            "period",
            "text",
        )
        .withColumn("value", parse_decimal("text"))
        .groupBy("symbol", "period")
        .agg(F.count("value").alias("numbers"), *pivot_cols)
        .filter(F.col("numbers") > 0)
        .withColumn("ticker", to_ticker("symbol"))
        .join(tickers_df.select("ticker", "company_id"), "ticker")
        .select(
            "company_id",
            *(period_fields[name].cast("int").alias(name) for name in PERIOD_COLUMNS),
            *items,
        )
    )


def full_metric_definitions() -> dict[str, Column]:
    """Return EBITDA, gross debt and net debt expressions. Expenses are taken as absolute values."""
    gross_debt = total(BORROWING_ITEMS)
    ebit = (
        F.col("gross_profit") - F.abs("marketing") - F.abs("admin") - F.abs("research")
    )
    return {
        "ebitda": ebit + F.col("depreciation"),
        "gross_debt": gross_debt,
        "net_debt": gross_debt
        - F.col("cash_and_cash_equivalents")
        - F.col("investments"),
    }


def simple_metric_definitions() -> dict[str, Column]:
    """Return simplified expressions: EBITDA includes other income, and debt is bank loans only."""
    gross_debt = total(BORROWING_ITEMS[:2])
    return {
        "ebitda": F.col("operating_profit") + F.col("depreciation"),
        "gross_debt": gross_debt,
        "net_debt": gross_debt - F.col("cash_and_cash_equivalents"),
    }


def with_flow_columns(
    items_df: DataFrame, flows: Sequence[str], by_calendar: bool = False
) -> DataFrame:
    """Replace each year-to-date column in ``flows`` with ``_c``, ``_q`` and ``_ttm`` columns."""
    cumulative_df = items_df.withColumnsRenamed({flow: f"{flow}_c" for flow in flows})
    return with_quarterly_and_trailing(cumulative_df, flows, by_calendar)


def build_reports(
    items_df: DataFrame,
    *,
    simple: bool = False,
    by_calendar: bool = False,
    true_tax_rate: bool = False,
) -> DataFrame:
    """Build financial table rows from the output of ``pivot_statement_items``.

    Args:
        items_df: One row per company and period, with all statement items.
        simple: Use ``simple_metric_definitions`` instead of ``full_metric_definitions``.
        by_calendar: Return null after a missing report instead of a value spanning two quarters.
        true_tax_rate: Compute ``effective_tax_rate_ttm`` as an actual rate. The default is tax plus
            pre-tax profit, which matches existing stores but makes the derived ROIC meaningless.
    """
    definitions = simple_metric_definitions() if simple else full_metric_definitions()
    reports_df = with_flow_columns(
        items_df.withColumns(definitions), FLOW_ITEMS, by_calendar
    )
    tax = F.col("tax_ttm")
    pretax = F.col("pretax_ttm")
    # Tax and dividends are reported as outflows. Subtracting from zero avoids a "-0.0".
    tax_rate = F.try_divide(0.0 - tax, pretax)
    derived_cols = {
        "date_of_publish": F.lit(None).cast("date"),
        "fixed_assets": F.col("total_assets") - F.col("current_assets"),
        "effective_tax_rate_ttm": tax_rate if true_tax_rate else tax + pretax,
        "dividend_ttm": 0.0 - F.col("dividend_ttm"),
    }
    return reports_df.withColumns(derived_cols).select(
        *REPORT_KEY, "date_of_publish", *FINANCIAL_MEASURES
    )


def restate_income(financial_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Recompute ``REPORTED_INCOME_ITEMS`` over stored and incoming data; return incoming periods.

    Non-null incoming values override stored ones. ``was_stored`` distinguishes restated periods
    from new ones.
    """
    stored_df = financial_df.select(
        *REPORT_KEY, *(f"{item}_c" for item in REPORTED_INCOME_ITEMS)
    )
    history_df = join_with_indicator(
        items_df, stored_df, REPORT_KEY, "full"
    ).withColumns(
        {f"{item}_c": F.coalesce(item, f"{item}_c") for item in REPORTED_INCOME_ITEMS}
    )
    restated_cols = (
        f"{item}_{basis}"
        for item in REPORTED_INCOME_ITEMS
        for basis in ("c", "q", "ttm")
    )
    return (
        with_quarterly_and_trailing(history_df, REPORTED_INCOME_ITEMS)
        .filter(F.col("found_in") != "right_only")
        .select(
            *REPORT_KEY,
            (F.col("found_in") == "both").alias("was_stored"),
            *restated_cols,
        )
    )
