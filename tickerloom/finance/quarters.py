"""Derive quarterly and trailing twelve-month (TTM) values from reported year-to-date values.

By default the previous quarter is the company's previous report, so the value after a missing
report covers two quarters. With ``by_calendar`` it is the report exactly three months earlier, and
a missing report yields null instead. In both modes, all steps share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numbers import growth, total

QUARTERS_PER_YEAR = 4


def report_calendar_window() -> WindowSpec:
    """Return a per-company window ordered by month index, for calendar-based range frames."""
    return Window.partitionBy("company_id").orderBy(
        F.expr("period_year * 12L + period_month")
    )


def earlier(column: str, quarters: int, by_calendar: bool = False) -> Column:
    """Return the company's value of ``column`` lagged by the given number of quarters."""
    if not by_calendar:
        window_sql = "PARTITION BY company_id ORDER BY period_year, period_month"
        return F.expr(f"lag({column}, {quarters}) OVER ({window_sql})")
    months = 3 * quarters
    return F.first(column).over(report_calendar_window().rangeBetween(-months, -months))


def growth_over_quarters(
    column: str, quarters: int, by_calendar: bool = False
) -> Column:
    """Return the relative change in ``column`` over the given number of quarters."""
    return growth(column, earlier(column, quarters, by_calendar))


def with_quarterly_and_trailing(
    reports_df: DataFrame, items: Sequence[str], by_calendar: bool = False
) -> DataFrame:
    """Add ``<item>_q`` and ``<item>_ttm`` for each year-to-date column ``<item>_c``.

    The first quarter equals the March year-to-date value; later quarters require an earlier report
    from the same year. A TTM value requires all four quarters.
    """
    is_first_quarter = F.col("period_month") == 3
    is_same_year = F.col("_previous_year") == F.col("period_year")

    def quarterly_value(ytd_col: str) -> Column:
        delta = F.col(ytd_col) - earlier(ytd_col, 1, by_calendar)
        return F.when(is_first_quarter, F.col(ytd_col)).when(is_same_year, delta)

    def ttm_value(quarterly_col: str) -> Column:
        return total(
            [
                *(earlier(quarterly_col, offset, by_calendar) for offset in (3, 2, 1)),
                quarterly_col,
            ]
        )

    return (
        reports_df.withColumn("_previous_year", earlier("period_year", 1, by_calendar))
        .withColumns({f"{item}_q": quarterly_value(f"{item}_c") for item in items})
        .withColumns({f"{item}_ttm": ttm_value(f"{item}_q") for item in items})
        .drop("_previous_year")
    )
