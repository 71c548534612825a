"""Helpers for reporting periods, which are identified by their end year and month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName
from tickerloom.functions.text import extract_fields

QUARTER_MONTHS = (3, 6, 9, 12)


def period_sort_key() -> Column:
    """Return a numeric sort key that orders by ``period_year``, then ``period_month``."""
    return F.shiftleft(F.col("period_year").cast("bigint"), 32) + F.col("period_month")


def period_end() -> Column:
    """Return the last day of the period, or null if the year or month is invalid."""
    year = F.col("period_year")
    month = F.col("period_month")
    is_valid = year.between(1, 9999) & month.between(1, 12)
    return F.when(is_valid, F.last_day(F.make_date(year, month, F.lit(1))))


def is_quarter_end() -> Column:
    """Check whether the period ends on a calendar quarter end."""
    return F.col("period_month").isin(*QUARTER_MONTHS)


def reported_quarter_end(date: ColumnOrName, lag_days: int) -> Column:
    """Return the latest calendar quarter end strictly before ``date - lag_days``."""
    return F.date_sub(F.trunc(F.date_sub(date, lag_days), "quarter"), 1)


def parse_period(text: ColumnOrName) -> dict[str, Column]:
    """Parse text like ``2024/6`` into ``period_year`` and ``period_month``; both null if malformed."""
    parts = extract_fields(
        text, r"\A([0-9]{4})/([0-9]{1,2})\z", ["period_year", "period_month"]
    )
    return {name: digits.cast("int") for name, digits in parts.items()}
