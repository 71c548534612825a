"""Date parsing and arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

import calendar
import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName, as_column
from tickerloom.functions.text import ascii_upper

MONTH_NAMES = (
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
)

# Two-digit years at or above this value map to the 1900s, and lower ones to the 2000s.
CENTURY_PIVOT = 69


class DateFormat(NamedTuple):
    """A regex-based date format.

    Attributes:
        pattern: A regular expression with one capture group each for the year, month and day.
        order: The letters ``y``, ``m`` and ``d`` in the order of those groups.
    """

    pattern: str
    order: str


_ISO_DATE_PATTERN = "([0-9]{4})-([0-9]{2})-([0-9]{2})"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Formats accepted for manually entered filing dates. Day and numeric month are never swapped.
MANUAL_DATE_FORMATS = (
    DateFormat(f"{_ISO_DATE_PATTERN}(?: {_TIME_PATTERN})?", "ymd"),
    DateFormat("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "dmy"),
    DateFormat("([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", "dmy"),
    DateFormat(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2})", "dmy"),
    DateFormat("([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})", "dmy"),
    DateFormat("([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", "mdy"),
)


def _try_cast_date(year_month_day: Column) -> Column:
    # Reject year 0000, which Spark accepts but is not a valid calendar year.
    return F.when(year_month_day >= "0001", year_month_day.try_cast("date"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), _try_cast_date(text))


def parse_mixed_date(
    text: ColumnOrName, formats: Sequence[DateFormat] = MANUAL_DATE_FORMATS
) -> Column:
    """Parse a column of mixed-format dates, returning null if no format matches.

    Supports full or three-letter English month names and two-digit years. All formats are combined
    into a single regex, in which the capture groups of non-matching formats are empty.
    """
    group_fields = "".join(fmt.order for fmt in formats)
    replacement = "-".join(
        "".join(
            f"${group}"
            for group, field in enumerate(group_fields, start=1)
            if field == part
        )
        for part in "ymd"
    )
    combined_pattern = "|".join(fmt.pattern for fmt in formats)
    parts = F.split(
        F.regexp_replace(
            F.trim(text), rf"(?s)\A(?:{combined_pattern}|.*)\z", replacement
        ),
        "-",
    )
    year, month, day = (F.get(parts, index) for index in range(3))
    return _try_cast_date(
        F.concat_ws("-", _expand_two_digit_year(year), _month_number(month), day)
    )


def _expand_two_digit_year(year: Column) -> Column:
    century = F.when(year >= str(CENTURY_PIVOT), "19").otherwise("20")
    return F.when(F.length(year) == 2, F.concat(century, year)).otherwise(year)


def _month_number(month: Column) -> Column:
    month_names_csv = ",".join([*MONTH_NAMES, *(name[:3] for name in MONTH_NAMES)])
    # find_in_set returns 0 for an unknown name, which maps to month 0 and fails the date cast.
    month_from_name = (
        F.find_in_set(ascii_upper(month), F.lit(month_names_csv)) - 1
    ) % len(MONTH_NAMES) + 1
    return F.when(month >= "A", month_from_name.cast("string")).otherwise(month)


def format_day_first(date: ColumnOrName) -> Column:
    """Format the date as ``dd-MM-yyyy``."""
    return F.date_format(date, "dd-MM-yyyy")


def is_business_day(date: ColumnOrName) -> Column:
    """Check whether the date falls on Monday to Friday. Holidays are not taken into account."""
    return F.weekday(date) < 5


def next_month_end(date: ColumnOrName) -> Column:
    """Return the first month end strictly after the date."""
    return F.last_day(F.date_add(date, 1))


def years_since(timestamp: ColumnOrName, as_of: datetime.date) -> Column:
    """Return the difference in calendar years, ignoring month and day."""
    return F.lit(as_of.year) - F.year(timestamp)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp without time zone to whole Unix epoch seconds, treating it as UTC."""
    days = F.unix_date(as_column(timestamp).cast("date")).cast("bigint")
    return ((days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)) * 60 + F.second(
        timestamp
    )


def in_date_range(
    date: ColumnOrName, start_date: datetime.date | None, end_date: datetime.date | None
) -> Column:
    """Check whether the date is in the inclusive range. A ``None`` bound leaves that side open."""
    date = as_column(date)
    on_or_after_start = F.lit(True) if start_date is None else date >= F.lit(start_date)
    return (
        on_or_after_start
        if end_date is None
        else on_or_after_start & (date <= F.lit(end_date))
    )


def in_date_span(date: ColumnOrName, span: str) -> Column:
    """Check whether the date is within ``parse_span_bounds(span)``. Supports Parquet pushdown."""
    return in_date_range(date, *parse_span_bounds(span))


def parse_span_bounds(span: str) -> tuple[datetime.date | None, datetime.date | None]:
    """Return the first and last day of a year (``2025``), a month (``2024-12``) or a range.

    A range is written as ``2024-06:2025``. Both ends are inclusive, and either may be omitted.
    """
    start, colon, end = span.partition(":")
    end = end if colon else start
    start_date = _parse_period_bounds(start)[0] if start else None
    return start_date, _parse_period_bounds(end)[1] if end else None


def _parse_period_bounds(year_or_month: str) -> tuple[datetime.date, datetime.date]:
    year, _, month = year_or_month.partition("-")
    if not month:
        return datetime.date(int(year), 1, 1), datetime.date(int(year), 12, 31)
    month_start = datetime.date(int(year), int(month), 1)
    return month_start, month_start.replace(
        day=calendar.monthrange(month_start.year, month_start.month)[1]
    )
