"""Values along a series. Each takes a window that is partitioned and totally ordered.

A window brings a partition to one task, so these are meant for panels: with one row per key and
date, the calendar bounds every partition however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName, as_column


def cumulative_window(series: WindowSpec) -> WindowSpec:
    """The rows of the series up to and including the current one."""
    return series.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling_sum(value: ColumnOrName, series: WindowSpec, length: int) -> Column:
    """The sum over the last ``length`` rows; null unless all of them exist and are filled."""
    frame = series.rowsBetween(1 - length, Window.currentRow)
    return F.when(F.count(value).over(frame) == length, F.sum(value).over(frame))


def running_sum(value: ColumnOrName, series: WindowSpec) -> Column:
    """The sum so far. A null value is skipped, and its own row stays null."""
    return F.when(
        as_column(value).isNotNull(), F.sum(value).over(cumulative_window(series))
    )


def forward_fill(value: ColumnOrName, series: WindowSpec) -> Column:
    """The latest value so far that is not null."""
    return F.last(value, ignorenulls=True).over(cumulative_window(series))
