"""Expressions for mapping values to ordered levels, tiers and bins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName, as_column


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return _coalesce_or_null(
        F.when(condition, name) for name, condition in conditions.items()
    )


def first_matching_phrase(text: ColumnOrName, phrases: Iterable[str]) -> Column:
    """Return the first phrase, in list order, that the text contains. Intended for short lists."""
    return first_matching_condition(
        {phrase: as_column(text).contains(phrase) for phrase in phrases}
    )


def recode(value: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up the value in a small mapping, returning null if there is no match."""
    value = as_column(value)
    return _coalesce_or_null(
        F.when(value == key, F.lit(code)) for key, code in mapping.items()
    )


def replace_values(
    value: ColumnOrName, replacements: Mapping[object, object]
) -> Column:
    """Replace the listed values and keep all others. Replacements may be null and do not chain."""
    value = as_column(value)
    return F.when(value.isin(*replacements), recode(value, replacements)).otherwise(
        value
    )


def _coalesce_or_null(expressions: Iterable[Column]) -> Column:
    return F.coalesce(*expressions, F.lit(None))


def select_column_by_value(
    selector: ColumnOrName, columns: Mapping[object, str]
) -> Column:
    """Return, for each row, the value of the column that ``selector`` maps to in ``columns``."""
    return recode(selector, {key: F.col(name) for key, name in columns.items()})


def level_rank(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the value's 1-based position in ``levels``, or null if it is not listed."""
    return recode(value, {level: rank for rank, level in enumerate(levels, start=1)})


def tier(value: ColumnOrName, thresholds: Mapping[str, float]) -> Column:
    """Return the tier with the highest threshold that the value meets, or null if it meets none."""
    value = as_column(value)
    tiers_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return first_matching_condition(
        {name: value >= thresholds[name] for name in tiers_desc}
    )


def bin_edge(edge_index: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the upper edge of an equal-width bin. Edge 0 is ``low``."""
    return F.when(edge_index >= num_bins, high).otherwise(
        low + edge_index * ((high - low) / num_bins)
    )


def bin_number(value: ColumnOrName, low: Column, high: Column, num_bins: int) -> Column:
    """Return the 1-based equal-width bin. Bins are right-closed, and the first includes ``low``.

    The value is compared directly with the bin edges, so it always lies within its assigned bin.
    """
    value = as_column(value)
    return F.coalesce(
        *(
            F.when(value <= bin_edge(F.lit(bin_index), low, high, num_bins), bin_index)
            for bin_index in range(1, num_bins + 1)
        )
    )
