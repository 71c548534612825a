"""Arithmetic on arrays of doubles, where null elements represent missing values.

Pass ``F.array(*columns)`` to any of these functions to compute row-wise across columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName


def divide_elements(numerators: ColumnOrName, denominators: ColumnOrName) -> Column:
    """Divide two arrays element-wise, returning null for a null operand or zero denominator."""
    return F.zip_with(numerators, denominators, lambda x, y: F.try_divide(x, y))


def modulo_elements(values: ColumnOrName, divisor: Column | float) -> Column:
    """Return each element's remainder with the sign of the divisor, or null for a zero divisor."""
    divisor_col = F.lit(divisor)

    def floor_mod(value: Column) -> Column:
        remainder = F.try_mod(value, divisor_col)
        return F.when(
            F.signum(remainder) == -F.signum(divisor_col), remainder + divisor_col
        ).otherwise(remainder)

    return F.transform(values, floor_mod)


def elementwise_min(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the element-wise minimum of two arrays, with null where either element is null."""
    return F.zip_with(left, right, lambda x, y: F.when(x <= y, x).when(x > y, y))


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of the non-null elements, or null if there are none."""
    initial_value = F.lit(None).cast("double")
    return F.aggregate(
        values, initial_value, lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return F.try_divide(array_sum(values), F.array_size(F.array_compact(values)))


def dot_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product over pairs of non-null elements, or null if there are none."""
    return array_sum(F.zip_with(left, right, lambda x, y: x * y))


def filter_by_mask(values: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the non-null elements where the boolean array ``mask`` is true."""
    return F.array_compact(
        F.zip_with(values, mask, lambda value, keep: F.when(keep, value))
    )


def gather(values: ColumnOrName, indices: Sequence[int]) -> Column:
    """Return the elements at the given 0-based indices, with null for any out of bounds."""
    return F.array(*(F.get(values, index) for index in indices))
